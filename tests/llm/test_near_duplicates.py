import random
from itertools import combinations

import numpy as np
import pytest

from presslake.llm import divide_skip, near_duplicates, queries
from presslake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def brute_force_components(
    texts: dict[int, str | None], similarity: SimilarityConfig = SimilarityConfig()
) -> list[dict]:
    def extract_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        size = similarity.shingle_words
        return (
            {
                b" ".join(tokens[i : i + size])
                for i in range(max(len(tokens) - size + 1, 1))
            }
            if tokens
            else set()
        )

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    components, link_counts = {
        doc_id: {doc_id} for doc_id in shingle_sets
    }, dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        {
            "doc_id": a,
            "n_shingles": len(shingle_sets[a]),
            "component_id": min(components[a]),
            "n_links": link_counts[a],
        }
        for a in shingle_sets
    ]


def generate_near_duplicates(count: int) -> dict[int, str]:
    """Generate texts by editing a few words of earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(0)
    footer = words("footer", 30)
    texts = [
        words(seed, length) + footer
        for seed, length in enumerate([0, 3, 10, 40, 90, 300])
    ]
    while len(texts) < count:
        tokens = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randrange(2)] = words(
                rng.random(), rng.randrange(3)
            )
        texts.append(tokens)
    return dict(zip(rng.sample(range(100, 10**12), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 90, slice_sets=7, slice_shingles=900)],
)
def test_links_and_components_match_brute_force(spark, many_tasks, similarity):
    boundary_texts = ["a b c d e f g", "A B C D E F G H", "É x", "é X", "é x"]
    texts = generate_near_duplicates(400) | dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts], -5)
    )
    result_df = link_near_duplicates(
        table(spark, texts.items()).repartition(3), similarity
    )
    assert_same_rows(collect_rows(result_df), brute_force_components(texts, similarity))


def test_skipping_link_counts_gives_same_components_with_fewer_comparisons(
    spark, monkeypatch
):
    base_tokens = words("original", 200)
    variants = {
        -i: " ".join([*base_tokens[:i], "changed", *base_tokens[i + 1 :]])
        for i in range(200)
    }
    texts = generate_near_duplicates(200) | variants
    search_results = []
    original_search = near_duplicates._searched
    monkeypatch.setattr(
        near_duplicates,
        "_searched",
        lambda *args: search_results.append(original_search(*args))
        or search_results[-1],
    )
    result_df = link_near_duplicates(
        table(spark, texts.items()), SimilarityConfig(slice_sets=8), count_links=False
    )
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        tuple(row.values())[:3] for row in brute_force_components(texts)
    )
    # With link counting enabled, each variant would be replicated to 25 tiles.
    assert sum(df.filter("doc_id <= 0").count() for df in search_results) < 5 * len(
        variants
    )


def generate_variants(seed: str, count: int, max_changes: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = words(seed, 200)
        for _ in range(rng.randint(1, max_changes)):
            [tokens[rng.randrange(len(tokens))]] = words(rng.random(), 1)
        texts.append(" ".join(tokens))
    return texts


def test_counts_links_of_close_variants_without_pairwise_comparison(spark, monkeypatch):
    texts = generate_variants("close", 3000, 2)
    search_results = []
    original_search = near_duplicates._searched
    monkeypatch.setattr(
        near_duplicates,
        "_searched",
        lambda *args: search_results.append(original_search(*args))
        or search_results[-1],
    )
    result_df = link_near_duplicates(table(spark, enumerate(texts + texts[:10])))
    assert (
        collect_sorted_values(result_df, "component_id", "n_links")
        == [(0, 3009)] * 3010
    )
    assert [df.count() for df in search_results] == [0]


def test_cliques_with_outliers_match_brute_force(spark, either_join):
    variants = generate_variants("one", 150, 6) + generate_variants("other", 100, 4) * 2
    texts = dict(
        zip(random.Random(0).sample(range(-500, 500), len(variants)), variants)
    )
    result_df = link_near_duplicates(
        table(spark, texts.items()), SimilarityConfig(slice_sets=16)
    )
    assert_same_rows(collect_rows(result_df), brute_force_components(texts))


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, sample_dir)),
        brute_force_components(texts),
    )


def test_keeps_one_document_per_component_with_edge_case_rows(spark):
    text = generate_text("text", 60)
    long_text = generate_text("long", 100_000)
    rows = [
        (2, text),
        (2, text),
        (2, None),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
    ]
    rows += [(7, long_text), (6, f"x {long_text}")]
    result_df = drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    deduplicated_rows = collect_rows(result_df)
    assert sorted(row["doc_id"] or 0 for row in deduplicated_rows) == [0, 2, 4, 5, 6]
    assert_columns_preserved(result_df, deduplicated_rows)


@pytest.mark.parametrize("stride, probes", [(1, 1), (7, 3), (512, 128)])
def test_divide_skip_matches_brute_force(monkeypatch, stride, probes):
    monkeypatch.setattr(divide_skip, "_STRIDE", stride)
    monkeypatch.setattr(divide_skip, "_PROBES", probes)
    rng = np.random.default_rng(stride)
    membership = (rng.random((120, 40)) < rng.random(40)).repeat(
        rng.integers(1, 4, 40), axis=1
    )
    index = divide_skip.InvertedIndex(np.nonzero(membership)[1], membership.sum(axis=1))
    for query_id, row in enumerate(membership):
        min_overlaps = rng.integers(1, row.sum()) + rng.integers(
            0, 4, rng.integers(len(membership))
        )
        overlaps = (membership & row).sum(axis=1)[: len(min_overlaps)]
        assert (
            index.search(query_id, min_overlaps).tolist()
            == np.flatnonzero(overlaps >= min_overlaps).tolist()
        )
