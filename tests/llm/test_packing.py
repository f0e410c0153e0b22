from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presslake.llm import bpe, queries
from presslake.llm.packing import (
    PackingConfig,
    pack_best_fit,
    read_packed,
    write_packed,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows

EOS_TOKEN_ID = 49407


@pytest.fixture(scope="module")
def codec(spark) -> bpe.Codec:
    return bpe.make_codec(spark, bpe.tokenizer_path(queries.WORD_TOKENIZER))


def compute_expected_segments(docs: list[tuple], sequence_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path(queries.WORD_TOKENIZER))
    segments = Counter()
    for doc_id, text in docs:
        token_ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        )
        segments.update(
            (doc_id, start, token_ids[start : start + sequence_length])
            for start in range(0, len(token_ids), sequence_length)
        )
    return segments


def unpack_segments(sequences: list[dict], sequence_length: int) -> Counter:
    segments = Counter()
    for row in sequences:
        bounds, padding = (
            list(pairwise(row["cu_seqlens"])),
            sequence_length - row["n_tokens"],
        )
        assert (
            row["position_ids"]
            == [position for start, end in bounds for position in range(end - start)]
            + [0] * padding
        )
        assert row["input_ids"][row["n_tokens"] :] == [EOS_TOKEN_ID] * padding
        segment_tokens = [tuple(row["input_ids"][start:end]) for start, end in bounds]
        segments.update(
            zip(row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True)
        )
    return segments


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_assigns_each_segment_to_best_fit_sequence(case):
    capacity = case[0]
    lengths = sorted(case[1], reverse=True)
    remaining_capacity = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_capacity = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        assert (
            remaining_capacity.get(sequence_id, capacity)
            == best_fit_capacity
            == capacity - offset
        )
        remaining_capacity[sequence_id] = best_fit_capacity - length


def test_preserves_all_tokens_of_edge_case_rows_regardless_of_partitioning(
    spark, folder, codec
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text("long", 9000)]
        ),
        (None, "no id"),
    ]
    rows += [
        (1, "again"),
        (1, "again"),
        *((100 + i, generate_text(i, i % 30)) for i in range(200)),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    config = PackingConfig(sequence_length=64, shard_tokens=8000)
    manifest = collect_rows(write_packed(docs_df, codec, folder / "one", config))
    sequences = collect_rows(read_packed(folder / "one"))
    assert len(manifest) > 1 and unpack_segments(
        sequences, 64
    ) == compute_expected_segments(rows, 64)
    for entry in manifest:
        matrix = np.load(f"{folder}/one/{entry['file']}.npy", mmap_mode="r")
        assert matrix.dtype == np.uint16
        assert matrix.tolist() == [
            row["input_ids"] for row in sequences if row["shard"] == entry["shard"]
        ]

    write_packed(docs_df.repartition(5), codec, folder / "two", config)
    assert collect_rows(read_packed(folder / "two")) == sequences


def test_packs_sample_documents_with_minimal_padding(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    sequences = collect_rows(queries.packed_sequences(spark, sample_dir))
    assert unpack_segments(sequences, 2048) == compute_expected_segments(docs, 2048)
    assert sum(row["n_tokens"] for row in sequences) > 0.99 * 2048 * len(sequences)


def test_distributes_duplicate_rows_evenly_across_shards(spark, codec, folder):
    docs_df = table(
        spark, [(None, "one two three")] * 200 + [(7, "four five")] * 103
    ).repartition(3)
    manifest = collect_rows(
        write_packed(docs_df, codec, folder, PackingConfig(16, shard_tokens=300))
    )
    assert sorted(shard["n_segments"] for shard in manifest) == [60, 60, 61, 61, 61]
    assert sum(shard["n_tokens"] for shard in manifest) == 200 * 4 + 103 * 3
    packed_doc_ids = [
        doc_id for row in collect_rows(read_packed(folder)) for doc_id in row["doc_ids"]
    ]
    assert (packed_doc_ids.count(None), packed_doc_ids.count(7)) == (200, 103)
