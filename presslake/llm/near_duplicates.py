"""Exact Jaccard similarity join on word shingles, with near duplicates clustered into connected components.

Spark prunes the candidates without losing any links, and DivideSkip then verifies the remaining ones:

1. Documents with identical shingle sets are deduplicated and searched once, under their minimum id.
2. A set is pruned if it has too many unique shingles to reach the threshold with any other set. Sampling a fixed
   range of the hash space is enough to prove this for most sets, at a fraction of the shuffle cost.
3. Two similar sets share one of their rarest shingles (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). For
   each such shingle, a set is assigned to the *block* keyed by the minimum id of the documents that contain it.
   Each set has few blocks, since nearly all shingles in a group of duplicates have the same minimum id.
4. Large blocks are hash-partitioned into slices. Each task searches one slice against another to bound its memory.
5. Tasks emit only link counts and component roots for each set, never the matching pairs.

Comparing all pairs in a large group of distinct near duplicates would take quadratic time, so each block has a *core*
whose sets are never compared with each other. When links are counted, the core is a *clique*: sets so close to their
group's consensus that every pair provably links, so their link counts follow from a single sum. When only components
are needed, the core is the sets already connected through the block's first slice. Shingles are compared by their
64-bit fingerprints.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, least, lit, mode

from presslake.llm.arrays import (
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    build_struct_array,
)
from presslake.llm.batches import map_column
from presslake.llm.divide_skip import InvertedIndex
from presslake.llm.frames import (
    deduplicate_by_id,
    get_shuffle_partitions,
    with_struct_fields,
)
from presslake.llm.words import TokenizedBatch
from presslake.operators.graphs import connected_components
from presslake.operators.rows import (
    broadcast_or_salted_join,
    salted_join,
    with_group_aggregates,
)
from presslake.session import spilled, materialize

_FOUND = "block long, doc_id long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least ``percent``.

    ``slice_sets`` and ``slice_shingles`` are approximate limits on the number of sets and shingles in each slice of
    a block. They control task memory usage and never affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    slice_sets: int = 512
    slice_shingles: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.slice_sets, self.slice_shingles) < 1
        ):
            raise ValueError(f"no such similarity: {self}")

    @property
    def least_overlap(self) -> str:
        """SQL expression for the minimum overlap that a set of size ``n_shingles`` needs for any match."""
        return f"(({self.percent} * n_shingles + 99) DIV 100)"

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def _build_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    runs = TokenizedBatch(pc.ascii_lower(texts)).runs
    lengths = np.minimum(runs.counts, similarity.shingle_words)
    counts = np.where(runs.counts > 0, runs.counts - lengths + 1, 0)
    row_indices = get_parent_indices(counts)
    shingles = runs.at(concat_ranges(runs.offsets[:-1], counts), lengths[row_indices])
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = mark_run_starts(row_indices, shingles)
    return build_list_array(
        np.bincount(row_indices[distinct_mask], minlength=len(texts)),
        shingles[distinct_mask],
    )


def _compute_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.StructArray:
    shingle_sets = _build_shingle_sets(texts, similarity)
    shingles = shingle_sets.values.to_numpy()
    offsets = shingle_sets.offsets.to_numpy()
    # Sample a third more than the fraction of unique shingles that a set can have and still match.
    is_sampled = shingles & 0xFFFF < 0x10000 * (101 - similarity.percent) / 75
    return build_struct_array(
        n_shingles=np.diff(offsets),
        digest=[
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ],
        screened=build_list_array(
            np.diff(lengths_to_offsets(is_sampled)[offsets]), shingles[is_sampled]
        ),
    )


def _prefilter_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, its set's ``set_id`` and ``copies``, and a ``may_link`` candidate flag."""
    schema = "n_shingles long, digest binary, screened array<long>"
    signature = map_column(
        partial(_compute_signatures, similarity=similarity), schema, "text"
    )
    with spilled(with_struct_fields(texts, signature).drop("text")) as signatures:
        by_shingle = signatures.select("doc_id", explode("screened")).groupBy("col")
        singletons = by_shingle.agg(
            expr("min(doc_id) AS doc_id"), expr("count(*) AS holders")
        ).filter("holders = 1")
        set_aggs = {"set_id": F.min("doc_id"), "copies": count("*")}
        # Give each empty set its own key so that they are not treated as duplicates.
        key = "if(n_shingles > 0, digest, binary(string(doc_id))) AS key"
        sets = with_group_aggregates(
            signatures.selectExpr("doc_id", "n_shingles", key),
            ["key"],
            "doc_id",
            **set_aggs,
        )
        sets = sets.join(
            singletons.groupBy("doc_id").agg(expr("count(*) AS n_lone")),
            "doc_id",
            "left",
        )
        is_candidate = f"doc_id = set_id AND n_shingles > 0 AND n_shingles - nvl(n_lone, 0) >= {similarity.least_overlap}"
        return materialize(
            sets.selectExpr(
                "doc_id",
                "n_shingles",
                "set_id",
                "copies",
                f"{is_candidate} AS may_link",
            )
        )


def _with_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter each set to the ``shingles`` that also occur in another set, and assign its ``blocks``.

    ``home`` is the median block key of those shingles, which equals the majority key if there is one.
    """
    postings = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    shingle_aggs = {"holders": count("*"), "block": F.min("doc_id")}
    shared_postings = with_group_aggregates(
        postings, ["shingle"], "doc_id", "holders > 1", **shingle_aggs
    )
    return (
        shared_postings.groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(struct(holders, shingle, block))) AS rarest")
        )
        .join(sets.drop("shingles"), "doc_id")
        .filter(f"size(rarest) >= {similarity.least_overlap}")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "copies",
            "rarest.shingle AS shingles",
            "sort_array(rarest.block)[size(rarest) DIV 2] AS home",
            f"array_distinct(slice(rarest.block, 1, int(size(rarest) - {similarity.least_overlap} + 1))) AS blocks",
        )
    )


def _find_oversized_home_blocks(
    blocked: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``home`` block that exceeds the slice limits, with its ``members`` count."""
    is_oversized = f"count(*) > {similarity.slice_sets} OR sum(n_shingles) > {similarity.slice_shingles} AS overflows"
    home_blocks = blocked.groupBy("home").agg(
        expr("count(*) AS members"), expr(is_oversized)
    )
    return materialize(
        home_blocks.filter("overflows AND members > 1").select("home", "members")
    )


def _compute_consensus(blocked: DataFrame, home_blocks: DataFrame) -> DataFrame:
    """Compute each ``home`` block's ``consensus``: the shingles found in more than half of its ``members``.

    Regardless of block size, the consensus is less than twice the size of the average member.
    """
    members = broadcast_or_salted_join(blocked, home_blocks, "home", spread_by="doc_id")
    doc_freqs = (
        members.select("home", "members", explode("shingles"))
        .groupBy("home", "members", "col")
        .count()
    )
    return materialize(
        doc_freqs.filter("2 * count > members")
        .groupBy("home")
        .agg(expr("collect_list(col) AS consensus"))
    )


def _with_cliques(
    blocked: DataFrame, consensus: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``clique`` to each set that is close enough to its home block's consensus ``C``.

    Sets ``A`` and ``B`` share at least ``|A & C| + |B & C| - |C|`` shingles. If each contributes its half of the
    required overlap to this lower bound, they are linked regardless of their other shingles.
    """
    contribution = "2L * size(array_intersect(shingles, consensus)) - size(consensus)"
    is_close = f"{100 + similarity.percent} * ({contribution}) >= {2 * similarity.percent} * n_shingles"
    joined = broadcast_or_salted_join(
        blocked, consensus, "home", spread_by="doc_id", how="left"
    )
    return joined.selectExpr(
        "* EXCEPT (consensus)",
        f"if(consensus IS NOT NULL AND {is_close}, home, NULL) AS clique",
    )


def _assign_slices(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash each member to one ``slice`` of its block's ``slices``, reserving the first ``core_slices`` for the core."""

    def count_slices(condition: str) -> Column:
        n_sets = f"count_if({condition})"
        n_shingles = f"sum(if({condition}, n_shingles, 0))"
        load = f"greatest({n_sets} / {similarity.slice_sets}, {n_shingles} / {similarity.slice_shingles})"
        return expr(f"least({n_sets}, ceil({load}))")

    block_aggs = {
        "size": count("*"),
        "core_slices": count_slices("is_core"),
        "other_slices": count_slices("NOT is_core"),
    }
    hash_expr = "xxhash64(doc_id, block)"
    return with_group_aggregates(
        members, ["block"], "doc_id", "size > 1 AND other_slices > 0", **block_aggs
    ).selectExpr(
        *members.columns,
        "core_slices",
        "core_slices + other_slices AS slices",
        f"if(is_core, pmod({hash_expr}, core_slices), core_slices + pmod({hash_expr}, other_slices)) AS slice",
    )


def _searched(
    sliced: DataFrame, others: str, search: Callable, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each slice with those in the SQL array ``others``, and run ``search`` on each ``(block, low, high)`` tile."""
    tile_key = "block", "low", "high"
    pair_columns = {"low": least("slice", "other"), "high": greatest("slice", "other")}
    tiles = sliced.withColumn("other", explode(expr(others))).withColumns(pair_columns)
    # Tiles are small in bytes but dominate compute time, so repartition to keep them from being coalesced into few tasks.
    tiles = tiles.repartition(get_shuffle_partitions(tiles), *tile_key).groupBy(
        *tile_key
    )
    return materialize(
        tiles.applyInArrow(lambda rows: search(_Tile(rows, similarity)), _FOUND)
    )


class _Tile:
    """The sets of one or two slices, in slice order, with running ``links`` counts and component ``roots`` (minimum ids)."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        rows = rows.sort_by([("slice", "ascending"), ("doc_id", "ascending")])
        self.block, self.low, self.high = (
            rows[name][0].as_py() for name in ("block", "low", "high")
        )
        self.ids, self._sizes, self._copies = (
            rows[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
        )
        self.first_high = np.searchsorted(rows["slice"].to_numpy(), self.high)
        self.links, self.roots = np.zeros(len(rows), np.int64), self.ids.copy()
        self._similarity = similarity
        shingles = rows["shingles"].combine_chunks()
        self._index = InvertedIndex(
            shingles.flatten().to_numpy(), get_lengths(shingles)
        )
        self._cliques = (
            rows["clique"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        # Sets that share several blocks are compared only in the block with the lowest key.
        self._earlier_blocks = [
            [key for key in blocks if key < self.block]
            for blocks in rows["blocks"].to_pylist()
        ]
        self._met_in = defaultdict(list)
        for row, blocks in enumerate(self._earlier_blocks):
            for block in blocks:
                self._met_in[block].append(row)

    def link(self, query: int, limit: int) -> None:
        """Link a set to its matches in the first ``limit`` rows, excluding its clique. Counts include exact duplicates."""
        min_overlaps = self._similarity.required_overlap(
            self._sizes[query], self._sizes
        )
        impossible_overlap = self._sizes[query] + 1
        min_overlaps[min_overlaps > self._sizes] = impossible_overlap
        if self._cliques[query] >= 0:
            min_overlaps[self._cliques == self._cliques[query]] = impossible_overlap
        for block in self._earlier_blocks[query]:
            min_overlaps[self._met_in[block]] = impossible_overlap
        if len(matches := self._index.search(query, min_overlaps[:limit])):
            self.links[query] += self._copies[matches].sum()
            self.links[matches] += self._copies[query]
            merged_roots = np.append(self.roots[matches], self.roots[query])
            self.roots[
                np.isin(self.roots, merged_roots[merged_roots > merged_roots.min()])
            ] = merged_roots.min()

    def found(self, mask: np.ndarray) -> pa.Table:
        blocks = np.full(len(mask), self.block)
        return pa.table(
            {
                "block": blocks,
                "doc_id": self.ids,
                "root": self.roots,
                "links": self.links,
            }
        ).filter(mask)


def _find_all_links(tile: _Tile) -> pa.Table:
    for query in range(tile.first_high, len(tile.ids)):
        tile.link(query, query if tile.low == tile.high else tile.first_high)
    return tile.found(tile.links > 0)


def _find_core_component(tile: _Tile) -> pa.Table:
    """Return the sets connected to the first slice's highest-degree set, which is the same in every tile of a block."""
    for query in range(tile.first_high):
        tile.link(query, query)
    if not tile.links.any():
        return tile.found(tile.links > 0)
    hub_index = tile.links.argmax()
    for query in range(tile.first_high, len(tile.ids)):
        tile.link(query, tile.first_high)
    return tile.found(tile.roots == tile.roots[hub_index])


def _explode_block_members(blocked: DataFrame) -> DataFrame:
    """Explode to one row per set and block, with ``clique`` set to null and ``is_core`` to false."""
    defaults = {"clique": lit(None).cast("long"), "is_core": lit(False)}
    return blocked.withColumn("block", explode("blocks")).withColumns(defaults)


def _find_non_core_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    non_core_pairings = "sequence(if(is_core, core_slices, 0), slices - 1)"
    return _searched(
        _assign_slices(members, similarity),
        non_core_pairings,
        _find_all_links,
        similarity,
    )


def _compute_link_counts(blocked: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``_FOUND`` rows that count each link exactly once per endpoint. A block's core is its largest clique."""
    oversized_blocks = _find_oversized_home_blocks(blocked, similarity)
    if oversized_blocks.isEmpty():
        return _find_non_core_links(_explode_block_members(blocked), similarity)
    sets = _with_cliques(
        blocked, _compute_consensus(blocked, oversized_blocks), similarity
    )
    cliques = materialize(
        sets.filter("clique IS NOT NULL").select("clique", "doc_id", "copies", "blocks")
    )
    by_block = cliques.selectExpr("clique", "explode(blocks) AS block").groupBy("block")
    cores = materialize(by_block.agg(mode("clique", deterministic=True).alias("core")))
    members = broadcast_or_salted_join(
        sets.withColumn("block", explode("blocks")), cores, "block", "doc_id", "left"
    )
    flagged_members = members.selectExpr(
        "* EXCEPT (core)", "(clique = core) IS TRUE AS is_core"
    )
    clique_aggs = {
        "size": count("*"),
        "root": F.min("doc_id"),
        "total": F.sum("copies"),
    }
    clique_members = with_group_aggregates(
        cliques, ["clique"], "doc_id", "size > 1", **clique_aggs
    )
    clique_links = clique_members.selectExpr(
        "clique AS block", "doc_id", "root", "total - copies AS links"
    )
    return _find_non_core_links(flagged_members, similarity).union(clique_links)


def _find_spanning_links(blocked: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``_FOUND`` rows whose roots yield the same connected components as the full similarity graph."""
    members = _explode_block_members(blocked)
    first_slice_pairings = "if(slice = 0, sequence(1, slices - 1), array(0))"
    cores = _searched(
        _assign_slices(members, similarity).filter("slices > 1"),
        first_slice_pairings,
        _find_core_component,
        similarity,
    )
    core_members = (
        cores.select("block", "doc_id").distinct().withColumn("is_core", lit(True))
    )
    flagged_members = (
        members.drop("is_core")
        .join(core_members, ["block", "doc_id"], "left")
        .fillna(False, "is_core")
    )
    return cores.union(_find_non_core_links(flagged_members, similarity))


def _assign_components(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return the ``set_id`` and ``component_id`` of each linked set, plus ``links`` if ``count_links`` is true."""
    shingles = map_column(
        partial(_build_shingle_sets, similarity=similarity), "array<long>", "text"
    )
    candidates = texts.join(sets.filter("may_link"), "doc_id")
    candidates = candidates.select(
        "doc_id", "n_shingles", "copies", shingles.alias("shingles")
    )
    with spilled(candidates) as candidates, spilled(
        _with_blocks(candidates, similarity)
    ) as blocked:
        links = (_compute_link_counts if count_links else _find_spanning_links)(
            blocked, similarity
        )
    components = connected_components(
        links.filter("doc_id <> root").selectExpr("root AS a", "doc_id AS b")
    )
    labeled = with_group_aggregates(
        components, ["component"], "node", component_id=F.min("node")
    )
    if count_links:
        labeled = labeled.join(
            links.groupBy(expr("doc_id AS node")).agg(expr("sum(links) AS links")),
            "node",
        )
    return labeled.withColumnRenamed("node", "set_id").drop("component")


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the minimum id in the component) and ``n_links`` for each ``doc_id``.

    Disabling ``count_links`` omits ``n_links`` and gives the same components, at a much lower cost for large groups
    of loosely similar texts.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle becomes a single
    shingle, and long texts are not truncated. Null or blank texts have no shingles and never match. The threshold is
    inclusive. Ids must be integers. Rows are deduplicated by id, keeping the text that sorts first. Rows with a null
    id cannot be referenced by a link and are excluded from the output.
    """
    deduplicated = deduplicate_by_id(
        docs.select(id_column, text_column), id_column, text_column
    )
    texts = deduplicated.select(col(id_column).cast("long"), text_column).toDF(
        "doc_id", "text"
    )
    sets = _prefilter_sets(texts, similarity)
    linked = salted_join(
        sets,
        _assign_components(texts, sets, similarity, count_links),
        "set_id",
        spread_by="doc_id",
    )
    link_exprs = ["copies - 1 + nvl(links, 0) AS n_links"] if count_links else []
    return linked.selectExpr(
        "doc_id", "n_shingles", "nvl(component_id, set_id) AS component_id", *link_exprs
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each component, and all rows with a null id."""
    components = link_near_duplicates(
        docs, similarity, id_column, text_column, count_links=False
    )
    duplicate_ids = components.filter("doc_id <> component_id").select(
        col("doc_id").alias(id_column)
    )
    canonical_docs = deduplicate_by_id(docs, id_column, text_column).join(
        duplicate_ids, id_column, "anti"
    )
    return docs.filter(col(id_column).isNull()).unionByName(canonical_docs)
