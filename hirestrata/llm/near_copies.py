"""Near-duplicate clustering and pair detection using an exact Jaccard similarity join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (PVLDB 2012). Shingles are sorted by ascending corpus
frequency, and two similar sets must share one of their leading shingles (the *prefix*). Sets with the same size and
prefix form a *group*. Group pairs are pruned with size and positional filters, and only the members of the remaining
pairs are compared. Shingles that occur once cannot match, so they only contribute to the set size.

Candidate pairs are never materialized as rows. Each prefix shingle maps to a *cell*, keyed by the group with the
smallest set size that contains it, so a group is shuffled to a few cells rather than once per shingle. Groups are
joined within a cell in bounded units of work called *tiles*. For clustering, each tile emits only a spanning forest.
An oversized cell (e.g. a text with thousands of variants) is first joined within random partitions, which connects
most of its members. Members outside the largest cluster are then compared with the whole cell, tile by tile. For
pair detection, every pair of partitions is compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    combine_chunks,
    iter_groups,
)
from hirestrata.llm.blocks import BLOCK_BYTES, Blocks, HashedSpans, DuplicateKeys
from hirestrata.llm.frames import Materializer, named, pack_row_struct
from hirestrata.llm.shingles import shingle_sets
from hirestrata.operators.components import connected_components
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import join_null_safe
from hirestrata.scratch import materialize, staging

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
TILE_SHINGLES = 1 << 20
# Fixed load added to each member's shingle count. Limits the members per tile, and therefore the candidate pairs.
_MEMBER_OVERHEAD = 1024
_INITIAL_BATCH_SIZE = 16


class SimilarSets(NamedTuple):
    """Similarity graph of a corpus, without expanding identical shingle sets into pairs.

    `members` has `doc_id`, `n_shingles` and `set_id` for every input row. Rows with the same non-empty shingle set
    share a `set_id` and are implicitly connected. `pairs` has one row per pair of distinct similar sets: `set_id`,
    a greater `other_set_id` and their `similarity`. Set ids are only meaningful within this result.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = JACCARD_THRESHOLD,
    words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Two rows share an edge if the Jaccard similarity of their `shingle_sets` is at least `similarity`, treated as an
    exact decimal. The result is exact at any scale; `tile_shingles` and `block_bytes` only limit per-task memory.

    Texts are never truncated. Null or blank texts have no shingles and no edges. Each row is a separate document,
    even if its id is duplicated or null, and a cluster with only null ids has a null `component_id`. Only `doc_id`
    and `text` are read. Empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with staging(documents.sparkSession) as stage:
        with staging(documents.sparkSession) as stage_texts:
            sets = _compute_set_records(
                Blocks.of(texts, stage_texts, block_bytes),
                words,
                _to_fraction(similarity),
                stage,
            )
        clusters = _cluster_duplicates(
            sets, _to_fraction(similarity), tile_shingles, stage
        )
        singletons = sets.filter("digest IS NULL").withColumn(
            "component_id", F.col("doc_id")
        )
        columns = "doc_id", F.col("size").alias("n_shingles"), "component_id"
        return materialize(clusters.select(*columns).union(singletons.select(*columns)))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = JACCARD_THRESHOLD,
    words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all input columns regardless of their names.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken arbitrarily.
    """
    row_struct = pack_row_struct(documents, without=["text"])
    corpus = Blocks.of(
        documents.select(F.col("doc_id").cast("long"), "text", row_struct),
        materialize,
        block_bytes,
    )
    with staging(documents.sparkSession) as stage:
        sets = _compute_set_records(corpus, words, _to_fraction(similarity), stage)
        clusters = _cluster_duplicates(
            sets, _to_fraction(similarity), TILE_SHINGLES, stage
        )
        duplicates = materialize(clusters.filter("address != winner").select("address"))
    deduplicated = corpus.rows.join(duplicates, "address", "left_anti").select(
        "row.*", "text"
    )
    return deduplicated.select(*map(named, documents.columns))


def join_similar_sets(
    documents: DataFrame,
    similarity: float = JACCARD_THRESHOLD,
    words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarSets:
    """Return the similarity graph behind `find_near_duplicates`. See that function for edge-case handling.

    A text with n near-identical variants produces about n * n / 2 edges. These are computed in bounded tiles, but
    computing only the clusters is much cheaper.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    threshold = _to_fraction(similarity)
    with staging(documents.sparkSession) as stage:
        with staging(documents.sparkSession) as stage_texts:
            sets = _compute_set_records(
                Blocks.of(texts, stage_texts, block_bytes), words, threshold, stage
            )
        candidates = sets.filter("digest IS NOT NULL")
        distinct_sets = stage(_deduplicate_sets(candidates))
        tiled = _build_all_tiles(
            _assign_cells(distinct_sets, threshold, tile_shingles, stage)
        )
        pairs = _partition_and_sort_by_tile(
            tiled.join(distinct_sets.select("node", "size", "shared", "prefix"), "node")
        ).mapInArrow(
            partial(_iter_all_edges, similarity=threshold),
            "set_id long, other_set_id long, similarity double",
        )
        candidate_members = candidates.join(
            distinct_sets.select("digest", "node"), "digest"
        ).select("doc_id", "size", "node")
        members = candidate_members.union(
            sets.filter("digest IS NULL").select("doc_id", "size", "address")
        )
        return SimilarSets(
            materialize(members.toDF("doc_id", "n_shingles", "set_id")),
            materialize(pairs),
        )


def count_edges(similar_sets: SimilarSets) -> DataFrame:
    """Return `members` with `n_links`, the number of other rows similar to each row, including exact duplicates."""
    set_counts = similar_sets.members.groupBy("set_id").count()
    symmetric_edges = similar_sets.pairs.selectExpr(
        "stack(2, set_id, other_set_id, other_set_id, set_id) AS (own, set_id)"
    )
    neighbour_counts = join_null_safe(symmetric_edges, set_counts, ["set_id"]).select(
        "own", "count"
    )
    degrees = (
        set_counts.union(neighbour_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return join_null_safe(similar_sets.members, degrees, ["set_id"])


def _to_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    return Fraction(similarity).limit_denominator(1_000_000)


def _compute_set_records(
    corpus: Blocks, words: int, similarity: Fraction, stage: Materializer
) -> DataFrame:
    schema = """address long, doc_id long, size long, n_shared long,
        digest binary, group binary, prefix array<long>, shared binary"""
    return corpus.with_repeats(
        partial(shingle_sets, words=words),
        partial(_build_set_table, similarity=similarity),
        schema,
        stage,
    )


def _build_set_table(
    documents: pa.Table,
    shingles: HashedSpans,
    repeats: DuplicateKeys,
    similarity: Fraction,
) -> pa.Table:
    """Return each document's set `size`, plus its group and shared shingles if it shares enough to have a match."""
    rows = np.arange(len(documents) + 1)
    offsets = np.searchsorted(shingles.rows, rows)
    shared_offsets = np.searchsorted(repeats.pieces, offsets)
    sizes = np.diff(offsets)
    n_shared = np.diff(shared_offsets)
    digests, groups, prefixes, shared_sets = ([None] * len(documents) for _ in range(4))
    for row in np.flatnonzero(
        (sizes > 0)
        & (n_shared * similarity.denominator >= sizes * similarity.numerator)
    ):
        row_slice = slice(shared_offsets[row], shared_offsets[row + 1])
        shared = shingles.keys[repeats.pieces[row_slice]]
        max_mismatches = len(shared) - math.ceil(similarity * int(sizes[row]))
        prefixes[row] = shared[
            np.argsort(repeats.counts[row_slice], kind="stable")[: max_mismatches + 1]
        ].view(np.int64)
        digests[row] = _digest(shingles.keys[offsets[row] : offsets[row + 1]])
        groups[row] = _digest(np.append(prefixes[row], sizes[row]))
        shared_sets[row] = shared.tobytes()
    return pa.table(
        {
            "address": documents["address"],
            "doc_id": documents["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "group": pa.array(groups, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared_sets, pa.binary()),
        }
    )


def _digest(values: np.ndarray) -> bytes:
    return hashlib.sha256(values).digest()[:16]


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Deduplicate sets by digest, using the smallest row address as the `node` id."""
    return (
        keep_first(candidates, ["digest"], ["address"])
        .drop("doc_id")
        .withColumnRenamed("address", "node")
    )


def _cluster_duplicates(
    sets: DataFrame, similarity: Fraction, tile_shingles: int, stage: Materializer
) -> DataFrame:
    """Return candidate rows with their `component_id` and the address of their cluster's representative (`winner`)."""
    candidates = sets.filter("digest IS NOT NULL")
    members = stage(_deduplicate_sets(candidates))
    components = _find_components(members, similarity, tile_shingles, stage)
    labels = _with_component_labels(members.select("digest", "node"), components).drop(
        "node"
    )
    rows = stage(
        candidates.select("address", "doc_id", "size", "digest")
        .join(labels, "digest")
        .drop("digest")
    )
    representatives = keep_first(
        rows, ["label"], [F.asc_nulls_last("doc_id"), "address"]
    )
    return join_null_safe(
        rows,
        representatives.selectExpr(
            "label", "doc_id AS component_id", "address AS winner"
        ),
        ["label"],
    )


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "node", "left").select(
        *members.columns, F.nvl("component", "node").alias("label")
    )


def _find_components(
    members: DataFrame, similarity: Fraction, tile_shingles: int, stage: Materializer
) -> DataFrame:
    """Compute the connected components of the distinct sets."""
    assignments = stage(_assign_cells(members, similarity, tile_shingles, stage))
    sets = members.select("node", "size", "shared")

    def find_spanning_edges(tiled: DataFrame) -> DataFrame:
        rows = _partition_and_sort_by_tile(
            tiled.select("tile", "side", "group", "node", "label", "postings").join(
                sets, "node"
            )
        )
        return rows.mapInArrow(
            partial(_iter_spanning_edges, similarity=similarity),
            "node long, component long",
        )

    # Partition split cells twice with different salts, so the overlap also connects members across partitions.
    salted = assignments.withColumn(
        "deal", F.explode(F.expr("IF(parts = 1, array(0), array(0, 1))"))
    )
    tile = F.xxhash64(
        "cell", "deal", F.pmod(F.xxhash64("node", "cell", "deal"), "parts")
    )
    initial_edges = find_spanning_edges(
        salted.withColumns({"tile": tile, "side": F.lit(0), "label": F.col("node")})
    )
    components = connected_components(initial_edges, "node", "component")
    split_cells = assignments.filter("parts > 1")
    if split_cells.isEmpty():
        return components
    remaining_edges = stage(
        find_spanning_edges(
            _build_remaining_tiles(
                stage(_with_component_labels(split_cells, components)), tile_shingles
            )
        )
    )
    if remaining_edges.isEmpty():
        return components
    return connected_components(components.union(remaining_edges), "node", "component")


def _assign_cells(
    members: DataFrame, similarity: Fraction, tile_shingles: int, stage: Materializer
) -> DataFrame:
    """Return one row per member and `cell` of its group, with prefix `postings` and partition count (`parts`).

    A posting holds a shingle and `rest`, the number of shingles from that position onward. This is an upper bound
    on the overlap with any set for which it is the first common shingle. The smaller set of a similar pair passes
    this filter even against its own size, so a shingle for which no set passes needs no cell.
    """
    members = members.withColumn("load", F.col("n_shared") + _MEMBER_OVERHEAD)
    groups = members.groupBy("group", "size", "n_shared", "prefix").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    postings = groups.selectExpr(
        "*", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr(
        "group", "size", "members", "load", "shingle", "n_shared - place AS rest"
    )
    is_indexed = _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), similarity)
    group_sort_key = F.expr(
        "shiftleft(size, 32) + shiftrightunsigned(xxhash64(group), 32)"
    )
    cells = postings.groupBy("shingle").agg(
        F.min(F.when(is_indexed, group_sort_key)).alias("cell"),
        F.sum("members").alias("holders"),
    )
    cell_groups = stage(
        join_null_safe(postings, cells.filter("holders > 1"), ["shingle"])
        .filter(
            _meets_jaccard_threshold(
                F.col("rest"), F.col("size") + F.shiftright("cell", 32), similarity
            )
        )
        .groupBy("cell", "group", "members", "load")
        .agg(F.collect_list(F.struct("shingle", "rest")).alias("postings"))
    )
    cell_stats = cell_groups.groupBy("cell").agg(
        F.sum("members").alias("members"), F.sum("load").alias("load")
    )
    cell_stats = cell_stats.filter("members > 1").select(
        "cell", _num_cell_parts(tile_shingles).alias("parts")
    )
    cell_groups = join_null_safe(
        cell_groups.drop("members", "load"), cell_stats, ["cell"]
    )
    return cell_groups.join(members.select("group", "node", "load"), "group")


def _num_cell_parts(tile_shingles: int) -> Column:
    return F.least("members", F.ceil(F.col("load") / tile_shingles))


def _build_remaining_tiles(split_cells: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair each cell partition (side -1) with each partition of the members outside its largest cluster (side 1)."""
    clusters = split_cells.groupBy("cell", "label").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    largest = F.max(F.struct("load", "members", "label"))
    remainder = clusters.groupBy("cell").agg(
        largest["label"].alias("largest"),
        *((F.sum(name) - largest[name]).alias(name) for name in ("members", "load")),
    )
    remainder = remainder.filter("members > 0").select(
        "cell", "largest", _num_cell_parts(tile_shingles).alias("outside_parts")
    )
    sides = join_null_safe(split_cells, remainder, ["cell"]).selectExpr(
        "*", "explode(IF(label = largest, array(-1), array(-1, 1))) AS side"
    )
    return sides.selectExpr(
        "*", "explode(sequence(0, IF(side < 0, outside_parts, parts) - 1)) AS other"
    ).selectExpr(
        "*",
        """IF(side < 0, xxhash64(cell, pmod(xxhash64(node), parts), other),
            xxhash64(cell, other, pmod(xxhash64(node), outside_parts))) AS tile""",
    )


def _build_all_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each cell partition with itself (side 0) and, as side -1, with each later partition (side 1)."""
    partition_pairs = assignments.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tile = "xxhash64(cell, least(part, other), greatest(part, other)) AS tile"
    return partition_pairs.selectExpr(
        tile, "int(sign(part - other)) AS side", "group", "node", "postings"
    )


def _partition_and_sort_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "side", "group")


def _meets_jaccard_threshold(overlap, total_size, similarity: Fraction):
    """Check whether two sets meet the threshold, given their overlap and summed sizes. Accepts columns or arrays."""
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= total_size * similarity.numerator
    )


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield an edge from every non-root label to the smallest label in its component."""
    for rows in iter_groups(batches, "tile"):
        unique_labels, label_codes = np.unique(
            rows["label"].to_numpy(), return_inverse=True
        )
        roots = (
            _Tile(rows, similarity).connect(label_codes)
            if len(unique_labels) > 1
            else label_codes[:1]
        )
        is_merged = unique_labels[roots] != unique_labels
        if is_merged.any():
            yield pa.record_batch(
                {
                    "node": unique_labels[is_merged],
                    "component": unique_labels[roots[is_merged]],
                }
            )


def _iter_all_edges(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    for rows in iter_groups(batches, "tile"):
        edges = list(_Tile(rows, similarity).own_links(combine_chunks(rows["prefix"])))
        if edges:
            members, neighbours, similarities = map(np.concatenate, zip(*edges))
            low_ids, high_ids = np.sort(
                rows["node"].to_numpy()[np.stack([members, neighbours])], axis=0
            )
            yield pa.record_batch(
                {
                    "set_id": low_ids,
                    "other_set_id": high_ids,
                    "similarity": similarities,
                }
            )


class _Tile:
    """Grouped prefix join over the members of one tile. Rows must be sorted by side and group."""

    def __init__(self, rows: pa.Table, similarity: Fraction):
        self._similarity = similarity
        self._sizes = rows["size"].to_numpy()
        self._sides = rows["side"].to_numpy()
        group_codes = (
            combine_chunks(rows["group"]).dictionary_encode().indices.to_numpy()
        )
        self._groups = find_run_offsets(
            run_start_mask(group_codes) | run_start_mask(self._sides)
        )

        postings = combine_chunks(rows["postings"]).take(self._groups[:-1])
        self._posted, self._rests = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        self._posting_bounds = postings.offsets.to_numpy()
        posting_groups = np.repeat(
            np.arange(len(postings)), np.diff(self._posting_bounds)
        )
        # Pair each group with itself and earlier groups or, in a two-sided tile, with the opposite side.
        indexed = np.flatnonzero(self._sides[self._groups[posting_groups]] <= 0)
        keys = (
            pa.array(self._posted)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
            * len(postings)
            + posting_groups
        )
        indexed = indexed[np.argsort(keys[indexed])]
        self._list_starts = np.searchsorted(keys[indexed], keys - posting_groups)
        self._list_lengths = (
            np.searchsorted(keys[indexed], keys, "right") - self._list_starts
        )
        self._listed_groups, self._listed_rests = (
            posting_groups[indexed],
            self._rests[indexed],
        )

        data, offsets = flatten_bytes(rows["shared"])
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._set_bounds = offsets // 8
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Map each label to the smallest label in its component, given the members' zero-based labels.

        Candidates are verified in batches of increasing size, skipping those that are already connected.
        """
        roots = np.arange(labels.max() + 1)
        for member, pending in self._candidates():
            batch_size = _INITIAL_BATCH_SIZE
            while len(
                pending := pending[roots[labels[pending]] != roots[labels[member]]]
            ):
                matches, _ = self._verify(member, pending[:batch_size])
                if len(matches):
                    merge_mask = np.zeros(len(roots), bool)
                    merge_mask[roots[labels[matches]]] = merge_mask[
                        roots[labels[member]]
                    ] = True
                    roots[merge_mask[roots]] = merge_mask.argmax()
                pending = pending[batch_size:]
                batch_size = batch_size * 4
        return roots

    def own_links(
        self, prefixes: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the endpoints and similarity of each edge whose first common shingle belongs to this cell.

        Two sets may share several cells; this rule ensures that exactly one cell verifies the pair.
        """
        encoded = prefixes.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())
        in_cell = np.isin(encoded.dictionary.to_numpy(), self._posted)
        for member, candidates in self._candidates():
            lengths = offsets[candidates + 1] - offsets[candidates]
            candidate_codes = codes[concat_ranges(offsets[candidates], lengths)]
            common = np.flatnonzero(
                np.isin(candidate_codes, codes[offsets[member] : offsets[member + 1]])
            )
            first_common = candidate_codes[
                common[np.searchsorted(common, lengths_to_offsets(lengths)[:-1])]
            ]
            matches, overlap = self._verify(member, candidates[in_cell[first_common]])
            union = self._sizes[member] + self._sizes[matches] - overlap
            yield np.full(len(matches), member), matches, overlap / union

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with its candidates: the earlier members of the groups paired with its group."""
        for group in np.flatnonzero(self._sides[self._groups[:-1]] >= 0):
            paired_groups = self._partners(group)
            candidates = concat_ranges(
                self._groups[paired_groups],
                self._groups[paired_groups + 1] - self._groups[paired_groups],
            )
            for member in range(self._groups[group], self._groups[group + 1]):
                yield member, candidates[candidates < member]

    def _partners(self, group: int) -> np.ndarray:
        """Return the groups that share a prefix shingle with `group` and pass the positional filter."""
        group_slice = slice(
            self._posting_bounds[group], self._posting_bounds[group + 1]
        )
        posting_indices = concat_ranges(
            self._list_starts[group_slice], self._list_lengths[group_slice]
        )
        candidate_groups = self._listed_groups[posting_indices]
        max_overlap = np.minimum(
            np.repeat(self._rests[group_slice], self._list_lengths[group_slice]),
            self._listed_rests[posting_indices],
        )
        total_sizes = (
            self._sizes[self._groups[group]]
            + self._sizes[self._groups[candidate_groups]]
        )
        return np.flatnonzero(
            np.bincount(
                candidate_groups[
                    _meets_jaccard_threshold(max_overlap, total_sizes, self._similarity)
                ]
            )
        )

    def _verify(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that meet the similarity threshold with `member`, and their overlap counts."""
        member_shingles = self._shingles[
            self._set_bounds[member] : self._set_bounds[member + 1]
        ]
        lengths = self._set_bounds[candidates + 1] - self._set_bounds[candidates]
        self._marks[member_shingles] = True
        is_common = self._marks[
            self._shingles[concat_ranges(self._set_bounds[candidates], lengths)]
        ]
        self._marks[member_shingles] = False
        overlap = np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_similar = _meets_jaccard_threshold(
            overlap, self._sizes[member] + self._sizes[candidates], self._similarity
        )
        return candidates[is_similar], overlap[is_similar]
