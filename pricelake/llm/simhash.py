"""Near-duplicate detection with SimHash and a range join on a segment-popcount embedding.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

The range join buckets the points into several grids, each with unit cells along some axis groups
and unbounded along the others. Points within distance d differ in at most d groups, so with one
grid for every choice of d unbounded groups they always share a cell. Candidate pairs in a cell are
filtered by Manhattan distance and then verified by Hamming distance.

Fingerprints are deduplicated before the join, skewed cells are tiled across tasks, and each task
returns a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import rebatch_by_key
from pricelake.llm.frames import pack_columns, with_session_defaults, unpack_columns
from pricelake.operators.components import find_component_roots
from pricelake.runtime import broadcast_if_small, materialize

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class Grids:
    """Grid configuration for the range join. Affects performance only, never the result.

    More ``axis_groups`` give more grids with fewer points per cell. Cells larger than
    ``block_points`` are split into blocks of about that size, which are compared pairwise.
    """

    segment_bits: int = 2
    axis_groups: int = 6
    block_points: int = 512

    def sized_for(self, num_points: int, max_distance: int) -> "Grids":
        """Return a copy sized so that unrelated points fill a cell to about a quarter of a block."""
        num_segments = len(self._segments())
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        for num_groups in range(max(self.axis_groups, max_distance + 1), num_segments):
            expected_cell_size = num_points * collision_prob ** (
                num_segments * (num_groups - max_distance) / num_groups
            )
            if expected_cell_size <= self.block_points / 4:
                return replace(self, axis_groups=num_groups)
        return replace(self, axis_groups=num_segments)

    def embed(self, fingerprint_col: str) -> Column:
        """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

        With this encoding, the Manhattan distance between two points is the popcount of their XOR.
        """
        unary_counts = [
            f"shiftleft(shiftleft(1L, bit_count({fingerprint_col} & {_to_signed(mask)}L)) - 1, {start})"
            for start, mask in self._segments().items()
        ]
        return F.expr(" | ".join(unary_counts))

    def masks(self, max_distance: int) -> list[int]:
        """Return one bitmask per grid, selecting the bits of a point that identify its cell."""
        if not 0 <= max_distance < self.axis_groups:
            raise ValueError(
                "max_distance must be at least 0 and less than axis_groups"
            )
        segment_masks = list(self._segments().values())
        group_masks = [
            sum(segment_masks[i :: self.axis_groups]) for i in range(self.axis_groups)
        ]
        bounded_subsets = combinations(group_masks, self.axis_groups - max_distance)
        return [_to_signed(sum(subset)) for subset in bounded_subsets]

    def _segments(self) -> dict[int, int]:
        if not 1 <= self.segment_bits < BITS:
            raise ValueError(f"segment_bits must be from 1 to {BITS - 1}")
        base_mask = 2**self.segment_bits - 1
        return {
            start: (base_mask << start) % 2**BITS
            for start in range(0, BITS, self.segment_bits)
        }


def compute_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of these hashes. A shorter text is
    treated as a single shingle. Returns 0 for a text that is null or has no words.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(data or b"", shingle_words) for data in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grids: Grids = Grids(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0
    and match accordingly. Rows are matched on text only, never on a shared id. Rows with a null id
    are grouped normally; ``component_id`` is null if every id in the group is null. Empty input
    gives an empty result.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance, grids)
    component_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members_df.join(component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grids: Grids = Grids(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties, including duplicate rows, are
    broken by row content, so the result is deterministic.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance, grids)
    version_counts_df = members_df.groupBy("root", "version").count()
    first_versions_df = version_counts_df.groupBy("root").agg(
        F.min(F.struct("version", "count")).alias("first")
    )
    canonical_df = materialize(first_versions_df.select("first.*"))

    packed_df = pack_columns(docs_df, version=_doc_version_key())
    deduped_df = packed_df.join(
        canonical_df.filter("count = 1"), "version", "left_semi"
    )
    tied_df = canonical_df.filter("count > 1")
    if not tied_df.isEmpty():
        rank = F.row_number().over(
            Window.partitionBy("version").orderBy(F.to_json("row"))
        )
        ranked_df = packed_df.join(tied_df, "version", "left_semi").withColumn(
            "rank", rank
        )
        deduped_df = deduped_df.unionByName(ranked_df.filter("rank = 1").drop("rank"))
    return unpack_columns(deduped_df)


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, grids: Grids
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all matches."""
    points_df = fingerprints_df.select(
        "fingerprint", grids.embed("fingerprint").alias("point")
    )
    grid_points_df = points_df.withColumn(
        "mask", F.explode(F.lit(grids.masks(max_distance)))
    )
    # Hash collisions between cells are harmless: they only add comparisons.
    cell = F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask")))
    cell_points_df = grid_points_df.select("fingerprint", "point", cell.alias("cell"))

    tiles_df = _assign_tiles(cell_points_df, grids.block_points).repartition("tile")
    sorted_df = tiles_df.sortWithinPartitions("tile", F.bit_count("point"))
    return sorted_df.mapInArrow(
        partial(_find_tile_edges, max_distance), "one long, other long"
    )


def _doc_version_key() -> Column:
    """Build a key that distinguishes texts with the same id and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("digest")
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int, grids: Grids
) -> DataFrame:
    """Return each row's id, version, fingerprint and ``root``, its group's smallest fingerprint."""
    simhash = compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        with_session_defaults(docs_df).select(
            "doc_id", _doc_version_key().alias("version"), simhash
        )
    )
    distinct_df = materialize(hashed_df.select("fingerprint").distinct())
    grids = grids.sized_for(distinct_df.count(), max_distance)
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df, max_distance, grids)
    )
    joined_df = hashed_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))


def _assign_tiles(cell_points_df: DataFrame, block_points: int) -> DataFrame:
    """Assign points to tiles: one tile per cell, or one per pair of blocks in a skewed cell."""
    block_counts_df = cell_points_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_points).alias("blocks")
    )
    skewed_cells_df = broadcast_if_small(
        materialize(block_counts_df.filter("blocks > 1"))
    )
    return (
        cell_points_df.join(skewed_cells_df, "cell", "left")
        .fillna({"blocks": 1})
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("met", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .filter("met != own or blocks = 1")
        .withColumn(
            "tile", F.xxhash64("cell", F.least("own", "met"), F.greatest("own", "met"))
        )
        .select("tile", "point", "fingerprint")
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        points = batch["point"].to_numpy().view(np.uint64)
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_pairs_within_distance(
            batch["tile"].to_numpy(), points, max_distance
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_roots(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _find_pairs_within_distance(
    tiles: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of points in the same tile within Manhattan distance ``max_distance``.

    Points must be sorted by tile and coordinate sum.
    """
    coord_sums = np.bitwise_count(points)
    left = np.arange(len(points))
    for offset in range(1, len(points)):
        left = left[left + offset < len(points)]
        left = left[
            (tiles[left + offset] == tiles[left])
            & (coord_sums[left + offset] <= coord_sums[left] + max_distance)
        ]
        if not len(left):
            return
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        yield matches, matches + offset


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, compressing paths to the smallest node of each tree."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _to_signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits
