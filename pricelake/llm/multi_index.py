"""Approximate maximum inner product search with an inverted multi-index.

The method is from Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012). The two halves of
each vector are quantised separately, and a pair of centroids identifies a *cell*. The distance from
a query to a centroid is their negated inner product. A query probes cells in order of summed
distance, using a heap to avoid enumerating all pairs, until it has enough candidates. The
candidates are then reranked by exact score.

Entries are ordered by cell and partitioned into blocks of bounded size, so a large cell spans
several blocks. A query is routed only to the blocks containing its cells, with a bitmap of the
cells to probe in each. To limit skew, a block's queries are salted into buckets of bounded size
(the ``lot`` column) and the block is replicated once per bucket, so unprobed blocks are never
shuffled. Each cell is scored against the queries that probe it in vectorised batches.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm import batches
from pricelake.llm.frames import compute_once, with_session_defaults
from pricelake.runtime import broadcast_if_small, logger, materialize

_KMEANS_ITERATIONS = 15
_ENTRIES_PER_CELL = 12
_MIN_CENTROIDS = 24
_QUERIES_PER_TASK = 1_024
# Each block is shuffled once per query bucket and vice versa, so equal sizes minimise the cost.
_QUERIES_PER_LOT = 8_192
_QUERIES_SCORED_AT_ONCE = 256
_MIN_ENTRIES_PER_NEIGHBOUR = 10

# Maps a query vector to the cells to search.
Probe = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellLayout:
    """The two codebooks, the number of entries in each cell, and the number of blocks."""

    codebooks: np.ndarray
    sizes: np.ndarray
    blocks: int

    def by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using the multi-sequence algorithm."""
        distances = -np.einsum("hkd,hd->hk", self.codebooks, query.reshape(2, -1))
        row_codes, col_codes = distances.argsort(axis=1).tolist()
        row_dists, col_dists = np.sort(distances, axis=1).tolist()
        num_centroids = len(row_codes)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, row, col = heap[0]
            yield row_codes[row] * num_centroids + col_codes[col]
            if col + 1 < num_centroids:
                heapq.heapreplace(
                    heap, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            else:
                heapq.heappop(heap)
            if col == 0 and row + 1 < num_centroids:
                heapq.heappush(heap, (row_dists[row + 1] + col_dists[0], row + 1, 0))

    def nearest(self, scan_budget: int, query: np.ndarray) -> np.ndarray:
        """Return the nearest non-empty cells, stopping once they cover ``scan_budget`` entries."""
        sizes, probed_cells = self.sizes.data, []
        for cell in self.by_distance(query):
            if scan_budget <= 0:
                break
            if sizes[cell]:
                probed_cells.append(cell)
                scan_budget -= sizes[cell]
        return np.int32(probed_cells)

    def block_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in the cell-ordered entries to block ids."""
        return positions * self.blocks // self.sizes.sum()


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``entries``, their cell layout, and the number of entries to scan per query."""

    cells: CellLayout
    entries: DataFrame
    scanned_entries: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` are cleaned like the input of ``build_index``. An entry with the query's own id
        is excluded. Scores are double-precision inner products of the original vectors. Ranks start
        at 1, and ties go to the smaller id. With fewer than ``k`` entries, all are returned.
        """
        scan_budget = max(self.scanned_entries, _MIN_ENTRIES_PER_NEIGHBOUR * k)
        return self._rerank(queries, k, partial(self.cells.nearest, scan_budget)).drop(
            "cell"
        )

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` from a full scan, with the ``search`` columns plus ``cell``."""
        non_empty_cells = np.int32(np.flatnonzero(self.cells.sizes))
        return self._rerank(queries, k, lambda _: non_empty_cells)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self.brute_force(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))
        ).first()[0]

    def _rerank(self, queries: DataFrame, k: int, probe: Probe) -> DataFrame:
        probes, entries = _salt_blocks(
            _route_queries_to_blocks(queries, self.cells, probe), self.entries
        )
        dim = 2 * self.cells.codebooks.shape[2]
        tiles = probes.groupBy("block", "lot").cogroup(entries.groupBy("block", "lot"))
        candidates = tiles.applyInArrow(
            lambda tile_probes, tile_entries: _rerank_tile(
                tile_probes, tile_entries, k, dim
            ),
            "query_id long, vec_id long, score double, cell int",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score", "cell")
        return ranked.filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    k: int,
    target_recall: float = 0.97,
    max_centroids: int = 512,
    sample_rows: int = 16_384,
    calibration_queries: int = 200,
    block_entries: int = 8_192,
) -> MultiIndex:
    """Build an index of the ``embedding`` column, keyed by ``vec_id``.

    Each codebook grows with the index, up to ``max_centroids``, and is fitted on at most
    ``sample_rows`` vectors. The exact ``k`` nearest neighbours of ``calibration_queries`` sampled
    vectors are then computed by brute force, and the scan depth is calibrated to reach
    ``target_recall`` on them.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that
    contain a null or non-finite value. Duplicate ids keep the lexicographically greatest vector.
    Shorter vectors are zero-padded. An empty index returns no results.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    count, max_dim = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    num_centroids = min(
        max(isqrt(count // _ENTRIES_PER_CELL), _MIN_CENTROIDS), max_centroids
    )
    hash_ordered = valid_vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = hash_ordered.limit(sample_rows).toArrow()["embedding"].combine_chunks()
    halves = np.hsplit(_to_matrix(sample, max_dim + max_dim % 2), 2)
    codebooks = np.stack([_fit_kmeans(half, num_centroids) for half in halves])

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        subvectors = np.hsplit(_to_matrix(embeddings, 2 * codebooks.shape[2]), 2)
        row_codes, col_codes = map(_nearest_centroids, subvectors, codebooks)
        return pa.array(np.int32(row_codes * codebooks.shape[1] + col_codes))

    entries = materialize(valid_vectors.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.shape[1] ** 2, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    cells = CellLayout(codebooks, sizes, ceil(sizes.sum() / block_entries))

    index = MultiIndex(cells, _with_block(entries, cells), 0)
    depth = _calibrate_scan_depth(
        index, hash_ordered.limit(calibration_queries), k, target_recall
    )
    logger.info(
        "searches scan %d of %d entries for a recall of %s", depth, count, target_recall
    )
    return replace(index, scanned_entries=depth)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Single precision is upcast only for scoring, which halves storage and shuffle size.
    [(_, input_dtype)] = vectors.select("embedding").dtypes
    dtype = input_dtype if input_dtype == "array<float>" else "array<double>"
    typed = with_session_defaults(vectors).selectExpr(
        "cast(vec_id as long)", f"cast(embedding as {dtype})"
    )
    # x - x is 0 only for finite values, and a null component makes the predicate null.
    valid = typed.filter(
        "forall(embedding, x -> x - x = 0) and exists(embedding, x -> x != 0)"
    )
    by_id = valid.filter("vec_id is not null").groupBy("vec_id")
    return by_id.agg(F.max("embedding").alias("embedding"))


def _with_block(entries: DataFrame, cells: CellLayout) -> DataFrame:
    @F.arrow_udf("long")
    def assign_block(entry_cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = entry_cells.to_numpy()
        positions = (
            batches.lengths_to_offsets(cells.sizes)[cell_ids]
            + hashes.to_numpy() % cells.sizes[cell_ids]
        )
        return pa.array(cells.block_at(positions))

    return entries.withColumn(
        "block", compute_once(assign_block("cell", F.xxhash64("vec_id")))
    )


def _calibrate_scan_depth(
    index: MultiIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Return the number of entries a search must scan to reach ``target_recall``."""
    exact = index.brute_force(queries, k).toArrow()
    query_table = queries.toArrow()
    cells = index.cells
    depths = [0]
    vectors = _to_matrix(
        query_table["embedding"].combine_chunks(), 2 * cells.codebooks.shape[2]
    )
    for query_id, vector in zip(query_table["vec_id"].to_numpy(), vectors):
        remaining = Counter(
            exact["cell"].to_numpy()[exact["query_id"].to_numpy() == query_id].tolist()
        )
        nearest_cells = cells.by_distance(vector)
        num_scanned = 0
        while remaining:
            cell = next(nearest_cells)
            depths += [num_scanned] * remaining.pop(cell, 0)
            num_scanned += cells.sizes[cell]
    return int(np.quantile(depths, target_recall, method="higher")) + 1


def _route_queries_to_blocks(
    queries: DataFrame, cells: CellLayout, probe: Probe
) -> DataFrame:
    """Return one row per query and probed block, materialising each query vector only once."""
    queries = materialize(_clean_vectors(queries))
    num_partitions = ceil(max(queries.count(), 1) / _QUERIES_PER_TASK)
    probe_plan = queries.repartition(num_partitions).mapInArrow(
        partial(_plan_block_probes, cells, probe),
        f"query_id long, query {dict(queries.dtypes)['embedding']},"
        " visits array<struct<block long, first_cell int, bitmap binary>>",
    )
    return materialize(probe_plan).select("query_id", "query", F.inline("visits"))


def _salt_blocks(probes: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a salt (``lot``) to each probe, and replicate each entry for every salt of its block."""
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / _QUERIES_PER_LOT).alias("lots")
    )
    salt_counts = broadcast_if_small(materialize(salt_counts))
    query_salt = F.pmod(F.xxhash64("query_id"), "lots")
    all_salts = F.explode(F.expr("sequence(0L, lots - 1)"))
    return (
        probes.join(salt_counts, "block").withColumn("lot", query_salt).drop("lots"),
        entries.join(salt_counts, "block").withColumn("lot", all_salts).drop("lots"),
    )


def _plan_block_probes(
    cells: CellLayout, probe: Probe, queries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's blocks, each with a bitmap of probed cells starting at ``first_cell``."""
    offsets = batches.lengths_to_offsets(cells.sizes)
    for batch in queries:
        for row, vector in enumerate(
            _to_matrix(batch["embedding"], 2 * cells.codebooks.shape[2])
        ):
            probed_cells = np.sort(probe(vector))
            first_blocks = cells.block_at(offsets[probed_cells])
            spans = cells.block_at(offsets[probed_cells + 1] - 1) - first_blocks + 1
            block_ids = np.repeat(first_blocks, spans) + batches.positions_in_runs(
                spans
            )
            blocks, counts = np.unique_counts(block_ids)
            first_cells, bitmaps = _build_cell_bitmaps(
                np.repeat(probed_cells, spans), counts
            )
            probes = pa.StructArray.from_arrays(
                [blocks, first_cells, bitmaps], ["block", "first_cell", "bitmap"]
            )
            query = batch.slice(row, 1).rename_columns(["query_id", "query"])
            yield query.append_column(
                "visits", pa.ListArray.from_arrays([0, len(probes)], probes)
            )


def _build_cell_bitmaps(
    cells: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the first cell and the bitmap of each ascending run concatenated in ``cells``."""
    run_offsets = batches.lengths_to_offsets(run_lengths)
    first_cells = cells[run_offsets[:-1]]
    last_cells = cells[run_offsets[1:] - 1]
    byte_offsets = batches.lengths_to_offsets((last_cells - first_cells) // 8 + 1)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[cells + np.repeat(8 * byte_offsets[:-1] - first_cells, run_lengths)] = True
    return first_cells, batches.unflatten_bytes(np.packbits(bits), byte_offsets).cast(
        pa.binary()
    )


def _rerank_tile(probes: pa.Table, entries: pa.Table, k: int, dim: int) -> pa.Table:
    """Score each query against the entries of its probed cells in one block; keep the top ``k``."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    entry_cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"].combine_chunks(), dim)
    query_ids = probes["query_id"].to_numpy()
    result_rows = [np.zeros(0, int)]
    result_scores = [np.zeros(0)]
    for query_id, (is_scanned, scores) in zip(
        query_ids, _scan_cells(probes, vectors, entry_cells)
    ):
        rows = np.flatnonzero(is_scanned & (ids != query_id))
        top_rows = rows[_top_k_indices(scores[rows], ids[rows], k)]
        result_rows.append(top_rows)
        result_scores.append(scores[top_rows])
    rows = np.concatenate(result_rows)
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(query_rows) for query_rows in result_rows[1:]]
            ),
            "vec_id": ids[rows],
            "score": np.concatenate(result_scores),
            "cell": entry_cells[rows],
        }
    )


def _scan_cells(
    probes: pa.Table, vectors: np.ndarray, entry_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe's mask of scanned entries and its scores. Entries must be sorted by cell."""
    cells, sizes = np.unique(entry_cells, return_counts=True)
    bounds = list(pairwise(batches.lengths_to_offsets(sizes).tolist()))
    for batch in probes.combine_chunks().to_batches(_QUERIES_SCORED_AT_ONCE):
        queries = _to_matrix(batch["query"], vectors.shape[1])
        is_probed = _is_cell_probed(batch, cells)
        scores = np.empty((len(queries), len(vectors)))
        for query_indices, (start, end) in zip(
            map(np.flatnonzero, is_probed.T), bounds
        ):
            # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
            cell_scores = np.einsum(
                "qd,ed->qe", queries[query_indices], vectors[start:end]
            )
            scores[query_indices, start:end] = cell_scores
        yield from zip(np.repeat(is_probed, sizes, axis=1), scores)


def _is_cell_probed(probes: pa.RecordBatch, cells: np.ndarray) -> np.ndarray:
    """Return a mask of which ``cells`` are set in each probe's bitmap."""
    data, offsets = batches.flatten_bytes(probes["bitmap"])
    starts = 8 * offsets[:-1, None]
    ends = 8 * offsets[1:, None]
    bit_indices = starts + cells - probes["first_cell"].to_numpy()[:, None]
    is_set = np.unpackbits(data).view(bool).take(bit_indices, mode="clip")
    return is_set & (starts <= bit_indices) & (bit_indices < ends)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(max(dim, lengths.max(initial=0))) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first pre-shuffled points; return the origin if empty."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
