import math

import numpy as np
import pytest

from pricelake.llm import multi_index, queries
from tests.llm.corpus import read_rows, table, with_conflicting_columns
from tests.support import values


def exact_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = [
            (-math.fsum(vectors[query_id] * v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_nearest_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, sample_dir
):
    rows = read_rows(sample_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = exact_neighbours(vectors, sorted(i for i in vectors if i % 20 == 0), 20)
    actual = values(queries.nearest_neighbours(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual],
        rel=1e-12,
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_index_prunes_clustered_vectors_and_splits_hot_cell_across_blocks(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 8)) * rng.uniform(0.5, 2, size=(30, 1))
    matrix = np.float32(
        centroids[np.arange(1500) % 30] + rng.normal(size=(1500, 8)) / 10
    )
    matrix[1000:] = matrix[0] * 3
    df = table(spark, "embeddings", enumerate(matrix.tolist()))
    index = multi_index.build_index(df, 5, sample_rows=600, block_entries=100)

    assert index.scanned_entries < 750
    assert (
        max(count for _, count in values(index.entries.groupBy("block").count())) < 160
    )
    assert index.recall(df.filter("vec_id % 7 = 0"), 5) >= 0.9
    duplicates = values(index.search(df.filter("vec_id = 1002"), 5), "rank", "vec_id")
    assert duplicates == list(enumerate([1000, 1001, 1003, 1004, 1005], 1))


@pytest.mark.parametrize(
    ("precision", "name"), [(np.float32, "float"), (np.float64, "double")]
)
def test_tiling_preserves_scores_and_tie_order(spark, monkeypatch, precision, name):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_LOT", 20)
    monkeypatch.setattr(multi_index, "_QUERIES_SCORED_AT_ONCE", 7)
    matrix = np.float64(precision(np.random.default_rng(3).normal(size=(150, 67))))
    matrix[100:] = matrix[0] * 4
    df = spark.createDataFrame(
        enumerate(matrix.tolist()), f"vec_id int, embedding array<{name}>"
    )
    index = multi_index.build_index(df, 9, block_entries=16)

    actual = values(index.brute_force(df.filter("vec_id % 3 = 0"), 9))
    expected = exact_neighbours(dict(enumerate(matrix)), range(0, 150, 3), 9)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_salting_replicates_blocks_in_proportion_to_query_count(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_LOT", 10)
    query_counts = {0: 95, 1: 10, 2: 0}
    rows = [
        (query_id, block)
        for block, count in query_counts.items()
        for query_id in range(count)
    ]
    probes, entries = multi_index._salt_blocks(
        table(spark, "query_id long, block long", rows),
        table(spark, "vec_id long, block long", enumerate(query_counts)),
    )
    assert values(probes, "query_id", "block") == sorted(rows)
    assert values(entries.groupBy("block").count()) == [(0, 10), (1, 1)]
    assert set(values(probes, "block", "lot")) <= set(values(entries, "block", "lot"))


def test_by_distance_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = rng.normal(size=(2, 9, 3))
    query = rng.normal(size=6)
    distances = -np.add.outer(
        codebooks[0] @ query[:3], codebooks[1] @ query[3:]
    ).ravel()
    layout = multi_index.CellLayout(codebooks, np.ones(81, int), 1)
    assert list(layout.by_distance(query)) == distances.argsort().tolist()


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = {1: [1, 2, 0], 2: [1, 2, 0], 3: [-1, 0, 4], 4: [2, 0, 0]}
    invalid = [None, [], [0, 0, 0], [1, None, 1], [1, math.nan, 1], [1, 1, -math.inf]]
    rows = [
        *[(1, [1, 2, 0])] * 2,
        *[(2, [1, 2, 0]), (2, [0, 9, 9])],
        *[(3, [-1, 0, 4]), (4, [2]), (None, [5, 5, 5])],
        *enumerate(invalid, 10),
    ]
    vectors = with_conflicting_columns(
        table(spark, "embeddings", rows), "score", "cell", "block"
    )
    expected = exact_neighbours({i: np.array(v) for i, v in valid.items()}, valid, 20)
    assert values(multi_index.build_index(vectors, 20).search(vectors, 20)) == expected


def test_empty_index_returns_no_results(spark):
    index = multi_index.build_index(table(spark, "embeddings", []), 3)
    assert index.search(table(spark, "embeddings", [(1, [1, 2, 3])]), 3).collect() == []
