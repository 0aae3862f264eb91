from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pricelake import runtime
from pricelake.plans.gold import build_gold_day
from pricelake.schemas import BRONZE, GOLD
from pricelake.sources.lake import Lake
from pricelake.sources.tables import ConstraintError, Table
from tests.support import (
    at,
    data_files,
    day,
    delivery,
    create_df,
    metric,
    quote,
    recorded_plans,
    values,
)

STORED_ROWS = [(day(1), "elm", 2), (day(1), "oak", 1), (day(2), "oak", 3)]


@pytest.fixture
def gold(spark, lake):
    lake.gold.upsert(
        make_metrics_df(spark, metric(1, 1), metric(1, 2, "elm"), metric(2, 3))
    )
    return lake.gold


def make_metrics_df(spark, *rows):
    return create_df(spark, "gold_metrics", list(rows))


def read_avg_prices(table, partitions=None):
    return values(table.read(partitions), "metric_date", "coin_id", "avg_price")


def test_new_table_is_empty_with_declared_schema(lake):
    lake.create_layers()
    for table in (lake.bronze, lake.silver, lake.gold):
        assert table.read().dtypes == list(table.spec.columns.items())
        assert table.read().isEmpty()


@pytest.mark.parametrize("broadcast_limit", [runtime.BROADCAST_LIMIT_BYTES, 0])
def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(
    spark, gold, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    second_day_files = {
        file for file in data_files(gold.location) if str(day(2)) in str(file)
    }
    for _ in range(2):
        assert gold.upsert(make_metrics_df(spark, metric(1, 5), metric(3, 6))) == {
            day(1): 1,
            day(3): 1,
        }
        assert read_avg_prices(gold) == [
            STORED_ROWS[0],
            (day(1), "oak", 5),
            STORED_ROWS[2],
            (day(3), "oak", 6),
        ]
    assert second_day_files and second_day_files < data_files(gold.location)


def test_upsert_overwrites_stored_row_with_latest_version_in_batch(spark, gold):
    gold.upsert(
        make_metrics_df(spark, metric(2, 1), metric(2, 2), metric(2, 2)),
        last_by=["avg_price"],
    )
    assert read_avg_prices(gold, [day(2)]) == [(day(2), "oak", 2)]


def test_merge_keeps_newer_stored_row(spark, gold):
    gold.merge(
        make_metrics_df(spark, metric(1, 9), metric(2, 2), metric(2, None)),
        newest_by=["avg_price"],
    )
    assert read_avg_prices(gold) == [STORED_ROWS[0], (day(1), "oak", 9), STORED_ROWS[2]]


@pytest.mark.parametrize("broadcast_limit", [runtime.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize(
    ("arriving", "expected"),
    [
        ([(1, 10), (1, 11), (1, 11), (2, 10)], [(1, 11), (2, 10)]),
        ([(1, 8), (2, 10)], [(1, 9), (1, 9), (2, 10)]),
        ([(1, None), (2, 10)], [(1, 9), (1, 9), (2, 10)]),
        ([(1, None), (1, 10, "fir")], [(1, 9), (1, 9), (2, None)]),
    ],
)
def test_merge_handles_null_versions_and_duplicate_keys(
    spark, lake, monkeypatch, broadcast_limit, arriving, expected
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    unmatched_rows = [metric(1, 2, "elm"), metric(1, 2, "elm"), metric(1, 3, None)]
    lake.gold.replace_partitions(
        make_metrics_df(spark, *[metric(1, 9)] * 2, metric(2, None), *unmatched_rows)
    )
    lake.gold.merge(
        make_metrics_df(spark, *[metric(*row) for row in arriving]), ["avg_price"]
    )
    merged_df = lake.gold.read().withColumn("day", F.day("metric_date"))
    assert values(merged_df.filter("coin_id = 'oak'"), "day", "avg_price") == expected
    unmatched_df = merged_df.filter("coin_id = 'elm' or coin_id is null")
    assert values(unmatched_df, "avg_price") == [(2,), (2,), (3,)]


def test_merge_compares_timestamps_in_dst_gap(spark, lake):
    for delivery_id, hours, expected_id in [
        (5, 2.5, 5),
        (6, 2.25, 5),
        (4, 2.5, 5),
        (3, 2.75, 3),
    ]:
        rows = [delivery(delivery_id, "north", "{}", 10, extracted_at=at(10, hours))]
        lake.bronze.merge(
            create_df(spark, "landed_payloads", rows), ["extracted_at", "delivery_id"]
        )
        assert values(lake.bronze.read(), "delivery_id") == [(expected_id,)]


@pytest.mark.parametrize(
    ("version", "winner"), [(2, 3), (4, 4)], ids=["late", "in order"]
)
def test_merge_scans_large_batch_twice(
    spark, gold, monkeypatch, tmp_path, version, winner
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    batch_path = str(tmp_path / "batch.parquet")
    make_metrics_df(
        spark, metric(1, 5), metric(2, version), metric(3, 6)
    ).write.parquet(batch_path)
    with recorded_plans() as plans:
        gold.merge(spark.read.parquet(batch_path), ["avg_price"])
    assert "".join(plans).count("batch.parquet") == 2
    merged_rows = [(day(1), "oak", 5), (day(2), "oak", winner), (day(3), "oak", 6)]
    assert read_avg_prices(gold) == [STORED_ROWS[0], *merged_rows]


def test_deletes_can_empty_a_partition(spark, gold):
    changes_df = make_metrics_df(
        spark, metric(1, None), metric(2, None), metric(1, 7, "fir")
    )
    gold.upsert(changes_df, withdrawn=F.isnull("avg_price"))
    assert read_avg_prices(gold) == [STORED_ROWS[0], (day(1), "fir", 7)]

    gold.upsert(
        make_metrics_df(spark, metric(1, None, "elm"), metric(9, None)),
        withdrawn=F.lit(True),
    )
    gold.register("emptied_gold")
    for df in (
        gold.read(),
        spark.read.parquet(gold.location),
        spark.table("emptied_gold"),
    ):
        assert values(df, "metric_date", "coin_id", "avg_price") == [(day(1), "fir", 7)]


def test_table_keeps_its_original_slice_count(spark, tmp_path):
    for num_slices, price in [(4, 1), (24, 2)]:
        silver = Lake.at(spark, str(tmp_path), slices=num_slices).silver
        silver.upsert(
            create_df(
                spark, "silver_prices", [quote(price, at(1, h)) for h in (0, 5, 23.9)]
            )
        )
    assert values(silver.read(), "price") == [(2,)] * 3
    partition_dirs = {file.parent.name for file in data_files(silver.location)}
    assert partition_dirs == {"day_slice=0", "day_slice=3"}
    silver.register("sliced_silver")
    assert spark.table("sliced_silver").count() == 3


def test_empty_batch_writes_nothing(spark, gold):
    files_before = data_files(gold.location)
    assert (
        gold.upsert(make_metrics_df(spark))
        == gold.merge(make_metrics_df(spark), ["avg_price"])
        == {}
    )
    assert data_files(gold.location) == files_before


def test_upsert_rejects_null_key_before_writing(spark, gold):
    with pytest.raises(ConstraintError, match="1 rows"):
        gold.upsert(make_metrics_df(spark, metric(1, 5), metric(1, 5, coin=None)))
    assert read_avg_prices(gold) == STORED_ROWS


def test_silver_currency_length_constraint_counts_characters(spark, lake):
    lake.silver.upsert(
        create_df(spark, "silver_prices", [quote(1, at(1), currency="GOLDGRÄMME")])
    )
    with pytest.raises(ConstraintError, match="length"):
        lake.silver.upsert(
            create_df(spark, "silver_prices", [quote(1, at(1), currency="GOLDGRAMMES")])
        )


def test_failed_write_leaves_table_unchanged(gold):
    failing_expr = F.when(F.col("coin_id") == "elm", F.raise_error("lost")).otherwise(0)
    with pytest.raises(SparkRuntimeException, match="lost"):
        gold.replace_partitions(gold.read().withColumn("avg_price", failing_expr))
    assert read_avg_prices(gold) == STORED_ROWS


def test_interrupted_commit_is_fully_readable_and_recovered_once(spark, gold):
    # Simulate a killed application that left one fully staged write and one partial write.
    for name, avg_price in [("complete", 8), ("partial", 9)]:
        staged_df = make_metrics_df(spark, metric(2, avg_price), metric(3, avg_price))
        writer = staged_df.write.partitionBy("metric_date")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", name == "complete"
        )
        writer.parquet(f"{gold.location}/.spark-staging-{name}")
    assert gold.partitions() == [day(1), day(2), day(3)]
    assert read_avg_prices(gold) == [
        *STORED_ROWS[:2],
        (day(2), "oak", 8),
        (day(3), "oak", 8),
    ]
    for coin in ("ash", "fir"):
        gold.upsert(make_metrics_df(spark, metric(2, 5, coin)))
    assert [row[1:] for row in read_avg_prices(gold, [day(2)])] == [
        ("ash", 5),
        ("fir", 5),
        ("oak", 8),
    ]


def test_gold_build_reads_silver_partition_still_in_staging(spark, lake):
    lake.create_layers()
    quotes_df = create_df(spark, "silver_prices", [quote(5, at(1))])
    staged_df = quotes_df.selectExpr(
        "*", "date(source_timestamp) as source_date", "12 as day_slice"
    )
    writer = staged_df.write.partitionBy("source_date", "day_slice")
    writer.parquet(f"{lake.silver.location}/.spark-staging-killed")
    assert build_gold_day(lake, day(1)).accepted == 1


def test_read_prunes_to_requested_partitions(gold):
    files = gold.read([day(2), day(9)]).inputFiles()
    assert {Path(file).parent.name for file in files} == {"metric_date=2024-03-02"}


def test_registered_table_can_be_queried_by_name(spark, gold):
    gold.register("registered_gold")
    assert (
        values(spark.table("registered_gold"), "metric_date", "coin_id", "avg_price")
        == STORED_ROWS
    )


def test_rejects_location_with_mismatched_or_missing_table(spark, gold, tmp_path):
    with pytest.raises(ValueError, match="not a bronze table"):
        Table(spark, gold.location, BRONZE).create()
    with pytest.raises(FileNotFoundError, match="no gold table"):
        Table(spark, str(tmp_path), GOLD).upsert(make_metrics_df(spark, metric(1, 1)))


def test_layer_names_and_locations_can_be_overridden(spark):
    lake = Lake.at(
        spark, "s3a://bucket/lake/", silver="quotes", gold="hdfs://other/metrics"
    )
    assert [table.location for table in (lake.bronze, lake.silver, lake.gold)] == [
        "s3a://bucket/lake/bronze",
        "s3a://bucket/lake/quotes",
        "hdfs://other/metrics",
    ]
    with pytest.raises(ValueError, match="gold table is missing"):
        Lake.at(spark, "lake", gold="")
    with pytest.raises(ValueError, match="read as a pattern"):
        Lake.at(spark, "lake[2]")
