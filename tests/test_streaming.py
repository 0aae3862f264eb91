"""Streams give the same tables however their input is ordered, cut into batches or interrupted."""

import re
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricelake.operators.groups import SlicedGroups, per_group
from pricelake.plans.layers import LAYERS
from pricelake.queries import ingestion, streams
from pricelake.schemas import PAYLOAD_COLUMNS, QUARANTINE, QUOTE_COLUMNS
from pricelake.sources.dataset import TABLES, read_table, working_copy
from pricelake.sources.lake import Lake
from pricelake.sources.landing import read_landing
from pricelake.streaming import jumps, layers, outages, statistics
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    attempt,
    data_files,
    day,
    delivery,
    collect_dicts,
    create_df,
    metric,
    payload,
    quote,
    read_dataset,
    recorded_plans,
    source,
    run_duckdb_query,
    stop_before_writing,
    values,
    write_dataset,
)


class LandingZone:
    """An append-only folder for one kind of rows."""

    def __init__(self, spark, tmp_path, table):
        self.folder = tmp_path / "landing"
        self.table = table
        self.folder.mkdir()
        self.stream = read_landing(spark, str(self.folder), TABLES[table], max_files=1)

    def add(self, rows):
        """Land one more file and return the stream."""
        name = f"{len(data_files(self.folder))}.parquet"
        pq.write_table(arrow_table(self.table, rows), self.folder / name)
        return self.stream

    def replay(self, data_dir, run, stop_at):
        """Land a table in three shuffled parts. The second run is stopped, so the third has two."""
        rows = read_dataset(data_dir)[self.table]
        Random(11).shuffle(rows)
        run(self.add(rows[0::3]))
        with stop_before_writing(stop_at), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run(self.add(rows[1::3]))
        return run(self.add(rows[2::3]))


@pytest.mark.parametrize(
    ("job", "table", "stop_at"),
    [
        (statistics.stream_latest_prices, "price_updates", "price_board"),
        (statistics.stream_daily_stats, "price_updates", "daily_stats"),
        (statistics.stream_rolling_volatility, "silver_prices", "rolling_volatility"),
        (jumps.stream_price_jumps, "silver_prices", "linked_quotes"),
        (jumps.stream_price_jumps, "silver_prices", "feed_heads"),
        (outages.stream_source_outages, "api_responses", "daily_spans"),
        (outages.stream_source_outages, "api_responses", "source_heads"),
        (outages.stream_source_outages, "api_responses", "outages"),
    ],
)
def test_live_tables_end_as_their_statement_says(
    spark, lake, odd_dir, tmp_path, job, table, stop_at
):
    result = LandingZone(spark, tmp_path, table).replay(
        odd_dir, lambda rows: job(lake, rows), stop_at
    )
    assert_same_rows(
        collect_dicts(result.read()), run_duckdb_query(job.__name__, odd_dir)
    )


def test_streamed_attempts_give_the_payloads_of_the_batch_job(
    spark, lake, odd_dir, tmp_path
):
    catalog = read_table(spark, odd_dir, "source_catalog")
    LandingZone(spark, tmp_path, "api_responses").replay(
        odd_dir,
        lambda rows: layers.stream_ingest_bronze(lake, catalog, rows),
        "attempt_log",
    )
    expected = collect_dicts(ingestion.assemble_payload(spark, odd_dir))
    assert_same_rows(
        collect_dicts(lake.bronze.read().select(*PAYLOAD_COLUMNS)), expected
    )


def test_streamed_deliveries_fill_silver_and_the_quarantine_once(
    spark, lake, odd_dir, tmp_path
):
    catalog = read_table(spark, odd_dir, "source_catalog")
    LandingZone(spark, tmp_path, "landed_payloads").replay(
        odd_dir, lambda rows: layers.stream_silver_load(lake, catalog, rows), "silver"
    )
    found = collect_dicts(lake.silver.read().select(*QUOTE_COLUMNS))
    assert_same_rows(found, run_duckdb_query("stream_silver_load", odd_dir))
    quarantined = values(lake.table(QUARANTINE).read())
    assert len(quarantined) == len(set(quarantined)) > 0


def test_a_refresh_keeps_all_layers_current_and_then_rests(spark, odd_dir, tmp_path):
    lake = working_copy(spark, odd_dir, *LAYERS)
    catalog = read_table(spark, odd_dir, "source_catalog")
    landing = LandingZone(spark, tmp_path, "landed_payloads")
    landing.replay(
        odd_dir, lambda rows: layers.incremental_refresh(lake, catalog, rows), "gold"
    )
    assert_same_rows(
        collect_dicts(lake.bronze.read()), run_duckdb_query("upsert_bronze", odd_dir)
    )
    assert_same_rows(
        collect_dicts(lake.gold.read()),
        run_duckdb_query("incremental_refresh", odd_dir),
    )

    written = data_files(lake.root)
    layers.incremental_refresh(lake, catalog, landing.stream)
    assert data_files(lake.root) == written


def test_one_delivery_replaces_one_slice_and_its_replay_none(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "lake"))
    names = ["north", "east", "south", "west"]
    catalog = create_df(spark, "source_catalog", [source(name) for name in names])
    landing = LandingZone(spark, tmp_path, "landed_payloads")

    def deliver(first_id, hours):
        rows = [
            delivery(
                first_id + h,
                names[h],
                {"oak": {"usd": first_id}},
                extracted_at=at(1, h),
            )
            for h in hours
        ]
        layers.incremental_refresh(lake, catalog, landing.add(rows))
        return [data_files(table.location) for table in (lake.bronze, lake.silver)]

    filled = deliver(10, range(4))
    revised = deliver(20, [2])
    for before, after in zip(filled, revised):
        assert len({file.parent for file in before}) > 2
        assert len({file.parent for file in before ^ after}) == 1
    assert deliver(20, [2]) == revised
    assert values(lake.silver.read(), "price") == [(10,), (10,), (10,), (20,)]


def test_quotes_that_arrive_in_order_reach_silver_without_a_second_copy(
    spark, lake, tmp_path
):
    catalog = create_df(spark, "source_catalog", [source("north")])
    landing = LandingZone(spark, tmp_path, "landed_payloads")
    for number in (1, 2):
        # The unreadable price is made up for the test.
        rows = [
            delivery(number, "north", {"oak": {"usd": number}, "elm": {"usd": "n/a"}})
        ]
        with recorded_plans() as plans:
            layers.incremental_refresh(lake, catalog, landing.add(rows))
    scans = re.findall(r"(?s)pricelake-rows-(\w+).*?ReadSchema: (\S+)", "".join(plans))
    assert not any("source_timestamp" in columns for _, columns in scans)
    [flattened] = {name for name, columns in scans if re.search(r"\bprice:", columns)}
    assert sum(name == flattened for name, _ in scans) == 4
    assert values(lake.silver.read(), "coin_id", "price") == [("oak", 2)]
    assert values(lake.table(QUARANTINE).read(), "delivery_id") == [(1,), (2,)]


@pytest.mark.parametrize("module", [jumps, outages])
def test_the_rows_sorted_for_an_on_time_batch_do_not_grow_with_history(
    spark, lake, tmp_path, monkeypatch, module
):
    def arrivals(number):
        if module is jumps:
            return [quote(10**hour, at(number, hour)) for hour in range(3)]
        return [
            attempt(
                "north", "", number, hour, status=status, received_at=at(number, hour)
            )
            for hour, status in enumerate([None, 200, 500])
        ]

    def counting(rows, *arguments):
        sorted_rows[-1] += rows.count()
        return per_group(rows, *arguments)

    job = jumps.stream_price_jumps if module is jumps else outages.stream_source_outages
    landing = LandingZone(
        spark, tmp_path, "silver_prices" if module is jumps else "api_responses"
    )
    monkeypatch.setattr(module, "per_group", counting)
    sorted_rows, landed = [], []
    for numbers in ([1], [2], range(3, 9), [9]):
        rows = [row for number in numbers for row in arrivals(number)]
        sorted_rows.append(0)
        result = job(lake, landing.add(rows))
        landed += rows
    assert sorted_rows[3] == sorted_rows[1]
    data_dir = write_dataset(tmp_path / "all", **{landing.table: landed})
    assert_same_rows(
        collect_dicts(result.read()), run_duckdb_query(job.__name__, data_dir)
    )


def test_a_series_has_one_pane_however_many_batches_fill_it(spark, lake, tmp_path):
    landing = LandingZone(spark, tmp_path, "silver_prices")
    for hour in range(3):
        landing.add([quote(hour + 1, at(1, hour))])
    periods = statistics.stream_rolling_volatility(lake, landing.stream)
    assert values(lake.table(statistics.PANES).read(), "quote_count") == [(3,)]
    assert (
        values(periods.read(), "quote_count", "min_price", "max_price")
        == [(3, 1, 3)] * 4
    )


def test_periods_are_shuffled_and_written_only_once(spark, lake, tmp_path):
    landing = LandingZone(spark, tmp_path, "silver_prices")
    for hour in (1, 2):
        with recorded_plans() as plans:
            statistics.stream_rolling_volatility(
                lake, landing.add([quote(hour, at(1, hour))])
            )
        shuffled = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
        for steps in (plans, shuffled):
            assert (
                sum("period_start" in step and "coin_id" in step for step in steps) == 1
            )


def test_a_late_quote_replaces_four_slices_and_keeps_their_other_series(
    spark, tmp_path
):
    lake = Lake.at(spark, str(tmp_path / "lake"))
    landing = LandingZone(spark, tmp_path, "silver_prices")
    hours = [0, 7, 20, 24, 47, 66, 120]
    early = [
        quote(hour + 1, at(9, hour), coin) for hour in hours for coin in ("oak", "elm")
    ]
    periods = statistics.stream_rolling_volatility(lake, landing.add(early))
    before = data_files(periods.location)
    late = [quote(-5, at(10, 8))]
    statistics.stream_rolling_volatility(lake, landing.add(late))
    assert len({file.parent for file in before ^ data_files(periods.location)}) == 4
    data_dir = write_dataset(tmp_path / "all", silver_prices=early + late)
    assert_same_rows(
        collect_dicts(periods.read()),
        run_duckdb_query("stream_rolling_volatility", data_dir),
    )


def test_a_refreshed_day_follows_when_a_later_batch_rebuilds_the_day_before(
    spark, lake, tmp_path
):
    catalog = create_df(spark, "source_catalog", [source("north")])
    lake.silver.upsert(
        create_df(spark, "silver_prices", [quote(20, at(2)), quote(20, at(5))])
    )
    lake.gold.upsert(create_df(spark, "gold_metrics", [metric(2, 1), metric(5, 1)]))
    landing = LandingZone(spark, tmp_path, "landed_payloads")
    for number in (3, 1):
        rows = [delivery(number, "north", {"oak": {"usd": 10}}, number)]
        layers.incremental_refresh(lake, catalog, landing.add(rows))
    assert values(lake.gold.read(), "metric_date", "avg_price", "daily_change_pct") == [
        (day(1), 10, 0),
        (day(2), 20, 100),
        (day(3), 10, -50),
        (day(5), 1, 0),
    ]


def test_a_payload_lands_when_complete_and_follows_late_first_attempts(
    spark, lake, tmp_path
):
    catalog = create_df(
        spark, "source_catalog", [source("east", "record", ["elm", "oak"])]
    )
    lake.bronze.upsert(create_df(spark, "bronze_payloads", [payload("east", "{}")]))
    landing = LandingZone(spark, tmp_path, "api_responses")
    for arrival, expected in [
        (attempt("east", {"data": 1}, number=2), ["{}"]),
        (attempt("east", {"data": 2}, ordinal=1, number=2), ['{"elm":1,"oak":2}']),
        (attempt("east", {"data": 3}), ['{"elm":3,"oak":2}']),
        (attempt("east", "[]", ordinal=1), []),
    ]:
        layers.stream_ingest_bronze(lake, catalog, landing.add([arrival]))
        assert [
            text for (text,) in values(lake.bronze.read(), "raw_json_payload")
        ] == expected


def test_late_quotes_add_and_withdraw_alerts(spark, lake, tmp_path):
    landing = LandingZone(spark, tmp_path, "silver_prices")
    for price, number, expected in [
        (100, -300, []),
        (140, 9, [(100, 140)]),
        (120, 5, []),
        (50, 3, [(50, 120), (100, 50)]),
    ]:
        alerts = jumps.stream_price_jumps(lake, landing.add([quote(price, at(number))]))
        assert values(alerts.read(), "previous_price", "price") == expected


def test_a_late_batch_is_read_twice_and_searches_history_and_links_once(
    spark, lake, tmp_path
):
    landing = LandingZone(spark, tmp_path, "silver_prices")
    jumps.stream_price_jumps(
        lake, landing.add([quote(100, at(1, 1)), quote(110, at(1, 3))])
    )
    with recorded_plans() as plans:
        alerts = jumps.stream_price_jumps(lake, landing.add([quote(50, at(1, 2))]))
    assert len(re.findall(r"Scan ExistingRDD.*\nOutput.* price#", "".join(plans))) == 2
    assert len(re.findall(r"linked_quotes.*\nPushedFilters", "".join(plans))) == 1
    assert (
        sum(bool(re.search(r"Condition : .*abs\(.*old_link", plan)) for plan in plans)
        == 1
    )
    assert values(alerts.read(), "previous_price", "price") == [(50, 110), (100, 50)]


@pytest.mark.parametrize(
    ("stored", "arriving", "is_hot"),
    [
        ([0], range(1, 9), True),
        (range(1, 6), [0, 9], True),
        (range(1, 6), [8, 9], False),
    ],
)
def test_new_and_stored_quotes_both_count_toward_a_hot_feed(
    spark, lake, tmp_path, max_group_rows, stored, arriving, is_hot
):
    max_group_rows(6)
    landing = LandingZone(spark, tmp_path, "silver_prices")
    first, second = (
        [quote(2**hour, at(1, hour)) for hour in part] for part in (stored, arriving)
    )
    jumps.stream_price_jumps(lake, landing.add(first))
    with mock.patch(
        "pricelake.operators.groups.SlicedGroups", wraps=SlicedGroups
    ) as sliced:
        alerts = jumps.stream_price_jumps(lake, landing.add(second))
    assert sliced.called == is_hot
    data_dir = write_dataset(tmp_path / "all", silver_prices=first + second)
    assert_same_rows(
        collect_dicts(alerts.read()), run_duckdb_query("stream_price_jumps", data_dir)
    )


def test_odd_batches_leave_the_alerts_as_they_are(spark, lake, tmp_path):
    landing = LandingZone(spark, tmp_path, "silver_prices")
    quotes = [quote(100, at(1)), quote(150, at(3))]
    unusable = [quote(0, at(2)), {**quote(1, at(2, 13)), "price": None}]
    for rows in (quotes * 2, quotes, [], unusable):
        alerts = jumps.stream_price_jumps(lake, landing.add(rows))
        assert values(alerts.read(), "previous_price", "price") == [(100, 150)]
    with pytest.raises(
        StreamingQueryException, match="1 rows for the linked_quotes table"
    ):
        jumps.stream_price_jumps(lake, landing.add([quote(7, at(4), coin=None)]))
    assert values(alerts.read(), "previous_price", "price") == [(100, 150)]


def test_late_attempts_split_and_dissolve_outages(spark, lake, tmp_path):
    landing = LandingZone(spark, tmp_path, "api_responses")
    for status, numbers, expected in [
        (None, [1, 3, 5, 7], [(1, at(1), 4, None)]),
        (200, [4], [(1, at(1), 2, at(4)), (2, at(5), 2, None)]),
        (200, [2], [(1, at(5), 2, None)]),
        (200, [6], []),
    ]:
        rows = [
            attempt("north", "", n, status=status, received_at=at(n)) for n in numbers
        ]
        table = outages.stream_source_outages(lake, landing.add(rows)).read()
        assert (
            values(table, "outage_no", "started_at", "failure_count", "recovered_at")
            == expected
        )


def test_a_table_that_is_a_folder_of_files_can_be_streamed(spark, odd_dir, tmp_path):
    updates = read_table(spark, odd_dir, "price_updates")
    updates.repartition(3).write.parquet(str(tmp_path / "price_updates.parquet"))
    board = streams.stream_latest_prices(spark, f"{tmp_path.as_uri()}/")
    assert_same_rows(
        collect_dicts(board), run_duckdb_query("stream_latest_prices", odd_dir)
    )
