from pathlib import Path

import pytest

from pricelake.cli import main
from pricelake.queries import all_queries
from tests.support import at, attempt, day, delivery, create_df, update, values, verdict

SETTINGS = Path(__file__).parent.parent / "examples" / "settings.json"
SOURCE = "north_exchange"


@pytest.fixture
def run(spark, lake):
    def run_job(command, *args):
        return main(
            [command, f"--settings={SETTINGS}", f"--lake={lake.root}", *args], spark
        )

    return run_job


@pytest.fixture
def store(spark, tmp_path):
    def write_table(table, rows):
        create_df(spark, table, rows).write.parquet(str(tmp_path / table))
        return str(tmp_path / table)

    return write_table


@pytest.fixture
def recorded(store):
    bodies = [{"oak": {"usd": 10}}, {"oak": {"usd": 12, "chf": "n/a"}}]
    return store(
        "api_responses", [attempt(SOURCE, body, n) for n, body in enumerate(bodies, 1)]
    )


def gold_averages(lake):
    return values(lake.gold.read(), "metric_date", "avg_price")


def test_failed_day_exits_nonzero_and_can_be_rerun_in_lenient_mode(run, lake, recorded):
    assert (
        run("daily", "--date=2024-03-01", "--until=2024-03-02", "--attempts", recorded)
        == 1
    )
    assert gold_averages(lake) == [(day(1), 10)]
    assert run("silver", "--date=2024-03-02", "--lenient") == 0
    assert run("gold", "--date=2024-03-02") == 0
    assert gold_averages(lake) == [(day(1), 10), (day(2), 12)]


def test_backfill_resume_correct_and_refresh_update_gold(run, lake, store, recorded):
    assert run("backfill", "--date=2024-03-01", "--attempts", recorded) == 0
    assert run("bronze", "--date=2024-03-02", "--attempts", recorded) == 0
    assert run("resume") == 0
    assert (
        run("correct", "--updates", store("price_updates", [update(1, 13.0, at(3))]))
        == 0
    )
    landing_path = store(
        "landed_payloads", [delivery(1, SOURCE, {"oak": {"usd": 14}}, 4)]
    )
    assert run("refresh", "--landing", landing_path) == 0
    assert gold_averages(lake) == [
        (day(1), 10),
        (day(2), 12),
        (day(3), 13),
        (day(4), 14),
    ]


def test_retract_removes_quote_from_gold_and_report(
    spark, run, lake, store, recorded, tmp_path
):
    assert (
        run(
            "backfill",
            "--date=2024-03-01",
            "--until=2024-03-02",
            "--attempts",
            recorded,
        )
        == 0
    )
    [(extracted_at,)] = values(lake.silver.read([day(1)]), "source_timestamp")
    verdicts_path = store(
        "quote_reviews", [verdict(1, True, extracted_at, name=SOURCE)]
    )
    assert run("retract", "--verdicts", verdicts_path) == 0
    assert gold_averages(lake) == [(day(2), 12)]

    output_path = str(tmp_path / "report")
    assert (
        run(
            "report", "--date=2024-03-01", "--until=2024-03-02", "--output", output_path
        )
        == 0
    )
    counts = values(spark.read.parquet(output_path), "run_date", "quote_count")
    assert counts == [(day(1), 0), (day(2), 1)]


def test_bronze_requires_recorded_attempts_for_past_dates(run):
    with pytest.raises(SystemExit, match="needs --attempts"):
        run("bronze", "--date=2024-03-01", "--until=2024-03-02")


def test_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    output_path = str(tmp_path / "board")
    assert (
        main(
            ["query", "latest_prices", "--data", odd_dir, "--output", output_path],
            spark,
        )
        == 0
    )
    expected_df = all_queries()["latest_prices"](spark, odd_dir)
    assert values(spark.read.parquet(output_path)) == values(expected_df)
