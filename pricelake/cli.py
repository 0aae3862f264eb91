"""The command line: layer jobs for a scheduler to call, and the ready-made queries."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.days import date_range, utc_now
from pricelake.plans import bronze, gold, layers, retraction, run_report, silver
from pricelake.plans.outcomes import Outcome, Status, days_with
from pricelake.queries import all_queries
from pricelake.runtime import build_session, logger, scratch_scope
from pricelake.schemas import (
    ATTEMPT_COLUMNS,
    DELIVERY_COLUMNS,
    UPDATE_COLUMNS,
    VERDICT_COLUMNS,
    ddl,
)
from pricelake.sources.config import Settings, read_settings
from pricelake.sources.lake import Lake
from pricelake.sources.landing import read_landing
from pricelake.sources.tables import DEFAULT_SLICES
from pricelake.streaming.layers import incremental_refresh


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit status 1 if any day failed, so that a scheduler can retry it."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        return (_run_query if options.command == "query" else _run_job)(spark, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    _write_or_show(all_queries()[options.name](spark, options.data), options.output)
    return 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = read_settings(spark, options.settings)
    lake = Lake.at(spark, options.lake, **settings.tables, slices=options.slices)
    outcomes = options.job(lake, settings, options)
    return 1 if days_with(outcomes, Status.FAILED) else 0


def _run_daily(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """run bronze, silver and gold strictly, date after date"""
    attempts = (
        _fetch_live_attempts(lake, settings, options)
        if options.start_at == "bronze"
        else None
    )
    return layers.run_daily_layers(
        lake,
        settings.catalog,
        attempts,
        _get_requested_days(options),
        options.now,
        settings.policy,
        options.start_at,
    )


def _run_backfill(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """take a date range through all layers, setting bad values aside"""
    attempts = _fetch_live_attempts(lake, settings, options)
    return layers.backfill_layers(
        lake,
        settings.catalog,
        attempts,
        _get_requested_days(options),
        options.now,
        settings.policy,
    )


def _run_bronze(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """land one raw payload per date and source"""
    attempts = _fetch_live_attempts(lake, settings, options)
    return bronze.ingest_bronze(
        lake, settings.catalog, attempts, _get_requested_days(options), settings.policy
    )


def _run_silver(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """load the payloads of some dates as typed quotes"""
    build_fn = silver.build_silver_lenient if options.lenient else silver.build_silver
    return build_fn(lake, settings.catalog, _get_requested_days(options), options.now)


def _run_gold(lake: Lake, _: Settings, options: argparse.Namespace) -> list[Outcome]:
    """build the daily metrics of some days"""
    return (gold.backfill_gold if options.lenient else gold.build_gold)(
        lake, _get_requested_days(options)
    )


def _run_resume(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """load the payloads that never reached silver, and refresh gold"""
    return layers.resume_after_stop(lake, settings.catalog, options.now)


def _run_correct(lake: Lake, _: Settings, options: argparse.Namespace) -> list[Outcome]:
    """merge late and corrected quotes, and refresh gold"""
    updates = _read_parquet(lake, options.updates, UPDATE_COLUMNS)
    return layers.apply_price_corrections(lake, updates, options.strict)


def _run_retract(lake: Lake, _: Settings, options: argparse.Namespace) -> list[Outcome]:
    """take the quotes that were judged wrong out of silver and gold"""
    return retraction.retract_bad_quotes(
        lake, _read_parquet(lake, options.verdicts, VERDICT_COLUMNS)
    )


def _run_report(lake: Lake, _: Settings, options: argparse.Namespace) -> list[Outcome]:
    """show what each source left in the three layers on a date"""
    _write_or_show(
        run_report.report_run_date(lake, _get_requested_days(options)), options.output
    )
    return []


def _run_refresh(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> list[Outcome]:
    """stream newly landed payloads through all layers"""
    deliveries = read_landing(
        lake.spark, options.landing, DELIVERY_COLUMNS, options.max_files
    )
    incremental_refresh(lake, settings.catalog, deliveries, options.every)
    return []


def _get_requested_days(options: argparse.Namespace) -> list[date]:
    return date_range(options.date, options.until or options.date)


def _read_parquet(lake: Lake, location: str, columns: Mapping[str, str]) -> DataFrame:
    return lake.spark.read.schema(ddl(columns)).parquet(location)


def _fetch_live_attempts(
    lake: Lake, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    if options.attempts:
        return _read_parquet(lake, options.attempts, ATTEMPT_COLUMNS)
    if len(_get_requested_days(options)) > 1:
        raise SystemExit(
            "sources only tell current prices; a date range needs --attempts"
        )
    return bronze.fetch_live_prices(
        lake, settings.catalog, options.date, settings.policy
    )


def _build_parser() -> argparse.ArgumentParser:
    now = utc_now()
    flags = {
        "settings": dict(
            required=True, help="JSON file with sources, tables and retry rule"
        ),
        "lake": dict(required=True, help="folder that holds the tables"),
        "slices": dict(
            type=int, default=DEFAULT_SLICES, help="slices per day in new tables"
        ),
        "date": dict(
            type=date.fromisoformat, default=now.date(), help="default: today in UTC"
        ),
        "until": dict(
            type=date.fromisoformat, help="last date of a range that starts at --date"
        ),
        "now": dict(
            type=datetime.fromisoformat, default=now, help="processing time for quotes"
        ),
        "attempts": dict(
            help="Parquet log of recorded answers to use instead of the network"
        ),
        "start-at": dict(
            choices=layers.LAYERS, default="bronze", help="first layer to write"
        ),
        "lenient": dict(
            action="store_true", help="set bad values aside instead of failing a day"
        ),
        "updates": dict(required=True, help="Parquet file or folder with the updates"),
        "strict": dict(
            action="store_true", help="write nothing if any update is invalid"
        ),
        "verdicts": dict(
            required=True, help="Parquet file or folder with verdicts on quotes"
        ),
        "output": dict(help="new Parquet folder for the result; default: print some"),
        "landing": dict(required=True, help="append-only folder of Parquet deliveries"),
        "max-files": dict(type=int, help="most files in one micro-batch"),
        "every": dict(help="keep running at this interval, such as '5 minutes'"),
    }
    jobs = {
        "daily": (_run_daily, ["date", "until", "now", "attempts", "start-at"]),
        "backfill": (_run_backfill, ["date", "until", "now", "attempts"]),
        "bronze": (_run_bronze, ["date", "until", "attempts"]),
        "silver": (_run_silver, ["date", "until", "now", "lenient"]),
        "gold": (_run_gold, ["date", "until", "lenient"]),
        "resume": (_run_resume, ["now"]),
        "correct": (_run_correct, ["updates", "strict"]),
        "retract": (_run_retract, ["verdicts"]),
        "report": (_run_report, ["date", "until", "output"]),
        "refresh": (_run_refresh, ["landing", "max-files", "every"]),
    }
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (job, job_flags) in jobs.items():
        command = commands.add_parser(name, help=job.__doc__)
        command.set_defaults(job=job)
        for flag in ["settings", "lake", "slices", *job_flags]:
            command.add_argument(f"--{flag}", **flags[flag])

    commands.add_parser("list", help="list the ready-made queries")
    query = commands.add_parser("query", help="run a ready-made query on a dataset")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    query.add_argument("--output", **flags["output"])
    return parser
