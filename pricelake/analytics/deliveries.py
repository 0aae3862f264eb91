"""Completeness, freshness and schema drift reports for source deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.analytics.prices import latest_quote_timestamp
from pricelake.days import collect_distinct_days, explode_days
from pricelake.functions import json_values
from pricelake.functions.times import SECONDS_PER_DAY, whole_seconds_between
from pricelake.operators.daily_metrics import with_metric_date
from pricelake.operators.payloads import normalize_payloads, unnest_entries
from pricelake.operators.requests import RECORD, currency_codes, is_supported
from pricelake.schemas import FEED_KEY, PAYLOAD_KEY, USD


def quote_coverage(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the expected, delivered and unexpected series per day and source."""
    source_day_key = ["metric_date", "source_name"]
    currencies = F.when(F.col("provider") == RECORD, F.array(F.lit(USD))).otherwise(
        F.array_distinct(F.transform(currency_codes(), lambda code: F.upper(code)))
    )
    sources = catalog.filter(is_supported()).select(
        "source_name",
        F.array_distinct(F.array_compact("coins_to_track.id")).alias("coins"),
        currencies.alias("currencies"),
    )
    expected_feeds = (
        sources.select("source_name", "currencies", F.explode("coins").alias("coin_id"))
        .select("source_name", "coin_id", F.explode("currencies").alias("vs_currency"))
        .withColumn("is_expected", F.lit(True))
    )
    delivered_counts = (
        with_metric_date(quotes)
        .select("metric_date", *FEED_KEY)
        .distinct()
        .join(expected_feeds, list(FEED_KEY), "left")
        .groupBy(*source_day_key)
        .agg(
            F.count("is_expected").alias("delivered"),
            F.expr("count_if(is_expected is null) as unexpected"),
        )
    )
    return (
        sources.selectExpr(
            "source_name", "bigint(array_size(coins)) * size(currencies) expected"
        )
        .withColumn(
            "metric_date",
            explode_days(collect_distinct_days(quotes, "source_timestamp")),
        )
        .join(delivered_counts, source_day_key, "left")
        .fillna(0)
    )


def missing_extractions(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find the date ranges in which a source has no payloads, within the period bronze covers."""
    period_start = payloads.select(F.min("logical_date")).scalar()
    period_end_exclusive = F.date_add(
        payloads.select(F.max("logical_date")).scalar(), 1
    )
    landed = payloads.join(catalog, "source_name", "left_semi").select(
        *PAYLOAD_KEY, F.lit(False).alias("ongoing")
    )
    # A sentinel row just after the period lets a source's trailing gap be detected like any other.
    sentinels = catalog.select(
        period_end_exclusive.alias("logical_date"),
        "source_name",
        F.lit(True).alias("ongoing"),
    )
    previous_date = F.lag("logical_date").over(
        Window.partitionBy("source_name").orderBy("logical_date")
    )
    return (
        landed.union(sentinels)
        .withColumn(
            "first_date", F.coalesce(F.date_add(previous_date, 1), period_start)
        )
        .filter("first_date < logical_date")
        .selectExpr(
            "source_name",
            "first_date",
            "date_sub(logical_date, 1) as last_date",
            "datediff(logical_date, first_date) as day_count",
            "ongoing",
        )
    )


def source_freshness(
    catalog: DataFrame, quotes: DataFrame, max_age_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Report each source's freshness state and its lag behind the latest quote from any source."""
    activity = quotes.groupBy("source_name").agg(
        F.max("source_timestamp").alias("last_quote_at"),
        F.count_distinct("source_timestamp").alias("snapshot_count"),
    )
    state_expr = f"""case
        when is_catalogued is null then 'uncatalogued'
        when last_quote_at is null then 'silent'
        when age_seconds > {max_age_seconds:d} then 'stale'
        else 'fresh'
    end as state"""
    age_seconds = whole_seconds_between(
        F.col("last_quote_at"), latest_quote_timestamp(quotes)
    )
    return (
        catalog.selectExpr("source_name", "true as is_catalogued")
        .join(activity, "source_name", "full")
        .withColumn("age_seconds", age_seconds)
        .fillna(0, "snapshot_count")
        .selectExpr(
            "source_name", "last_quote_at", "age_seconds", "snapshot_count", state_expr
        )
    )


def extraction_lag(deliveries: DataFrame) -> DataFrame:
    """Report the days from logical date to extraction, and the delay from extraction to landing."""
    delay_seconds = whole_seconds_between(F.col("extracted_at"), F.col("landed_at"))
    return (
        deliveries.drop("raw_json_payload")
        .distinct()
        .groupBy(
            "logical_date",
            F.expr("datediff(date(extracted_at), logical_date) as lag_days"),
        )
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct("source_name").alias("source_count"),
            F.expr("count_if(date(landed_at) > date(extracted_at)) as late_count"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def payload_schema_drift(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile coin entry fields and their JSON types per provider, with first and last seen dates."""
    entries = unnest_entries(deliveries.dropDuplicates(["delivery_id"]), catalog)
    return (
        entries.select(
            *PAYLOAD_KEY, "provider", F.explode("entry").alias("field_name", "value")
        )
        .withColumn("json_type", json_values.variant_kind(F.col("value")))
        .groupBy("provider", "field_name", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("source_name").alias("source_count"),
            F.min("logical_date").alias("first_date"),
            F.max("logical_date").alias("last_date"),
        )
    )


def unchanged_payloads(payloads: DataFrame) -> DataFrame:
    """Find non-empty payloads that equal their source's previous one, a sign of cached responses.

    Only a digest of each payload's JSON value is shuffled, never its text.
    """
    digest = F.when(
        F.col("entry_count") > 0, json_values.value_digest(F.col("normalized"))
    )
    source_window = Window.partitionBy("source_name").orderBy("logical_date")
    return (
        normalize_payloads(payloads)
        .select(*PAYLOAD_KEY, "entry_count", digest.alias("digest"))
        .withColumn(
            "previous", F.lag(F.struct("logical_date", "digest")).over(source_window)
        )
        .filter("digest = previous.digest")
        .selectExpr(
            *PAYLOAD_KEY, "previous.logical_date as previous_date", "entry_count"
        )
    )
