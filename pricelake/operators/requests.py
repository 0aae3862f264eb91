"""Build a run's HTTP requests from the source catalog.

A *matrix* source returns all its coins and currencies in a single request. A *record* source
requires one request per coin and always returns USD prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRIX = "matrix"
RECORD = "record"

# Defaults for sources that omit these settings.
DEFAULT_CURRENCY = "usd"
DEFAULT_PAUSE_SECONDS = 1.0


def is_supported() -> Column:
    """Return true for catalog rows with a supported provider."""
    return F.col("provider").isin(MATRIX, RECORD)


def currency_codes() -> Column:
    """Return a source's non-null currency codes as configured, defaulting to USD if unset."""
    return F.coalesce(
        F.array_compact("vs_currencies"), F.array(F.lit(DEFAULT_CURRENCY))
    )


def pause_seconds() -> Column:
    """Return the rate-limit delay applied before each request to a source."""
    return F.coalesce("rate_limit.sleep_seconds_min", F.lit(DEFAULT_PAUSE_SECONDS))


def validate_sources(catalog: DataFrame) -> DataFrame:
    """Add each source's ``endpoint`` and its first validation error as ``problem``."""
    endpoint = F.expr(f"""case provider
            when '{MATRIX}' then endpoints.simple_price
            when '{RECORD}' then endpoints.assets
        end""")
    validation_error = F.expr(f"""case
            when base_url is null then 'no_base_url'
            when coalesce(array_size(coins_to_track), 0) = 0 then 'no_coins'
            when coalesce(provider, '') not in ('{MATRIX}', '{RECORD}') then 'unsupported_provider'
            when coalesce(endpoint, '') = '' then 'no_endpoint'
            when exists(coins_to_track.id, id -> id is null) then 'bad_entry'
            when provider = '{MATRIX}' and exists(vs_currencies, c -> c is null) then 'bad_entry'
        end""")
    return catalog.withColumn("endpoint", endpoint).withColumn(
        "problem", validation_error
    )


def describe_sources(catalog: DataFrame) -> DataFrame:
    """Return each source's settings with defaults applied, and its validation error, if any."""
    return validate_sources(catalog).select(
        "source_name",
        "provider",
        "problem",
        F.zeroifnull(F.array_size("coins_to_track")).alias("coin_count"),
        F.array_join(currency_codes(), ",").alias("currencies"),
        pause_seconds().alias("pause_seconds"),
    )


def plan_batch_requests(catalog: DataFrame) -> DataFrame:
    """Plan one batch request per valid matrix source."""
    params = F.create_map(
        F.lit("ids"),
        F.array_join("coins_to_track.id", ","),
        F.lit("vs_currencies"),
        F.array_join(currency_codes(), ","),
    )
    return _valid_sources(catalog, MATRIX).select(
        "source_name",
        "provider",
        F.lit(0).alias("ordinal"),
        F.lit(None).cast("string").alias("asset_id"),
        F.concat("base_url", "endpoint").alias("url"),
        params.alias("params"),
        pause_seconds().alias("pause_seconds"),
        F.lit(1).alias("request_count"),
    )


def plan_asset_requests(catalog: DataFrame) -> DataFrame:
    """Plan one request per tracked coin for each valid record source, in configured order."""
    sources = _valid_sources(catalog, RECORD).select(
        "source_name",
        "provider",
        F.concat("base_url", "endpoint", F.lit("/")).alias("url"),
        F.col("coins_to_track.id").alias("ids"),
        pause_seconds().alias("pause_seconds"),
        F.array_size("coins_to_track").alias("request_count"),
    )
    return (
        sources.select("*", F.posexplode("ids").alias("ordinal", "asset_id"))
        .withColumn("url", F.concat("url", "asset_id"))
        .drop("ids")
    )


def plan_requests(catalog: DataFrame) -> DataFrame:
    """Plan all requests for one run. ``request_count`` is the total per source."""
    return plan_batch_requests(catalog).unionByName(
        plan_asset_requests(catalog), allowMissingColumns=True
    )


def _valid_sources(catalog: DataFrame, provider: str) -> DataFrame:
    return validate_sources(catalog.filter(F.col("provider") == provider)).filter(
        "problem is null"
    )
