"""Persist each model's evaluation metrics on held-out data."""

from collections.abc import Mapping

import pyarrow as pa

from pricelake.days import utc_now
from pricelake.runtime import logger
from pricelake.schemas import TableSpec
from pricelake.sources.lake import Lake

MODEL_QUALITY = TableSpec(
    "model_quality",
    {"evaluated_on": "date", "model": "string", "measure": "string", "value": "double"},
    key=("evaluated_on", "model", "measure"),
    partition="evaluated_on",
)


def write_quality_metrics(
    lake: Lake, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Upsert a model's metrics for the current UTC date."""
    columns = {
        "evaluated_on": [utc_now().date()] * len(metrics),
        "model": [model_name] * len(metrics),
        "measure": list(metrics),
        "value": pa.array(metrics.values(), pa.float64()),
    }
    table = lake.table(MODEL_QUALITY)
    table.upsert(lake.spark.createDataFrame(pa.table(columns)))
    logger.info("%s: %s, stored in %s", model_name, dict(metrics), table.location)
