"""Run Structured Streaming jobs with checkpoints stored in the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricelake.runtime import scratch_scope
from pricelake.sources.lake import Lake


def run_stream(
    lake: Lake,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint ``checkpoint_name``.

    Returns once all available data is processed. If ``every`` is set to a trigger interval, such as
    ``"5 minutes"``, the query keeps running instead.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{checkpoint_name}")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
