"""Stream data into the warehouse with exactly-once results across failures and restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crewmart.storage.store import Store, Transaction
from crewmart.warehouse.catalog import get_checkpoint_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available data and stops, which suits scheduled jobs. With
    an ``interval`` such as ``"60 minutes"`` it keeps running. ``files_per_batch`` splits a backlog
    into micro-batches that are committed in sequence; no file is skipped.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()
SINGLE_BATCH = TriggerConfig(files_per_batch=None)


def consume_stream(
    warehouse: Store,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch`` on each micro-batch and commit its writes in one transaction.

    Spark's checkpoint tracks processed files. If the query stops between the commit and the
    checkpoint write, the batch is replayed, so ``process_batch`` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.update() as update:
            process_batch(update, batch_df)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option(
            "checkpointLocation", get_checkpoint_path(warehouse.snapshot(), stream_name)
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def poll(
    warehouse: Store,
    name: str,
    callback: Callable[[Transaction], None],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run ``callback`` in a transaction, either once or at every trigger interval."""
    if trigger_config.interval:
        rate_df = warehouse.spark.readStream.format("rate").load()
        consume_stream(
            warehouse,
            f"{name}-clock",
            rate_df,
            lambda update, _batch_df: callback(update),
            trigger_config,
        )
    else:
        with warehouse.update() as update:
            callback(update)
