"""Auto-ingest: load files as they are staged."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from crewmart.sources.loads import AUTO_INGEST_LOADS, LoadSpec
from crewmart.sources.stage import Stage
from crewmart.storage.scratch import materialize
from crewmart.storage.store import Store, Transaction
from crewmart.streaming.runner import AVAILABLE_NOW, TriggerConfig, consume_stream, poll
from crewmart.warehouse.loading import load_files


def ingest_staged_files(
    warehouse: Store,
    stage: Stage,
    loads: Sequence[LoadSpec] = AUTO_INGEST_LOADS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Load newly staged files and propagate their records through every existing warehouse layer.

    The load history is shared with the bulk loads, so a file processed by either is not reloaded.
    """

    def load_batch(update: Transaction, batch_df: DataFrame) -> None:
        # Spark cannot push filters into a micro-batch, so materialize it to avoid a full scan per load.
        load_files(update, stage, materialize(batch_df, "arrivals"), loads)

    def load_listed_files(update: Transaction) -> None:
        load_files(update, stage, stage.files(), loads)

    query_name = "-".join(["files", *(load.target.lower() for load in loads)])
    file_stream = stage.arrivals(pace.files_per_batch)
    if file_stream is None:
        poll(warehouse, query_name, load_listed_files, pace)
    else:
        matches_any_load = reduce(operator.or_, (load.rule.matches() for load in loads))
        consume_stream(
            warehouse,
            query_name,
            file_stream.filter(matches_any_load),
            load_batch,
            pace,
        )
