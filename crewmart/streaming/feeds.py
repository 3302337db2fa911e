"""Streaming consumers of the change data capture (CDC) feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions.dates import hour_start
from crewmart.operators.frames import (
    prepend_literal_columns,
    compute_net_totals,
    union_all,
)
from crewmart.operators.joins import anti_join_small_batch
from crewmart.plans.history import hourly_activity
from crewmart.schemas import CHANGE_COLUMNS, CDC_ENTITIES, EMPLOYEE, Entity
from crewmart.sources.tables import SourceTables
from crewmart.storage.store import Store, Transaction
from crewmart.streaming.runner import AVAILABLE_NOW, TriggerConfig, consume_stream
from crewmart.warehouse.layout import CHANGE_ACTIVITY, SEEN_CHANGES
from crewmart.warehouse.merging import carry_into_star, merge_changes
from crewmart.warehouse.star import apply_employee_changes


def keep_reports_current(
    warehouse: Store,
    source: SourceTables,
    entities: Sequence[Entity],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Merge the feeds of ``entities`` into the raw tables and refresh the stored reports."""
    _consume_feeds(warehouse, "reports", source, entities, merge_changes, pace)


def sync_employee_dimension(
    warehouse: Store, source: SourceTables, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Upsert employee changes into the employee dimension."""
    changes = source.change_stream(EMPLOYEE, pace.files_per_batch)
    consume_stream(
        warehouse, "dimension-employee", changes, apply_employee_changes, pace
    )


def sync_star(
    warehouse: Store,
    source: SourceTables,
    entities: Sequence[Entity],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run the star schema loads for each micro-batch of the feeds of ``entities``.

    A fact is built from the first INSERT of its record and is never updated. Changes may be out
    of order across files, so each micro-batch always reads all pending files.
    """
    unlimited_trigger = replace(pace, files_per_batch=None)
    _consume_feeds(
        warehouse, "star", source, entities, carry_into_star, unlimited_trigger
    )


def sync_warehouse(
    warehouse: Store, source: SourceTables, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Combine ``keep_reports_current`` and ``sync_star`` for all feeds in a single query."""
    apply_changes = partial(carry_into_star, merged=CDC_ENTITIES)
    unlimited_trigger = replace(pace, files_per_batch=None)
    _consume_feeds(
        warehouse, "warehouse", source, CDC_ENTITIES, apply_changes, unlimited_trigger
    )


def monitor_feeds(
    warehouse: Store, source: SourceTables, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain hourly counts of deduplicated changes for all feeds.

    A watermark would drop late changes, and streaming state without one would grow unbounded, so
    the ids already counted are stored in a table instead.
    """
    with warehouse.update() as update:
        update.ensure(SEEN_CHANGES)
        update.ensure(CHANGE_ACTIVITY)
    changes = _union_feed_streams(source, CDC_ENTITIES, pace).select(
        "feed_name", *CHANGE_COLUMNS, hour_start("changed_at").alias("hour_start")
    )
    consume_stream(warehouse, "activity", changes, _count_new_changes, pace)


def _count_new_changes(update: Transaction, changes: DataFrame) -> None:
    # A redelivered change keeps its original timestamp, so files of earlier changes can be skipped.
    min_changed_at = changes.agg(F.min("changed_at")).scalar()
    seen_changes = update.read(SEEN_CHANGES).filter(
        F.col("changed_at") >= min_changed_at
    )
    new_changes = anti_join_small_batch(
        changes, seen_changes, ["feed_name", "change_id"]
    ).distinct()
    counts = [
        update.read(CHANGE_ACTIVITY),
        hourly_activity(update.append(SEEN_CHANGES, new_changes)),
    ]
    update.replace(
        CHANGE_ACTIVITY, compute_net_totals(["feed_name", "hour_start"], counts)
    )


def _consume_feeds(
    warehouse: Store,
    query_prefix: str,
    source: SourceTables,
    entities: Sequence[Entity],
    apply_changes: Callable[[Transaction, Mapping[Entity, DataFrame]], None],
    pace: TriggerConfig,
) -> None:
    """Consume several feeds in one query, so each micro-batch applies their changes together."""

    def select_changes(entity: Entity, batch_df: DataFrame) -> DataFrame:
        entity_changes = batch_df.filter(F.col("feed_name") == entity.feed)
        return entity_changes.select(*CHANGE_COLUMNS, *entity.columns)

    def apply_batch(update: Transaction, batch_df: DataFrame) -> None:
        apply_changes(
            update, {entity: select_changes(entity, batch_df) for entity in entities}
        )

    query_name = "-".join([query_prefix, *(entity.name for entity in entities)])
    consume_stream(
        warehouse,
        query_name,
        _union_feed_streams(source, entities, pace),
        apply_batch,
        pace,
    )


def _union_feed_streams(
    source: SourceTables, entities: Sequence[Entity], pace: TriggerConfig
) -> DataFrame:
    """Union the feeds into one stream, tagging each row with its ``feed_name``."""
    feeds = [
        prepend_literal_columns(
            source.change_stream(entity, pace.files_per_batch), feed_name=entity.feed
        )
        for entity in entities
    ]
    return union_all(feeds, fill_missing=True)
