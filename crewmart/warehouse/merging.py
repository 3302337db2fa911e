"""Apply change data capture (CDC) feeds to the raw tables and the star schema.

Every step is idempotent: already applied changes are skipped, so replaying a batch is a no-op.
"""

import datetime
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions.dates import to_naive_utc, moment
from crewmart.operators.changes import is_insert, get_unapplied_changes
from crewmart.operators.frames import prepend_literal_columns, union_all
from crewmart.operators.joins import null_safe_anti_join
from crewmart.operators.key_set import KeySet
from crewmart.operators.ranges import build_id_range_filter
from crewmart.operators.ranking import first_per_key
from crewmart.schemas import ATTENDANCE, EMPLOYEE, REVIEW, Entity
from crewmart.session import run_concurrently
from crewmart.sources.tables import SourceTables
from crewmart.storage.files import path_of_uri
from crewmart.storage.rewrite import replace_keys
from crewmart.storage.scratch import materialize
from crewmart.storage.store import Store, Transaction
from crewmart.warehouse import star
from crewmart.warehouse.layout import APPLIED_CHANGES, RAW, PROCESSED_FEED_FILES
from crewmart.warehouse.reports import TableDelta, mark_stale, refresh_reports

STAR_FEEDS = (EMPLOYEE, ATTENDANCE, REVIEW)


def merge_changes(
    update: Transaction, changes: Mapping[Entity, DataFrame], refresh: bool = True
) -> None:
    """Merge changes into the raw tables and optionally refresh dependent materialized reports.

    For each ID, the highest ``change_id`` wins regardless of arrival order: an INSERT upserts the
    row and any other action deletes it. If ``refresh`` is False, the reports are marked as stale.
    """
    merge_tasks = [
        partial(_merge_feed, update, entity, df) for entity, df in changes.items()
    ]
    merge_results = zip(
        changes, run_concurrently(update.spark, *merge_tasks), strict=True
    )
    deltas = {entity: delta for entity, delta in merge_results if delta}
    (refresh_reports if refresh else mark_stale)(update, deltas)


def carry_into_star(
    update: Transaction,
    changes: Mapping[Entity, DataFrame],
    merged: Sequence[Entity] = (EMPLOYEE,),
    pending_yields: bool = True,
) -> None:
    """Apply changes to the star schema: employees first, then the earliest INSERT for each fact.

    Changes for entities in ``merged`` are also merged into the raw tables. This is required for
    employees, because only the raw table stores their departments. If ``pending_yields`` is True,
    a late-arriving INSERT with a lower ``change_id`` replaces the pending record.
    """
    raw_changes = {entity: df for entity, df in changes.items() if entity in merged}
    steps = [partial(merge_changes, update, raw_changes)]
    if EMPLOYEE in changes:
        steps.append(partial(star.apply_employee_changes, update, changes[EMPLOYEE]))
    incoming_facts = {
        entity: first_per_key(
            changes[entity].filter(is_insert()), entity.id, F.col("change_id")
        )
        for entity in (ATTENDANCE, REVIEW)
        if entity in changes
    }
    star.load_star_increment(update, steps, incoming_facts, pending_yields)


def run_cycle(
    warehouse: Store, source: SourceTables, until: datetime.datetime | None = None
) -> None:
    """Run one scheduled incremental load of the star schema for changes before ``until`` (UTC).

    All state is stored in the warehouse, and reruns are idempotent. Only feed files that are not
    yet fully processed are read, so cost scales with the new changes and late-arriving changes are
    not missed. The first cycle to see a record determines which version of it is loaded.
    """
    with warehouse.update() as update:
        watermark = update.marks.get("cycled_until")
        if (
            until
            and watermark
            and to_naive_utc(until) <= datetime.datetime.fromisoformat(watermark)
        ):
            return
        is_before_cutoff = F.col("changed_at") < moment(until) if until else F.lit(True)
        files_df = _find_unprocessed_files(update, source)
        available_changes = _read_changes(files_df, source)
        cycle_changes = {
            entity: df.filter(is_before_cutoff)
            for entity, df in available_changes.items()
        }
        for df in available_changes.values():
            files_df = null_safe_anti_join(
                files_df, df.filter(~is_before_cutoff).select("_metadata.file_path")
            )
        run_concurrently(
            update.spark,
            partial(carry_into_star, update, cycle_changes, pending_yields=False),
            partial(update.append, PROCESSED_FEED_FILES, files_df),
        )
        if until:
            update.marks["cycled_until"] = to_naive_utc(until).isoformat()


def _find_unprocessed_files(update: Transaction, source: SourceTables) -> DataFrame:
    """Return the files that are not yet fully processed, each with its ``feed`` name."""
    update.ensure(PROCESSED_FEED_FILES)
    metadata_columns = [f"_metadata.{name}" for name in PROCESSED_FEED_FILES.columns]
    feed_files_df = union_all(
        prepend_literal_columns(
            source.feed_files(entity).select(*metadata_columns), feed=entity.feed
        )
        for entity in STAR_FEEDS
    )
    return null_safe_anti_join(feed_files_df, update.read(PROCESSED_FEED_FILES))


def _read_changes(files_df: DataFrame, source: SourceTables) -> dict[Entity, DataFrame]:
    paths_by_feed = defaultdict(list)
    for feed, uri in files_df.select("feed", "file_path").collect():
        paths_by_feed[feed].append(path_of_uri(uri))
    return {
        entity: source.changes(entity, paths_by_feed[entity.feed])
        for entity in STAR_FEEDS
        if entity.feed in paths_by_feed
    }


def _merge_feed(
    update: Transaction, entity: Entity, changes: DataFrame
) -> TableDelta | None:
    """Merge one feed into its raw table and return the delta, or None if it has no new changes."""
    applied_table = APPLIED_CHANGES[entity]
    update.ensure(applied_table)
    range_filter = build_id_range_filter(changes, entity.id)
    unapplied_df = get_unapplied_changes(
        changes, update.read(applied_table).filter(range_filter), entity.id
    )
    unapplied_df = materialize(unapplied_df, "changes")
    if unapplied_df.isEmpty():
        return None
    changed_keys = KeySet(unapplied_df.select(entity.id))
    before_df = update.read(RAW[entity])
    upserts_df = unapplied_df.filter(is_insert()).select(*entity.columns)
    run_concurrently(
        update.spark,
        partial(
            replace_keys, update, RAW[entity], changed_keys, upserts_df, range_filter
        ),
        partial(
            replace_keys,
            update,
            applied_table,
            changed_keys,
            unapplied_df,
            range_filter,
        ),
    )
    return TableDelta(
        before_df, changed_keys.matching(before_df.filter(range_filter)), upserts_df
    )
