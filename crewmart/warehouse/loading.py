"""Load each staged file into the warehouse exactly once, tracking loaded and rejected records."""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.dates import moment
from crewmart.operators.frames import (
    prepend_literal_columns,
    create_literal_df,
    union_all,
)
from crewmart.operators.joins import anti_join_small_batch, null_safe_semi_join
from crewmart.operators.ranges import build_id_range_filter
from crewmart.operators.ranking import first_per_key, last_per_key
from crewmart.plans import deliveries, metadata
from crewmart.schemas import DEPARTMENT, EMPLOYEE, Entity
from crewmart.session import run_concurrently
from crewmart.sources.loads import (
    DOCUMENTS_TARGET,
    EXPORTED_REVIEWS_TARGET,
    LoadSpec,
    OnError,
)
from crewmart.sources.records import is_bad
from crewmart.sources.stage import Stage
from crewmart.storage.files import Folder, escape_glob
from crewmart.storage.rewrite import replace_keys
from crewmart.storage.scratch import materialize, new_scratch_path
from crewmart.storage.store import Snapshot, Table, Transaction
from crewmart.warehouse import star
from crewmart.warehouse.layout import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    LANDED_DOCUMENTS,
    LANDED_REVIEWS,
    LOAD_HISTORY,
    QUARANTINE,
    RAW,
    UNPACKED_DOCUMENTS,
)
from crewmart.warehouse.reports import TableDelta, refresh_reports

TARGET_TABLES = {
    **{entity.label: table for entity, table in RAW.items()},
    DOCUMENTS_TARGET: LANDED_DOCUMENTS,
    EXPORTED_REVIEWS_TARGET: LANDED_REVIEWS,
}


def load_files(
    update: Transaction,
    stage: Stage,
    files: DataFrame,
    loads: Sequence[LoadSpec],
    now: datetime.datetime | None = None,
) -> None:
    """Run ``loads`` on the staged ``files`` that are not yet in the load history.

    Valid records go to the target table and invalid ones to quarantine. Each file is logged in the
    load history with timestamp ``now``. Documents are matched to employees regardless of arrival
    order. New records also propagate to the star schema and materialized reports, if they exist.
    """
    now = now or datetime.datetime.now(datetime.timezone.utc)
    target_tables = [TARGET_TABLES[load.target] for load in loads]
    history_df = (
        update.read(LOAD_HISTORY, tracking=True) if update.has(LOAD_HISTORY) else None
    )
    for table in (*target_tables, UNPACKED_DOCUMENTS, LOAD_HISTORY, QUARANTINE):
        update.ensure(table)
    before_dfs = {
        entity: update.read(table)
        for entity, table in RAW.items()
        if table in target_tables
    }
    loaded_dfs: dict[Table, DataFrame] = {}

    def run_load(load: LoadSpec) -> None:
        new_files_df = _find_new_files(update, files, load, history_df)
        if new_files_df is not None:
            loaded_dfs.update(_load(update, stage, new_files_df, load, now))

    run_concurrently(update.spark, *(partial(run_load, load) for load in loads))

    affected_dfs = [
        loaded_dfs[table]
        for table in (UNPACKED_DOCUMENTS, RAW[EMPLOYEE])
        if table in loaded_dfs
    ]
    if affected_dfs:
        employee_ids_df = union_all(df.select("employee_id") for df in affected_dfs)
        # On the initial load every document is new, so there is no need to filter by ID.
        attach_documents(update, None if history_df is None else employee_ids_df)
    added = {
        entity: loaded_dfs[table]
        for entity, table in RAW.items()
        if table in loaded_dfs
    }
    if added:
        deltas = {
            entity: TableDelta(before_dfs[entity], removed=df.limit(0), added=df)
            for entity, df in added.items()
        }
        run_concurrently(
            update.spark,
            partial(_propagate_to_star, update, added),
            partial(refresh_reports, update, deltas),
        )


def attach_documents(
    update: Transaction, employee_ids_df: DataFrame | None = None
) -> None:
    """Attach each employee's latest landed document, unless it is already attached.

    If ``employee_ids_df`` is given, only those employees are updated.
    """
    table = RAW[EMPLOYEE]
    if not all(
        update.has(required) and update.paths(required)
        for required in (table, UNPACKED_DOCUMENTS)
    ):
        return
    documents_df = update.read(UNPACKED_DOCUMENTS)
    range_filter = F.lit(True)
    if employee_ids_df is not None:
        range_filter = build_id_range_filter(employee_ids_df, "employee_id")
        documents_df = null_safe_semi_join(
            documents_df.filter(range_filter), employee_ids_df
        )
    employee_df = update.read(table, tracking=True).filter(range_filter)
    enriched_df = metadata.with_documents(
        employee_df, metadata.get_latest_documents(documents_df)
    )
    enriched_df = materialize(enriched_df, "described")
    changed_ids_df = enriched_df.filter("is_changed").select("employee_id")
    if not changed_ids_df.isEmpty():
        replace_keys(
            update,
            table,
            changed_ids_df,
            null_safe_semi_join(enriched_df, changed_ids_df),
            range_filter,
        )


def read_recorded_history(snapshot: Snapshot) -> DataFrame:
    """Return the history of loads run on this warehouse, excluding imported history."""
    return snapshot.read(LOAD_HISTORY).filter(_is_recorded())


def get_load_request_results(snapshot: Snapshot) -> DataFrame:
    """Return the latest result per file for each on-demand load request."""
    result_columns = ["rows_parsed", "error_count", "rows_loaded", "file_skipped"]
    key_columns = ["request_no", "target_table", "on_error", "file_path"]
    return (
        snapshot.read(LOAD_HISTORY, tracking=True)
        .filter(F.col("request_no").isNotNull())
        .groupBy(*key_columns)
        .agg(F.max_by(F.struct(*result_columns), "loaded_at").alias("outcome"))
        .select(*key_columns, "outcome.*")
    )


def summarize_loads(snapshot: Snapshot, loads: Sequence[LoadSpec]) -> DataFrame:
    """Return file and record counts per load from the history, with zeros if it has no files."""
    targets = [(load.target,) for load in loads]
    totals_df = (
        read_recorded_history(snapshot)
        .groupBy("target_table")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("rows_parsed").alias("rows_parsed"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.sum(F.col("rows_parsed") - F.col("rows_loaded")).alias("rows_rejected"),
        )
    )
    targets_df = create_literal_df(snapshot.spark, {"target_table": "string"}, targets)
    return targets_df.join(totals_df, "target_table", "left").fillna(0)


def _is_recorded() -> Column:
    return F.col("load_status").isNotNull()


def _find_new_files(
    update: Transaction, files: DataFrame, load: LoadSpec, history_df: DataFrame | None
) -> DataFrame | None:
    """Return the unprocessed files matching ``load``, or None if the history shows there are none."""
    matched_df = files.filter(load.rule.matches())
    if history_df is None:
        return matched_df
    processed_df = history_df.filter(F.col("target_table") == load.target)
    # Imported history describes the contents of imported tables and the progress of continuous
    # loaders. It must not block a bulk load into a table that started empty.
    if not (
        load.loader_name or load.target in update.marks.get("delivered_targets", ())
    ):
        processed_df = processed_df.filter(_is_recorded())
    if load.request_no is not None:
        processed_df = processed_df.filter(~F.col("file_skipped").eqNullSafe(True))
    # Anti-join on paths only, so a run with few new files does not shuffle the old files' contents.
    paths_df = materialize(
        anti_join_small_batch(
            matched_df.select("file_path"), processed_df, ["file_path"]
        ),
        "paths",
    )
    return (
        None
        if paths_df.isEmpty()
        else matched_df.join(paths_df, "file_path", "left_semi")
    )


def _load(
    update: Transaction,
    stage: Stage,
    files: DataFrame,
    load: LoadSpec,
    now: datetime.datetime,
) -> dict[Table, DataFrame]:
    """Parse ``files`` once, load the records and return the rows added to each table.

    Validated records are written partitioned by ``kind`` and counted from that output. Unless the
    error policy can skip whole files, the table references the valid partition without a rewrite.
    """
    spark = update.spark
    table = TARGET_TABLES[load.target]
    skip_failed_files = load.on_error is OnError.SKIP_FILE
    parsed_df = load.read(stage, files)
    if not skip_failed_files:
        parsed_df = parsed_df.withColumn(
            "record_text", F.when(is_bad(), F.col("record_text"))
        )
    kind_expr = F.when(is_bad(), "bad")
    if table is LANDED_DOCUMENTS:
        kind_expr = kind_expr.when(F.col("is_element"), "element")
    parsed_df = parsed_df.withColumn("kind", kind_expr.otherwise("good"))
    output_path = (
        new_scratch_path(spark, "checked")
        if skip_failed_files
        else update.new_folder(table)
    )
    parsed_df.write.partitionBy("kind").parquet(output_path)
    records_df = spark.read.schema(parsed_df.schema).parquet(escape_glob(output_path))

    audit_columns = {
        "target_table": F.lit(load.target),
        "loaded_at": moment(now),
        "loader_name": F.lit(load.loader_name),
        "request_no": F.lit(load.request_no),
        "on_error": F.lit(load.on_error.name),
        "file_skipped": F.lit(skip_failed_files) & (F.col("error_count") > 0),
    }
    results_df = deliveries.with_load_result(
        deliveries.count_records_per_file(files, records_df), F.lit(skip_failed_files)
    )
    append_history = partial(
        update.append, LOAD_HISTORY, results_df.withColumns(audit_columns)
    )
    if skip_failed_files:
        records_df = _reject_records_in_failed_files(records_df, append_history())
    loaded_dfs = {}

    def load_partition(kind: str, target: Table) -> None:
        if not Folder(spark, output_path).holds(f"kind={kind}"):
            return
        if skip_failed_files:
            valid_df = records_df.filter((F.col("kind") == kind) & ~is_bad())
            loaded_dfs[target] = update.append(target, valid_df)
        else:
            update.add(target, f"{output_path}/kind={kind}")
            loaded_dfs[target] = update.scan(target, [f"{output_path}/kind={kind}"])

    run_concurrently(
        spark,
        partial(load_partition, "good", table),
        partial(load_partition, "element", UNPACKED_DOCUMENTS),
        partial(_quarantine_records, update, load, files, records_df.filter(is_bad())),
        *([] if skip_failed_files else [append_history]),
    )
    return loaded_dfs


def _quarantine_records(
    update: Transaction, load: LoadSpec, files: DataFrame, bad: DataFrame
) -> None:
    """Quarantine invalid records, replacing any previous entries for reprocessed files."""
    bad = prepend_literal_columns(bad, target_table=load.target)
    if load.request_no is None:
        update.append(QUARANTINE, bad)
    else:
        replace_keys(
            update,
            QUARANTINE,
            prepend_literal_columns(files, target_table=load.target),
            bad,
        )


def _reject_records_in_failed_files(
    records_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Mark valid records in failed files as rejected, so those files are quarantined in full."""
    failed_files_df = results_df.filter("file_skipped").select(
        "file_path", F.lit("FILE_SKIPPED").alias("file_reason")
    )
    return records_df.join(failed_files_df, "file_path", "left").withColumn(
        "reason", F.coalesce("reason", "file_reason")
    )


def _propagate_to_star(update: Transaction, added: Mapping[Entity, DataFrame]) -> None:
    """Load new records into the star schema, deduplicated by ID in file order.

    Keep the last record for employees and the first for all other entities.
    """
    file_order = F.struct("file_path", "position")
    dimension_steps = []
    if DEPARTMENT in added and update.has(DIM_DEPARTMENT):
        dimension_steps.append(partial(star.add_departments, update, added[DEPARTMENT]))
    if EMPLOYEE in added and update.has(DIM_EMPLOYEE):
        latest_df = materialize(
            last_per_key(added[EMPLOYEE], EMPLOYEE.id, file_order), "images"
        )
        dimension_steps.append(partial(star.overwrite_employees, update, latest_df))
    incoming_facts = {
        fact.entity: first_per_key(added[fact.entity], fact.entity.id, file_order)
        for fact in star.FACTS
        if fact.entity in added
    }
    star.load_star_increment(update, dimension_steps, incoming_facts)
