"""Jobs that incrementally update warehouse tables from the change feeds.

The first run bootstraps the warehouse from the source tables. Later runs on the same warehouse
process only new changes, and restarting after an interruption neither loses nor duplicates data.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.schemas import ALERT, ATTENDANCE, EMPLOYEE, REVIEW, Entity
from crewmart.sources.tables import SourceTables
from crewmart.storage.rewrite import import_external_files
from crewmart.storage.store import Table
from crewmart.streaming import feeds
from crewmart.warehouse import star
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.growth import compare_row_counts
from crewmart.warehouse.layout import (
    ATTRITION_RISK,
    CHANGE_ACTIVITY,
    DEPT_PERFORMANCE,
    DIM_EMPLOYEE,
    MONTHLY_ATTENDANCE,
    RAW,
    STANDARD_REPORTS,
    STAR_TABLES,
    TOP_ALERT,
)
from crewmart.warehouse.merging import STAR_FEEDS, merge_changes, run_cycle
from crewmart.warehouse.restating import restate, read_restatement_log
from crewmart.warehouse.setup import prepare_warehouse

FIRST_CYCLE_END = datetime.datetime(2025, 4, 8)


def new_changes_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Apply all four feeds to the raw tables, star schema and materialized reports together.

    The other jobs in this module each run a subset of this work. Returns the row count of each
    table that can change, before and after the run.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(
        source, warehouse_dir, [*STAR_TABLES, *STANDARD_REPORTS]
    )
    initial_snapshot = warehouse.snapshot()
    feeds.sync_warehouse(warehouse, source)
    return compare_row_counts(initial_snapshot, warehouse.snapshot())


def restate_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Sync all feeds, then restate the facts whose source records were updated or deleted.

    Fact loads are append-only, so they ignore these changes. Returns the restatement log: each
    restated ID with its fact count and total hours or score, before and after.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(
        source, warehouse_dir, [*STAR_TABLES, *STANDARD_REPORTS]
    )
    feeds.sync_warehouse(warehouse, source)
    with warehouse.update() as txn:
        restate(txn, {fact.entity: source.changes(fact.entity) for fact in star.FACTS})
    return read_restatement_log(warehouse.snapshot())


def merge_attendance_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the raw attendance table and return it."""
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, [RAW[ATTENDANCE]])
    with warehouse.update() as txn:
        merge_changes(txn, {ATTENDANCE: source.changes(ATTENDANCE)})
        import_external_files(txn, RAW[ATTENDANCE])
    return warehouse.read(RAW[ATTENDANCE])


def stream_dim_employee(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Upsert employees into the dimension (SCD Type 1), preserving existing surrogate keys."""
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, [DIM_EMPLOYEE])
    feeds.sync_employee_dimension(warehouse, source)
    return warehouse.read(DIM_EMPLOYEE)


def stream_fact_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Append new attendance records to the fact table exactly once, and return the added rows."""
    return _stream_fact_table(spark, data_dir, warehouse_dir, star.ATTENDANCE_FACT)


def stream_fact_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Append new reviews to the fact table exactly once, and return the added rows."""
    return _stream_fact_table(spark, data_dir, warehouse_dir, star.REVIEW_FACT)


def stream_core_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Load the star schema with changes from its three feeds since the last run.

    Returns every new record with its arrival cycle and load cycle.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, STAR_TABLES)
    feeds.sync_star(warehouse, source, STAR_FEEDS)
    return star.read_cycle_log(warehouse.snapshot())


def incremental_core_cycle(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    cut_off: datetime.datetime = FIRST_CYCLE_END,
) -> DataFrame:
    """Load the star schema in two cycles: before ``cut_off``, then from ``cut_off`` onward.

    Dimensions load first. Returns every new record with its arrival cycle and load cycle. The load
    cycle is later if the record was deferred because its employee arrived late.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, STAR_TABLES)
    run_cycle(warehouse, source, until=cut_off)
    run_cycle(warehouse, source)
    return star.read_cycle_log(warehouse.snapshot())


def refresh_dept_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Refresh the materialized department report from employee and review changes."""
    return _refresh_report(
        spark, data_dir, warehouse_dir, DEPT_PERFORMANCE, [EMPLOYEE, REVIEW]
    )


def refresh_attrition_risk(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Refresh the materialized attrition risk report from employee and alert changes."""
    return _refresh_report(
        spark, data_dir, warehouse_dir, ATTRITION_RISK, [EMPLOYEE, ALERT]
    )


def stream_attendance_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Refresh the monthly attendance report, handling late-arriving, updated and deleted records."""
    return _refresh_report(
        spark, data_dir, warehouse_dir, MONTHLY_ATTENDANCE, [ATTENDANCE]
    )


def stream_top_alert(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Refresh each employee's top alert, re-ranking when it is removed or its score drops."""
    return _refresh_report(spark, data_dir, warehouse_dir, TOP_ALERT, [ALERT])


def stream_change_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Count hourly inserts, updates and deletes per feed, including late-arriving changes."""
    warehouse = open_warehouse(spark, warehouse_dir)
    feeds.monitor_feeds(warehouse, SourceTables(spark, data_dir))
    return warehouse.read(CHANGE_ACTIVITY)


def _stream_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir, fact: star.FactSpec
) -> DataFrame:
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, [fact.table])
    feeds.sync_star(warehouse, source, [fact.entity])
    return star.read_appended_facts(warehouse.snapshot(), fact)


def _refresh_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir,
    report: Table,
    entities: Sequence[Entity],
) -> DataFrame:
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, [report])
    feeds.keep_reports_current(warehouse, source, entities)
    return warehouse.read(report)
