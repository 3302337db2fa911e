"""Materialized reports and their incremental refresh from raw table changes.

After a refresh, a report always matches a full recomputation from the current raw tables.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.frames import compute_net_totals, union_all
from crewmart.operators.joins import null_safe_semi_join
from crewmart.operators.key_set import KeySet
from crewmart.plans import marts
from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW, Entity
from crewmart.session import run_concurrently
from crewmart.storage.rewrite import replace_keys
from crewmart.storage.scratch import materialize
from crewmart.storage.store import Snapshot, Table, Transaction
from crewmart.warehouse.layout import (
    ATTRITION_RISK,
    DEPT_PERFORMANCE,
    MONTHLY_ATTENDANCE,
    RAW,
    TOP_ALERT,
)

RawReader = Callable[[Entity], DataFrame]


@dataclass(frozen=True)
class TableDelta:
    """A change to one raw table: its previous state and the rows removed and added."""

    before: DataFrame
    removed: DataFrame
    added: DataFrame

    def touched(self, column: str) -> DataFrame:
        """Return the values of ``column`` from both the removed and the added rows."""
        return self.removed.select(column).union(self.added.select(column))


TableDeltas = Mapping[Entity, TableDelta]


@dataclass(frozen=True)
class MaterializedReport:
    table: Table
    define: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    refresh: Callable[[Transaction, TableDeltas], None]


def build_report(update: Transaction, report: MaterializedReport) -> None:
    """Compute a report in full from the raw tables, overwriting any previous version."""
    update.replace(
        report.table, report.define(*map(_make_raw_reader(update), report.inputs))
    )
    update.marks.pop(f"{report.table.name}.stale", None)


def refresh_reports(update: Transaction, deltas: TableDeltas) -> None:
    """Incrementally refresh the materialized reports affected by ``deltas`` and rebuild stale ones."""
    refresh_tasks = []
    for report in MATERIALIZED_REPORTS:
        input_deltas = {
            entity: deltas[entity] for entity in report.inputs if entity in deltas
        }
        if is_stale(update, report.table):
            refresh_tasks.append(partial(build_report, update, report))
        elif input_deltas and update.has(report.table):
            refresh_tasks.append(partial(report.refresh, update, input_deltas))
    run_concurrently(update.spark, *refresh_tasks)


def mark_stale(update: Transaction, deltas: TableDeltas) -> None:
    """Mark affected materialized reports as stale, so their next refresh is a full rebuild."""
    for report in MATERIALIZED_REPORTS:
        if update.has(report.table) and deltas.keys() & set(report.inputs):
            update.marks[f"{report.table.name}.stale"] = True


def is_stale(snapshot: Snapshot, table: Table) -> bool:
    return f"{table.name}.stale" in snapshot.marks


def _refresh_dept_performance(update: Transaction, deltas: TableDeltas) -> None:
    """Subtract the affected employees' previous contributions and add their current ones.

    A transfer therefore updates both departments without re-aggregating either. A change to the
    department table triggers a full rebuild.
    """
    read_current = _make_raw_reader(update)
    read_previous = _make_pre_change_reader(update, deltas)
    if DEPARTMENT in deltas:
        report_df = marts.dept_performance(
            read_current(DEPARTMENT), read_current(EMPLOYEE), read_current(REVIEW)
        )
        update.replace(DEPT_PERFORMANCE, report_df)
        return
    employee_ids_df = _materialize_distinct_keys(
        delta.touched("employee_id") for delta in deltas.values()
    )

    def compute_contribution(read: RawReader) -> DataFrame:
        employee_df, reviews_df = (
            null_safe_semi_join(read(entity), employee_ids_df)
            for entity in (EMPLOYEE, REVIEW)
        )
        return marts.performance_totals(read(DEPARTMENT), employee_df, reviews_df)

    existing_df = update.read(DEPT_PERFORMANCE, tracking=True).drop("avg_score")
    totals_df = compute_net_totals(
        ["department_name"],
        [existing_df, compute_contribution(read_current)],
        [compute_contribution(read_previous)],
    )
    update.replace(DEPT_PERFORMANCE, marts.with_average_score(totals_df))


def _refresh_attrition_risk(update: Transaction, deltas: TableDeltas) -> None:
    """Recompute the rows for changed alerts and for alerts that belong to changed employees."""
    read_current = _make_raw_reader(update)
    alert_id_dfs = [deltas[ALERT].touched("alert_id")] if ALERT in deltas else []
    if EMPLOYEE in deltas:
        employee_ids_df = _materialize_distinct_keys(
            [deltas[EMPLOYEE].touched("employee_id")]
        )
        alert_id_dfs.append(
            null_safe_semi_join(read_current(ALERT), employee_ids_df).select("alert_id")
        )
    affected_ids_df = _materialize_distinct_keys(alert_id_dfs)
    refreshed_df = marts.attrition_risk(
        read_current(EMPLOYEE),
        null_safe_semi_join(read_current(ALERT), affected_ids_df),
    )
    replace_keys(update, ATTRITION_RISK, affected_ids_df, refreshed_df)


def _refresh_monthly_attendance(update: Transaction, deltas: TableDeltas) -> None:
    """Adjust sums and counts for the affected months, and delete months with no records left."""
    added_totals, removed_totals = [], []
    if ATTENDANCE in deltas:
        employee_df = update.read(RAW[EMPLOYEE])
        added_totals.append(marts.trend_totals(deltas[ATTENDANCE].added, employee_df))
        removed_totals.append(
            marts.trend_totals(deltas[ATTENDANCE].removed, employee_df)
        )
    if EMPLOYEE in deltas:
        employee_ids_df = _materialize_distinct_keys(
            [deltas[EMPLOYEE].touched("employee_id")]
        )
        attendance_df = null_safe_semi_join(
            _make_pre_change_reader(update, deltas)(ATTENDANCE), employee_ids_df
        )
        added_totals.append(marts.trend_totals(attendance_df, deltas[EMPLOYEE].added))
        removed_totals.append(
            marts.trend_totals(attendance_df, deltas[EMPLOYEE].removed)
        )
    net_changes_df = materialize(
        compute_net_totals(marts.TREND_KEYS, added_totals, removed_totals), "shifts"
    )

    affected_keys = KeySet(net_changes_df.select(*marts.TREND_KEYS))
    existing_df = affected_keys.matching(update.read(MONTHLY_ATTENDANCE, tracking=True))
    totals_df = compute_net_totals(
        marts.TREND_KEYS, [net_changes_df, existing_df.select(*net_changes_df.columns)]
    )
    refreshed_df = marts.with_trend_rates(
        totals_df.filter(F.col("attendance_rows") > 0)
    )
    replace_keys(update, MONTHLY_ATTENDANCE, affected_keys, refreshed_df)


def _refresh_top_alert(update: Transaction, deltas: TableDeltas) -> None:
    """Recompute the top alert for each affected employee from their current alerts."""
    employee_ids_df = _materialize_distinct_keys([deltas[ALERT].touched("employee_id")])
    alerts_df = null_safe_semi_join(update.read(RAW[ALERT]), employee_ids_df)
    replace_keys(update, TOP_ALERT, employee_ids_df, marts.top_alert(alerts_df))


def _make_raw_reader(update: Transaction) -> RawReader:
    return lambda entity: update.read(RAW[entity])


def _make_pre_change_reader(update: Transaction, deltas: TableDeltas) -> RawReader:
    read_current = _make_raw_reader(update)
    return lambda entity: (
        deltas[entity].before if entity in deltas else read_current(entity)
    )


def _materialize_distinct_keys(key_dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the distinct keys, so a small set can filter tables without shuffling them."""
    return materialize(union_all(key_dfs).distinct(), "touched")


def _build_monthly_attendance(attendance: DataFrame, employee: DataFrame) -> DataFrame:
    return marts.with_trend_rates(marts.trend_totals(attendance, employee))


MATERIALIZED_REPORTS = (
    MaterializedReport(
        DEPT_PERFORMANCE,
        marts.dept_performance,
        (DEPARTMENT, EMPLOYEE, REVIEW),
        _refresh_dept_performance,
    ),
    MaterializedReport(
        ATTRITION_RISK, marts.attrition_risk, (EMPLOYEE, ALERT), _refresh_attrition_risk
    ),
    MaterializedReport(
        MONTHLY_ATTENDANCE,
        _build_monthly_attendance,
        (ATTENDANCE, EMPLOYEE),
        _refresh_monthly_attendance,
    ),
    MaterializedReport(TOP_ALERT, marts.top_alert, (ALERT,), _refresh_top_alert),
)
