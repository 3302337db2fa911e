"""Daily department membership, reconstructed from the employee change feed.

An employee's end-of-day state comes from the change with the highest ``change_id`` made on or
before that day. Employees with no such change fall back to their rows in the employee table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.dates import month_start
from crewmart.functions.numbers import exact_sum
from crewmart.functions.rules import is_active
from crewmart.operators.changes import is_insert
from crewmart.operators.frames import union_all
from crewmart.operators.joins import join_summary
from crewmart.plans.common import get_employee_departments
from crewmart.storage.scratch import materialize


def daily_states(changes: DataFrame) -> DataFrame:
    """Return each employee's ``closing`` state for every ``day`` on which they have a change.

    ``opening`` is the previous state (null on the first change date) and ``next_day`` is the next
    change date. Changes are aggregated first, so window partitions hold at most one row per day.
    """
    state = F.struct(
        "change_id",
        is_insert().alias("exists"),
        (is_insert() & is_active()).alias("is_member"),
        "department",
    )
    window = Window.partitionBy("employee_id").orderBy("day")
    return (
        changes.groupBy("employee_id", F.col("changed_at").cast("date").alias("day"))
        .agg(F.max(state).alias("latest"))
        .withColumn("closing", F.max("latest").over(window))
        .select(
            "employee_id",
            "day",
            F.lag("closing").over(window).alias("opening"),
            "closing",
            F.lead("day").over(window).alias("next_day"),
        )
    )


def headcount_movement(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Return opening and closing active headcount and movements per department and change date.

    Only employees with a change on a given day are compared. Headcounts are running sums of their
    movements, which avoids replicating the employee table for every day.
    """
    members = get_employee_departments(employee.filter(is_active()))
    movements = _count_department_movements(
        members, materialize(daily_states(changes), "states")
    )
    movement_columns = ["joiners", "transfers_in", "leavers", "transfers_out"]
    # Baseline rows get a null day, so they sort first within their department.
    baseline = members.groupBy("department").agg(F.count("*").alias("joiners"))
    metrics = materialize(
        union_all([movements, baseline], fill_missing=True), "movements"
    )

    change_dates = changes.agg(F.collect_set(F.col("changed_at").cast("date"))).scalar()
    date_spine = (
        metrics.select("department").distinct().withColumn("days", change_dates)
    )
    date_spine = date_spine.select("department", F.explode("days").alias("day"))
    delta = (
        F.col("joiners")
        + F.col("transfers_in")
        - F.col("leavers")
        - F.col("transfers_out")
    )
    return (
        union_all([metrics, date_spine], fill_missing=True)
        .groupBy("department", "day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in movement_columns))
        .withColumn(
            "closing",
            F.sum(delta).over(Window.partitionBy("department").orderBy("day")),
        )
        .select(
            F.col("day").alias("snapshot_date"),
            "department",
            (F.col("closing") - delta).alias("opening_headcount"),
            *movement_columns,
            F.col("closing").alias("closing_headcount"),
        )
        .filter(F.col("snapshot_date").isNotNull())
        .filter(F.greatest("opening_headcount", "closing_headcount") > 0)
    )


def attendance_by_historical_and_current_department(
    attendance: DataFrame, employee: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly record counts and hours by both point-in-time and current department."""
    day = F.col("attendance_date")
    # Membership is constant before the first change, so pre-aggregate those dates by month.
    first_change = changes.agg(F.min("changed_at").cast("date")).scalar()
    as_of = F.when(day >= F.col("first_change"), day).otherwise(
        month_start("attendance_date")
    )
    attendance_totals = (
        attendance.dropna(subset=["employee_id", "attendance_date"])
        .withColumn("first_change", first_change)
        .groupBy("employee_id", as_of.alias("as_of"))
        .agg(F.count("*").alias("records"), exact_sum("working_hours").alias("hours"))
    )
    is_current = F.col("next_day").isNull()
    has_started = F.col("day").isNull() | (F.col("day") <= F.col("as_of"))
    was_effective = has_started & (is_current | (F.col("as_of") < F.col("next_day")))
    metrics = []
    for suffix, condition in {"then": was_effective, "now": is_current}.items():
        metrics += [
            F.zeroifnull(F.sum(F.when(condition, F.col("records")))).alias(
                f"records_{suffix}"
            ),
            F.sum(F.when(condition, F.col("hours")))
            .cast("decimal(18,2)")
            .alias(f"hours_{suffix}"),
        ]
    return (
        attendance_totals.join(
            _build_department_intervals(employee, changes), "employee_id"
        )
        .filter(was_effective | is_current)
        .groupBy("department", month_start("as_of").alias("attendance_month"))
        .agg(*metrics)
    )


def _count_department_movements(members: DataFrame, states: DataFrame) -> DataFrame:
    """Count joiners, leavers and transfers per department and day from membership changes."""
    is_first = F.col("opening").isNull()

    def get_members(state_column: str) -> DataFrame:
        active_states = states.filter(f"{state_column}.is_member")
        return active_states.select("employee_id", "day", f"{state_column}.department")

    baseline = members.join(
        states.filter(is_first).select("employee_id", "day"), "employee_id"
    )
    opening_members = (
        get_members("opening").unionByName(baseline).withColumn("was", F.lit(True))
    )
    closing_members = get_members("closing").withColumn("was", F.lit(False))
    department_membership = (
        opening_members.unionByName(closing_members)
        .groupBy("employee_id", "day", "department")
        .agg(F.bool_or("was").alias("was"), F.bool_or(~F.col("was")).alias("is"))
    )
    overall_membership = department_membership.groupBy("employee_id", "day").agg(
        F.bool_or("was").alias("was_anywhere"), F.bool_or("is").alias("is_anywhere")
    )
    return (
        join_summary(department_membership, overall_membership, ["employee_id", "day"])
        .groupBy("day", "department")
        .agg(
            F.count_if(~F.col("was_anywhere")).alias("joiners"),
            F.count_if(~F.col("was") & F.col("was_anywhere")).alias("transfers_in"),
            F.count_if(~F.col("is_anywhere")).alias("leavers"),
            F.count_if(~F.col("is") & F.col("is_anywhere")).alias("transfers_out"),
        )
    )


def _build_department_intervals(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each employee's department intervals as ``[day, next_day)``. Null means unbounded."""
    states = materialize(daily_states(changes), "states")
    first_states = states.filter(F.col("opening").isNull())
    initial_intervals = get_employee_departments(employee).join(
        first_states.select("employee_id", F.col("day").alias("next_day")),
        "employee_id",
        "left",
    )
    change_intervals = states.filter("closing.exists").select(
        "employee_id", "closing.department", "day", "next_day"
    )
    return union_all([change_intervals, initial_intervals], fill_missing=True)
