"""Analyses of daily attendance, the largest table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.bitsets import (
    WORD_SIZE,
    bit_mask,
    count_set_bits_from,
    word_index,
)
from crewmart.functions.dates import month_start
from crewmart.functions.rules import is_absent, is_present
from crewmart.operators.joins import LookupTable, find_hot_key_candidates
from crewmart.plans.common import get_employee_departments
from crewmart.storage.scratch import materialize

# 2^14 registers give a HyperLogLog sketch a standard error below one percent.
_SKETCH_BITS = 14

# The grains of a cube over department and month, indexed by grouping id.
_GRAINS = ["DEPARTMENT_MONTH", "DEPARTMENT", "MONTH", "TOTAL"]


def absence_spells(attendance: DataFrame) -> DataFrame:
    """Find each employee's runs of consecutive days on which every record is an absence.

    Days without a record, such as weekends, do not break a run. Records are first aggregated into
    bitmaps with one bit per day, so the window holds one row per 64 days regardless of record count.
    """
    epoch_day = F.unix_date("attendance_date")
    bitmaps = (
        attendance.filter(F.col("employee_id").isNotNull() & epoch_day.isNotNull())
        .groupBy("employee_id", word_index(epoch_day).alias("word"))
        .agg(
            F.bit_or(bit_mask(epoch_day)).alias("recorded"),
            F.bit_or(F.when(is_absent(), 0).otherwise(bit_mask(epoch_day))).alias(
                "attended"
            ),
        )
    )
    cumulative_window = Window.partitionBy("employee_id").orderBy("word")
    bit_index = F.col("place")
    absent_days = (
        bitmaps.withColumn(
            "attended_days", F.sum(F.bit_count("attended")).over(cumulative_window)
        )
        .withColumn("absent", F.col("recorded").bitwiseXOR(F.col("attended")))
        .filter(F.col("absent") != 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1))))
        .filter(F.bit_get("absent", bit_index) == 1)
    )
    # Gaps and islands: all days in a spell have the same number of preceding attended days.
    spell_id = F.col("attended_days") - count_set_bits_from(
        F.col("attended"), bit_index
    )
    date = F.date_from_unix_date(F.col("word") * WORD_SIZE + bit_index)
    return (
        absent_days.groupBy("employee_id", spell_id.alias("spell"))
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count("*").alias("absent_days"),
        )
        .drop("spell")
    )


def monthly_headcount(attendance: DataFrame, employee: DataFrame) -> DataFrame:
    """Estimate distinct employees present per department and month, with subtotals and a total.

    One sketch is built per department and month. The totals merge those sketches, so an employee
    in several groups is counted once without another pass over the records.
    """
    present = (
        attendance.filter(is_present() & F.col("attendance_date").isNotNull())
        .select("employee_id", month_start("attendance_date").alias("attendance_month"))
        .distinct()
    )
    return (
        present.join(get_employee_departments(employee), "employee_id")
        .groupBy("department", "attendance_month")
        .agg(F.hll_sketch_agg("employee_id", _SKETCH_BITS).alias("sketch"))
        .cube("department", "attendance_month")
        .agg(
            F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("present_employees"),
        )
        .select("grain", "department", "attendance_month", "present_employees")
    )


def hours_quantiles(
    attendance: DataFrame,
    employee: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute quantiles of daily working hours per department.

    Hours have fewer than 20,000 possible values, so a histogram is as compact and mergeable as a
    sketch while giving exact quantiles.
    """
    records_with_hours = attendance.filter(F.col("working_hours").isNotNull())
    histogram = (
        LookupTable(get_employee_departments(employee), "employee_id")
        .join_to(
            records_with_hours.select("attendance_id", "employee_id", "working_hours")
        )
        .groupBy("department", "working_hours")
        .agg(F.count("*").alias("records"))
    )
    department_window = Window.partitionBy("department")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("records").over(
                department_window.orderBy("working_hours")
            ),
            "value_count": F.sum("records").over(department_window),
        }
    )

    def build_quantile_expr(percentile: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("value_count") * percentile
        return F.min(F.when(reaches_percentile, F.col("working_hours"))).alias(
            f"hours_p{percentile}"
        )

    return cumulative_counts.groupBy("department", "value_count").agg(
        *map(build_quantile_expr, percentiles)
    )


def find_heavy_hitter_employees(attendance: DataFrame, min_share: float) -> DataFrame:
    """Find the employee ids that account for at least ``min_share`` of records with a non-null id.

    A fixed-size sketch finds the candidates, and a second pass counts only those. Neither pass
    shuffles more than a few hundred rows per task.
    """
    employee_id = F.col("employee_id")
    records = attendance.filter(employee_id.isNotNull())
    candidates = find_hot_key_candidates(records, "employee_id", min_share / 2)
    # Non-candidate ids are grouped under null so that they still count toward the total.
    counts = materialize(
        records.groupBy(
            F.when(employee_id.isin(candidates), employee_id).alias("employee_id")
        ).agg(F.count("*").alias("estimated_rows")),
        "badges",
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(
        employee_id.isNotNull()
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
