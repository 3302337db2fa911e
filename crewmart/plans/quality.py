"""Checks of what Parquet cannot enforce: unique ids, known parents and complete fact tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.bitsets import bit_mask, word_index
from crewmart.functions.numbers import exact_sum
from crewmart.operators.frames import prepend_literal_columns, union_all
from crewmart.operators.joins import join_summary, null_safe_semi_join
from crewmart.storage.scratch import materialize


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` on more than one row, with how many of those rows differ."""
    repeated = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    # Stored, the ids have a known size. When they are few, no other row is shuffled in full.
    suspects = null_safe_semi_join(rows, materialize(repeated, "repeated"))
    return (
        suspects.groupBy(*rows.columns)
        .count()
        .groupBy(F.col(key).alias("id_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def orphans(
    rows: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Each non-null value of ``column`` that no parent has, with the number of its rows."""
    named = rows.filter(F.col(column).isNotNull())
    used = named.groupBy(column).agg(F.count("*").alias("row_count"))
    known = parents.select(F.col(parent_column).alias(column)).distinct()
    return used.join(known, column, "left_anti")


def summarize_key_integrity(
    rows: DataFrame, key: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """One row on the soundness of a star table.

    It has the extent of the table's own ``key``, the number of rows with a key that is missing
    from its dimension, and the highest review score if the table has scores.
    """
    missing = {
        name: materialize(orphans(rows, name, dimension, name), "orphans")
        for name, dimension in dimensions.items()
    }
    is_orphan = F.lit(False)
    for name, keys in missing.items():
        # The rows themselves are joined only if some of their keys are missing.
        if not keys.isEmpty():
            flags = keys.select(name, F.lit(True).alias(f"{name}_missing"))
            rows = join_summary(rows, flags, [name], "left")
            is_orphan |= F.col(f"{name}_missing")
    score = (
        F.col("performance_score")
        if "performance_score" in rows.columns
        else F.lit(None)
    )
    words = rows.groupBy(word_index(F.col(key))).agg(
        F.count("*").alias("row_count"),
        F.bit_count(F.bit_or(bit_mask(F.col(key)))).alias("distinct_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.count_if(is_orphan).alias("orphan_rows"),
        F.max(score.cast("decimal(3,1)")).alias("max_score"),
    )
    return words.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_keys").alias("distinct_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
        F.sum("orphan_rows").alias("orphan_rows"),
        F.max("max_score").alias("max_score"),
    ).fillna(0, ["row_count", "distinct_keys", "orphan_rows"])


def reconcile_facts(
    sources: Mapping[str, DataFrame], employee: DataFrame, department: DataFrame
) -> DataFrame:
    """For each fact table, named with its raw source: the rows lost and gained by the lookups."""
    names = department.groupBy(F.col("department_name").alias("department")).count()
    fan_out = (
        employee.join(materialize(names, "departments"), "department", "left")
        .groupBy("employee_id")
        .agg((F.count("*") * F.zeroifnull(F.sum("count"))).alias("fan_out"))
    )
    records = F.col("count")
    known = F.col("fan_out").isNotNull()

    def rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, records)))

    def reconcile(source: DataFrame) -> DataFrame:
        per_employee = (
            source.groupBy("employee_id").count().join(fan_out, "employee_id", "left")
        )
        return per_employee.agg(
            F.zeroifnull(F.sum(records)).alias("raw_rows"),
            rows_where(F.col("employee_id").isNull()).alias("null_employee_rows"),
            rows_where(F.col("employee_id").isNotNull() & ~known).alias(
                "unknown_employee_rows"
            ),
            rows_where(F.col("fan_out") == 0).alias("no_department_rows"),
            rows_where(F.col("fan_out") > 0).alias("matched_rows"),
            F.zeroifnull(F.sum(records * F.col("fan_out"))).alias("fact_rows"),
        ).withColumn("extra_rows", F.col("fact_rows") - F.col("matched_rows"))

    return union_all(
        prepend_literal_columns(reconcile(rows), fact_table=name)
        for name, rows in sources.items()
    )


def find_attendance_conflicts(attendance: DataFrame) -> DataFrame:
    """Employee days with two or more different attendance records. Exact repeats count once."""
    day = ["employee_id", "attendance_date"]
    crowded = (
        attendance.dropna(subset=day).groupBy(*day).count().filter(F.col("count") > 1)
    )
    return (
        null_safe_semi_join(attendance, materialize(crowded.select(*day), "days"))
        .distinct()
        .groupBy(*day)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("attendance_status").alias("status_count"),
            exact_sum("working_hours").alias("total_hours"),
            F.min("attendance_id").alias("first_attendance_id"),
            F.max("attendance_id").alias("last_attendance_id"),
        )
        .filter(F.col("record_count") > 1)
    )
