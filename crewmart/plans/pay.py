"""Salary reports. Each applies role-based masking before reading salaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.numbers import safe_divide
from crewmart.functions.rules import is_active
from crewmart.operators.joins import join_summary
from crewmart.plans.access import mask_for_role

HIGH_SALARY = 100_000

# This width limits each band to 100,000 distinct salaries and the number of bands to 200,000.
_SALARY_BAND_WIDTH = 1_000


def salary_report(employee: DataFrame, role: str) -> DataFrame:
    """Return the count, total and maximum of salaries per department."""
    return (
        mask_for_role(employee, role)
        .groupBy("department")
        .agg(
            F.count("*").alias("employee_rows"),
            F.count("salary").alias("salary_rows"),
            F.count_if(F.col("salary") >= HIGH_SALARY).alias("high_paid_rows"),
            F.sum("salary").alias("total_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def salary_position(employee: DataFrame, role: str) -> DataFrame:
    """Compare each active employee's salary with those of peers with the same job title."""
    active_salaries = (
        mask_for_role(employee, role)
        .filter(is_active() & F.col("salary").isNotNull())
        .select("employee_id", "designation", "salary")
        .distinct()
    )
    ranked_salaries = _rank_salaries(active_salaries)

    def salary_at(position: Column) -> Column:
        return F.max(F.when(F.col("paid_less") <= F.floor(position), F.col("salary")))

    peer_count = F.col("peer_count")
    median = (salary_at((peer_count - 1) / 2) + salary_at(peer_count / 2)) / 2
    medians = ranked_salaries.groupBy("designation").agg(
        median.cast("double").alias("median_salary")
    )
    salary_stats = join_summary(ranked_salaries, medians, ["designation"])
    return join_summary(
        active_salaries, salary_stats, ["designation", "salary"]
    ).select(
        *active_salaries.columns,
        "peer_count",
        "median_salary",
        safe_divide(F.col("paid_less"), peer_count).alias("share_paid_less"),
    )


def _rank_salaries(salaries: DataFrame) -> DataFrame:
    """Return each distinct salary per job title with ``paid_less`` and ``peer_count``.

    The cumulative count is computed within salary bands and then across bands, so window
    partitions stay bounded regardless of how many employees share a title.
    """
    salary_counts = (
        salaries.groupBy("designation", "salary")
        .agg(F.count("*").alias("earners"))
        .withColumn("band", F.floor(F.col("salary") / _SALARY_BAND_WIDTH))
    )
    title_window = Window.partitionBy("designation")
    earners = F.sum("earners")
    band_counts = (
        salary_counts.groupBy("designation", "band")
        .agg(earners.alias("earners"))
        .select(
            "designation",
            "band",
            (earners.over(title_window.orderBy("band")) - F.col("earners")).alias(
                "in_lower_bands"
            ),
            earners.over(title_window).alias("peer_count"),
        )
    )
    running_count = earners.over(
        Window.partitionBy("designation", "band").orderBy("salary")
    )
    ranked_in_band = salary_counts.withColumn(
        "lower_in_band", running_count - F.col("earners")
    )
    return join_summary(ranked_in_band, band_counts, ["designation", "band"]).select(
        "designation",
        "salary",
        "peer_count",
        (F.col("in_lower_bands") + F.col("lower_in_band")).alias("paid_less"),
    )
