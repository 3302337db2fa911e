"""Sums and means of scores and hours that are exact at any table size."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_sum(column: str) -> Column:
    return F.expr(exact_sum_sql(column))


def exact_sum_sql(column: str) -> str:
    """Build SQL that sums scores or hours as decimal(18,2).

    Spark widens a sum's precision by 10 digits, so a decimal(4,2) sum can overflow on a large
    table. Precision 18 is the highest that Spark still sums using plain 64-bit integers.
    """
    return f"sum(CAST({column} AS DECIMAL(8, 2)))"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Return the mean of scores or hours as a double, independent of row order."""
    return safe_divide(exact_sum(column), F.count(column))


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy ``condition``."""
    return safe_divide(F.count_if(condition), F.count("*"))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is zero.

    Decimal division already rounds, so double rounding could turn 4.4499999 into 4.5. Integer
    division truncates to ``scale + 1`` decimal places instead, so the result is rounded only once.
    """
    digits = scale + 1
    truncated = F.call_function(
        "div", numerator * 10**digits, F.nullif(denominator, F.lit(0))
    )
    return (truncated * F.lit(Decimal(1).scaleb(-digits))).cast(
        DecimalType(precision, scale)
    )


def rounded_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Build the SQL equivalent of ``rounded_ratio`` for use in view definitions."""
    digits = scale + 1
    truncated_sql = f"({numerator}) * {10**digits} div nullif({denominator}, 0)"
    return f"CAST(({truncated_sql}) * {Decimal(1).scaleb(-digits)} AS DECIMAL({precision}, {scale}))"
