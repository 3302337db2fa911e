"""Select the first, last or next row per key without moving all of a key's rows to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.operators.ranges import with_range_index

_MAX_RANGES = 1024


def nulls_last_sort_key(*columns: Column) -> Column:
    """Build a composite sort key over ``columns``, each ascending with nulls last."""
    return F.struct(*(part for column in columns for part in (column.isNull(), column)))


def first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, using map-side aggregation."""
    return _select_row_per_key(df, key, F.min_by(_non_key_struct(df, key), order_by))


def last_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, using map-side aggregation."""
    return _select_row_per_key(df, key, F.max_by(_non_key_struct(df, key), order_by))


def with_next_value(df: DataFrame, key: str, order_by: str, value: Column) -> DataFrame:
    """Add ``successor``, the ``value`` of the key's next row by ``order_by``, or null if none.

    ``order_by`` must be numeric and unique within a key; ``key``, ``order_by`` and ``value`` must
    be non-null. A window partitioned only by key would sort a hot key in one task, so ``order_by``
    is split into similarly sized ranges. ``lead`` runs within each range, and the last row of a
    range takes the first value of the key's next range.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(4 * num_partitions, _MAX_RANGES)
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(order_by, quantiles, 1 / (4 * num_ranges)))
    )
    bucketed = with_range_index(df, order_by, boundaries)

    first_values = bucketed.groupBy(key, "range").agg(
        F.min_by(value, order_by).alias("head")
    )
    first_in_next_range = F.lead("head").over(Window.partitionBy(key).orderBy("range"))
    next_range_values = first_values.select(
        key, "range", first_in_next_range.alias("next_head")
    )

    next_in_range = F.lead(value).over(
        Window.partitionBy(key, "range").orderBy(order_by)
    )
    return (
        bucketed.withColumn("successor", next_in_range)
        .join(next_range_values, [key, "range"])
        .select(*df.columns, F.coalesce("successor", "next_head").alias("successor"))
    )


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in df.columns if name != key))


def _select_row_per_key(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    return df.groupBy(key).agg(agg_expr.alias("picked")).select(key, "picked.*")
