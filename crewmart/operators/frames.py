"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_empty_df(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, schema: dict[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small literal DataFrame (e.g. labels or model weights) without Python workers."""
    if not rows:
        return create_empty_df(spark, schema)

    def to_struct(row: tuple) -> Column:
        fields = zip(schema.items(), row, strict=True)
        return F.struct(
            *(F.lit(value).cast(dtype).alias(name) for (name, dtype), value in fields)
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows)))
    )


def prepend_literal_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend constant columns that identify each branch of a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, preventing Spark from re-evaluating them in downstream filters."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased))))


def row_count(df: DataFrame, **labels: str) -> DataFrame:
    """Return one row with the labels and ``row_count``, which is 0 for an empty input."""
    return prepend_literal_columns(df.agg(F.count("*").alias("row_count")), **labels)


def compute_net_totals(
    keys: Sequence[str],
    to_add: Sequence[DataFrame],
    to_subtract: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add and subtract aggregates by ``keys``. All other columns must be additive measures."""
    measures = [name for name in to_add[0].columns if name not in keys]
    negated = [
        df.withColumns({name: -F.col(name) for name in measures}) for df in to_subtract
    ]
    sums = [F.sum(name).alias(name) for name in measures]
    return union_all([*to_add, *negated]).groupBy(*keys).agg(*sums)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, which must be at least 1.

    Large counts are split into chunks to distribute the explode across tasks.
    """
    last_chunk = F.call_function(
        "div", F.col(count_column) - 1, F.lit(_COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remaining = F.col(count_column) - F.col("chunk") * _COPIES_PER_CHUNK
    chunk_size = F.least(remaining, F.lit(_COPIES_PER_CHUNK))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_column, "chunk", "copy")
    )
