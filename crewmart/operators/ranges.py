"""Numeric range helpers for data skipping and range-partitioned sorts."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID_RANGES = 16

# Ids are first bucketed on a log scale with this many buckets per doubling. That gives at most
# 65,000 buckets, regardless of the number or spread of the ids.
_STEPS_PER_DOUBLING = 512


def build_id_range_filter(batch: DataFrame, col_name: str) -> Column:
    """Build a predicate of a few ranges covering all values of the batch's integer ``col_name``.

    Spark pushes it down to the Parquet scan, which skips files and pages outside the ranges.
    The ranges exclude the widest gaps between the values.
    """
    magnitude = F.log2(F.abs(F.col(col_name).cast("double")) + 1)
    bucket = F.floor(F.signum(col_name) * magnitude * _STEPS_PER_DOUBLING)
    bucket_bounds = (
        batch.groupBy(bucket).agg(F.min(col_name), F.max(col_name)).collect()
    )
    spans = sorted((low, high) for _, low, high in bucket_bounds if low is not None)

    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: MAX_ID_RANGES - 1])] if spans else []
    predicates = [
        f"{col_name} >= {spans[start][0]}L AND {col_name} <= {spans[stop - 1][1]}L"
        for start, stop in zip(starts, [*starts[1:], len(spans)])
    ]
    if len(spans) < len(bucket_bounds):
        predicates.append(f"{col_name} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def with_range_index(
    df: DataFrame, col_name: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``range``, the number of sorted ``boundaries`` below the value of ``col_name``.

    Nulls go to the last range. The binary search is unrolled into one projection per step, which
    Spark compiles.
    """
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    # Pass the boundaries to Spark as a single JSON literal, however many there are.
    boundary_array = F.from_json(F.lit(json.dumps(list(boundaries))), "array<double>")
    df = df.withColumn(
        "range", F.when(F.col(col_name).isNull(), len(boundaries)).otherwise(0)
    )
    for step in steps:
        exceeds_boundary = F.get(boundary_array, F.col("range") + step - 1) < F.col(
            col_name
        )
        df = df.withColumn(
            "range", F.col("range") + F.when(exceeds_boundary, step).otherwise(0)
        )
    return df
