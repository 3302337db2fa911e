"""Assign gap-free surrogate keys without a single-task sort.

A row's key is its position in its partition plus the row counts of all preceding partitions.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.ranges import with_range_index
from crewmart.storage.scratch import materialize

# The number of rows a task can sort in memory without spilling.
ROWS_PER_RANGE = 1_000_000

_SAMPLES_PER_RANGE = 40

# A range with more than this multiple of the average row count is treated as skewed by a hot key.
_MAX_IMBALANCE = 3

# monotonically_increasing_id stores the position within the partition in this many low bits, and
# the partition id in the upper bits.
_POSITION_BITS = 33


class KeyAssignment(NamedTuple):
    rows: DataFrame
    last_key: int


def assign_ordered_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    after: int = 0,
    like: DataFrame | None = None,
) -> KeyAssignment:
    """Add a sequential ``key`` column starting at ``after + 1``, sorted ascending with nulls last.

    The first ``order_by`` column must be numeric. Its range boundaries are computed once from a
    sample; pass ``like`` to sample a cheaper DataFrame with a similar distribution. Range sizes are
    counted from that column alone. Full rows are shuffled and numbered in the job that uses them.
    """
    sort_values = (df if like is None else like).select(order_by[0])
    row_count = sort_values.count()
    boundaries = _cuts(sort_values, row_count)
    bucketed = with_range_index(df, order_by[0], boundaries)
    sizes = {0: row_count}
    if boundaries or like is not None:
        sizes = dict(bucketed.groupBy("range").count().collect())

    if max(sizes.values(), default=0) * (len(boundaries) + 1) > _MAX_IMBALANCE * sum(
        sizes.values()
    ):
        # Only a sort on all sort columns can split a hot key. The input partition id is the final
        # tiebreaker; unlike a random salt, it is stable across task retries.
        sort_columns = [*map(F.asc_nulls_last, order_by), "origin"]
        sorted_df = df.withColumn("origin", F.spark_partition_id()).orderBy(
            *sort_columns
        )
        return assign_unordered_keys(sorted_df.drop("origin"), key, after)

    indexed = (
        bucketed.repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions(*map(F.asc_nulls_last, order_by))
        .select(*df.columns, F.monotonically_increasing_id().alias("place"))
    )
    return _assign_keys_from_offsets(indexed, key, sizes, after)


def assign_unordered_keys(df: DataFrame, key: str, after: int = 0) -> KeyAssignment:
    """Add a sequential ``key`` column starting at ``after + 1``, without shuffling the rows.

    Partitioning can differ between jobs, so the rows are materialized before they are counted.
    """
    indexed = materialize(
        df.withColumn("place", F.monotonically_increasing_id()), "placed"
    )
    sizes = indexed.groupBy(F.shiftright("place", _POSITION_BITS)).count()
    return _assign_keys_from_offsets(indexed, key, dict(sizes.collect()), after)


def _cuts(sort_values: DataFrame, row_count: int) -> list[int]:
    """Return boundaries that split the single-column ``sort_values`` into similarly sized ranges."""
    num_partitions = int(
        sort_values.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Small tables get few ranges to limit the file count. Large tables get enough to avoid spills.
    num_ranges = max(
        min(num_partitions, row_count // 500, 8 + row_count // 100_000),
        1 + row_count // ROWS_PER_RANGE,
    )
    if num_ranges < 2:
        return []
    sampled_rows = (
        sort_values.sample(
            min(_SAMPLES_PER_RANGE * num_ranges / row_count, 1.0), seed=0
        )
        .dropna()
        .collect()
    )
    sample = sorted(value for (value,) in sampled_rows) or [0]
    return [sample[len(sample) * index // num_ranges] for index in range(1, num_ranges)]


def _assign_keys_from_offsets(
    indexed: DataFrame, key: str, sizes: Mapping[int, int], after: int
) -> KeyAssignment:
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
    offsets = list(accumulate(ordered_sizes, initial=after))
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    # Pass the offsets to Spark as a single JSON literal, which scales to a million partitions.
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    surrogate_key = offset + F.col("place") % (1 << _POSITION_BITS) + 1
    return KeyAssignment(
        indexed.select(surrogate_key.alias(key), "*").drop("place"), offsets[-1]
    )
