"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come
directly from a shuffle. An equi-join against an aggregate reuses the aggregate's partitioning,
which prevents that optimization. A null-safe join reshuffles the small aggregated side, so the
functions here use null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys that exceed this fraction of the rows are salted across all tasks.
HOT_KEY_SHARE = 0.005

# Salts are hash-partitioned. With one salt per task, some tasks would get several and others none.
SALTS_PER_TASK = 8


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def find_hot_key_candidates(df: DataFrame, key: str, support: float) -> list:
    """Return up to ``1 / support`` non-null keys, including all with frequency above ``support``.

    Runs in a single pass with bounded memory and without shuffling the rows.
    """
    return df.filter(F.col(key).isNotNull()).freqItems([key], support).first()[0]


class LookupTable:
    """A lookup table with a single join key, materialized once so that its size is known."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.rows = materialize(df, "lookup")
        self._bytes = _estimate_size_bytes(self.rows)
        broadcast_enabled = is_broadcast_enabled(df.sparkSession)
        self._broadcast = broadcast_enabled and self._bytes <= MAX_BROADCAST_BYTES

    def join_to(self, facts: DataFrame) -> DataFrame:
        """Inner join ``facts`` to the lookup table.

        A small lookup is broadcast. Otherwise, fact rows with hot keys are salted across all
        tasks, and only the lookup rows for those keys are replicated. A shuffle hash join avoids
        sorting the facts, unless a single lookup partition is too large to fit in memory.
        """
        if self._broadcast:
            return facts.join(F.broadcast(self.rows), self.key)
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = SALTS_PER_TASK * num_partitions
        is_hot = F.col(self.key).isin(
            find_hot_key_candidates(facts, self.key, HOT_KEY_SHARE)
        )
        # The input partition ID spreads out identical rows and is stable across task retries.
        row_hash = F.hash(F.spark_partition_id(), *facts.columns)
        fact_salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
        lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        salted = self.rows.withColumn("salt", F.explode(lookup_salts))
        if self._bytes * self._largest_share(num_partitions) <= MAX_BROADCAST_BYTES:
            salted = salted.hint("shuffle_hash")
        return (
            facts.withColumn("salt", fact_salt)
            .join(salted, [self.key, "salt"])
            .drop("salt")
        )

    def _largest_share(self, num_partitions: int) -> float:
        """Estimate the largest fraction of the lookup that one partition may receive.

        Assumes an even split plus all rows of the most frequent key.
        """
        counts = self.rows.groupBy(self.key).count()
        return 1 / num_partitions + (
            counts.agg(F.max("count") / F.sum("count")).first()[0] or 0
        )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, using null-safe equality on ``keys``."""
    aliases = {key: f"summary_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys_df`` on all its columns. Nulls compare equal."""
    return join_summary(df, keys_df.distinct(), keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, the complement of ``null_safe_semi_join``."""
    return join_summary(df, keys_df.distinct(), keys_df.columns, "left_anti")


def anti_join_small_batch(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a small ``batch`` whose keys are not in a large ``target`` table.

    An anti join cannot broadcast its left side and would shuffle all of ``target``. Filtering
    ``target`` to the batch's keys first requires only a scan.
    """
    return null_safe_anti_join(
        batch, null_safe_semi_join(target.select(*keys), batch.select(*keys))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat DataFrame's size: 8 bytes per row and per field, plus string lengths."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = sum(string_sizes, F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.zeroifnull(F.sum(row_size))).first()[0]
