"""Filter a table by a batch's keys without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.joins import (
    MAX_BROADCAST_BYTES,
    is_broadcast_enabled,
    join_summary,
    null_safe_semi_join,
    null_safe_anti_join,
)
from crewmart.storage.scratch import materialize

MAX_BROADCAST_KEYS = 50_000

# Gives the Bloom filter a false positive rate of about 1%.
_BITS_PER_KEY = 12
_WORDS_PER_BLOCK = 32
MAX_FILTER_BLOCKS = MAX_BROADCAST_BYTES // (8 * _WORDS_PER_BLOCK)

# Key hash layout, from the lowest bits up: four bit positions, the word index, the block index.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)
_WORD_INDEX_SQL = f"int(pmod(shiftright(key_hash, 24), {_WORDS_PER_BLOCK}))"


class KeySet:
    """A set of join keys made up of all columns of ``keys``, matched with null-safe equality.

    Small sets are broadcast directly. For larger sets, a size-bounded Bloom filter is broadcast and
    only the rows that pass it are shuffled and joined to the keys, so results are exact even if the
    filter is saturated. ``keys`` is read several times and should be materialized.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.size = keys.count()
        self._few = self.size <= MAX_BROADCAST_KEYS and is_broadcast_enabled(
            keys.sparkSession
        )
        if not self._few:
            num_blocks = 1 + self.size * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK)
            self._block = F.shiftrightunsigned("key_hash", 32) % min(
                num_blocks, MAX_FILTER_BLOCKS
            )
            self._filter = self._build_filter()
            # Force a sort-merge join, or Spark would broadcast millions of keys if their files are small.
            self._shuffled = keys.hint("merge")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus possible false positives, without a shuffle."""
        return self._filtered(df, passing=True)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, with no false positives."""
        candidates = self.candidates(df)
        return (
            candidates if self._few else null_safe_semi_join(candidates, self._shuffled)
        )

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows that ``matching`` excludes, as two DataFrames.

        The first is filtered without a shuffle. The second holds the Bloom filter's false positives.
        """
        non_candidates = self._filtered(df, passing=False)
        if self._few:
            return non_candidates, df.limit(0)
        return non_candidates, null_safe_anti_join(self.candidates(df), self._shuffled)

    def _with_hash(self, df: DataFrame) -> DataFrame:
        """Add ``key_hash``, casting to the key types first because the hash depends on the type."""
        key_columns = [F.col(name).try_cast(dtype) for name, dtype in self.keys.dtypes]
        return df.withColumn("key_hash", F.xxhash64(*key_columns))

    def _build_filter(self) -> DataFrame:
        word_exprs = [
            f"bit_or(if(word = {word}, mask, 0))" for word in range(_WORDS_PER_BLOCK)
        ]
        # Repartition by block first, or every task would build and shuffle a full-size filter.
        blocks = (
            self._with_hash(self.keys)
            .select("key_hash")
            .repartition(self._block)
            .withColumns(
                {
                    "key_block": self._block,
                    "word": F.expr(_WORD_INDEX_SQL),
                    "mask": F.expr(_BIT_MASK_SQL),
                }
            )
            .groupBy("key_block")
            .agg(F.expr(f"array({', '.join(word_exprs)})").alias("key_words"))
        )
        return materialize(blocks, "key_filter")

    def _filtered(self, df: DataFrame, passing: bool) -> DataFrame:
        if self._few:
            how = "left_semi" if passing else "left_anti"
            return join_summary(df, F.broadcast(self.keys), self.keys.columns, how)
        might_contain = F.expr(
            f"(key_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})"
        )
        return (
            self._with_hash(df)
            .join(F.broadcast(self._filter), self._block == F.col("key_block"), "left")
            .filter(might_contain if passing else ~might_contain)
            .select(*df.columns)
        )
