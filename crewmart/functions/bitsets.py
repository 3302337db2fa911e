"""Integer bitsets stored as 64-bit words.

Grouping by ``word_index`` and aggregating ``bit_mask`` with ``bit_or`` deduplicates exactly, like
``distinct``. For dense values, such as days or surrogate keys, it shuffles up to 64 times fewer
rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def word_index(number: Column) -> Column:
    return F.shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``number`` set."""
    bit_position = F.pmod(number, F.lit(WORD_SIZE)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def count_set_bits_from(word: Column, bit_position: Column) -> Column:
    """Count the set bits in ``word`` at or above ``bit_position``."""
    return F.bit_count(F.call_function("shiftrightunsigned", word, bit_position))
