"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

All operations are vectorized, so a search processes all of its phrases in one batch.
"""

import numpy as np

from crewmart.llm.arrays import sizes_to_offsets, find_runs


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 > 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A wavelet tree that stores all nodes of a level in one bit vector, zero branches first.

    It branches on the least significant bit first, so the symbols are sorted at the leaf level.
    Traversing from a position along a symbol's path therefore yields the number of smaller symbols
    plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) > 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to the leaf level along ``symbols`` (default: the stored symbols)."""
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions) if symbols is None else symbols & (1 << level) > 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each phrase in ``symbols``.

        Uses backward search, stopping early for a phrase once its range is empty. Symbols that do
        not occur in the text must be passed as negative numbers.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, steps = np.arange(len(starts)), 0
        while len(
            active := active[(sizes[active] > steps) & (low[active] < high[active])]
        ):
            steps += 1
            symbol = symbols[starts[active] + sizes[active] - steps]
            bounds = self._transform.sorted_place(
                np.stack([low[active], high[active]]), symbol
            )
            low[active], high[active] = bounds * (symbol > 0)
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Resolve suffix array indices to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(suffixes), np.int64)
        active, steps = np.arange(len(suffixes)), 0
        while len(active):
            is_sampled = self._sampled.get(suffixes)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            active = active[~is_sampled]
            suffixes = self._transform.sorted_place(suffixes[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    The first sort compares as many symbols as fit in one integer. Each later round doubles the
    prefix length and re-sorts only the suffixes that are still tied.
    """
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: len(text) - offset] |= text[offset:]

    suffixes = np.empty(len(text), np.int32)
    rank = np.empty(len(text), np.int32)
    slots = tied = np.arange(len(text))
    while len(slots):
        order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[order])
        tied = tied[order]
        suffixes[slots], rank[tied] = tied, np.repeat(slots[run_starts], run_lengths)
        still_tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = (rank[tied].astype(np.int64) << 32) | rank[tied + prefix_length]
        prefix_length *= 2
    return suffixes
