"""Recompression of a word sequence (Jeż, "Recompression", 2016).

Each level replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new
symbols. A new symbol is identified by a hash of its parts, and one bit of that hash determines its
side. All tasks therefore agree on symbols and sides without exchanging a dictionary.

Near its boundaries, the parse of a passage depends on the surrounding context. The rest, its
interior, is parsed identically wherever the passage occurs. Each level trims the context-dependent
symbols from both ends of the interior until it is empty. These few symbols encode the passage and
depend only on its content, so two passages are equal if and only if the same symbols are trimmed
at the same levels.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from crewmart.llm.arrays import concat_ranges, run_start_mask
from crewmart.llm.hashing import hash_pairs

# A run level trims a symbol from each end of an interior. Several pair levels between run levels
# let the symbols grow longer before the interior is exhausted.
_PAIR_LEVELS_PER_RUN_LEVEL = 7

_WINDOWS_PER_BATCH = 1 << 16


class WindowSignatures(NamedTuple):
    """The anchor and hash of each window. Both depend only on the window's words.

    ``anchors`` holds the longest symbol of each interior, which adjacent windows usually share.
    ``names`` holds a hash of all the symbols that encode each window.
    """

    anchors: np.ndarray
    names: np.ndarray


class _Level(NamedTuple):
    """The result of one level: a mask of where each merged symbol starts, and the merged symbols.

    An interior that starts at symbol ``i`` has up to ``lost_first[i]`` copies of that symbol
    trimmed. ``lost_last`` is the equivalent for its last symbol.
    """

    heads: np.ndarray
    merged: np.ndarray
    lost_first: np.ndarray
    lost_last: np.ndarray


def parse_windows(word_hashes: np.ndarray, width: int) -> WindowSignatures:
    """Return the anchor and hash of each sliding window of ``width`` word hashes."""
    batches = [
        _parse(word_hashes[start : start + _WINDOWS_PER_BATCH + width - 1], width)
        for start in range(0, len(word_hashes) - width + 1, _WINDOWS_PER_BATCH)
    ]
    return WindowSignatures(*np.hstack([np.empty((2, 0), np.uint64), *batches]))


def _parse(symbols: np.ndarray, width: int) -> WindowSignatures:
    """Compute signatures by tracking each window's interior (``low`` to ``high``) until empty.

    An interior symbol is either merged into a longer one or trimmed from one of the ends, so only
    the ends need to be inspected at each level.
    """
    windows = np.arange(len(symbols) - width + 1)
    low, high = windows, windows + width - 1
    word_offsets = np.arange(len(symbols) + 1, dtype=np.uint64)
    signatures = WindowSignatures(*np.empty((2, len(windows)), np.uint64))
    longest, content_hash = np.zeros((2, len(windows)), np.uint64)
    length_bits = width.bit_length()
    for level in count():
        length_keys = (np.diff(word_offsets) << (64 - length_bits)) | (
            symbols >> length_bits
        )
        first, last = length_keys[low], length_keys[high]
        longest = np.maximum(longest, np.maximum(first, last))

        if level % (_PAIR_LEVELS_PER_RUN_LEVEL + 1):
            is_start, symbols, trim_first, trim_last = _merge_pairs(symbols, level)
        else:
            is_start, symbols, trim_first, trim_last = _merge_runs(symbols)
        size = (high - low + 1).view(np.uint64)
        first_multiplier, last_multiplier = (
            hash_pairs(np.uint64([1, 2]), np.uint64([level])) | 1
        )
        content_hash += first * first_multiplier * np.minimum(trim_first[low], size)
        content_hash += last * last_multiplier * np.minimum(trim_last[high], size)

        word_offsets = word_offsets[np.append(np.flatnonzero(is_start), len(is_start))]
        parent = np.cumsum(is_start) - 1
        low = (parent + (trim_first > 0))[low]
        high = (parent - (trim_last > 0))[high]

        is_empty = low > high
        if is_empty.any():
            done = np.flatnonzero(is_empty)
            active = np.flatnonzero(~is_empty)
            signatures.anchors[windows[done]] = longest[done]
            signatures.names[windows[done]] = hash_pairs(
                longest[done], content_hash[done]
            )
            if not len(active):
                return signatures
            windows = windows[active]
            low = low[active]
            high = high[active]
            longest = longest[active]
            content_hash = content_hash[active]


def _merge_runs(symbols: np.ndarray) -> _Level:
    """Merge each run. Runs at either end of an interior are trimmed, as they may extend past it."""
    is_start = run_start_mask(symbols)
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(symbols))
    merged = symbols[starts]
    long_runs = np.flatnonzero(sizes > 1)
    merged[long_runs] = hash_pairs(
        merged[long_runs], sizes[long_runs].astype(np.uint64)
    )
    to_run_end = -concat_ranges(-sizes, sizes)
    from_run_start = concat_ranges(np.ones_like(sizes), sizes)
    return _Level(
        is_start, merged, to_run_end.view(np.uint64), from_run_start.view(np.uint64)
    )


def _merge_pairs(symbols: np.ndarray, level: int) -> _Level:
    """Merge each left-right pair. Right symbols may merge backwards and left symbols forwards."""
    is_left = symbols & np.uint64(1 << level % 64) > 0
    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    is_start = np.ones(len(symbols), bool)
    is_start[pairs + 1] = False
    merged = symbols.copy()
    merged[pairs] = hash_pairs(symbols[pairs], symbols[pairs + 1])
    return _Level(is_start, merged[np.flatnonzero(is_start)], ~is_left, is_left)
