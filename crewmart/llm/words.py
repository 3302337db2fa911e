"""Split batches of texts into words, represented as byte ranges."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crewmart.llm.arrays import (
    binary_array,
    lists_by_row,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    to_utf8_buffer,
)
from crewmart.llm.hashing import xxh64

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# Output schema of ``Words.cut``. Spans use zero-based word indices with an exclusive end.
SPAN_REMOVAL_SCHEMA = (
    "text: string, n_words: bigint, n_removed: bigint, "
    "spans: array<struct<start: bigint, end: bigint>>"
)


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


@dataclass(frozen=True)
class Words:
    """The words of ``texts``, indexed consecutively across the batch.

    ``data`` holds the texts after byte translation, each followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``first[t]`` up to but
    excluding ``first[t + 1]``.
    """

    texts: pa.Array
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split ``texts`` using a table from ``build_translation_table``. Nulls have no words."""
        raw, offsets = to_utf8_buffer(texts)
        data = np.frombuffer(
            np.insert(raw, offsets[1:], SPACE).tobytes().translate(table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        first = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(texts, data, starts, ends, first)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        word_bytes = self.data.tobytes().translate(None, b" ")
        return binary_array(
            np.frombuffer(word_bytes, np.uint8),
            sizes_to_offsets(self.ends - self.starts),
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer with exactly one space after each word, and the word offsets into it."""
        in_word = self.data != SPACE
        return self.data[in_word | np.roll(in_word, 1)], sizes_to_offsets(
            self.ends - self.starts + 1
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sliding window count per text, and each window's first word index and size.

        A window is ``width`` consecutive words. A shorter text with at least one word yields a
        single window.
        """
        sizes = np.minimum(self.counts, width)
        num_windows = np.where(sizes > 0, self.counts - sizes + 1, 0)
        return (
            num_windows,
            concat_ranges(self.first[:-1], num_windows),
            np.repeat(sizes, num_windows),
        )

    def cut(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Remove word spans and return the columns of ``SPAN_REMOVAL_SCHEMA``.

        Each span is a row index and a word range within that text. Spans may be unsorted;
        overlapping or adjacent spans are merged. Separators following a span are removed with it,
        and all other bytes are preserved. Null texts remain null.
        """
        text_count = len(self.texts)
        starts = starts + self.first[rows]
        ends = ends + self.first[rows]
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_start = run_start_mask(rows)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        rows = rows[is_start]
        starts = starts[is_start]
        ends = max_ends[np.roll(is_start, -1)]

        relative_bounds = [starts - self.first[rows], ends - self.first[rows]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return {
            "text": self._texts_without(rows, starts, ends),
            "n_words": pa.array(self.counts),
            "n_removed": pa.array(
                np.bincount(rows, ends - starts, text_count).astype(np.int64)
            ),
            "spans": lists_by_row(rows, spans, text_count),
        }

    def _texts_without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        raw, offsets = to_utf8_buffer(self.texts)
        # Convert to raw byte offsets: ``data`` has one extra space for each preceding text.
        byte_starts = self.starts[starts] - rows
        next_word_starts = self.starts.take(ends, mode="clip") - rows
        byte_ends = np.where(
            ends == self.first[rows + 1], offsets[rows + 1], next_word_starts
        )

        bounds = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(raw)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        bytes_removed = np.bincount(
            rows, byte_ends - byte_starts, len(self.texts)
        ).astype(np.int64)
        new_offsets = (offsets - sizes_to_offsets(bytes_removed)).astype(np.int32)
        valid = np.packbits(
            self.texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
        )
        buffers = map(pa.py_buffer, [valid, new_offsets, raw[keep_mask]])
        return pa.Array.from_buffers(pa.string(), len(self.texts), list(buffers))


def unpack_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into row index, start and end arrays. Null lists are treated as empty."""
    sizes = spans.value_lengths().fill_null(0).to_numpy()
    flat = spans.flatten()
    starts, ends = (
        flat.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
    )
    return np.repeat(np.arange(len(spans)), sizes), starts, ends
