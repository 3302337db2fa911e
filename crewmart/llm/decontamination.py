"""Detect and remove benchmark passages from training documents.

Each task builds a word-level FM-index for one shard of documents at a time and searches it for
every benchmark window. The documents are never shuffled. The benchmark is broadcast in blocks of
bounded size. Each index is reused for multiple blocks, so additional passes over the documents are
only needed when the benchmark has more blocks than fit in one pass.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crewmart.llm.arrays import (
    lists_by_row,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from crewmart.llm.fm_index import FMIndex
from crewmart.llm.frames import (
    BATCH_BYTES,
    checkpoint_to_scratch,
    share,
    struct_array,
    make_text_udf,
)
from crewmart.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    SPAN_REMOVAL_SCHEMA,
    Words,
    unpack_spans,
    build_translation_table,
)

_WORD_RULE = build_translation_table(ASCII_NON_ALPHANUMERICS, lower_case=True)
_RESULT_SCHEMA = f"struct<{SPAN_REMOVAL_SCHEMA}, item_ids: array<string>>"

# The index reserves 0 for end of shard and 1 for end of document, so word IDs start at 2.
_END_OF_DOCUMENT_ID = 1
_FIRST_WORD_ID = 2

# A batch's last row can exceed the byte limit, so leave headroom to index the batch as one shard.
_SHARD_BYTES = BATCH_BYTES * 5 // 4


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, as ranges of dictionary-encoded words."""

    def __init__(self, items: list[Row], window_words: int):
        words = Words.split(
            pa.array([item.text for item in items], pa.large_string()), _WORD_RULE
        )
        encoded = words.to_arrow().dictionary_encode()
        windows_per_item, starts, sizes = words.windows(window_words)
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.starts = starts.astype(np.int32)
        self.sizes = sizes.astype(np.int32)
        self.items = segment_ids(windows_per_item).astype(np.int32)
        self.item_ids = pa.array([item.item_id for item in items], pa.string())


class _Shard:
    """An FM-index over dictionary-encoded documents, with the start offset of each document."""

    def __init__(self, words: Words, sample_every: int):
        encoded = words.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD_ID
        self.index = FMIndex(
            np.insert(symbols, words.first[1:], _END_OF_DOCUMENT_ID), sample_every
        )
        self.vocabulary = encoded.dictionary
        self.document_starts = words.first + np.arange(len(words.first))


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    output: str = "leaks",
    sample_every: int = 8,
    block_chars: int = 4 << 20,
    blocks_per_pass: int = 16,
) -> DataFrame:
    """Remove every word covered by a match of a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. Text is split into words on non-alphanumeric ASCII
    characters, and matching is ASCII case-insensitive. A window is ``window_words`` consecutive
    words of an item; a shorter, non-empty item is a single window. ``sample_every`` is the suffix
    array sampling interval. Each broadcast holds at most ``block_chars`` characters plus one item,
    and each task holds at most ``blocks_per_pass`` broadcasts, at about three bytes per character
    of prose.

    Returns every input row with an added ``output`` column, replacing any column of that name.
    It is a struct of the remaining ``text``, ``n_words``, ``n_removed``, the merged ``spans`` and
    the matched ``item_ids`` as sorted strings.

    Null and empty texts in either input have no words, and null documents stay null. Long texts are
    never split, and duplicate rows get identical results. Item IDs are deduplicated; passages from
    items with a null ID are removed but not listed. An empty benchmark removes nothing, and empty
    ``documents`` returns no rows.
    """
    if min(window_words, sample_every, blocks_per_pass) < 1:
        raise ValueError(
            "window_words, sample_every and blocks_per_pass must be at least 1"
        )
    blocks = (
        share(_BenchmarkWindows(items, window_words))
        for items in _blocks(benchmark, block_chars)
    )
    result = documents.drop(output).withColumn(output, F.lit(None).cast(_RESULT_SCHEMA))
    for pass_index, pass_blocks in enumerate(
        iter(lambda: list(islice(blocks, blocks_per_pass)), [])
    ):
        if pass_index:
            previous_matches = F.col(output).withField("text", F.lit(""))
            result = checkpoint_to_scratch(
                result.withColumn(output, previous_matches), "searched"
            )
        matches = _search_blocks(
            F.col(text_column), F.col(output), pass_blocks, sample_every
        )
        result = result.withColumn(output, matches)
    return result


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Stream the benchmark items in blocks. Always yields at least one, which may be empty."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.item_id or "")
    yield block


def _search_blocks(
    text: Column,
    previous_matches: Column,
    blocks: Sequence[Broadcast],
    sample_every: int,
) -> Column:
    """Search ``text`` for the windows in ``blocks`` and merge with matches from earlier passes."""

    def search_shard(
        texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> pa.Array:
        words = Words.split(texts, _WORD_RULE)
        shard = _Shard(words, sample_every)
        new_spans, new_items = zip(
            *(_find_occurrences(shard, block.value) for block in blocks)
        )
        cleaned = words.cut(*map(np.concatenate, zip(*new_spans, unpack_spans(spans))))

        rows = segment_ids(item_ids.value_lengths().fill_null(0).to_numpy())
        items = pa.concat_tables(
            [*new_items, pa.table({"row": rows, "id": item_ids.flatten()})]
        )
        items = (
            items.drop_null().group_by(["row", "id"], use_threads=False).aggregate([])
        )
        items = items.sort_by([("row", "ascending"), ("id", "ascending")])
        ids_by_row = lists_by_row(
            items["row"].to_numpy(), items["id"].combine_chunks(), len(texts)
        )
        return struct_array(cleaned | {"item_ids": ids_by_row})

    search_udf = make_text_udf(search_shard, _RESULT_SCHEMA, _SHARD_BYTES)
    return search_udf(text, previous_matches["spans"], previous_matches["item_ids"])


def _find_occurrences(
    shard: _Shard, windows: _BenchmarkWindows
) -> tuple[tuple[np.ndarray, ...], pa.Table]:
    """Return the row, start and end of every window match, and the matched item IDs per row."""
    shard_word_ids = pc.add(
        pc.index_in(windows.vocabulary, shard.vocabulary), _FIRST_WORD_ID
    )
    symbols = shard_word_ids.fill_null(-1).to_numpy()[windows.words]
    low, high = shard.index.search(symbols, windows.starts, windows.sizes)

    # Deduplicate matches so that a phrase shared by many items is only located once.
    hits = np.flatnonzero(low < high)
    matches = np.column_stack([low[hits], high[hits], windows.sizes[hits]])
    unique_matches, window_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    low, high, sizes = unique_matches.T
    phrase_ids = segment_ids(high - low)
    positions = shard.index.locate(concat_ranges(low, high - low))

    rows = np.searchsorted(shard.document_starts, positions, "right") - 1
    starts = positions - shard.document_starts[rows]

    item_phrases, items = _distinct_pairs(window_to_phrase.ravel(), windows.items[hits])
    item_counts = np.bincount(item_phrases, minlength=len(unique_matches))
    matched_rows, row_phrases = _distinct_pairs(rows, phrase_ids)
    items = items[
        concat_ranges(
            sizes_to_offsets(item_counts)[row_phrases], item_counts[row_phrases]
        )
    ]
    row_items = {
        "row": np.repeat(matched_rows, item_counts[row_phrases]),
        "id": windows.item_ids.take(items),
    }
    return (rows, starts, starts + sizes[phrase_ids]), pa.table(row_items)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) | second), 1 << 32)
