"""Remove passages that occur more than once in a corpus.

Shuffling a hash for every word window would move several times the size of the corpus. Instead,
recompression assigns each window a high-level symbol as its anchor, and each *span* of adjacent
windows with the same anchor is shuffled as one row. Spark then narrows the search in three passes:

1. Spans with a unique anchor contain no duplicates. This rules out most of the corpus.
2. Spans that match in full are duplicates throughout. This handles any number of exact copies.
3. Individual windows are compared only where different spans share an anchor, such as at the ends
   of a shared passage, and only for one representative of each distinct span.

Anchors identify candidate duplicates, and the other recompression symbols verify them: windows
are considered equal if they share their anchor and the 64-bit hash of all symbols encoding them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from crewmart.llm.frames import (
    JOIN_KEY_COLUMNS,
    SLICE_BYTES,
    SLICE_ROWS,
    document_key,
    filter_duplicate_groups,
    checkpoint_to_scratch,
    materialize_result,
    struct_array,
    make_text_udf,
    use_small_batches,
)
from crewmart.llm.recompression import WindowSignatures, parse_windows
from crewmart.llm.words import (
    SPAN_REMOVAL_SCHEMA,
    WHITESPACE,
    Words,
    unpack_spans,
    build_translation_table,
)
from crewmart.storage.scratch import new_scratch_path

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=False)

# A span of the windows starting at words [``start``, ``end``). ``weight`` is 2 if any two match.
_SPAN_SCHEMA = (
    "key_id long, key_text int, anchor long, name long, start int, end int, weight byte"
)


def remove_repeats(
    documents: DataFrame,
    window_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Remove every word covered by a word window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates may be in
    the same document, and all occurrences are removed, including the first. Windows are matched
    against the original input.

    Returns every row with an added ``output`` column, replacing any existing column of that name.
    It holds the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans``.

    Null texts stay null, and texts shorter than a window are unchanged. Long texts are not
    truncated. Duplicate rows match each other, so all their windows are removed. Null or duplicate
    ids are supported, and empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spark = documents.sparkSession
    use_small_batches(spark)
    join_key = document_key(id_column, text_column)
    texts = documents.select(*join_key, F.col(text_column).alias("text"))

    def find_spans_by_document() -> DataFrame:
        word_span = F.struct("start", (F.col("end") + window_words - 1).alias("end"))
        windows = _find_repeated_windows(texts, window_words)
        return windows.groupBy(*JOIN_KEY_COLUMNS).agg(
            F.collect_set(word_span).alias("spans")
        )

    def remove_spans(batch: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        return struct_array(
            Words.split(batch, _WORD_RULE).cut(*unpack_spans(span_lists))
        )

    spans = materialize_result(
        spark, find_spans_by_document, new_scratch_path(spark, "spans")
    )
    remove_spans_udf = make_text_udf(remove_spans, f"struct<{SPAN_REMOVAL_SCHEMA}>")
    return (
        documents.drop(output)
        .select(*join_key, F.struct("*").alias("row"))
        .join(spans, JOIN_KEY_COLUMNS, "left")
        .select(
            "row.*", remove_spans_udf(F.col("row")[text_column], "spans").alias(output)
        )
    )


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return spans that together cover exactly the windows that occur more than once."""
    spans = checkpoint_to_scratch(_split_into_spans(texts, width), "stretches")
    candidates = checkpoint_to_scratch(
        filter_duplicate_groups(spans, ["anchor"], "weight"), "candidates"
    )

    representative = F.min(F.struct(*JOIN_KEY_COLUMNS, "start", "end", "weight")).alias(
        "example"
    )
    distinct_spans = candidates.groupBy("anchor", "name").agg(
        F.count("*").alias("copies"), representative
    )
    distinct_spans = checkpoint_to_scratch(
        distinct_spans.select("anchor", "name", "copies", "example.*"), "kinds"
    )
    full_matches = candidates.join(
        distinct_spans.filter(F.col("copies") > 1), ["anchor", "name"], "left_semi"
    )

    partial_candidates = filter_duplicate_groups(distinct_spans, ["anchor"], "weight")
    windows = checkpoint_to_scratch(
        _explode_spans(texts, partial_candidates, width), "windows"
    )
    return full_matches.unionByName(
        filter_duplicate_groups(windows, ["anchor", "name"], "weight")
    )


def _split_into_spans(texts: DataFrame, width: int) -> DataFrame:
    """Group each text's windows into spans, each identified by the sum of its window hashes."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            n_windows = np.maximum(words.counts - width + 1, 0)
            rows, positions = segment_ids(n_windows), concat_ranges(
                words.first[:-1], n_windows
            )
            anchors, hashes = (
                values[positions] for values in parse_windows(words.hashes(), width)
            )

            run_starts, sizes = find_runs(rows, anchors)
            starts = positions[run_starts] - words.first[rows[run_starts]]
            span_hashes = np.add.reduceat(hashes, run_starts)
            has_duplicates = _has_duplicates_per_segment(hashes, sizes)
            yield _build_span_batch(
                batch,
                rows[run_starts],
                anchors[run_starts],
                span_hashes,
                starts,
                sizes,
                has_duplicates,
            )

    return texts.mapInArrow(split_partition, _SPAN_SCHEMA)


def _explode_spans(texts: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Explode ``spans`` into individual windows, keeping identical adjacent windows in one row."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            rows, starts, ends = unpack_spans(batch["wanted"])
            positions = words.first[rows] + starts
            anchors, hashes = _parse_spans(words, positions, ends - starts, width)
            span_ids = segment_ids(ends - starts)
            starts = concat_ranges(starts, ends - starts)

            run_starts, sizes = find_runs(span_ids, hashes)
            rows = rows[span_ids[run_starts]]
            anchors = anchors[run_starts]
            yield _build_span_batch(
                batch,
                rows,
                anchors,
                hashes[run_starts],
                starts[run_starts],
                sizes,
                sizes > 1,
            )

    span_list = F.collect_list(F.struct("start", "end")).alias("wanted")
    doc_spans = checkpoint_to_scratch(
        spans.groupBy(*JOIN_KEY_COLUMNS).agg(span_list), "wanted"
    )
    return texts.join(doc_spans, JOIN_KEY_COLUMNS).mapInArrow(
        explode_partition, _SPAN_SCHEMA
    )


def _parse_spans(
    words: Words, positions: np.ndarray, sizes: np.ndarray, width: int
) -> WindowSignatures:
    """Parse ``sizes[i]`` windows starting at ``positions[i]``, skipping words they do not cover."""
    bounds = positions, positions + sizes + width - 1
    n_starts, n_ends = (
        np.bincount(bound, minlength=len(words.starts) + 1) for bound in bounds
    )
    is_covered = np.cumsum(n_starts - n_ends)[:-1] > 0
    indices = concat_ranges(sizes_to_offsets(is_covered)[positions], sizes)
    return WindowSignatures(
        *(
            values[indices]
            for values in parse_windows(words.hashes()[is_covered], width)
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in slices_by_size(batch["text"], SLICE_BYTES, SLICE_ROWS):
            yield batch[part], Words.split(batch["text"][part], _WORD_RULE)


def _has_duplicates_per_segment(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Flag the consecutive segments of ``hashes``, of the given sizes, that contain a duplicate."""
    segments = segment_ids(sizes)
    keys = hashes + segments.view(np.uint64)
    sorted_keys = np.sort(keys)
    duplicates = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    has_duplicates = np.zeros(len(sizes), bool)
    if len(duplicates):
        has_duplicates[
            segments[
                duplicates.take(np.searchsorted(duplicates, keys), mode="clip") == keys
            ]
        ] = True
    return has_duplicates


def _build_span_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    anchors: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    has_duplicates: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in JOIN_KEY_COLUMNS}
        | {
            "anchor": anchors.view(np.int64),
            "name": hashes.view(np.int64),
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "weight": has_duplicates.astype(np.int8) + 1,
        }
    )
