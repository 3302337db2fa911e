import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from crewmart.llm.arrays import slices_by_size
from crewmart.llm.hashing import xxh64
from crewmart.llm.words import WHITESPACE, Words, build_translation_table
from tests.llm.brute_force import split_words

WORD_RULE = build_translation_table(WHITESPACE, lower_case=False)


def test_xxh64_matches_reference_library_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    starts = np.arange(100)
    hashes = xxh64(data, starts, 2 * starts, seed=42)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[start : 2 * start], 42) for start in starts
    ]


@given(st.lists(st.none() | st.text("ab é\t\n 😀"), min_size=2))
def test_split_matches_regex_reference(texts):
    words = Words.split(pa.array(texts, pa.string())[1:], WORD_RULE)
    expected = [split_words(text) for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]


def test_cut_merges_spans_per_text_and_preserves_other_bytes():
    words = Words.split(pa.array([" a  b\tc d\ne ", None, "é f g"]), WORD_RULE)
    result = words.cut(
        *np.array([(2, 0, 1), (0, 2, 3), (0, 4, 5), (0, 1, 2), (0, 1, 2)]).T
    )
    assert result["text"].to_pylist() == [" a  d\n", None, "f g"]
    assert result["n_removed"].to_pylist() == [3, 0, 1]
    spans = [
        [tuple(span.values()) for span in text_spans]
        for text_spans in result["spans"].to_pylist()
    ]
    assert spans == [[(1, 3), (4, 5)], [], [(0, 1)]]


def test_slices_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, None, "", "", "d"])
    bounds = [
        (batch.start, batch.stop)
        for batch in slices_by_size(texts, max_bytes=4, max_rows=3)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]
