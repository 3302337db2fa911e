import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewmart.llm.recompression import parse_windows
from crewmart.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_duplicate_ngrams, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

TOKEN_HASHES = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
SEQUENCES = st.lists(st.integers(0, 3), max_size=60)


def assert_matches_brute_force(spark, texts, width):
    rows = remove_repeats(documents(spark, texts), width).orderBy("doc_id").collect()
    for row, expected_words in zip(
        rows, remove_duplicate_ngrams(texts, width), strict=True
    ):
        assert split_words(row.repeats.text) == expected_words
        assert row.repeats.n_words == len(split_words(row.text))
        assert row.repeats.n_removed == row.repeats.n_words - len(expected_words)
        assert row.repeats.n_removed == sum(
            span.end - span.start for span in row.repeats.spans
        )
        assert row.repeats.n_removed or row.repeats.text == row.text


@given(SEQUENCES.filter(len), SEQUENCES, SEQUENCES)
def test_window_anchor_and_fingerprint_are_independent_of_context(
    window, prefix, suffix
):
    (standalone,) = zip(*parse_windows(TOKEN_HASHES[window], len(window)))
    with_context = list(
        zip(*parse_windows(TOKEN_HASHES[prefix + window + suffix], len(window)))
    )
    assert with_context[len(prefix)] == standalone


@pytest.mark.parametrize("width", [1, 2, 7, 35])
@pytest.mark.parametrize("weights", [(1, 1), (20, 1), (5, 5, 1)])
def test_fingerprints_map_one_to_one_to_distinct_windows(width, weights):
    words = random.Random(width).choices(range(len(weights)), weights, k=70_000)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    fingerprints = parse_windows(TOKEN_HASHES[words], width).names.tolist()
    assert (
        len(set(zip(windows, fingerprints, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )


def test_anchors_are_long_and_far_fewer_than_windows():
    anchors = parse_windows(TOKEN_HASHES, 35).anchors
    assert len(anchors) == len(TOKEN_HASHES) - 34
    assert len(set(anchors)) < len(anchors) / 7
    assert np.median(anchors >> 58) >= 8


@pytest.mark.parametrize("width", [2, 9, 35])
def test_matches_brute_force_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    phrases = [
        " ".join(rng.choices("abc", k=rng.randint(1, 2 * width))) for _ in range(30)
    ]
    texts = [
        " ".join([*rng.choices(phrases, k=3), f"own{i}", *rng.choices("abc", k=60)])
        for i in range(40)
    ]
    assert_matches_brute_force(spark, texts, width)


def test_matches_brute_force_on_boundaries_periodic_text_and_edge_cases(spark):
    min_length_repeat = generate_random_text(1, 35)
    short_repeat = generate_random_text(2, 34)
    intra_doc_repeat = generate_random_text(3, 50)
    texts = [
        f"{generate_random_text(4, 20)} {min_length_repeat} {generate_random_text(5, 20)} {short_repeat}",
        f"{short_repeat}\n{generate_random_text(6, 5)}\n"
        + min_length_repeat.replace(" ", " \t"),
        min_length_repeat.upper(),
        f"{intra_doc_repeat} {generate_random_text(7, 150_000)} {intra_doc_repeat}",
        "x " * 35,
        "y " * 36,
        "p q r " * 13,
        "s t u v " * 9,
        *[generate_random_text(8, 80)] * 300,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 35)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    texts = ["a b c", "x a b", "d e f", "d e f", "g h i", "j k l"]
    input_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, None, 1, 1, 2, 2])
    )
    result_df = remove_repeats(input_df, 2)
    assert result_df.drop("repeats").exceptAll(input_df).isEmpty()
    assert sorted(
        (row.text, row.repeats.text) for row in result_df.collect()
    ) == sorted(zip(texts, ["c", "x ", "", "", "g h i", "j k l"]))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
