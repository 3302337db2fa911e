import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crewmart.llm.decontamination import remove_benchmark_passages
from crewmart.llm.fm_index import FMIndex, suffix_array
from tests.llm.brute_force import leaks, plain_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])
SYMBOL_SEQUENCES = st.lists(SYMBOLS, max_size=200)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(SYMBOL_SEQUENCES)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.int32)).tolist() == expected


@given(SYMBOL_SEQUENCES, st.lists(SYMBOLS, min_size=1, max_size=4), st.integers(1, 9))
def test_fm_index_locates_exact_phrase_occurrences(text, phrase, sample_every):
    index = FMIndex(np.array(text, np.int32), sample_every)
    encoded_phrase = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (low,), (high,) = index.search(
        encoded_phrase, np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"block_chars": 60}, {"block_chars": 60, "blocks_per_pass": 3}],
    ids=str,
)
def test_matches_brute_force_with_single_or_multiple_blocks(spark, options):
    rng = random.Random(0)
    passage = generate_random_text(1, 12)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 9))))
        for item_id in range(20)
    ]
    items += [
        (100, passage),
        (100, passage),
        (20, passage.upper()),
        (None, "no id"),
        (21, "ONE"),
    ]
    items += [(22, None), (23, ""), (24, "?!"), (25, "é Ü"), (26, "ends begins")]
    texts = [" ".join(rng.choices("abcd", k=40)) for _ in range(30)]
    texts += [
        f"{generate_random_text(2, 150_000)}, {passage.replace(' ', '_')}!",
        "has No Id.",
        "É ü",
        "é Ü",
    ]
    texts += ["it ends", "begins it", " ".join(passage.split()[:4]), *EDGE_CASE_TEXTS]

    decontaminated_df = remove_benchmark_passages(
        documents(spark, texts), benchmark(spark, items), 5, **options
    )
    # Documents are materialized between passes, but not between blocks within a pass.
    assert bool(decontaminated_df.inputFiles()) == ("blocks_per_pass" in options)
    rows = decontaminated_df.orderBy("doc_id").collect()
    for row, (matched_positions, item_ids) in zip(
        rows, leaks(texts, items, 5), strict=True
    ):
        words = plain_words(row.text)
        assert (row.leaks.n_words, row.leaks.n_removed) == (
            len(words),
            len(matched_positions),
        )
        assert row.leaks.item_ids == item_ids
        assert {
            pos for span in row.leaks.spans for pos in range(*span)
        } == matched_positions
        assert plain_words(row.leaks.text) == [
            w for pos, w in enumerate(words) if pos not in matched_positions
        ]
        assert matched_positions or row.leaks.text == row.text


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    input_df = with_conflicting_columns(
        documents(spark, ["Say: A, b. Done"] * 3, ids=[1, 1, None])
    )
    result = remove_benchmark_passages(
        input_df, with_conflicting_columns(benchmark(spark, [(7, "a b")]))
    )
    assert result.drop("leaks").exceptAll(input_df).isEmpty()
    assert [row.leaks.text for row in result.collect()] == ["Say: Done"] * 3


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = remove_benchmark_passages(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect()
    assert tuple(row.leaks) == ("a b", 2, 0, [], [])
    benchmark_df = benchmark(spark, [(1, "a")])
    assert remove_benchmark_passages(documents(spark, []), benchmark_df).collect() == []
