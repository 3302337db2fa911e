"""Test quality scoring, using deliberately corrupted prose as the low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from crewmart.llm.quality import (
    fit_ranker,
    preferences_from_labels,
    fit_quality_scorer,
    fit_quantile_threshold,
    extract_text_features,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ~~ "),
    lambda text: text[:9] * 40,
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def scores(documents_df, labels_df, **options) -> list[float]:
    rows = documents_df.select(
        "doc_id", fit_quality_scorer(documents_df, labels_df, **options)
    ).collect()
    return [score for _, score in sorted(rows, key=lambda row: (row[0] is None, row))]


def test_features_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, "a a b a a", generate_random_text(1, 50)])
    unbatched_features = np.vstack(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.array_equal(extract_text_features(texts), unbatched_features)
    assert unbatched_features[-2, -3:] ** 2 == pytest.approx([2 / 5, 3 / 5, 1 / 5])


def test_rejects_unlabelled_corrupted_text_and_accepts_clean_text(spark):
    is_clean = [i % 4 > 0 for i in range(400)]
    texts = [generate_random_text(i, 20 + i % 90) for i in range(400)]
    texts = [
        text if is_clean[i] else CORRUPTIONS[i % 3](text)
        for i, text in enumerate(texts)
    ]
    label_rows = [(doc_id, int(is_clean[doc_id])) for doc_id in range(200)]
    label_rows += [(None, 1), (300, None), (999, 0), (0, 0)]
    mostly_corrupted_text = (
        f"{generate_random_text(1, 2000)} {generate_random_text(2, 100_000).upper()}"
    )
    input_df = documents(
        spark, [*texts, texts[1], mostly_corrupted_text, *EDGE_CASE_TEXTS]
    )

    actual_scores = scores(
        with_conflicting_columns(input_df),
        with_conflicting_columns(labels(spark, label_rows)),
    )
    assert [score >= 0.3 for score in actual_scores[:400]] == is_clean
    duplicate_score, corrupted_score, null_score, empty_score, *_ = actual_scores[400:]
    assert (
        duplicate_score == actual_scores[1]
        and corrupted_score < 0.3
        and null_score == empty_score
    )
    assert all(0 <= score <= 1 for score in actual_scores)


def test_ranker_learns_full_ranking_from_adjacent_pairs(spark):
    texts = [f"{generate_random_text(0, 50)} {'# ' * level}" for level in range(20)]
    pairs = [(level, level + 1) for level in range(0, 20, 2)] + [(1, 77), (None, 1)]
    input_df = documents(spark, texts)
    ranker = fit_ranker(
        input_df, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    ranked_rows = (
        input_df.withColumn("strength", ranker.strength("text"))
        .orderBy("strength")
        .collect()
    )
    assert [row.doc_id for row in ranked_rows] == list(range(20))[::-1]


def test_label_sampling_respects_max_per_label(spark):
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    pairs = preferences_from_labels(labels_df, max_per_label=10, opponents=2).collect()
    assert len(pairs) == len({doc_id for pair in pairs for doc_id in pair}) == 20
    assert all(winner_id % 2 > loser_id % 2 for winner_id, loser_id in pairs)


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.25, 25), (0.6, 50), (1, 100)]
)
def test_explicit_quantile_rejects_expected_fraction_without_splitting_ties(
    spark, quantile, rejected
):
    strengths_df = spark.range(100).selectExpr(
        "id AS doc_id", "least(id, 50) / 10 AS strength"
    )
    threshold = fit_quantile_threshold(strengths_df, labels(spark, []), quantile)
    assert (
        strengths_df.filter(strengths_df.strength < threshold.strength).count()
        == rejected
    )
    assert threshold.quantile == rejected / 100


def test_accepts_all_documents_when_no_labels_are_negative(spark):
    input_df = documents(spark, ["a", "a", "B!", None], ids=[1, 1, 2, None])
    actual_scores = scores(input_df, labels(spark, [(1, 1)]))
    assert len(actual_scores) == 4 and min(actual_scores) >= 0.3


def test_empty_input_returns_no_rows(spark):
    assert scores(documents(spark, []), labels(spark, [])) == []
