"""Tests for ML and approximate jobs, using accuracy bounds or brute-force reference results."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from crewmart.jobs import insights, models
from crewmart.learning import attrition, forecast, patterns, themes
from crewmart.learning.parameters import load_model
from crewmart.warehouse.catalog import open_warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def load_stored_model(spark, warehouse_dir, name):
    return load_model(open_warehouse(spark, warehouse_dir).snapshot(), name)


def compute_roc_auc(scores: dict, labels: dict) -> float:
    positive_scores = [
        scores[employee_id] for employee_id, label in labels.items() if label
    ]
    negative_scores = [
        scores[employee_id] for employee_id, label in labels.items() if not label
    ]
    return fmean(
        (a > b) + (a == b) / 2
        for a, b in itertools.product(positive_scores, negative_scores)
    )


def generate_noisy_reviews(num_employees: int) -> list[tuple]:
    """Generate five quarters of scores with Gaussian noise around each employee's mean."""
    rng = random.Random(4)
    mean_scores = {
        employee_id: rng.uniform(4, 8) for employee_id in range(num_employees)
    }
    return [
        (employee_id, employee_id, period, round(rng.gauss(mean_score, 0.8), 1))
        for employee_id, mean_score in mean_scores.items()
        for period in ["Q1-2024", "Q2-2024", "Q3-2024", "Q4-2024", "Q1-2025"]
    ]


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_approx_headcount_is_within_tolerance(spark, sample_dir, tmp_path, data_set):
    tables = generate_edge_case_tables() if data_set == "awkward" else {}
    data_dir = sample_dir if data_set == "sample" else write_tables(tmp_path, **tables)
    columns, rows = run_sql("exact_monthly_headcount", data_dir)
    estimates_df = insights.approx_monthly_headcount(spark, data_dir)
    assert estimates_df.dtypes == columns
    exact_counts = {row[:3]: row[3] for row in rows}
    assert {row[:3]: row[3] for row in estimates_df.collect()} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_clusters_are_compact_and_reproduced_by_stored_model(
    spark, sample_dir, warehouse_dir
):
    result_df = models.attendance_pattern_clusters(spark, sample_dir, warehouse_dir)
    rows = np.array([row[1:] for row in result_df.collect()])
    features = rows[:, :3]
    cluster_ids = rows[:, 3].astype(int)
    points = (features - features.mean(0)) / features.std(0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster].mean(0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == cluster_ids).mean() > 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() < 0.7 * (points**2).sum()

    model = load_stored_model(spark, warehouse_dir, "attendance_patterns")
    assert collect_sorted_rows(
        patterns.assign_clusters(result_df.drop("cluster_id"), model)
    ) == collect_sorted_rows(result_df)


def test_clustering_handles_fewer_employees_than_clusters(spark, tmp_path):
    attendance = [
        (1, 1, None, "ABSENT", 0),
        (2, 1, None, None, None),
        (3, 2, None, "PRESENT", 8),
        (4, 3, None, "PRESENT", None),
        (5, None, None, "PRESENT", 8),
    ]
    data_dir = write_tables(tmp_path, attendance=attendance)
    result_df = models.attendance_pattern_clusters(spark, data_dir)
    assert collect_sorted_rows(result_df) == [
        (1, 0.5, 0.0, 0.0, 1),
        (2, 0.0, 0.0, 8.0, 0),
    ]


def test_attrition_model_beats_score_only_baseline_on_holdout(
    spark, sample_dir, warehouse_dir
):
    rows = models.attrition_model(spark, sample_dir, warehouse_dir).collect()
    assert all(0 < row.leave_probability < 1 for row in rows)
    assert all(row.is_holdout == (row.employee_id % 5 == 0) for row in rows)
    labels = {
        row[0]: row.has_left
        for row in rows
        if row.is_holdout and row.has_left is not None
    }
    auc = compute_roc_auc({row[0]: row.leave_probability for row in rows}, labels)
    metrics = load_stored_model(spark, warehouse_dir, "attrition").parameters["quality"]
    assert auc == pytest.approx(metrics["auc"])
    assert auc > metrics["baseline_auc"] > 0.6


def test_holdout_labels_do_not_leak_into_attrition_model(spark):
    reviews = generate_noisy_reviews(200)
    has_left = {employee_id: score < 5.5 for _, employee_id, _, score in reviews}
    empty_dfs = [
        create_df(spark, "attendance", []),
        create_df(spark, "attrition_alert", []),
    ]

    def fit_and_predict(labels: dict) -> dict:
        employee_rows = [
            (employee_id, None, None, None, None, "INACTIVE" if label else "ACTIVE")
            for employee_id, label in labels.items()
        ]
        employee_df = create_df(spark, "employee", [*employee_rows, (999,)])
        features_df = attrition.predictors(
            employee_df, create_df(spark, "performance_review", reviews), *empty_dfs
        )
        scored_df = attrition.with_leave_probability(
            features_df, attrition.fit_attrition(features_df)
        )
        return dict(scored_df.select("employee_id", "leave_probability").collect())

    holdout = {
        employee_id: label
        for employee_id, label in has_left.items()
        if employee_id % 5 == 0
    }
    probabilities = fit_and_predict(has_left)
    assert compute_roc_auc(probabilities, holdout) > 0.8 and 0 < probabilities[999] < 1
    flipped_labels = has_left | {
        employee_id: not label for employee_id, label in holdout.items()
    }
    assert fit_and_predict(flipped_labels) == pytest.approx(probabilities, rel=1e-9)


def test_forecast_beats_previous_score_baseline(spark, sample_dir, warehouse_dir):
    rows = models.review_score_forecast(spark, sample_dir, warehouse_dir).collect()
    rmse, baseline_rmse = (
        math.sqrt(fmean((row[prediction_col] - row.actual_score) ** 2 for row in rows))
        for prediction_col in ("predicted_score", "previous_score")
    )
    assert rmse < baseline_rmse
    metrics = load_stored_model(spark, warehouse_dir, "score_forecast").parameters[
        "quality"
    ]
    expected = {"employees": len(rows), "rmse": rmse, "baseline_rmse": baseline_rmse}
    assert metrics == pytest.approx(expected)


def test_target_quarter_does_not_leak_into_forecast(spark):
    def fit_and_predict(reviews) -> dict:
        history_df = forecast.build_score_history(
            create_df(spark, "performance_review", reviews)
        )
        model = forecast.fit_forecast(history_df)
        assert model != forecast.BASELINE_MODEL
        return {
            row[0]: row[-1]
            for row in forecast.predict_target(history_df, model).collect()
        }

    reviews = generate_noisy_reviews(100)
    modified_reviews = [
        (*row[:3], 1) if row[2] == "Q1-2025" else row for row in reviews
    ]
    assert fit_and_predict(modified_reviews) == pytest.approx(fit_and_predict(reviews))


def test_forecast_falls_back_to_previous_score_with_insufficient_history(
    spark, tmp_path
):
    reviews = [
        (1, 1, "Q4-2023", 5),
        (2, 1, "Q4-2023", 6),
        (3, 1, "Q2-2024", None),
        (4, 1, "Q1-2025", 9),
        (5, 1, "Q5-2030", 1),
        (6, 2, "Q1-2025", 7),
        (7, None, "Q1-2031", 7),
    ]
    result_df = models.review_score_forecast(
        spark, write_tables(tmp_path, performance_review=reviews)
    )
    assert collect_sorted_rows(result_df) == [(1, "Q1-2025", 9.0, 5.5, 5.5)]


def test_forecast_shrinkage_decreases_with_training_set_size(spark):
    def fit_correction(num_examples: int) -> float:
        history_df = spark.range(num_examples).selectExpr(
            "5d AS previous_score",
            "5d AS earlier_mean",
            "7d AS actual_score",
            "false AS is_target",
        )
        weights = forecast.fit_forecast(history_df).parameters["weight"]
        return (
            weights["intercept"]
            + 5 * (weights["previous_score"] + weights["earlier_mean"])
            - 5
        )

    sizes = [0, 1, 19, 20, 5000]
    assert list(map(fit_correction, sizes)) == pytest.approx(
        [2 * size / (size + 25) for size in sizes]
    )


def test_redundant_phrases_do_not_count_toward_theme_limit(spark):
    # Synthetic feedback.
    texts = (
        ["stock count"] * 5
        + ["slow stock count"] * 4
        + ["night rota"] * 3
        + ["new till"] * 2
    )
    reviews_df = create_df(
        spark, "performance_review", [(1, 1, None, None, text) for text in texts]
    )
    assert collect_sorted_rows(themes.discover_themes(reviews_df, 0, 2)) == [
        ("night rota",),
        ("stock count",),
    ]
    assert themes.discover_themes(reviews_df, 0).count() == 3
    assert collect_sorted_rows(themes.discover_themes(reviews_df, 0.25)) == [
        ("stock count",)
    ]


def test_themes_match_brute_force_count(spark, tmp_path):
    tables = generate_edge_case_tables()
    # Synthetic feedback, to check that a phrase at the end of a long text is extracted.
    long_text = "It is so. " * 3000 + "Late   NIGHT rota"
    reviews = tables["performance_review"] = [
        *tables["performance_review"],
        *[(900, 1, None, "2", long_text)] * 2,
        (901, 1, None, "2", "Said just here"),
    ]
    reviews = [review for review in reviews if review[4] is not None]

    def extract_phrases(text: str) -> set[str]:
        tokens = re.findall(r"\w+|[^\w ]", text.lower())
        runs = itertools.groupby(
            tokens, lambda word: word.isalnum() and word not in themes.STOP_WORDS
        )
        return {" ".join(run) for is_content, run in runs if is_content}

    def compute_mean_score(group: list[tuple]) -> float | None:
        scores = [float(review[3]) for review in group if review[3] is not None]
        return fmean(scores) if scores else None

    phrase_counts = Counter(
        phrase
        for review in reviews
        for phrase in extract_phrases(review[4])
        if " " in phrase
    )
    recurring_phrases = {phrase for phrase, count in phrase_counts.items() if count > 1}
    assert recurring_phrases == {
        "good team work",
        "slow stock count",
        "late night rota",
    }
    ids_by_department = defaultdict(set)
    for employee in tables["employee"]:
        ids_by_department[employee[3]].add(employee[0])

    expected = []
    for theme, (department, ids) in itertools.product(
        recurring_phrases, ids_by_department.items()
    ):
        matches = [review for review in reviews if theme in extract_phrases(review[4])]
        if dept_matches := [review for review in matches if review[1] in ids]:
            dept_share = len(dept_matches) / sum(review[1] in ids for review in reviews)
            theme_stats = (
                len(matches),
                compute_mean_score(matches),
                compute_mean_score(matches) - compute_mean_score(reviews),
            )
            lift = dept_share / (len(matches) / len(reviews))
            expected.append(
                (
                    theme,
                    *theme_stats,
                    department,
                    len(dept_matches),
                    compute_mean_score(dept_matches),
                    lift,
                )
            )
    result_df = models.feedback_themes(spark, write_tables(tmp_path, **tables))
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        models.attendance_pattern_clusters,
        models.attrition_model,
        models.review_score_forecast,
        models.feedback_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
