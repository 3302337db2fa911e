"""Logistic regression model of attrition, trained on reviews, attendance and alerts."""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.numbers import mean, share
from crewmart.functions.rules import is_absent, is_active, is_half_day
from crewmart.learning.parameters import Model, feature_vector, fit_scaling, zip_to_dict
from crewmart.session import run_concurrently

FEATURES = (
    "avg_score",
    "absent_share",
    "half_day_share",
    "log_idle_days",
    "has_attendance",
    "top_alert_score",
    "log_alerts",
)

# Every fifth ID is held out of training for evaluation. Holdout employees are still scored.
_HOLDOUT_MODULUS = 5

# Clip features to this many standard deviations from the mean so that outliers, such as a shared
# badge ID, cannot dominate the fit.
_MAX_Z_SCORE = 5.0


def predictors(
    employee: DataFrame, reviews: DataFrame, attendance: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return features, ``has_left`` (null if unknown) and ``is_holdout`` for each employee ID."""
    has_left = F.when(F.col("employee_status") == "INACTIVE", True).when(
        is_active(), False
    )
    labels = employee.groupBy("employee_id").agg(F.bool_or(has_left).alias("has_left"))
    review_features = reviews.groupBy("employee_id").agg(
        mean("performance_score").alias("avg_score")
    )
    attendance_features = attendance.groupBy("employee_id").agg(
        share(is_absent()).alias("absent_share"),
        share(is_half_day()).alias("half_day_share"),
        F.max("attendance_date").alias("last_day"),
    )
    alert_features = alerts.groupBy("employee_id").agg(
        F.max("attrition_score").cast("double").alias("top_alert_score"),
        F.log1p(F.count("*")).alias("log_alerts"),
    )
    global_mean_score = reviews.agg(mean("performance_score")).scalar()
    latest_date = attendance.agg(F.max("attendance_date")).scalar()
    return (
        labels.join(review_features, "employee_id", "left")
        .join(attendance_features, "employee_id", "left")
        .join(alert_features, "employee_id", "left")
        .withColumns(
            {
                "is_holdout": F.col("employee_id") % _HOLDOUT_MODULUS == 0,
                "avg_score": F.coalesce("avg_score", global_mean_score),
                "log_idle_days": F.log1p(F.datediff(latest_date, "last_day")),
                "has_attendance": F.col("absent_share").isNotNull().cast("double"),
            }
        )
        .fillna(0.0, ["avg_score", "top_alert_score", "log_alerts"])
        .select("employee_id", "has_left", "is_holdout", *FEATURES)
    )


def fit_attrition(features_df: DataFrame) -> Model:
    """Fit a logistic regression on the labelled, non-holdout rows from ``predictors``.

    If either class is missing, returns an intercept-only model of the smoothed attrition rate.
    """
    scaler = fit_scaling(features_df, FEATURES)
    train_df = features_df.filter(F.col("has_left").isNotNull() & ~F.col("is_holdout"))
    num_positive, num_negative = _count_labels(train_df)
    if num_positive and num_negative:
        assembled_df = train_df.select(
            feature_vector([*_clipped_features(scaler).values()]), _label()
        )
        lr_model = LogisticRegression(regParam=0.01, tol=1e-5).fit(assembled_df)
        weights = [lr_model.intercept, *lr_model.coefficients.toArray().tolist()]
    else:
        weights = [
            math.log((num_positive + 1) / (num_negative + 1)),
            *[0.0] * len(FEATURES),
        ]
    return scaler.extended(weight=zip_to_dict(["intercept", *FEATURES], weights))


def with_leave_probability(features_df: DataFrame, model: Model) -> DataFrame:
    log_odds = model.weighted_sum(_clipped_features(model))
    return features_df.withColumn("leave_probability", 1 / (1 + F.exp(-log_odds)))


def evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Compute holdout ROC AUC for the model and a baseline that ranks by negated ``avg_score``.

    Both AUCs are None unless the holdout contains both classes.
    """
    holdout_df = predictions.filter(F.col("has_left").isNotNull() & F.col("is_holdout"))
    num_positive, num_negative = _count_labels(holdout_df)

    def compute_roc_auc(risk_score: Column) -> float | None:
        if not (num_positive and num_negative):
            return None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        return evaluator.evaluate(holdout_df.select(risk_score.alias("risk"), _label()))

    auc, baseline_auc = run_concurrently(
        predictions.sparkSession,
        partial(compute_roc_auc, F.col("leave_probability")),
        partial(compute_roc_auc, -F.col("avg_score")),
    )
    return {
        "leavers": num_positive,
        "stayers": num_negative,
        "auc": auc,
        "baseline_auc": baseline_auc,
    }


def _clipped_features(model: Model) -> dict[str, Column]:
    bound = F.lit(_MAX_Z_SCORE)
    return {
        name: F.greatest(-bound, F.least(bound, model.scaled(name)))
        for name in FEATURES
    }


def _label() -> Column:
    return F.col("has_left").cast("double").alias("label")


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count_if("has_left"), F.count_if(~F.col("has_left"))).first())
