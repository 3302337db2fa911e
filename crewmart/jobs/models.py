"""Jobs that train a model, save it to the warehouse's ``models`` layer, and apply it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.learning import attrition, forecast, patterns, themes
from crewmart.learning.parameters import Model, save_model
from crewmart.schemas import ALERT, ATTENDANCE, EMPLOYEE, REVIEW
from crewmart.sources.tables import read_tables
from crewmart.storage.scratch import materialize
from crewmart.warehouse.catalog import open_warehouse

logger = logging.getLogger(__name__)


def attendance_pattern_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, clusters: int = 4
) -> DataFrame:
    """Fit k-means on attendance features and assign each employee to a cluster."""
    (attendance,) = read_tables(spark, data_dir, ATTENDANCE)
    features_df = materialize(patterns.build_attendance_features(attendance), "habits")
    model = patterns.fit_clusters(features_df, clusters)
    _persist_model(spark, warehouse_dir, "attendance_patterns", model)
    return patterns.assign_clusters(features_df, model)


def attrition_model(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Train an attrition classifier and predict each employee's probability of leaving.

    Holdout metrics are logged and saved with the model.
    """
    tables = read_tables(spark, data_dir, EMPLOYEE, REVIEW, ATTENDANCE, ALERT)
    features_df = materialize(attrition.predictors(*tables), "predictors")
    model = attrition.fit_attrition(features_df)
    predictions = attrition.with_leave_probability(features_df, model)
    metrics = attrition.evaluate_holdout(predictions)
    _persist_model(spark, warehouse_dir, "attrition", model.extended(quality=metrics))
    return predictions.select(
        "employee_id", "has_left", "is_holdout", "leave_probability"
    )


def review_score_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Predict each employee's score for the latest quarter, training on earlier quarters only.

    The RMSEs of the model and the previous-score baseline are logged and saved with the model.
    """
    history = materialize(
        forecast.build_score_history(*read_tables(spark, data_dir, REVIEW)), "scores"
    )
    model = forecast.fit_forecast(history)
    predictions = forecast.predict_target(history, model)
    metrics = forecast.evaluate_forecast(predictions)
    _persist_model(
        spark, warehouse_dir, "score_forecast", model.extended(quality=metrics)
    )
    return predictions


def feedback_themes(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.0001,
    count: int | None = None,
) -> DataFrame:
    """Extract themes from review feedback and relate them to scores and departments.

    A theme is a phrase that occurs in at least two reviews and in at least ``min_share`` of all
    reviews. Returns all themes, or only the ``count`` most frequent if ``count`` is set.
    """
    reviews, employee = read_tables(spark, data_dir, REVIEW, EMPLOYEE)
    discovered_themes = themes.discover_themes(reviews, min_share, count)
    return themes.build_theme_report(reviews, employee, discovered_themes)


def _persist_model(
    spark: SparkSession, warehouse_dir: Dir, name: str, model: Model
) -> None:
    with open_warehouse(spark, warehouse_dir).update() as txn:
        save_model(txn, name, model)
    logger.info("Stored model %s in %s: %s", name, txn.root, model.parameters)
