"""Linear model that forecasts each employee's review score from prior quarters."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.dates import is_quarter, quarter_start
from crewmart.functions.numbers import mean
from crewmart.learning.parameters import Model, zip_to_dict

FEATURES = ("previous_score", "earlier_mean")

# Naive baseline that predicts the previous score. The model is fitted to its residuals.
BASELINE_MODEL = Model(
    {"weight": {"intercept": 0.0, "previous_score": 1.0, "earlier_mean": 0.0}}
)

# Ridge penalty on the residual model. It acts like this many examples with zero residual.
_L2_PENALTY = 25.0


def build_score_history(reviews: DataFrame) -> DataFrame:
    """Return one row per employee and scored quarter, excluding each employee's first quarter.

    Features are computed from prior quarters only. ``is_target`` marks the latest scored quarter
    across all employees.
    """
    valid_reviews = reviews.filter(is_quarter("review_period")).dropna(
        subset=["employee_id", "performance_score"]
    )
    quarter = quarter_start("review_period")
    target_quarter = (
        valid_reviews.select("review_period").distinct().agg(F.max(quarter)).scalar()
    )
    employee_window = Window.partitionBy("employee_id").orderBy(quarter)
    preceding_window = employee_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        valid_reviews.groupBy("employee_id", "review_period")
        .agg(mean("performance_score").alias("actual_score"))
        .withColumns(
            {
                "previous_score": F.lag("actual_score").over(employee_window),
                "earlier_mean": F.avg("actual_score").over(preceding_window),
            }
        )
        .filter(F.col("previous_score").isNotNull())
        .withColumn("is_target", quarter == target_quarter)
    )


def fit_forecast(history: DataFrame) -> Model:
    """Fit the model on the ``build_score_history`` rows that precede the target quarter.

    Ridge regression predicts the change from the previous score, using that score's deviation from
    the global mean and from the employee's mean. With fewer training examples, the forecast shrinks
    toward the previous score.
    """
    previous, employee_mean, actual = map(F.col, [*FEATURES, "actual_score"])
    terms = [F.lit(1.0), previous, employee_mean - previous, actual - previous]
    agg_exprs = [
        F.zeroifnull(F.sum(left * right)) for left in terms[:3] for right in terms
    ]
    cross_products = np.reshape(
        history.filter(~F.col("is_target")).agg(*agg_exprs).first(), (3, 4)
    )

    centering = np.eye(3)
    centering[1, 0] = -cross_products[0, 1] / max(cross_products[0, 0], 1)
    normal_matrix = centering @ cross_products[
        :, :3
    ] @ centering.T + _L2_PENALTY * np.eye(3)
    intercept, previous_coef, deviation_coef = centering.T @ np.linalg.solve(
        normal_matrix, centering @ cross_products[:, 3]
    )
    weights = map(
        float, [intercept, 1 + previous_coef - deviation_coef, deviation_coef]
    )
    return Model({"weight": zip_to_dict(["intercept", *FEATURES], list(weights))})


def predict_target(history: DataFrame, model: Model) -> DataFrame:
    prediction = model.weighted_sum({name: F.col(name) for name in FEATURES})
    return history.filter("is_target").select(
        "employee_id",
        "review_period",
        "actual_score",
        "previous_score",
        prediction.alias("predicted_score"),
    )


def evaluate_forecast(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the RMSE of the forecast and of the previous-score baseline."""
    metrics_df = predictions.agg(
        F.count("*").alias("employees"),
        _rmse("predicted_score").alias("rmse"),
        _rmse("previous_score").alias("baseline_rmse"),
    )
    return metrics_df.first().asDict()


def _rmse(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual_score")) ** 2))
