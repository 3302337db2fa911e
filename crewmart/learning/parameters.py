"""Fitted model parameters, applied as column expressions and persisted as small tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.operators.frames import create_literal_df
from crewmart.storage.store import Snapshot, Table, Transaction

_COLUMNS = {"parameter": "string", "name": "string", "value": "double"}


@dataclass(frozen=True)
class Model:
    """Named groups of numeric parameters, such as ``parameters["weight"]["avg_score"]``."""

    parameters: Mapping[str, Mapping[str, float | None]]

    def scaled(self, feature: str) -> Column:
        """Standardize a feature to mean 0 and variance 1. Nulls and constant features map to 0."""
        mean, stddev = (
            self.parameters[name][feature] for name in ("mean", "deviation")
        )
        return F.zeroifnull((F.col(feature) - mean) / stddev) if stddev else F.lit(0.0)

    def weighted_sum(self, inputs: Mapping[str, Column]) -> Column:
        weights = self.parameters["weight"]
        terms = (value * weights[name] for name, value in inputs.items())
        return sum(terms, F.lit(weights["intercept"]))

    def extended(self, **groups: Mapping[str, float | None]) -> "Model":
        return Model({**self.parameters, **groups})


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Model:
    means, stddevs = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    return Model(
        {
            "mean": zip_to_dict(features, means),
            "deviation": zip_to_dict(features, stddevs),
        }
    )


def zip_to_dict(
    names: Sequence[str], values: Sequence[float | None]
) -> dict[str, float | None]:
    return dict(zip(names, values, strict=True))


def feature_vector(inputs: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*inputs)).alias("features")


def model_table(name: str) -> Table:
    return Table("models", name, _COLUMNS)


def save_model(txn: Transaction, name: str, model: Model) -> DataFrame:
    rows = [
        (parameter, key, value)
        for parameter, group in model.parameters.items()
        for key, value in group.items()
    ]
    return txn.replace(model_table(name), create_literal_df(txn.spark, _COLUMNS, rows))


def load_model(snapshot: Snapshot, name: str) -> Model:
    parameters = defaultdict(dict)
    for parameter, key, value in snapshot.read(model_table(name)).collect():
        parameters[parameter][key] = value
    return Model(dict(parameters))
