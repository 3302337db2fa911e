"""Change data capture (CDC): apply a change feed to a table, or derive one from two snapshots.

Each change is an INSERT or DELETE of a row image, ordered by ``change_id``. An update is a DELETE
of the pre-image followed by an INSERT of the post-image, both marked ``is_update``. Changes may be
delivered late or more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.operators.frames import repeat_rows
from crewmart.operators.joins import (
    join_summary,
    null_safe_semi_join,
    null_safe_anti_join,
)
from crewmart.operators.ranking import last_per_key
from crewmart.storage.scratch import materialize


def is_insert() -> Column:
    """Return whether a change is an INSERT: either a new row or the post-image of an update."""
    return F.col("change_action") == "INSERT"


def is_delete() -> Column:
    return F.col("change_action") == "DELETE"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each key."""
    return last_per_key(changes, key, F.col("change_id"))


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with all ``changes`` applied."""
    upserts = (
        get_latest_changes(changes, key).filter(is_insert()).select(*target.columns)
    )
    return null_safe_anti_join(target, changes.select(key)).union(upserts)


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Return the latest change per key, unless ``applied`` already contains it or a later one."""
    high_water_marks = (
        null_safe_semi_join(applied, changes.select(key))
        .groupBy(key)
        .agg(F.max("change_id").alias("reached"))
    )
    return (
        get_latest_changes(changes, key)
        .join(high_water_marks, key, "left")
        .filter(F.col("reached").isNull() | (F.col("change_id") > F.col("reached")))
        .drop("reached")
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the DELETEs and INSERTs that transform ``old`` into ``new``.

    Rows are compared on all columns, and duplicates are counted. A key with both a DELETE and an
    INSERT is marked as an update.
    """
    columns = old.columns
    deltas = materialize(
        old.withColumn("surplus", F.lit(-1))
        .unionByName(new.withColumn("surplus", F.lit(1)))
        .groupBy(*columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0),
        "differences",
    )
    has_both_actions = (F.min("surplus") < 0) & (F.max("surplus") > 0)
    update_flags = deltas.groupBy(key).agg(has_both_actions.alias("is_update"))
    changes = join_summary(deltas, update_flags, [key]).select(
        F.when(F.col("surplus") > 0, "INSERT")
        .otherwise("DELETE")
        .alias("change_action"),
        "is_update",
        *columns,
        F.abs("surplus").alias("copies"),
    )
    return repeat_rows(changes, "copies")


def compute_net_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Reduce a change feed to its net effect on ``target``, comparing only the affected keys."""
    before = null_safe_semi_join(target, changes.select(key))
    after = get_latest_changes(changes, key).filter(is_insert()).select(*target.columns)
    return diff_snapshots(before, after, key)
