"""Restate stored facts to apply the corrections and deletions that append-only loads ignore."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions.numbers import exact_sum
from crewmart.operators.joins import null_safe_anti_join
from crewmart.operators.key_set import KeySet
from crewmart.operators.ranges import build_id_range_filter
from crewmart.plans.star import find_stale_facts
from crewmart.schemas import Entity
from crewmart.session import run_concurrently
from crewmart.storage.rewrite import replace_keys
from crewmart.storage.scratch import materialize
from crewmart.storage.store import Snapshot, Transaction
from crewmart.warehouse import star
from crewmart.warehouse.layout import DIM_EMPLOYEE, PENDING, RAW, RESTATEMENTS


def restate(update: Transaction, changes: Mapping[Entity, DataFrame]) -> None:
    """Reconcile facts for the ids in ``changes`` with the raw tables and log each restatement.

    Facts for deleted records are removed. Facts for corrected records are rebuilt with new
    surrogate keys; a record with no matching employee or department moves to the pending table.
    All other facts keep their values and keys, including those of employees who have transferred.
    """
    update.ensure(RESTATEMENTS)
    run = len(update.paths(RESTATEMENTS))
    steps = [
        partial(_restate_fact_table, update, fact, changes[fact.entity], run)
        for fact in star.FACTS
    ]
    run_concurrently(update.spark, *steps)


def read_restatement_log(snapshot: Snapshot) -> DataFrame:
    """Return the latest restatement for each fact table and source id."""
    fact_table, source_id, *metric_columns = RESTATEMENTS.columns
    return (
        snapshot.read(RESTATEMENTS, tracking=True)
        .groupBy(fact_table, source_id)
        .agg(F.max_by(F.struct(*metric_columns), "run").alias("latest"))
        .select(fact_table, source_id, "latest.*")
    )


def _restate_fact_table(
    update: Transaction, fact: star.FactSpec, changes: DataFrame, run: int
) -> None:
    id_column = fact.entity.id
    changed_ids = KeySet(materialize(changes.select(id_column).distinct(), "changed"))
    range_filter = build_id_range_filter(changed_ids.keys, id_column)
    raw_df = update.read(RAW[fact.entity]).filter(range_filter)
    stored_facts = changed_ids.matching(update.read(fact.table).filter(range_filter))
    records = changed_ids.candidates(raw_df)
    stale_df = find_stale_facts(
        stored_facts, records, update.read(DIM_EMPLOYEE), id_column, fact.measure
    )
    stale_df = materialize(stale_df, "outdated")
    if stale_df.isEmpty():
        return

    restated_ids = KeySet(stale_df.select(id_column))
    corrected_df = materialize(restated_ids.matching(raw_df), "corrected")
    keys = star.prepare_dimensions(update, fact, corrected_df)
    new_facts = star.build_new_facts(update, fact, corrected_df, keys)
    new_totals = new_facts.groupBy(id_column).agg(
        F.count("*").alias("facts_after"), exact_sum(fact.measure).alias("total_after")
    )
    log_df = stale_df.join(new_totals, id_column, "left").withColumns(
        {
            "fact_table": F.lit(fact.table.name),
            "source_id": F.col(id_column),
            "facts_after": F.zeroifnull("facts_after"),
            "run": F.lit(run),
        }
    )
    unmatched_df = null_safe_anti_join(corrected_df, keys.rows.select("employee_id"))
    pending_df = unmatched_df.withColumn(
        "arrived_cycle", F.lit(update.marks.get("cycle", 0))
    )
    run_concurrently(
        update.spark,
        partial(
            replace_keys, update, fact.table, restated_ids, new_facts, range_filter
        ),
        partial(update.append, PENDING[fact.entity], pending_df),
        partial(update.append, RESTATEMENTS, log_df),
    )
