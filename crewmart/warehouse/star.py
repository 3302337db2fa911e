"""Build the stored star schema and load it incrementally, preserving existing surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.operators.changes import is_insert, get_unapplied_changes
from crewmart.operators.frames import prepend_literal_columns, union_all
from crewmart.operators.joins import (
    LookupTable,
    anti_join_small_batch,
    join_summary,
    null_safe_semi_join,
    null_safe_anti_join,
)
from crewmart.operators.key_set import KeySet
from crewmart.operators.numbering import (
    KeyAssignment,
    assign_unordered_keys,
    assign_ordered_keys,
)
from crewmart.operators.ranges import build_id_range_filter
from crewmart.plans import quality, star
from crewmart.schemas import ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW, Entity
from crewmart.session import run_concurrently
from crewmart.storage.rewrite import replace_keys
from crewmart.storage.scratch import materialize
from crewmart.storage.store import Snapshot, Table, Transaction
from crewmart.warehouse.catalog import reset_feed_progress
from crewmart.warehouse.layout import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIMENSION_CHANGES,
    DIMENSIONS,
    FACT_ATTENDANCE,
    FACT_LOADS,
    FACT_PERFORMANCE,
    PENDING,
    RAW,
    STAR_TABLES,
)


@dataclass(frozen=True)
class FactSpec:
    """A fact table with its source entity, dimension key lookup function and measure column."""

    table: Table
    entity: Entity
    with_keys: Callable[[DataFrame, LookupTable], DataFrame]
    measure: str


ATTENDANCE_FACT = FactSpec(
    FACT_ATTENDANCE, ATTENDANCE, star.attendance_facts, "working_hours"
)
REVIEW_FACT = FactSpec(FACT_PERFORMANCE, REVIEW, star.review_facts, "performance_score")
FACTS = (ATTENDANCE_FACT, REVIEW_FACT)

# The raw tables that each star table is built from.
STAR_SOURCES = {
    DIM_DEPARTMENT: (DEPARTMENT,),
    DIM_EMPLOYEE: (EMPLOYEE,),
    DIM_DATE: (ATTENDANCE,),
    FACT_ATTENDANCE: (ATTENDANCE, EMPLOYEE, DEPARTMENT),
    FACT_PERFORMANCE: (REVIEW, EMPLOYEE, DEPARTMENT),
}


def build_star(update: Transaction, tables: Sequence[Table] = STAR_TABLES) -> None:
    """Build star ``tables`` from the raw tables, dimensions first.

    Also build any missing dimensions they reference, and rebuild existing fact tables that
    reference a dimension whose surrogate keys are reassigned. Other tables are left unchanged.
    """
    rekeyed_dimensions = {DIM_DEPARTMENT, DIM_EMPLOYEE}.intersection(tables)
    stored_facts = [fact for fact in FACTS if update.has(fact.table)]
    facts = [
        fact
        for fact in FACTS
        if fact.table in tables or rekeyed_dimensions and fact in stored_facts
    ]
    required_dimensions = {
        parent for fact in facts for parent in _get_referenced_dimensions(fact.table)
    }
    dimensions = [
        table
        for table in DIMENSIONS
        if table in tables
        or table in required_dimensions
        and (table is DIM_DATE or not update.has(table))
    ]
    for fact in facts:
        for table in (fact.table, PENDING[fact.entity], FACT_LOADS[fact.entity]):
            update.reset(table)
    run_concurrently(
        update.spark,
        *(partial(_build_dimension, update, table) for table in dimensions),
    )
    if facts:
        sources = map(update.read, (RAW[EMPLOYEE], DIM_EMPLOYEE, DIM_DEPARTMENT))
        keys = star.build_dimension_key_lookup(*sources, named=False)
        run_concurrently(
            update.spark, *(partial(_build_fact, update, fact, keys) for fact in facts)
        )
    if set(facts) >= set(stored_facts):
        update.marks.pop("cycle", None)
    if facts or DIM_EMPLOYEE in dimensions:
        reset_feed_progress(update)


def check_star(snapshot: Snapshot) -> DataFrame:
    """Return one row per star table summarizing its row count, key integrity and orphaned rows."""

    def summarize_table(table: Table) -> DataFrame:
        parents = {
            _get_key_column(parent): snapshot.read(parent)
            for parent in _get_referenced_dimensions(table)
        }
        summary_df = quality.summarize_key_integrity(
            snapshot.read(table), _get_key_column(table), parents
        )
        return prepend_literal_columns(summary_df, object_name=table.name)

    return union_all(
        run_concurrently(
            snapshot.spark, *(partial(summarize_table, table) for table in STAR_TABLES)
        )
    )


def add_departments(update: Transaction, department: DataFrame) -> None:
    key_assignment = star.dim_department(
        department, after=_get_last_key(update, DIM_DEPARTMENT)
    )
    update.append(
        DIM_DEPARTMENT, _record_last_key(update, DIM_DEPARTMENT, key_assignment)
    )


def overwrite_employees(
    update: Transaction, images: DataFrame, near: Column | None = None
) -> None:
    """Upsert one row image per employee id. Existing ids keep their keys; new ids get the next ones."""
    images = images.select(*star.EMPLOYEE_COLUMNS)
    near = build_id_range_filter(images, "employee_id") if near is None else near
    existing_keys = (
        update.read(DIM_EMPLOYEE).filter(near).select("employee_id", "employee_key")
    )
    new_employees = materialize(
        anti_join_small_batch(images, existing_keys, ["employee_id"]), "newcomers"
    )
    key_assignment = star.dim_employee(
        new_employees, after=_get_last_key(update, DIM_EMPLOYEE)
    )
    upsert_df = existing_keys.join(images, "employee_id").unionByName(
        _record_last_key(update, DIM_EMPLOYEE, key_assignment)
    )
    replace_keys(update, DIM_EMPLOYEE, images, upsert_df, near)


def apply_employee_changes(update: Transaction, changes: DataFrame) -> None:
    """Upsert each employee's latest inserted row image into the dimension, ignoring deletes."""
    inserts = changes.filter(is_insert()).select("change_id", *star.EMPLOYEE_COLUMNS)
    range_filter = build_id_range_filter(inserts, "employee_id")
    applied_changes = update.read(DIMENSION_CHANGES).filter(range_filter)
    images = materialize(
        get_unapplied_changes(inserts, applied_changes, "employee_id"), "images"
    )
    if not images.isEmpty():
        run_concurrently(
            update.spark,
            partial(overwrite_employees, update, images, range_filter),
            partial(
                replace_keys, update, DIMENSION_CHANGES, images, images, range_filter
            ),
        )


def load_star_increment(
    update: Transaction,
    dimension_steps: Sequence[Callable[[], None]],
    incoming_records: Mapping[Entity, DataFrame],
    pending_yields: bool = False,
) -> None:
    """Run one load cycle: update dimensions, then load ``incoming_records``, deduplicated by id.

    Each id is loaded only once. Records with no matching employee or department are held in a
    pending table and retried every cycle. With ``pending_yields``, an incoming record with a lower
    ``change_id`` replaces the pending one.
    """
    facts = [fact for fact in FACTS if update.has(fact.table)]
    cycle = update.marks.get("cycle", 0) + 1
    if facts:
        update.marks["cycle"] = cycle
    candidates = {}

    def prepare_candidates(fact: FactSpec) -> None:
        records = incoming_records.get(fact.entity)
        candidates[fact] = _get_candidate_records(
            update, fact, records, cycle, pending_yields
        )

    def load_fact(fact: FactSpec) -> None:
        if not candidates[fact].isEmpty():
            _load_candidates(update, fact, candidates[fact], cycle)

    run_concurrently(
        update.spark,
        *dimension_steps,
        *(partial(prepare_candidates, fact) for fact in facts),
    )
    run_concurrently(update.spark, *(partial(load_fact, fact) for fact in facts))


def prepare_dimensions(
    update: Transaction, fact: FactSpec, records: DataFrame
) -> LookupTable:
    """Extend the date dimension to cover ``records`` and look up their other dimension keys."""

    def extend_date_dimension() -> None:
        if fact is ATTENDANCE_FACT:
            existing_dates = update.read(DIM_DATE).select("full_date")
            new_dates = records.select("attendance_date")
            update.replace(DIM_DATE, star.dim_date(existing_dates.union(new_dates)))

    def look_up_keys() -> LookupTable:
        employee_ids = records.select("employee_id")
        raw_employee_df = null_safe_semi_join(update.read(RAW[EMPLOYEE]), employee_ids)
        dim_employee_df = null_safe_semi_join(update.read(DIM_EMPLOYEE), employee_ids)
        return star.build_dimension_key_lookup(
            raw_employee_df, dim_employee_df, update.read(DIM_DEPARTMENT)
        )

    return run_concurrently(update.spark, extend_date_dimension, look_up_keys)[1]


def build_new_facts(
    update: Transaction, fact: FactSpec, records: DataFrame, keys: LookupTable
) -> DataFrame:
    """Build facts with the next surrogate keys. Key order is unspecified, so no sort is needed."""
    fact_df = fact.with_keys(records, keys)
    key_assignment = assign_unordered_keys(
        fact_df, _get_key_column(fact.table), _get_last_key(update, fact.table)
    )
    return _record_last_key(update, fact.table, key_assignment)


def read_appended_facts(snapshot: Snapshot, fact: FactSpec) -> DataFrame:
    """Return the rows appended to a fact table since its last full build."""
    last_built_key = snapshot.marks[f"{fact.table.name}.last_built_key"]
    return snapshot.read(fact.table).filter(
        F.col(_get_key_column(fact.table)) > last_built_key
    )


def read_cycle_log(snapshot: Snapshot) -> DataFrame:
    """Return each incrementally ingested record's arrival cycle and load cycle (null if pending)."""

    def read_fact_log(fact: FactSpec) -> DataFrame:
        loaded_df = snapshot.read(FACT_LOADS[fact.entity])
        ingested_df = loaded_df.unionByName(
            snapshot.read(PENDING[fact.entity]), allowMissingColumns=True
        )
        records = ingested_df.select(*loaded_df.columns).withColumnRenamed(
            fact.entity.id, "source_id"
        )
        return prepend_literal_columns(records, fact_table=fact.table.name)

    return union_all(read_fact_log(fact) for fact in FACTS if snapshot.has(fact.table))


def _build_dimension(update: Transaction, table: Table) -> None:
    raw_df = update.read(RAW[STAR_SOURCES[table][0]])
    if table is DIM_DATE:
        dates = raw_df.select("attendance_date")
        # Keep the dates that stored facts reference, as those facts may come only from change feeds.
        if update.has(FACT_ATTENDANCE) and update.paths(FACT_ATTENDANCE):
            referenced_dates = null_safe_semi_join(
                update.read(table), update.read(FACT_ATTENDANCE).select("date_key")
            )
            dates = dates.union(referenced_dates.select("full_date"))
        update.replace(table, star.dim_date(dates))
    elif table is DIM_DEPARTMENT:
        update.replace(
            table, _record_last_key(update, table, star.dim_department(raw_df))
        )
    else:
        update.replace(
            table, _record_last_key(update, table, star.dim_employee(raw_df))
        )
        update.reset(DIMENSION_CHANGES)


def _build_fact(update: Transaction, fact: FactSpec, keys: LookupTable) -> None:
    key_column, *sort_columns = fact.table.columns
    records = update.read(RAW[fact.entity])
    key_assignment = assign_ordered_keys(
        fact.with_keys(records, keys), key_column, sort_columns, like=records
    )
    update.append(fact.table, _record_last_key(update, fact.table, key_assignment))
    update.marks[f"{fact.table.name}.last_built_key"] = key_assignment.last_key


def _get_candidate_records(
    update: Transaction,
    fact: FactSpec,
    incoming_df: DataFrame | None,
    cycle: int,
    pending_yields: bool,
) -> DataFrame:
    """Return pending records and incoming records not yet in the fact table, deduplicated by id."""
    id_column = fact.entity.id
    pending_table = PENDING[fact.entity]
    pending_df = update.read(pending_table, tracking=True)
    if incoming_df is None:
        return pending_df
    incoming_df = incoming_df.withColumn("arrived_cycle", F.lit(cycle))
    records = materialize(pending_table.conform(incoming_df), "arrived")
    loaded_ids = (
        update.read(fact.table)
        .filter(build_id_range_filter(records, id_column))
        .select(id_column)
    )
    new_records = null_safe_anti_join(
        records, KeySet(records.select(id_column)).candidates(loaded_ids)
    )

    # Records loaded from files have a null change id, which sorts first, so they are never replaced.
    precedence = F.struct(*(["change_id"] if pending_yields else []), "arrived_cycle")
    image = F.min_by(F.struct(*fact.entity.columns, "change_id"), precedence).alias(
        "image"
    )
    deduplicated_df = (
        pending_df.unionByName(new_records)
        .groupBy(id_column)
        .agg(image, F.min("arrived_cycle").alias("first"))
    )
    return materialize(
        deduplicated_df.selectExpr("image.*", "first AS arrived_cycle"), "candidates"
    )


def _load_candidates(
    update: Transaction, fact: FactSpec, candidates: DataFrame, cycle: int
) -> None:
    entity = fact.entity
    keys = prepare_dimensions(update, fact, candidates)
    employee_departments = keys.rows.groupBy("employee_id").agg(
        F.min("department_name").alias("department_name")
    )
    matched_df = join_summary(candidates, employee_departments, ["employee_id"])
    pending_df = null_safe_anti_join(candidates, keys.rows.select("employee_id"))
    run_concurrently(
        update.spark,
        lambda: update.append(
            fact.table, build_new_facts(update, fact, candidates, keys)
        ),
        lambda: update.append(
            FACT_LOADS[entity], matched_df.withColumn("loaded_cycle", F.lit(cycle))
        ),
        lambda: update.replace(PENDING[entity], pending_df),
    )


def _get_key_column(table: Table) -> str:
    return next(iter(table.columns))


def _get_referenced_dimensions(table: Table) -> list[Table]:
    """Return the dimensions that ``table`` references by foreign key."""
    return [
        dimension
        for dimension in DIMENSIONS
        if dimension is not table and _get_key_column(dimension) in table.columns
    ]


def _get_last_key(update: Transaction, table: Table) -> int:
    return update.marks[f"{table.name}.last_key"]


def _record_last_key(
    update: Transaction, table: Table, key_assignment: KeyAssignment
) -> DataFrame:
    """Record the last assigned surrogate key so that later loads do not have to scan for it."""
    update.marks[f"{table.name}.last_key"] = key_assignment.last_key
    return key_assignment.rows
