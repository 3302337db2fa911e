"""Data quality checks to run on the raw tables after a load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.operators.frames import prepend_literal_columns, row_count, union_all
from crewmart.plans import identity, metadata, quality
from crewmart.schemas import (
    ALERT,
    ATTENDANCE,
    DEPARTMENT,
    EMPLOYEE,
    ENTITIES,
    REVIEW,
    Entity,
)
from crewmart.session import run_concurrently
from crewmart.sources.tables import SourceTables, read_tables
from crewmart.warehouse.star import FACTS

# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = (
    (EMPLOYEE, "department", DEPARTMENT, "department_name"),
    (ATTENDANCE, "employee_id", EMPLOYEE, "employee_id"),
    (REVIEW, "employee_id", EMPLOYEE, "employee_id"),
    (ALERT, "employee_id", EMPLOYEE, "employee_id"),
)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five raw tables."""
    source = SourceTables(spark, data_dir)
    return union_all(
        row_count(source.read(entity), source_table=entity.label) for entity in ENTITIES
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    source = SourceTables(spark, data_dir)

    def check_primary_key(entity: Entity) -> DataFrame:
        duplicates = quality.find_duplicate_keys(source.read(entity), entity.id)
        return prepend_literal_columns(duplicates, source_table=entity.label)

    return union_all(
        run_concurrently(
            spark, *(partial(check_primary_key, entity) for entity in ENTITIES)
        )
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a nonexistent employee or department."""
    read = SourceTables(spark, data_dir).read
    return union_all(
        quality.orphans(read(child), child_column, read(parent), parent_column).select(
            F.lit(child.label).alias("source_table"),
            F.col(child_column).cast("string").alias("missing_value"),
            "row_count",
        )
        for child, child_column, parent, parent_column in FOREIGN_KEYS
    )


def raw_core_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fact table's row count with its raw table and explain any difference."""
    read = SourceTables(spark, data_dir).read
    sources = {fact.table.name: read(fact.entity) for fact in FACTS}
    return quality.reconcile_facts(sources, read(EMPLOYEE), read(DEPARTMENT))


def attendance_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting records for the same employee and date, which inflate monthly day counts."""
    return quality.find_attendance_conflicts(*read_tables(spark, data_dir, ATTENDANCE))


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that share email addresses to find employees double-counted in headcounts."""
    return identity.identity_clusters(*read_tables(spark, data_dir, EMPLOYEE))


def metadata_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills, certifications and years of experience from each employee's metadata."""
    return metadata.metadata_profile(*read_tables(spark, data_dir, EMPLOYEE))


def metadata_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the extracted metadata of a few arbitrary employees to spot-check a load."""
    return metadata_profile(spark, data_dir).limit(rows)


def metadata_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and value types present in metadata documents to detect schema drift."""
    return metadata.profile_json_keys(*read_tables(spark, data_dir, EMPLOYEE))
