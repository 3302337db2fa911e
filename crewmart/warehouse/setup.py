"""Open a warehouse and prepare the tables a job requires."""

from collections.abc import Sequence
from functools import partial

from crewmart.schemas import EMPLOYEE, Entity
from crewmart.session import run_concurrently
from crewmart.sources.tables import SourceTables
from crewmart.storage.store import Store, Table, Transaction
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.layout import LOAD_HISTORY, RAW, STAR_TABLES
from crewmart.warehouse.loading import attach_documents
from crewmart.warehouse.reports import MATERIALIZED_REPORTS, build_report, is_stale
from crewmart.warehouse.star import STAR_SOURCES, build_star

_TABLE_SOURCES = STAR_SOURCES | {
    report.table: report.inputs for report in MATERIALIZED_REPORTS
}


def prepare_warehouse(
    source: SourceTables,
    root: str | None,
    tables: Sequence[Table],
    rebuild: bool = False,
) -> Store:
    """Open the warehouse at ``root`` and ensure that ``tables`` exist.

    Missing raw tables are bootstrapped from the source tables and their load history without
    copying data. Star tables and reports are built from the warehouse's raw tables only when
    missing or stale, so later runs continue from existing state. ``rebuild`` forces a rebuild.
    """
    warehouse = open_warehouse(source.spark, root)
    with warehouse.update() as update:
        tables_to_build = [
            table
            for table in tables
            if rebuild or not update.has(table) or is_stale(update, table)
        ]
        required_tables = [
            *tables_to_build,
            *(
                RAW[entity]
                for table in tables_to_build
                for entity in _TABLE_SOURCES.get(table, ())
            ),
        ]
        for entity, table in RAW.items():
            if table in required_tables and not update.has(table):
                _bootstrap_raw_table(update, source, entity)
        if LOAD_HISTORY in tables:
            _import_load_history(update, source)
        build_tables(update, tables_to_build)
    return warehouse


def build_tables(update: Transaction, tables: Sequence[Table]) -> None:
    """Build the star tables and materialized reports in ``tables``, overwriting existing ones."""
    build_steps = [
        partial(build_report, update, report)
        for report in MATERIALIZED_REPORTS
        if report.table in tables
    ]
    if star_tables := [table for table in tables if table in STAR_TABLES]:
        build_steps.append(partial(build_star, update, star_tables))
    run_concurrently(update.spark, *build_steps)


def _bootstrap_raw_table(
    update: Transaction, source: SourceTables, entity: Entity
) -> None:
    """Point a raw table at its source table and import the history of files already loaded."""
    if not source.has(entity.name):
        raise FileNotFoundError(source.path(entity.name))
    update.reset(RAW[entity], [source.path(entity.name)])
    update.marks.setdefault("delivered_targets", []).append(entity.label)
    _import_load_history(update, source)
    if entity is EMPLOYEE:
        attach_documents(update)


def _import_load_history(update: Transaction, source: SourceTables) -> None:
    """Add the source load history, if any, to the warehouse's history unless already imported."""
    path = source.path(LOAD_HISTORY.name)
    is_imported = update.has(LOAD_HISTORY) and path in update.paths(LOAD_HISTORY)
    if not is_imported and source.has(LOAD_HISTORY.name):
        update.add(LOAD_HISTORY, path)
