"""Register tables and reports as persistent views in the catalog shared by all sessions.

Each table is a view over its current files, such as ``raw.employee``, updated after every commit.
Reports are views on top of those, so they reflect changes immediately. Each restricted role has
its own databases, such as ``hr_analyst_mart``, which contain only masked objects.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from crewmart.plans.access import GRANTED_LAYERS, HR_ADMIN, get_masked_columns
from crewmart.plans.views import VIEWS
from crewmart.session import run_concurrently
from crewmart.storage.files import escape_glob
from crewmart.storage.store import Snapshot, Table, Transaction
from crewmart.warehouse.layout import RAW

# Identifies the views managed by this module. Other views in the same databases are left alone.
_COMMENT = "Published by crewmart"


def register_in_catalog(update: Transaction, prefix: str = "") -> None:
    """Enable catalog sync from this transaction onward, prepending ``prefix`` to database names."""
    update.marks["name_prefix"] = prefix


def get_catalog_names(snapshot: Snapshot, role: str) -> dict[tuple[str, str], str]:
    """Return the qualified name of each object that ``role`` can read, keyed by (layer, name)."""
    objects = [(table.layer, table.name) for table in snapshot.tables()]
    for view in VIEWS:
        if all(snapshot.has(RAW[entity]) for entity in view.inputs):
            objects.append(("mart", view.name))
    return {
        (layer, name): _qualified_name(snapshot, role, layer, name)
        for layer, name in objects
        if layer in GRANTED_LAYERS.get(role, ())
    }


def repoint_names(snapshot: Snapshot) -> None:
    """Sync catalog views with the snapshot if the warehouse is registered. Skip unchanged views."""
    if "name_prefix" not in snapshot.marks:
        return
    spark = snapshot.spark
    base_views, derived_views = _build_view_definitions(snapshot)
    desired_views = base_views | derived_views
    existing_views = {}
    for database in {name.split(".")[0] for name in desired_views}:
        location = f"{snapshot.root}/_databases/{database}".replace("'", r"\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        for row in spark.sql(f"SHOW TABLE EXTENDED IN {database} LIKE '*'").collect():
            if _COMMENT in row.information:
                existing_views[f"{database}.{row.tableName}"] = row.information
    for name in existing_views.keys() - desired_views.keys():
        spark.sql(f"DROP VIEW {name}")
    for views in (base_views, derived_views):
        _create_missing_views(spark, views, existing_views)


def _create_missing_views(
    spark: SparkSession, views: Mapping[str, str], existing_views: Mapping
) -> None:
    statements = [
        f"CREATE OR REPLACE VIEW {name} COMMENT '{_COMMENT}' AS ({query})"
        for name, query in views.items()
        if f"({query})" not in existing_views.get(name, "")
    ]
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def _build_view_definitions(
    snapshot: Snapshot,
) -> tuple[dict[str, str], dict[str, str]]:
    """Return SQL by view name for the base views over files and the views derived from them."""
    tables = {(table.layer, table.name): table for table in snapshot.tables()}
    reports = {("mart", view.name): view for view in VIEWS}
    base_views, derived_views = {}, {}
    for role in GRANTED_LAYERS:
        for key, name in get_catalog_names(snapshot, role).items():
            if key in reports:
                inputs = [RAW[entity] for entity in reports[key].inputs]
                subqueries = {
                    table.name: f"({_masked_view_sql(snapshot, table, role)})"
                    for table in inputs
                }
                derived_views[name] = reports[key].text.format(**subqueries)
            elif _is_restricted(role):
                derived_views[name] = _masked_view_sql(snapshot, tables[key], role)
            elif name not in base_views:
                base_views[name] = _file_scan_sql(snapshot, tables[key])
    return base_views, derived_views


def _is_restricted(role: str) -> bool:
    return (
        bool(get_masked_columns(role))
        or GRANTED_LAYERS[role] != GRANTED_LAYERS[HR_ADMIN]
    )


def _qualified_name(snapshot: Snapshot, role: str, layer: str, name: str) -> str:
    role_prefix = f"{role.lower()}_" if _is_restricted(role) else ""
    return f"{snapshot.marks['name_prefix']}{role_prefix}{layer}.{name}"


def _masked_view_sql(snapshot: Snapshot, table: Table, role: str) -> str:
    base_view = _qualified_name(snapshot, HR_ADMIN, table.layer, table.name)
    return (
        f"{_select_clause_sql(table, nulls=get_masked_columns(role))} FROM {base_view}"
    )


def _file_scan_sql(snapshot: Snapshot, table: Table) -> str:
    """Build SQL that unions one scan of paths inside the warehouse and one per external directory."""
    paths = snapshot.paths(table)
    if table.partition_by and not snapshot.read(table).inputFiles():
        paths = []
    paths_by_parent: dict[str, list[str]] = {}
    for path in paths:
        parent = (
            snapshot.root
            if path.startswith(f"{snapshot.root}/")
            else path.rpartition("/")[0]
        )
        paths_by_parent.setdefault(parent, []).append(path.removeprefix(f"{parent}/"))
    scans = [
        f"{_select_clause_sql(table)} FROM parquet.`{_build_path_glob(parent, relative_paths)}` "
        "WITH ('recursiveFileLookup' = 'true')"
        for parent, relative_paths in paths_by_parent.items()
    ]
    return (
        " UNION ALL ".join(scans)
        or f"{_select_clause_sql(table, nulls=list(table.columns))} LIMIT 0"
    )


def _select_clause_sql(table: Table, nulls: Sequence[str] = ()) -> str:
    cast_exprs = [
        f"CAST({'NULL' if name in nulls else name} AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    return f"SELECT {', '.join(cast_exprs)}"


def _build_path_glob(parent: str, relative_paths: Sequence[str]) -> str:
    alternatives = ",".join(
        escape_glob(path).replace(",", r"\,") for path in relative_paths
    )
    return f"{escape_glob(parent)}/{{{alternatives}}}".replace("`", "``")
