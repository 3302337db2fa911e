"""Jobs that build or publish entire warehouse layers.

Objects are registered in the ``raw``, ``core`` and ``mart`` databases, and in ``hr_analyst_core``
and ``hr_analyst_mart`` for analysts. ``name_prefix`` namespaces warehouses that share a catalog.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.operators.frames import prepend_literal_columns, row_count, union_all
from crewmart.plans.access import HR_ADMIN, HR_ANALYST
from crewmart.plans.views import VIEWS
from crewmart.schemas import CDC_ENTITIES
from crewmart.session import run_concurrently
from crewmart.sources.loads import BULK_LOADS
from crewmart.sources.stage import open_stage
from crewmart.sources.tables import SourceTables
from crewmart.storage.scratch import scratch_scope
from crewmart.storage.store import Transaction
from crewmart.warehouse.catalog import open_warehouse, get_visible_objects
from crewmart.warehouse.extracts import (
    summarize_objects,
    publish_extract,
    with_rebuilt_star,
)
from crewmart.warehouse.layout import (
    RAW,
    STANDARD_REPORTS,
    STANDARD_TABLES,
    STAR_TABLES,
)
from crewmart.warehouse.loading import load_files
from crewmart.warehouse.merging import merge_changes
from crewmart.warehouse.names import register_in_catalog, get_catalog_names
from crewmart.warehouse.setup import build_tables, prepare_warehouse
from crewmart.warehouse.star import check_star

_ROLES = (HR_ADMIN, HR_ANALYST)

# Spark config keys copied from the publishing session to each reader session.
_READER_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.variant.allowDuplicateKeys",
)


def warehouse_full_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    stage_dir: Dir = None,
    name_prefix: str | None = None,
) -> DataFrame:
    """Build the raw tables, star schema and reports using only the staged files.

    The existing contents are replaced atomically at the end, so an interrupted run leaves the
    warehouse unchanged. Returns the row count of every published table and view.
    """
    stage = open_stage(spark, data_dir, stage_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        name_prefix = _resolve_name_prefix(txn, warehouse_dir, name_prefix)
        txn.clear()
        load_files(txn, stage, stage.files(), BULK_LOADS)
        build_tables(txn, [*STAR_TABLES, *STANDARD_REPORTS])
        register_in_catalog(txn, name_prefix)
    return union_all(
        row_count(df, layer=layer.upper(), object_name=name)
        for (layer, name), df in get_visible_objects(
            warehouse.snapshot(), HR_ADMIN
        ).items()
    )


def core_star_build(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Build and persist the star schema, then validate the keys of the stored tables."""
    warehouse = prepare_warehouse(
        SourceTables(spark, data_dir), warehouse_dir, STAR_TABLES, rebuild=True
    )
    return check_star(warehouse.snapshot())


def mart_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    role: str = HR_ADMIN,
    name_prefix: str | None = None,
) -> DataFrame:
    """Register six views and two materialized reports, and count their rows as ``role``.

    In every session, the views reflect subsequent loads and merges into the raw tables.
    """
    source = SourceTables(spark, data_dir)
    tables = [*RAW.values(), *STANDARD_REPORTS]
    with prepare_warehouse(source, warehouse_dir, tables, rebuild=True).update() as txn:
        register_in_catalog(txn, _resolve_name_prefix(txn, warehouse_dir, name_prefix))
    catalog_names = get_catalog_names(txn, role)
    object_kinds = {view.name: "VIEW" for view in VIEWS}
    object_kinds |= {table.name: "TABLE" for table in STANDARD_REPORTS}
    return union_all(
        row_count(
            spark.table(catalog_names["mart", name]), object_name=name, object_kind=kind
        )
        for name, kind in object_kinds.items()
    )


def shared_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    name_prefix: str | None = None,
) -> DataFrame:
    """Register all three layers in the catalog, merge the feeds, and report what each role sees.

    Each role counts rows in a separate session, using only catalog names, before and after changes
    are merged into the raw tables. The raw tables and their views reflect the merge immediately.
    The star schema and materialized reports stay unchanged until their own jobs run.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, STANDARD_TABLES)
    with warehouse.update() as txn:
        register_in_catalog(txn, _resolve_name_prefix(txn, warehouse_dir, name_prefix))
    names_by_role = {role: get_catalog_names(txn, role) for role in _ROLES}
    standard_names = {obj.name for obj in (*STANDARD_TABLES, *VIEWS)}
    reader_sessions = {role: _create_reader_session(spark) for role in _ROLES}

    def count_for_role(role: str) -> dict[tuple, tuple]:
        catalog_names = {
            key: name
            for key, name in names_by_role[role].items()
            if key[1] in standard_names
        }
        objects = {
            key: reader_sessions[role].table(name)
            for key, name in catalog_names.items()
        }
        return {
            (role, *row[:2]): row[2:] for row in summarize_objects(objects).collect()
        }

    def count_for_all_roles() -> dict[tuple, tuple]:
        admin_counts, analyst_counts = run_concurrently(
            spark, *(partial(count_for_role, role) for role in _ROLES)
        )
        return admin_counts | analyst_counts

    counts_before = count_for_all_roles()
    with warehouse.update() as txn:
        changes = {entity: source.changes(entity) for entity in CDC_ENTITIES}
        merge_changes(txn, changes, refresh=False)
    return spark.createDataFrame(
        [
            (*key, counts_before[key][0], *counts_after)
            for key, counts_after in count_for_all_roles().items()
        ],
        "role_name string, layer string, object_name string, "
        "rows_before bigint, rows_after bigint, visible_salaries bigint",
    )


def publish_role_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    extracts_dir: Dir = None,
) -> DataFrame:
    """Write one extract per role from the current raw tables, and summarize each extract.

    Administrators get all layers. Analysts get the star schema and reports without salaries. Each
    role has a directory under ``extracts_dir`` (default: ``_extracts`` in the warehouse). Its
    highest-numbered ``publication-`` subdirectory contains one plain Parquet directory per object.
    """
    initial_snapshot = open_warehouse(spark, warehouse_dir).snapshot()
    warehouse = prepare_warehouse(
        SourceTables(spark, data_dir), initial_snapshot.root, STANDARD_TABLES
    )
    output_dir = extracts_dir or f"{warehouse.root}/_extracts"

    def publish(role: str) -> DataFrame:
        extract = publish_extract(snapshot, role, f"{output_dir}/{role.lower()}")
        return prepend_literal_columns(summarize_objects(extract), role_name=role)

    with scratch_scope():
        snapshot = warehouse.snapshot()
        if any(map(initial_snapshot.has, STAR_TABLES)):
            snapshot = with_rebuilt_star(snapshot)
        return union_all(
            run_concurrently(spark, *(partial(publish, role) for role in _ROLES))
        )


def _resolve_name_prefix(
    txn: Transaction, warehouse_dir: Dir, name_prefix: str | None
) -> str:
    """Return the given or stored prefix. Scratch runs default to a unique one to avoid collisions."""
    if name_prefix is not None:
        return name_prefix
    default = "" if warehouse_dir else f"trial_{uuid.uuid4().hex[:8]}_"
    return txn.marks.get("name_prefix", default)


def _create_reader_session(spark: SparkSession) -> SparkSession:
    reader_session = spark.newSession()
    for config_key in _READER_SETTINGS:
        reader_session.conf.set(config_key, spark.conf.get(config_key))
    return reader_session
