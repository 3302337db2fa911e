"""Warehouse extracts containing only the data that a given role can access.

Each extract version is a numbered directory with one plain Parquet directory per object, such as
``publication-000002/core/dim_employee``. Versions are published atomically, and the highest number
is the current one. Older versions remain available to active readers until retention removes them.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.operators.frames import prepend_literal_columns, union_all
from crewmart.session import run_concurrently
from crewmart.storage.files import Folder, escape_glob
from crewmart.storage.store import Snapshot
from crewmart.warehouse.catalog import open_warehouse, get_visible_objects
from crewmart.warehouse.layout import STANDARD_TABLES, STAR_TABLES
from crewmart.warehouse.star import build_star

WarehouseObjects = Mapping[tuple[str, str], DataFrame]


def get_latest_extract_path(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest extract under a role's ``root`` directory, if any."""
    folder = Folder(spark, root)
    return next(
        (f"{folder.uri}/{name}" for name in reversed(folder.find("publication-*"))),
        None,
    )


def publish_extract(snapshot: Snapshot, role: str, root: str) -> WarehouseObjects:
    """Publish the tables and views granted to ``role`` under ``root``, and read them back.

    Values are masked before they are written, so storage permissions on ``root`` are enough to
    enforce access control for the role.
    """
    spark = snapshot.spark
    folder = Folder(spark, root)
    draft_dir = f"_draft-{uuid.uuid4().hex}"
    objects = get_visible_objects(snapshot, role)
    write_tasks = [
        partial(df.write.parquet, f"{folder.uri}/{draft_dir}/{layer}/{name}")
        for (layer, name), df in objects.items()
    ]
    run_concurrently(spark, *write_tasks)
    latest_path = get_latest_extract_path(spark, root) or "-0"
    version_dir = f"publication-{int(latest_path.rpartition('-')[2]) + 1:06d}"
    folder.publish_draft(draft_dir, version_dir)
    base_path = escape_glob(f"{folder.uri}/{version_dir}")
    return {
        (layer, name): spark.read.schema(df.schema).parquet(
            f"{base_path}/{layer}/{name}"
        )
        for (layer, name), df in objects.items()
    }


def with_rebuilt_star(snapshot: Snapshot) -> Snapshot:
    """Return a snapshot with the star schema rebuilt from the current raw tables.

    The rebuild uses scratch space, so the stored star schema keeps its surrogate keys and pending
    records.
    """
    temp_warehouse = open_warehouse(snapshot.spark)
    with temp_warehouse.update() as update:
        for table in STANDARD_TABLES:
            if table not in STAR_TABLES:
                update.reset(table, snapshot.paths(table))
        build_star(update)
    return temp_warehouse.snapshot()


def summarize_objects(objects: WarehouseObjects) -> DataFrame:
    """Return each object's row count and, if it has a salary column, its non-null salary count."""

    def compute_counts(df: DataFrame) -> DataFrame:
        salary_count = (
            F.count("salary") if "salary" in df.columns else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.count("*").alias("row_count"), salary_count.alias("visible_salaries")
        )

    return union_all(
        prepend_literal_columns(
            compute_counts(df), layer=layer.upper(), object_name=name
        )
        for (layer, name), df in objects.items()
    )
