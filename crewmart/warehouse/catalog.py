"""Open a warehouse and access its tables and reports by role."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from crewmart.plans.access import GRANTED_LAYERS, mask_for_role
from crewmart.plans.views import VIEWS
from crewmart.session import allow_duplicate_json_keys
from crewmart.storage.scratch import new_scratch_path
from crewmart.storage.store import Snapshot, Store, Transaction
from crewmart.warehouse.layout import RAW, STANDARD_TABLES, PROCESSED_FEED_FILES
from crewmart.warehouse.names import repoint_names


def open_warehouse(spark: SparkSession, root: str | None = None) -> Store:
    """Open the warehouse at ``root``, which is empty until a job writes to it.

    Without ``root``, create a temporary warehouse that lasts for the lifetime of the application.
    """
    allow_duplicate_json_keys(spark)
    return Store(
        spark,
        str(root or new_scratch_path(spark, "warehouse")),
        after_update=repoint_names,
    )


def get_visible_objects(
    snapshot: Snapshot, role: str
) -> dict[tuple[str, str], DataFrame]:
    """Return the standard tables and views granted to ``role``, masked and keyed by (layer, name)."""
    granted_layers = GRANTED_LAYERS.get(role, ())
    objects = {
        (table.layer, table.name): mask_for_role(snapshot.read(table), role)
        for table in STANDARD_TABLES
        if table.layer in granted_layers and snapshot.has(table)
    }
    raw_dfs = {
        entity: mask_for_role(snapshot.read(table), role)
        for entity, table in RAW.items()
        if snapshot.has(table)
    }
    for view in VIEWS:
        if "mart" in granted_layers and all(
            entity in raw_dfs for entity in view.inputs
        ):
            objects["mart", view.name] = view(
                *(raw_dfs[entity] for entity in view.inputs)
            )
    return objects


def reset_feed_progress(update: Transaction) -> None:
    """Reset progress so streams and scheduled cycles reprocess their sources after a table rebuild."""
    update.marks["stream_generation"] = uuid.uuid4().hex
    update.marks.pop("cycled_until", None)
    update.reset(PROCESSED_FEED_FILES)


def get_checkpoint_path(snapshot: Snapshot, stream_name: str) -> str:
    generation = snapshot.marks.get("stream_generation", "first")
    return f"{snapshot.root}/_streams/{generation}/{stream_name}"
