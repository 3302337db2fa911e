"""Compare table row counts before and after an incremental run."""

from pyspark.sql import DataFrame

from crewmart.operators.frames import row_count, union_all
from crewmart.schemas import CDC_ENTITIES
from crewmart.storage.store import Snapshot
from crewmart.warehouse import layout

_MONITORED_TABLES = (
    *(layout.RAW[entity] for entity in CDC_ENTITIES),
    layout.DIM_EMPLOYEE,
    layout.FACT_ATTENDANCE,
    layout.FACT_PERFORMANCE,
    *layout.STANDARD_REPORTS,
)


def compare_row_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` for each incrementally loaded table."""
    snapshots = {"rows_before": before, "rows_after": after}
    counts_df = union_all(
        row_count(snapshot.read(table), object_name=table.name, moment=label)
        for table in _MONITORED_TABLES
        for label, snapshot in snapshots.items()
    )
    return (
        counts_df.groupBy("object_name")
        .pivot("moment", list(snapshots))
        .sum("row_count")
    )
