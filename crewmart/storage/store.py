"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job never modifies a folder that readers may be using.
It writes new folders and then commits one small JSON pointer file that maps each table to its
current paths. A job that fails before the commit has no visible effect and can safely be rerun.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crewmart.operators.frames import create_empty_df
from crewmart.schemas import to_ddl
from crewmart.session import unsorted_partition_writes
from crewmart.storage.files import Folder, escape_glob
from crewmart.storage.scratch import scratch_scope

# Parquet v2 uses delta encoding, which stores ascending ids and keys very compactly.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    ``tracking`` columns are used for table maintenance and are hidden from reads by default.
    ``key`` lists the columns used to match rows for replacement; it need not be unique.
    """

    layer: str
    name: str
    columns: dict[str, str]
    tracking: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.tracking

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the stored schema. Missing tracking columns are set to null."""
        missing_columns = self.tracking.keys() - set(df.columns)
        cast_exprs = [
            f"CAST({'NULL' if name in missing_columns else name} AS {type_}) AS {name}"
            for name, type_ in self.stored_columns.items()
        ]
        return df.selectExpr(*cast_exprs)


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = root
        self._tables: dict[str, dict] = state["tables"]
        # Small metadata values committed with the tables, such as the last assigned key.
        self.marks: dict[str, Any] = state["marks"]

    def has(self, table: Table) -> bool:
        return table.folder in self._tables

    def tables(self) -> list[Table]:
        return [Table(**entry["table"]) for _, entry in sorted(self._tables.items())]

    def paths(self, table: Table) -> list[str]:
        """Return the Parquet folders and files that make up ``table``."""
        if not self.has(table):
            raise LookupError(
                f"There is no table {table.layer}.{table.name} in {self.root}."
            )
        stored_paths = self._tables[table.folder]["paths"]
        return [
            self.root + path if path.startswith("/") else path for path in stored_paths
        ]

    def read(self, table: Table, tracking: bool = False) -> DataFrame:
        """Read ``table`` as a plain scan. Later changes do not affect the result."""
        df = self.scan(table, self.paths(table))
        return df.selectExpr(*(table.stored_columns if tracking else table.columns))

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read all stored columns of ``table`` from the given paths."""
        if not paths:
            return create_empty_df(self.spark, table.stored_columns)
        reader = self.spark.read.schema(to_ddl(table.stored_columns))
        if table.partition_by:
            reader = reader.option("basePath", f"{self.root}/{table.folder}")
        return reader.parquet(*map(escape_glob, paths)).drop("part")


class Transaction(Snapshot):
    """Uncommitted changes, visible to the transaction's own reads. May be shared by threads."""

    def clear(self) -> None:
        """Drop all tables and metadata values."""
        self._tables.clear()
        self.marks.clear()

    def ensure(self, table: Table) -> None:
        """Create an empty ``table`` if it does not exist."""
        self._tables.setdefault(table.folder, {"table": asdict(table), "paths": []})

    def reset(self, table: Table, paths: Sequence[str] = ()) -> None:
        """Set the paths of ``table`` to ``paths``, which are read in place and never modified."""
        stored_paths = [self._listed(path) for path in paths]
        self._tables[table.folder] = {"table": asdict(table), "paths": stored_paths}

    def add(self, table: Table, path: str) -> None:
        """Register an additional path for ``table``."""
        self.ensure(table)
        self._tables[table.folder]["paths"].append(self._listed(path))

    def new_folder(self, table: Table) -> str:
        """Return a unique path for ``table``, unused by any job, including failed ones."""
        return f"{self.root}/{table.folder}/part=p{uuid.uuid4().hex[:16]}"

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name, and return the written rows."""
        folder = self.new_folder(table)
        writer = table.conform(df).write.options(**_PARQUET_OPTIONS)
        with (
            unsorted_partition_writes(df.sparkSession)
            if table.partition_by
            else nullcontext()
        ):
            writer.partitionBy(*table.partition_by).parquet(folder)
        self.add(table, folder)
        return self.scan(table, [folder])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows."""
        self.reset(table)
        return self.append(table, df)

    def _listed(self, path: str) -> str:
        """Make paths inside the store relative to its root, so the store can be relocated."""
        return (
            path.removeprefix(self.root) if path.startswith(f"{self.root}/") else path
        )


class Store:
    """The tables under one root folder. Supports concurrent readers and a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        after_update: Callable[[Snapshot], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._after_update = after_update

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._published_state())

    def read(self, table: Table, tracking: bool = False) -> DataFrame:
        return self.snapshot().read(table, tracking)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error.

        The commit raises ``FileExistsError`` if another writer committed in the meantime.
        Intermediate results materialized inside the block are deleted when it exits.
        """
        committed_state = self._published_state()
        state = copy.deepcopy(committed_state)
        transaction = Transaction(self.spark, self.root, state)
        with scratch_scope():
            yield transaction
        if state != committed_state:
            state["number"] += 1
            self._folder.create_text(_pointer_path(state["number"]), json.dumps(state))
        if self._after_update:
            self._after_update(transaction)

    def _published_state(self) -> dict:
        """Load the latest committed state.

        Pointer files are numbered consecutively, so an exponential search finds the latest one
        without a directory listing.
        """

        def is_unused(version: int) -> bool:
            return not self._folder.holds(_pointer_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_unused)
        if not latest_version:
            return {"number": 0, "tables": {}, "marks": {}}
        return json.loads(self._folder.read_text(_pointer_path(latest_version)))


def _pointer_path(version: int) -> str:
    return f"_pointers/{version:010d}.json"
