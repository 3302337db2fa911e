"""Read the source Parquet tables in a folder using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewmart.schemas import (
    CHANGE_COLUMNS,
    EMPLOYEE,
    LOAD_HISTORY_COLUMNS,
    Entity,
    to_ddl,
)
from crewmart.session import allow_duplicate_json_keys
from crewmart.storage.files import Folder, escape_glob
from crewmart.storage.store import Store


def read_parquet_stream(
    spark: SparkSession, path: str, columns: dict[str, str], files_per_batch: int | None
) -> DataFrame:
    """Stream the rows of a Parquet table, either a single file or a folder receiving new files.

    Without ``files_per_batch``, each micro-batch reads all pending files.
    """
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    # Spark can only stream a single file if the path is a glob pattern.
    pattern = f"{parent}{slash}{{{name}}}"
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d").schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


class SourceTables:
    """A folder that stores each table as ``NAME.parquet``, either a file or a folder of files.

    The folder may also be a warehouse. The current snapshot of its raw tables is then read, so
    every report and check runs the same way on a loaded warehouse as on source tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self._stored = Store(spark, str(folder)).snapshot()

    def path(self, name: str) -> str:
        return f"{self._stored.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self._stored.root).holds(f"{name}.parquet")

    def read(self, entity: Entity) -> DataFrame:
        for table in self._stored.tables():
            if (table.layer, table.name) == ("raw", entity.name):
                return self._stored.read(table)
        return self._scan(entity.name, entity.columns)

    def changes(self, entity: Entity, files: Sequence[str] | None = None) -> DataFrame:
        """Read the full change feed of ``entity``, or only the given ``files``."""
        columns = CHANGE_COLUMNS | entity.columns
        if files is None:
            return self._scan(entity.feed, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*map(escape_glob, files))

    def feed_files(self, entity: Entity) -> DataFrame:
        """Return one row per change feed file. Callers should only read ``_metadata``."""
        return self.spark.read.format("binaryFile").load(
            escape_glob(self.path(entity.feed))
        )

    def change_stream(
        self, entity: Entity, files_per_batch: int | None = None
    ) -> DataFrame:
        columns = CHANGE_COLUMNS | entity.columns
        return read_parquet_stream(
            self.spark, self.path(entity.feed), columns, files_per_batch
        )

    def employee_extract(self) -> DataFrame:
        """Read a later full export of the employee table."""
        return self._scan("employee_extract", EMPLOYEE.columns)

    def load_history(self) -> DataFrame:
        return self._scan("load_history", LOAD_HISTORY_COLUMNS)

    def _scan(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            escape_glob(self.path(name))
        )


def read_tables(spark: SparkSession, folder: str, *entities: Entity) -> list[DataFrame]:
    """Read the tables of ``entities`` from ``folder``, in the given order."""
    source = SourceTables(spark, folder)
    return [source.read(entity) for entity in entities]
