"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crewmart.storage.files import TemporaryFolder, escape_glob

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit without one.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark), "crewmart")
    _scope.get([]).append(folder)
    return f"{folder.uri}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage and keeps the rows stable across actions. It also gives Spark
    accurate size statistics, so a later join broadcasts them only if they really are small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for all actions inside the block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
