"""The staging area for source files awaiting ingestion.

A stage is either a folder of files or a Parquet table with one row per file, a common way to avoid
the small files problem. Both list their files as ``file_path`` (relative), ``staged_at`` and
``size_bytes``. Pass any subset of those rows to ``texts`` or ``lines`` to read the files.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewmart.schemas import STAGED_FILE_COLUMNS, to_ddl
from crewmart.session import allow_duplicate_json_keys
from crewmart.sources.file_tree import FileTree
from crewmart.sources.tables import SourceTables, read_parquet_stream
from crewmart.storage.files import escape_glob
from crewmart.storage.scratch import materialize

# In a folder stage, larger files are split into blocks of this size and read in parallel.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024

_MAX_BLOCK_BYTES = 256 * 1024
_LINES_PER_BLOCK = 2_000


@dataclass(frozen=True)
class FileRule:
    """A case-sensitive filter on file paths. ``pattern`` must match the whole path."""

    prefix: str = ""
    keyword: str = ""
    suffix: str = ""
    pattern: str | None = None

    def matches(self) -> Column:
        path = F.col("file_path")
        condition = path.endswith(self.suffix)
        if self.prefix:
            condition &= path.startswith(self.prefix)
        if self.keyword:
            condition &= path.contains(self.keyword)
        if self.pattern is not None:
            condition &= path.rlike(rf"\A(?:{self.pattern})\z")
        return condition


class Stage(ABC):
    """Base class for listing and reading staged files."""

    def __init__(self, spark: SparkSession):
        allow_duplicate_json_keys(spark)
        self.spark = spark

    @abstractmethod
    def files(self) -> DataFrame:
        """List the currently staged files."""

    @abstractmethod
    def arrivals(self, files_per_batch: int | None = None) -> DataFrame | None:
        """Return a stream of files as they are staged, or None if ``files`` must be polled."""

    @abstractmethod
    def texts(self, files: DataFrame, spread: bool = True) -> DataFrame:
        """Return ``files`` with their full contents in ``file_text``.

        With ``spread``, the files are repartitioned across all tasks: parsing costs far more than
        the shuffle, and the files of one load tend to be clustered in a few partitions.
        """

    @abstractmethod
    def _blocks(self, files: DataFrame) -> DataFrame:
        """Split ``files`` into repartitioned blocks of lines, each with its ``start`` line number."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return one row per line: ``file_path``, one-based ``position`` and ``record_text``."""
        lines = F.posexplode(F.split("block", "\n")).alias("index", "line")
        return (
            self._blocks(files)
            .select("file_path", "start", lines)
            .select(
                "file_path",
                (F.col("start") + F.col("index")).alias("position"),
                F.rtrim("line", F.lit("\r")).alias("record_text"),
            )
        )


class TableStage(Stage):
    """A stage backed by a Parquet table with one row per file."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self._path = path

    def files(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(STAGED_FILE_COLUMNS))
        return self._listing(reader.parquet(escape_glob(self._path)))

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        stream_df = read_parquet_stream(
            self.spark, self._path, STAGED_FILE_COLUMNS, files_per_batch
        )
        return self._listing(stream_df)

    def texts(self, files: DataFrame, spread: bool = True) -> DataFrame:
        return files.repartition("file_path") if spread else files

    def _blocks(self, files: DataFrame) -> DataFrame:
        is_large = F.col("size_bytes") > _MAX_BLOCK_BYTES
        segments = F.when(is_large, F.split("file_text", "\n")).otherwise(
            F.array("file_text")
        )
        start_lines = F.sequence(F.lit(1), F.size("pieces"), F.lit(_LINES_PER_BLOCK))

        def build_block(start: Column) -> Column:
            block = F.array_join(F.slice("pieces", start, _LINES_PER_BLOCK), "\n")
            return F.struct(start.cast("bigint").alias("start"), block.alias("block"))

        return (
            files.select("file_path", segments.alias("pieces"))
            .select("file_path", F.inline(F.transform(start_lines, build_block)))
            .repartition("file_path", "start")
        )

    @staticmethod
    def _listing(df: DataFrame) -> DataFrame:
        return df.withColumn("size_bytes", F.octet_length("file_text").cast("bigint"))


class FolderStage(Stage):
    """A stage of all files in a directory tree, of any name or size. Invalid UTF-8 is replaced."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self._tree = FileTree(spark, root)

    def files(self) -> DataFrame:
        # Materialize the listing so that all steps of a job see the same files.
        return materialize(self._tree.listing(), "listing")

    def arrivals(self, files_per_batch: int | None = None) -> None:
        return None

    def texts(self, files: DataFrame, spread: bool = True) -> DataFrame:
        blocks = files.withColumns({"offset": F.lit(0), "length": F.col("size_bytes")})
        return self._tree.with_lines(blocks).select(
            *files.columns, _decode_content().alias("file_text")
        )

    def _blocks(self, files: DataFrame) -> DataFrame:
        """Read ``files`` in blocks. Large files need a line-counting pass to compute ``start``."""
        file_size = F.col("size_bytes")
        block_size = F.lit(MAX_WHOLE_FILE_BYTES)
        offset = F.explode(
            F.sequence(F.lit(0), F.greatest(file_size - 1, F.lit(0)), block_size)
        )
        blocks = files.select("file_path", "size_bytes", offset.alias("offset"))
        blocks = blocks.withColumn(
            "length", F.least(block_size, file_size - F.col("offset"))
        )

        line_count = F.zeroifnull(
            F.regexp_count(_decode_content(), F.lit("\n")) + 1
        ).alias("lines")
        running_total = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("offset")
        )
        large_file_blocks = (
            self._tree.with_lines(blocks.filter(file_size > block_size))
            .select(*blocks.columns, line_count)
            .select(
                *blocks.columns, (running_total - F.col("lines") + 1).alias("start")
            )
        )
        all_blocks = large_file_blocks.union(
            blocks.filter(file_size <= block_size).withColumn("start", F.lit(1))
        )
        return self._tree.with_lines(all_blocks).withColumn("block", _decode_content())


def open_stage(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> Stage:
    """Open the folder ``stage_dir`` if given, otherwise the ``staged_file`` table in ``data_dir``."""
    if stage_dir:
        return FolderStage(spark, stage_dir)
    return TableStage(spark, SourceTables(spark, data_dir).path("staged_file"))


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))
