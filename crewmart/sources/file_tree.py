"""List and read the files of a directory tree on the executors.

Spark's built-in file readers skip empty files and names that start with ``_`` or ``.``, and they
require an in-memory list of paths. Here the paths stay in a DataFrame, and tasks access the files
through Arrow's file systems: local or mounted, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from crewmart.functions.dates import to_utc_ntz
from crewmart.operators.frames import create_literal_df
from crewmart.schemas import to_ddl
from crewmart.storage.files import Folder

_ENTRY_COLUMNS = {
    "path": "string",
    "is_folder": "boolean",
    "size_bytes": "bigint",
    "micros": "bigint",
}
_ENTRY_TYPES = [pa.string(), pa.bool_(), pa.int64(), pa.int64()]

# Number of directory levels listed one at a time, repartitioning after each for parallelism.
_REPARTITION_LEVELS = 2
_LINE_SEARCH_BYTES = 64 * 1024


class FileTree:
    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        uri = re.sub("^s3[an]:", "s3:", Folder(spark, root).uri)
        self._files, self._root = fs.FileSystem.from_uri(quote(uri, safe="/:@"))

    def listing(self) -> DataFrame:
        """Return the relative ``file_path``, ``staged_at`` and ``size_bytes`` of every file."""
        entries = create_literal_df(
            self._spark, _ENTRY_COLUMNS, [(self._root, True, None, None)]
        )
        for _ in range(_REPARTITION_LEVELS):
            entries = self._spread(self._open_folders(entries, recursive=False), "path")
        return (
            self._open_folders(entries, recursive=True)
            .filter(~F.col("is_folder"))
            .select(
                F.substr("path", F.lit(len(self._root.rstrip("/")) + 2)).alias(
                    "file_path"
                ),
                to_utc_ntz(F.timestamp_micros("micros")).alias("staged_at"),
                "size_bytes",
            )
        )

    def with_lines(self, blocks: DataFrame) -> DataFrame:
        """Add the ``content`` of each block of ``length`` bytes at ``offset`` in a ``file_path``.

        A block contains the full line following each newline in its byte range. The first block
        also contains the first line. ``content`` is these lines joined by newlines, or null if
        there are none.
        """
        filesystem, root = self._files, self._root

        def read_block(path: str, offset: int, length: int) -> bytes | None:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                file.seek(offset)
                parts = [file.read(length)]
                if offset:
                    _, newline, parts[0] = parts[0].partition(b"\n")
                    if not newline:
                        return None
                while chunk := file.read(_LINE_SEARCH_BYTES):
                    rest_of_line, newline, _ = chunk.partition(b"\n")
                    parts.append(rest_of_line)
                    if newline:
                        break
            return b"".join(parts)

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                byte_ranges = batch.select(
                    ["file_path", "offset", "length"]
                ).to_pylist()
                for row_index, byte_range in enumerate(byte_ranges):
                    content = pa.array([read_block(*byte_range.values())], pa.binary())
                    yield batch.slice(row_index, 1).append_column("content", content)

        schema = StructType(
            [*blocks.schema, StructField("content", BinaryType())]
        ).toNullable()
        return self._spread(blocks, "file_path", "offset").mapInArrow(
            read_batches, schema
        )

    def _open_folders(self, entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder in ``entries`` with a listing of its contents."""
        filesystem = self._files
        schema = pa.schema(zip(_ENTRY_COLUMNS, _ENTRY_TYPES))

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
                yield batch.filter(~is_folder).cast(schema)
                for folder in batch["path"].filter(is_folder).to_pylist():
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(folder, recursive=recursive)
                    )
                    rows = [
                        (
                            entry.path,
                            not entry.is_file,
                            entry.size,
                            (entry.mtime_ns or 0) // 1000,
                        )
                        for entry in file_infos
                        if entry.type.name in ("File", "Directory")
                    ]
                    if rows:
                        yield pa.record_batch(
                            list(map(list, zip(*rows))), schema=schema
                        )

        return entries.mapInArrow(expand_folders, to_ddl(_ENTRY_COLUMNS))

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` with an explicit partition count.

        Paths are small but expensive to process, so Spark must not coalesce their partitions.
        """
        return df.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )
