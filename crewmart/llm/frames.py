"""What the corpus operators share on the Spark side."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewmart.llm.arrays import slices_by_size
from crewmart.storage.files import TemporaryFolder, escape_glob
from crewmart.storage.scratch import materialize, scratch_scope, get_shared_folder

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 13

# The names of the columns of ``document_key``.
JOIN_KEY_COLUMNS = ["key_id", "key_text"]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleByValue:
    """Unpickles as the value it wraps, and brings the code of that value's class along."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(value: object) -> Broadcast:
    """Broadcast a value of bounded size to executors that may lack its class."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, unless the session names a size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    """The partition count for steps with few bytes but much work, which Spark would merge."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of ``compute``, which takes Arrow arrays, the texts first.

    It is called on slices of about ``slice_bytes`` of text, so its memory does not depend on the
    size of a partition. A text is never split. The function is declared nondeterministic only so
    that Spark does not compute it again for each filter on its result.
    """

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = slices_by_size(columns[0], slice_bytes, SLICE_ROWS)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    use_small_batches(SparkSession.active())
    in_slices.__name__ = compute.__name__
    return F.arrow_udf(in_slices, result_type).asNondeterministic()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Two columns, never null, that bring a result back to its document.

    Hashes of the text tell apart documents whose id is null or used twice. Rows that agree in both
    id and text share a key, and so a result.
    """
    known_id = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    return [
        part.alias(name)
        for part, name in zip([known_id, F.hash(text_column)], JOIN_KEY_COLUMNS)
    ]


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``rows`` has that name."""
    taken = {name.lower() for name in rows.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def checkpoint_to_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and free the shuffle files that made them.

    Later steps then survive the loss of an executor, and a job of many steps needs local disk
    for only one of them at a time.
    """
    with _override_conf(rows.sparkSession, _CLEANUP_SETTING, "true"):
        return materialize(rows, label)


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Write the result of ``steps`` to a new ``path``, and free all scratch space they took."""
    with scratch_scope(), _override_conf(spark, _CLEANUP_SETTING, "true"):
        result = steps()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(escape_glob(path))


def filter_duplicate_groups(
    rows: DataFrame, keys: Sequence[str], weight: Column | str
) -> DataFrame:
    """The rows of the groups whose weights add up to more than 1. ``rows`` is read twice.

    The groups are totalled on the map side. Their keys are stored before the join, so that both
    its sides are plain shuffles and adaptive execution can split a hot group.
    """
    totals = rows.groupBy(*keys).agg(F.sum(weight).alias("total"))
    shared = checkpoint_to_scratch(
        totals.where(F.col("total") > 1).select(*keys), "shared_keys"
    )
    return rows.join(shared, list(keys), "left_semi")


def run_stages(
    rows: DataFrame, stages: Sequence[tuple[str, Callable]], data_dir: str
) -> DataFrame:
    """Apply named stages in turn, each to the stored output of the one before.

    Once a stage's output is written, its scratch space and its stored input are freed.
    """
    spark, stored_input = rows.sparkSession, None
    for name, stage in stages:
        output = TemporaryFolder(spark, get_shared_folder(spark), "crewmart")
        rows = materialize_result(
            spark, partial(stage, spark, rows, data_dir), f"{output.uri}/{name}"
        )
        if stored_input:
            stored_input.remove()
        stored_input = output
    return rows


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
