"""Input readers for the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.storage.files import escape_glob

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a Parquet table, or all columns if none are given."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet")).select(
        *columns or "*"
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", "doc_id", "quality").filter(
        ~held_out()
    )


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
