"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor copy cut digest draw fingerprint found group key_id key_text name row score spans start
    strength
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É ü ß 字 😀",
    "a\x00b\x0bc\x0cd\re",
    "!?",
    "1 2 3",
]


def generate_random_text(
    seed: int | str, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a two-partition DataFrame with one document per text. ``ids`` defaults to 0, 1, ..."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_duckdb_query(query: str, data_dir: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        return connection.sql(query).fetchall()
