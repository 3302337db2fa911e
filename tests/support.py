"""Helpers for writing small test tables and comparing job output with its reference SQL."""

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crewmart import schemas
from crewmart.jobs.sql import load_statement

TABLE_COLUMNS = {
    **{entity.name: entity.columns for entity in schemas.ENTITIES},
    **{
        entity.feed: schemas.CHANGE_COLUMNS | entity.columns
        for entity in schemas.CDC_ENTITIES
    },
    "employee_extract": schemas.EMPLOYEE.columns,
    "staged_file": schemas.STAGED_FILE_COLUMNS,
    "load_history": schemas.LOAD_HISTORY_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named source table.

    Dates and decimals may be given as strings. Missing trailing values are filled with nulls.
    """
    columns = {}
    for index, (column, data_type) in enumerate(TABLE_COLUMNS[table_name].items()):
        values = [row[index] if index < len(row) else None for row in rows]
        strings = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        if data_type.startswith("decimal"):
            columns[column] = strings.cast(
                pa.decimal128(*map(int, data_type[8:-1].split(",")))
            )
        else:
            columns[column] = strings.cast(_ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.to_ddl(TABLE_COLUMNS[table_name])
    )


def append_table_file(
    data_dir: str | Path, table_name: str, rows: Sequence[tuple] | pa.Table
) -> None:
    """Append one Parquet file to a table directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(table_name, rows)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    pq.write_table(table, table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[tuple] | pa.Table) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in TABLE_COLUMNS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def build_staged_file_rows(contents_by_path: dict[str, str]) -> list[tuple]:
    """Build ``staged_file`` rows from a mapping of file paths to contents."""
    return [(path, "2025-04-01", content) for path, content in contents_by_path.items()]


def get_query_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans(monkeypatch) -> Iterator[list[tuple[str, str]]]:
    """Capture the path and physical plan of every Parquet write inside the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((path, get_query_plan(writer._df)))
        original_write(writer, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield writes


@contextmanager
def shuffle_sizes(monkeypatch) -> Iterator[list[float]]:
    """Capture the row count of each shuffle stage for every Parquet write inside the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        writer._df.collect()
        matches = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(writer._df)
        )
        row_counts.extend(map(float, matches))
        original_write(writer, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield row_counts


def run_sql(
    statement_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB over ``data_dir``; return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        result = connection.sql(load_statement(statement_name))
        types = [
            _SPARK_TYPES.get(type_, type_)
            for type_ in map(str.lower, map(str, result.types))
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically with nulls first."""
    return _sort_rows(map(tuple, df.collect()))


def assert_matches_sql(df: DataFrame, statement_name: str, data_dir: str) -> None:
    expected_dtypes, expected = run_sql(statement_name, data_dir)
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    actual = df.collect()
    if "source_path" in df.columns:
        actual = [_normalize_attached_document(row) for row in actual]
        expected = [_normalize_attached_document(row) for row in expected]
    if statement_name.startswith("stream_fact_"):
        # Appended facts get the next surrogate keys in any order, so compare the keys separately.
        assert sorted(row[0] for row in actual) == sorted(row[0] for row in expected)
        actual, expected = [row[1:] for row in actual], [row[1:] for row in expected]
    assert_same_rows(actual, expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match as multisets, within a floating-point tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    for got, wanted in zip(
        _sort_rows(map(tuple, actual)), _sort_rows(expected), strict=True
    ):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list):
            return True, repr(value)
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _normalize_attached_document(row: tuple) -> tuple:
    """Normalize the JSON formatting of the attached document in the last column.

    Existing documents (no source path) are left unchanged because they must match exactly.
    """
    _id, _name, source_path, *_, document = row
    if source_path:
        document = json.dumps(json.loads(document), sort_keys=True)
    return (*row[:-1], document)
