"""Copy-on-write updates for Parquet tables that rewrite only the affected files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.operators.key_set import KeySet
from crewmart.operators.ranges import build_id_range_filter
from crewmart.storage.files import path_of_uri
from crewmart.storage.store import Table, Transaction


def replace_keys(
    update: Transaction,
    table: Table,
    keys: DataFrame | KeySet,
    rows: DataFrame,
    near: Column | None = None,
) -> None:
    """Delete all rows matching ``keys`` and insert ``rows``.

    Nearly all retained rows are copied to new files in order and without a shuffle. The rest are
    sorted by key with the new rows, so a later batch of nearby keys touches few files.
    ``near`` is an optional precomputed ``build_id_range_filter`` predicate for the keys.
    """
    update.ensure(table)
    if not isinstance(keys, KeySet):
        keys = KeySet(keys.select(*table.key))
    affected_files = _find_files_with_keys(update, table, keys, near)
    passthrough_df, remaining_df = keys.others(
        update.scan(table, sorted(affected_files))
    )
    sorted_df = (
        remaining_df.unionByName(table.conform(rows))
        .withColumn("input_partition", F.spark_partition_id())
        .orderBy(*table.key, "input_partition")
        .drop("input_partition")
    )
    update.reset(table, _list_paths_excluding(update, table, affected_files))
    update.append(table, passthrough_df.unionByName(sorted_df))


def import_external_files(update: Transaction, table: Table) -> None:
    """Copy any externally stored data of ``table`` into the store."""
    paths = update.paths(table)
    managed_paths = [path for path in paths if path.startswith(f"{update.root}/")]
    if managed_paths != paths:
        update.reset(table, managed_paths)
        update.append(
            table, update.scan(table, sorted(set(paths) - set(managed_paths)))
        )


def _find_files_with_keys(
    update: Transaction, table: Table, keys: KeySet, near: Column | None
) -> set[str]:
    paths = update.paths(table)
    leading_key = table.key[0]
    if not paths:
        return set()
    stored_df = update.scan(table, paths).withColumn(
        "holder", F.col("_metadata.file_path")
    )
    if table.stored_columns[leading_key] == "bigint":
        stored_df = stored_df.filter(
            build_id_range_filter(keys.keys, leading_key) if near is None else near
        )
    matching_files = keys.matching(stored_df).select("holder").distinct()
    return {path_of_uri(uri) for (uri,) in matching_files.collect()}


def _list_paths_excluding(
    update: Transaction, table: Table, files: set[str]
) -> list[str]:
    """List the table's paths without ``files``, expanding affected folders to their other files."""
    ancestor_paths = {
        file.rsplit("/", depth)[0] for file in files for depth in range(file.count("/"))
    }
    paths = set(update.paths(table))
    expanded_uris = update.scan(table, sorted(paths & ancestor_paths)).inputFiles()
    return sorted(
        (paths - ancestor_paths) | (set(map(path_of_uri, expanded_uris)) - files)
    )
