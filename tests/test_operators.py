"""Tests for generic operators against brute-force results, including inputs with skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crewmart.operators import joins
from crewmart.operators.changes import diff_snapshots
from crewmart.operators.components import find_connected_components
from crewmart.operators.frames import create_literal_df, repeat_rows
from crewmart.operators.numbering import assign_ordered_keys
from crewmart.operators.ranges import build_id_range_filter
from crewmart.operators.ranking import with_next_value
from crewmart.plans.quality import summarize_key_integrity
from tests.support import collect_sorted_rows, settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return 4,000 rows in 16 partitions. Half have key 0, and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 11 > 0, F.col("id") % 499 + 1
    )
    return spark.range(4000, numPartitions=16).withColumn("key", key)


def get_max_partition_fraction(df, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_ordered_keys_match_global_row_number(spark, skewed, partitions):
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        numbered = assign_ordered_keys(skewed, "number", ["key", "id"], after=2**40)
    expected_key = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("key"), "id")) + 2**40
    )
    assert collect_sorted_rows(numbered.rows) == collect_sorted_rows(
        skewed.select(expected_key, "id", "key")
    )
    assert numbered.last_key == 2**40 + 4000


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = assign_ordered_keys(skewed.select("key"), "number", ["key"]).rows
    assert collect_sorted_rows(numbered_df.filter("key = 0")) == [
        (number, 0) for number in range(1, 2001)
    ]
    assert (
        get_max_partition_fraction(
            numbered_df.withColumn("file", F.input_file_name()), "file"
        )
        < 0.25
    )


def test_non_broadcast_lookup_distributes_hot_key(spark, skewed, monkeypatch):
    lookup_df = spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("number")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    lookup = joins.LookupTable(lookup_df, "key")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup.join_to(skewed)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key")
        )
        assert (
            get_max_partition_fraction(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            )
            < 0.3
        )


def test_with_next_value_matches_lead_window(skewed):
    sparse_df = skewed.dropna().withColumn("id", F.col("id") * F.col("id") * 10**11)
    next_id = F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    result_df = with_next_value(sparse_df, "key", "id", F.col("id"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        sparse_df.withColumn("successor", next_id)
    )


def test_rows_are_repeated_across_chunks(spark):
    expected_counts = [("a", 1), ("b", 10_000), ("c", 10_001), ("d", 35_000)]
    df = create_literal_df(
        spark, {"name": "string", "copies": "bigint"}, expected_counts
    )
    assert (
        collect_sorted_rows(repeat_rows(df, "copies").groupBy("name").count())
        == expected_counts
    )


def test_applying_diff_to_old_snapshot_yields_new_snapshot(skewed):
    old_df = skewed.select("key", (F.col("id") % 3).alias("value"))
    new_df = skewed.filter("id > 500").select(
        "key", F.nullif(F.col("id") % 4, F.lit(1)).alias("value")
    )
    row_counts = Counter(collect_sorted_rows(old_df))
    for action, _, *row in diff_snapshots(old_df, new_df, "key").collect():
        row_counts[tuple(row)] += 1 if action == "INSERT" else -1
    assert row_counts == Counter(collect_sorted_rows(new_df))
    assert diff_snapshots(old_df, old_df, "key").isEmpty()


def test_key_integrity_detects_duplicates_and_counts_each_orphan_once(spark):
    rows = [(-1, 1, 1), (63, 9, 1), (63, 9, 9), (64, None, 9), (2**40, None, None)]
    fact_df = create_literal_df(
        spark, dict.fromkeys(["own", "left", "right"], "bigint"), rows
    )
    dimensions = {name: spark.range(2).toDF(name) for name in ("left", "right")}
    assert collect_sorted_rows(summarize_key_integrity(fact_df, "own", dimensions)) == [
        (5, 4, -1, 2**40, 3, None)
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 330)
    path = nodes[:200]
    star = nodes[200:320]
    cycle = nodes[320:]
    edges = [
        *zip(path, path[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "one bigint, other bigint")
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    ]
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_uniformly_distributed_rows_are_numbered_without_intermediate_write(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id * 7919 % 5000, 17) * 1000000000000000 AS value"
    )
    numbered = assign_ordered_keys(
        df.filter("value IS NULL OR value > 0"), "number", ["value"], like=df
    )
    assert not numbered.rows.inputFiles() and numbered.rows.rdd.getNumPartitions() > 1
    values = [value * 10**15 for value in range(1, 5000) if value != 17]
    assert collect_sorted_rows(numbered.rows) == list(enumerate([*values, None], 1))


def test_id_range_filter_keeps_batch_ids_and_excludes_large_gaps(spark):
    ids = [
        -(2**63),
        2**63 - 1,
        None,
        *range(1000, 2000, 7),
        *range(10**12, 10**12 + 50),
    ]
    batch_df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    gap_ids_df = spark.createDataFrame([(0,), (5000,), (10**13,)], "id bigint")
    assert collect_sorted_rows(
        batch_df.union(gap_ids_df).filter(build_id_range_filter(batch_df, "id"))
    ) == collect_sorted_rows(batch_df)
    assert gap_ids_df.filter(build_id_range_filter(batch_df.limit(0), "id")).isEmpty()
