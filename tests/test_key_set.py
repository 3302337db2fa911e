import pytest

from crewmart.operators import key_set
from crewmart.operators.joins import null_safe_semi_join, null_safe_anti_join
from tests.support import get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BROADCAST_KEYS": 0}, {"MAX_BROADCAST_KEYS": 0, "MAX_FILTER_BLOCKS": 1}],
    ids=["broadcast", "filter", "overfull filter"],
)
def test_matches_semi_and_anti_joins_with_nulls_duplicates_and_mixed_types(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(key_set, name, value)
    df = spark.range(6000).selectExpr(
        "nullif(id % 3000 - 9, 0) AS number",
        "nullif(string(id % 2), '1') AS text",
        "id",
    )
    keys_df = df.filter("id % 3 = 0").selectExpr("int(number) AS number", "text")
    keys = key_set.KeySet(keys_df)
    non_candidates_df, false_positives_df = keys.others(df)
    assert collect_sorted_rows(keys.matching(df)) == collect_sorted_rows(
        null_safe_semi_join(df, keys_df)
    )
    assert collect_sorted_rows(
        non_candidates_df.union(false_positives_df)
    ) == collect_sorted_rows(null_safe_anti_join(df, keys_df))


def test_large_key_set_avoids_broadcast_and_has_few_false_positives(spark):
    keys = key_set.KeySet(spark.range(0, 600_000, 10))
    df = spark.range(600_000)
    assert 60_000 <= keys.candidates(df).count() < 70_000
    assert "SortMergeJoin LeftSemi" in get_query_plan(keys.matching(df))
