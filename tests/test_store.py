import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from crewmart.session import run_concurrently
from crewmart.storage.rewrite import replace_keys, import_external_files
from crewmart.storage.scratch import materialize, get_shared_folder
from crewmart.storage.store import Store, Table
from tests.support import get_query_plan, collect_sorted_rows, settings

NOTES_TABLE = Table(
    "raw",
    "notes",
    {"id": "bigint", "note": "string"},
    {"origin": "string"},
    key=("id",),
)
OTHER_TABLE = Table("raw", "other", NOTES_TABLE.columns)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a [store] {of} 100%"))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id bigint, note string"
    ).coalesce(1)


def test_multi_table_update_is_atomic(store, notes):
    with store.update() as update:
        update.append(NOTES_TABLE, notes((1, "kept")))
    with pytest.raises(InterruptedError), store.update() as update:
        update.replace(NOTES_TABLE, notes((2, "lost")))
        update.append(OTHER_TABLE, notes((3, "lost")))
        assert collect_sorted_rows(update.read(NOTES_TABLE)) == [(2, "lost")]
        raise InterruptedError
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(1, "kept")]
    assert not store.snapshot().has(OTHER_TABLE)


def test_reads_use_snapshot_isolation(store, notes):
    with store.update() as update:
        update.append(NOTES_TABLE, notes((1, "old")))
    snapshot_df = store.read(NOTES_TABLE)
    with store.update() as update:
        update.replace(NOTES_TABLE, notes((1, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(store.read(NOTES_TABLE, tracking=True)) == [
        (1, "new", None)
    ]


def test_upsert_replaces_only_existing_rows_with_matching_keys(store, notes):
    with store.update() as update:
        update.append(
            NOTES_TABLE, notes((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))
        )
        replace_keys(
            update, NOTES_TABLE, notes((1, ""), (2, ""), (None, "")), notes((1, "f"))
        )
        update.append(NOTES_TABLE, notes((2, "g")))
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [
        (1, "f"),
        (2, "g"),
        (3, "d"),
    ]


def test_upsert_rewrites_only_affected_files_and_reads_need_no_join_or_shuffle(
    spark, store, notes
):
    with store.update() as update:
        update.append(
            NOTES_TABLE, spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS note")
        )
    files_before = set(store.read(NOTES_TABLE).inputFiles())
    with store.update() as update:
        replace_keys(update, NOTES_TABLE, notes((11, ""), (12, "")), notes((11, "new")))

    assert len(files_before & set(store.read(NOTES_TABLE).inputFiles())) == 3
    expected = [
        (note_id, "new" if note_id == 11 else "old")
        for note_id in range(40)
        if note_id != 12
    ]
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == expected
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Join|Exchange", get_query_plan(store.read(NOTES_TABLE)))


def test_snapshot_reflects_latest_commit(store):
    for commit_number in range(1, 11):
        with store.update() as update:
            update.marks["number"] = commit_number
        assert store.snapshot().marks == {"number": commit_number}


def test_external_files_are_read_in_place_and_never_modified(
    spark, store, notes, tmp_path
):
    external_path = str(tmp_path / "delivered")
    notes((1, "a"), (2, "b")).write.parquet(external_path)
    notes((3, "c")).write.parquet(external_path, mode="append")
    with store.update() as update:
        update.reset(NOTES_TABLE, [f"file:{external_path}"])
        assert all(
            "delivered" in path for path in update.read(NOTES_TABLE).inputFiles()
        )
        replace_keys(update, NOTES_TABLE, notes((1, "")), notes())
        import_external_files(update, NOTES_TABLE)
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(2, "b"), (3, "c")]
    assert not any("delivered" in path for path in store.read(NOTES_TABLE).inputFiles())
    assert collect_sorted_rows(spark.read.parquet(external_path)) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_second_concurrent_commit_fails(store, notes):
    with pytest.raises(FileExistsError), store.update() as slow_update:
        slow_update.append(NOTES_TABLE, notes((1, "slow")))
        with store.update() as fast_update:
            fast_update.append(NOTES_TABLE, notes((1, "fast")))
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(1, "fast")]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match=r"raw\.notes"):
        store.read(NOTES_TABLE)


def test_materialize_writes_to_checkpoint_dir(spark, notes):
    (path,) = materialize(notes((1, "a")), "notes").inputFiles()
    assert path.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_update_cleans_up_only_its_own_scratch_dirs(spark, store, notes):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(notes((1, "a")), "earlier")
    dirs_before = set(checkpoint_dir.iterdir())
    with store.update() as update:
        copies = run_concurrently(
            spark, *[lambda: materialize(existing_df, "copy")] * 2
        )
        update.append(NOTES_TABLE, copies[0])
        assert len(set(checkpoint_dir.iterdir()) - dirs_before) == 2
    assert set(checkpoint_dir.iterdir()) == dirs_before
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == collect_sorted_rows(
        existing_df
    )


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
