from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import rows
from tillroll.concurrency import run_concurrently
from tillroll.session import with_settings
from tillroll.storage import store as store_module
from tillroll.storage.scratch import (
    checkpoint,
    new_scratch_path,
    scratch_scope,
    shared_folder,
    spool,
)
from tillroll.storage.store import Store


def pairs(spark, *values):
    values_sql = ", ".join(
        f"({'NULL' if key is None else key}::int, {value})" for key, value in values
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)")


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert all(checkpoint_dir in path for path in spool(spark.range(3)).inputFiles())
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_multi_table_commit_is_atomic(spark, tmp_path, stop_at_commit):
    store = Store(spark, str(tmp_path))
    with store.commit("first/1") as commit:
        commit.append("a", pairs(spark, (1, 1)))
    with stop_at_commit(), store.commit("second") as commit:
        commit.append("a", pairs(spark, (2, 2)))
        commit.append("b", pairs(spark, (2, 2)))

    assert rows(store.read("a")) == [(1, 1)]
    assert store.has_commit("first/1") and not store.has_commit("second")
    with pytest.raises(FileNotFoundError):
        store.read("b")

    with store.commit("third") as commit:
        commit.append("a", pairs(spark, (3, 3)))
    assert sorted(rows(store.read("a"))) == [(1, 1), (3, 3)]


def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 2)
    store, expected = Store(spark, str(tmp_path)), []
    batches = [
        [(1, 10), (1, 11), (2, 20), (None, 0), (9, 90)],
        [(1, 12)],
        [(None, 1), (3, 30), (3, 30)],
        [(1, 13), (1, 14)],
        [(2, 21)],
        [(None, 2)],
    ]
    for batch in batches:
        with store.commit("change") as commit:
            commit.upsert("table", pairs(spark, *batch), ["key"])
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert sorted(rows(store.read("table")), key=str) == sorted(expected, key=str)
        assert len(store.folders("table")) <= 3


def test_compaction_preserves_deletes_and_append_keeps_existing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 2)
    store = Store(spark, str(tmp_path))
    for key in range(5):
        with store.commit("change") as commit:
            commit.upsert(
                "t", pairs(spark, (key, 0)), ["key"], removed=pairs(spark, (key - 2, 0))
            )
    with store.commit("add") as commit:
        commit.append("t", pairs(spark, (4, 1)), fold=True)
    assert sorted(rows(store.read("t"))) == [(3, 0), (4, 0), (4, 1)]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit("slow") as slow_commit:
        with store.commit("quick") as quick_commit:
            quick_commit.append("a", pairs(spark, (1, 1)))
        slow_commit.append("a", pairs(spark, (2, 2)))
    assert rows(store.read("a")) == [(1, 1)]
    assert store.has_commit("quick") and not store.has_commit("slow")


def test_scratch_scope_removes_only_its_own_directories(spark):
    def create_spool_file():
        return Path(spool(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    existing_file = create_spool_file()
    with scratch_scope(spark):
        scoped_files = [
            create_spool_file(),
            *run_concurrently(spark, [create_spool_file]),
        ]
        assert all(path.exists() for path in scoped_files)
    assert existing_file.exists() and not any(path.exists() for path in scoped_files)


def test_with_settings_does_not_modify_original_session(spark):
    df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    tz_key = "spark.sql.session.timeZone"
    assert df.count() == 3 and df.sparkSession.conf.get(tz_key) == spark.conf.get(
        tz_key
    )
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
