"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playmart.concurrency import map_concurrently
from playmart.operators.rows import create_literal_df
from playmart.storage.partitions import PartitionedTable, by_day
from playmart.storage.scratch import materialize, new_scratch_path, temporary_scratch
from playmart.storage.tables import TableStore
from tests.compare import assert_same_rows
from tests.made_up import at


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def test_commit_publishes_tables_and_metadata_atomically(spark, store, tmp_path):
    drafts = store.replace("a", spark.range(1)), store.append("b", spark.range(2))
    assert "a" not in TableStore(spark, tmp_path)
    store.commit(*drafts, progress=7)
    reopened = TableStore(spark, tmp_path)
    assert [reopened.read(table).count() for table in "ab"] == [1, 2]
    assert reopened.notes == {"progress": 7}


def test_concurrent_writer_cannot_overwrite_commit(spark, store, tmp_path):
    other_writer = TableStore(spark, tmp_path)
    store.commit(by="first")
    with pytest.raises(FileExistsError):
        other_writer.commit(by="second")
    assert TableStore(spark, tmp_path).notes == {"by": "first"}


def test_replaced_folders_are_listed_but_not_removed(spark, store):
    old_df = store.save("a", spark.range(1))
    old_paths = store.paths("a")
    store.save("a", spark.range(2))
    assert store.unused_folders() == old_paths
    assert old_df.count() == 1


@pytest.fixture
def rows(spark):
    def make_march_df(*records):
        data = [(key, day and at(f"2024-03-0{day}"), n) for key, day, n in records]
        return create_literal_df(spark, data, "id string, at timestamp_ntz, n bigint")

    return make_march_df


def test_upsert_replaces_all_rows_for_key_and_skips_other_partitions(store, rows):
    table = PartitionedTable(store, "t", ["id"], by_day("at"))
    store.commit(
        table.upsert(
            rows(*[("a", 1, 1)] * 2, ("b", 2, 1), ("c", 3, 1), (None, None, 1))
        )
    )
    untouched_paths = store.paths("t", ["2024-03-03"])
    updates_df = rows(("a", 2, 2), *[(None, None, 2)] * 2)
    store.commit(table.upsert(updates_df, removed=rows(("a", 1, 1))))
    assert_same_rows(table.read(), updates_df.union(rows(("b", 2, 1), ("c", 3, 1))))
    assert set(store.folders("t")) == {"2024-03-02", "2024-03-03", "undated"}
    assert store.paths("t", ["2024-03-03"]) == untouched_paths


def test_table_accumulates_values_and_deduplicates_by_key(store, rows):
    table = PartitionedTable(store, "t", ["id", "at"], by_day("at"))
    store.commit(table.append(rows(("a", 1, 1), (None, 2, 1))))
    store.commit(table.add(rows(("a", 1, 5), ("a", 1, -2))))
    assert_same_rows(table.read(), rows(("a", 1, 4), (None, 2, 1)))
    incoming_df = rows(("a", 1, 0), (None, 2, 0), ("a", 2, 0), ("a", 2, 0))
    assert_same_rows(table.unseen(incoming_df), rows(("a", 2, 0)))


def test_scratch_uses_checkpoint_dir_and_removes_only_temporary_files(spark):
    def write_scratch_file(_):
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    persistent_file = write_scratch_file(None)
    with temporary_scratch(spark):
        (temp_file,) = map_concurrently(spark, write_scratch_file, [None])
        assert temp_file.exists()
    assert persistent_file.exists() and not temp_file.exists()
    assert persistent_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
