"""Tests for atomic multi-table commits and temporary storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from studylake.schemas import WAREHOUSE_TABLES
from studylake.storage.scratch import (
    materialize,
    get_checkpoint_folder,
    temporary_folder,
)
from studylake.storage.store import ConcurrentWriteError, TableStore
from tests.builders import collect_sorted_rows


class NumberStore(TableStore):
    schemas = {"latest": {"id": "bigint"}, "log": {"id": "bigint"}}
    log_tables = frozenset({"log"})


@pytest.fixture
def store(spark, tmp_path):
    return NumberStore(
        spark, str(tmp_path), {"latest": spark.range(1), "log": spark.range(1)}
    )


def commit_to_both_tables(store, value, tag=None):
    with store.commit(tag) as commit:
        for table in store.schemas:
            commit.write(table, store.spark.range(value, value + 1))


def collect_table_values(tables):
    return {
        name: [value for (value,) in collect_sorted_rows(df)]
        for name, df in tables.items()
    }


def test_write_appends_to_log_tables_and_overwrites_others(store):
    commit_to_both_tables(store, 1, tag="first")
    first_snapshot = store.snapshot()
    commit_to_both_tables(store, 2)
    assert collect_table_values(store.snapshot()) == {"latest": [2], "log": [0, 1, 2]}
    assert collect_table_values(first_snapshot) == {"latest": [1], "log": [0, 1]}
    assert store.has_commit("first") and not store.has_commit("second")
    assert list(store.superseded_folders()) == [
        f"file:{store.root}/0000000001-first/latest"
    ]


def test_snapshot_reads_latest_overwrite_plus_appends_up_to_version(spark, store):
    for value in range(1, 23):
        with store.commit() as commit:
            write = commit.replace if value == 8 else commit.append
            for table in store.schemas:
                write(table, spark.range(value, value + 1, numPartitions=1))
    for version, base_version in ((7, 0), (8, 8), (19, 8), (21, 8)):
        expected = list(range(base_version, version + 1))
        assert collect_table_values(store.snapshot(version)) == {
            "latest": expected,
            "log": expected,
        }


def test_failed_commit_publishes_nothing(spark, store):
    with pytest.raises(InterruptedError), store.commit("stopped") as commit:
        commit.write("log", spark.range(5, 6))
        raise InterruptedError
    assert collect_table_values(store.snapshot()) == {"latest": [0], "log": [0]}
    assert not store.has_commit("stopped")


def test_conflicting_commit_raises_concurrent_write_error(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit() as commit:
        commit.write("latest", spark.range(5, 6))
        commit_to_both_tables(store, 1)
    assert collect_table_values(store.snapshot())["latest"] == [1]


def test_table_creation_is_idempotent(spark, lake):
    for _ in range(2):
        lake.warehouse.create()
    assert lake.warehouse.version() == 1
    for table, schema in WAREHOUSE_TABLES.items():
        stored_df = spark.read.parquet(lake.warehouse.published_pattern(table))
        assert dict(stored_df.dtypes) == lake.warehouse.stored_schema(table)
        assert dict(lake.warehouse.read(table).dtypes) == schema


def test_temporary_folder_is_under_checkpoint_folder_and_cleaned_up(spark):
    with temporary_folder(spark) as folder:
        assert folder.startswith(get_checkpoint_folder(spark))
        assert materialize(spark.range(3), folder).count() == 3
    assert not Path(urlparse(folder).path).exists()
    assert Path(urlparse(get_checkpoint_folder(spark)).path).exists()
