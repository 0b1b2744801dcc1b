"""Tests for assigning row positions based on a table's storage order."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studylake.llm.stored_order import with_stored_position
from tests.builders import collect_rows


@pytest.mark.parametrize("split_bytes", [4096, 2**27])
def test_positions_follow_file_order_when_split_size_changes(
    spark, tmp_path, configure, split_bytes
):
    for part, (start, end) in enumerate([(0, 10), (10, 10), (10, 2000), (2000, 2500)]):
        table = pa.table({"file": range(start, end)})
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=300)
    input_df = spark.read.parquet(str(tmp_path))
    assert collect_rows(input_df, "file") != [(n,) for n in range(2500)]
    indexed_df = with_stored_position(input_df)
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    assert sorted(collect_rows(indexed_df, "position", "file")) == [
        (n, n) for n in range(2500)
    ]


def test_positions_follow_partition_order_without_input_files(spark):
    indexed_df = with_stored_position(
        spark.range(0, 10, 1, 3).selectExpr("id", "'x' AS position")
    )
    assert sorted(collect_rows(indexed_df, "position", "id")) == [
        (n, n) for n in range(10)
    ]
