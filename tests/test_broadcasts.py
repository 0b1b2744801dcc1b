"""Tests that high-row-count tables are never broadcast, regardless of file size. All data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, struct, to_json

from studylake.jobs.load import load_records
from studylake.operators.similarity import build_one_edit_edges
from studylake.storage.scratch import materialize
from studylake.storage.store import Commit
from studylake.storage.warehouse import Warehouse
from tests.builders import BASE_TIMESTAMP

LARGE_ROW_COUNT = 40_000


def make_study_ids_df(spark, row_count):
    return spark.range(row_count).select(
        "id", format_string("NCT%08d", "id").alias("nct_id")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_large_staging_df(spark, **payload_fields):
    payload_cols = (
        col.alias(name)
        for name, col in {"title": lit("Sleep"), **payload_fields}.items()
    )
    payload = to_json(struct("nct_id", *payload_cols))
    lineage_cols = {"run_id": lit(1), "source": lit("csv:test")}
    return make_study_ids_df(spark, LARGE_ROW_COUNT).withColumns(
        {**lineage_cols, "payload": payload}
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the last DataFrame appended to each table."""
    plans, original_append = {}, Commit.append

    def spy_append(commit, table, rows):
        plans[table] = get_physical_plan(rows)
        original_append(commit, table, rows)

    monkeypatch.setattr(Commit, "append", spy_append)
    return plans


def test_edit_keys_are_not_broadcast_for_small_table(spark):
    texts_df = materialize(
        spark.range(10).selectExpr("id", "concat('owllab', id) AS text")
    )
    edges_df = build_one_edit_edges(texts_df)
    assert "Broadcast" not in get_physical_plan(edges_df)
    assert {tuple(edge) for edge in edges_df.collect()} == {(n, 0) for n in range(10)}


def test_replaced_keys_are_broadcast_only_at_low_row_counts(spark, lake):
    warehouse = lake.warehouse
    for row_count in (3, LARGE_ROW_COUNT):
        with warehouse.commit() as commit:
            studies_df = make_study_ids_df(spark, row_count)
            metadata_cols = {
                "tables": lit(["studies"]),
                "replaced_in": lit(commit.version),
            }
            commit.append("studies", studies_df)
            commit.append(
                "replaced_keys",
                studies_df.withColumns({"key": F.col("nct_id"), **metadata_cols}),
            )
        assert ("Broadcast" in get_physical_plan(warehouse.read("studies"))) == (
            row_count < LARGE_ROW_COUNT
        )
    assert "Broadcast" in get_physical_plan(warehouse.read("studies", version=1))
    lake.compact()
    assert (
        warehouse.read("studies").count()
        == warehouse.rows_on_disk("studies")
        == LARGE_ROW_COUNT
    )


def test_large_load_does_not_broadcast_studies(spark, tmp_path, written_plans):
    existing_df = materialize(
        make_study_ids_df(spark, LARGE_ROW_COUNT - 1).withColumn(
            "first_loaded_at", lit(BASE_TIMESTAMP)
        )
    )
    warehouse = Warehouse(spark, str(tmp_path), {"studies": existing_df})
    load_records(make_large_staging_df(spark), warehouse, ["studies"])
    assert "Broadcast" not in written_plans["studies"]
    action_counts_df = warehouse.read("studies").groupBy("load_action").count()
    assert dict(action_counts_df.collect()) == {
        "updated": LARGE_ROW_COUNT - 1,
        "inserted": 1,
    }


def test_large_load_does_not_broadcast_large_dimensions_or_bridge_rows(
    spark, lake, written_plans
):
    staging_df = make_large_staging_df(
        spark, sponsors=format_string("Lab %d", "id"), conditions=lit("Flu")
    )
    lake.warehouse.create()
    load_records(staging_df, lake.warehouse, ["study_sponsors", "study_conditions"])
    assert (
        "Broadcast" not in written_plans["sponsors"] + written_plans["study_sponsors"]
    )
    assert "BuildRight" in written_plans["study_conditions"]
    tables = "sponsors", "study_sponsors", "conditions", "study_conditions"
    assert [lake.warehouse.read(table).count() for table in tables] == [
        LARGE_ROW_COUNT,
        LARGE_ROW_COUNT,
        1,
        LARGE_ROW_COUNT,
    ]
