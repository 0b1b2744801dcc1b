"""Test data builders. All studies, sponsors and locations are fictional."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.schemas import EXCHANGE_TABLES, WAREHOUSE_TABLES, to_ddl

STUDY_ID = "NCT00000001"
OTHER_STUDY_ID = "NCT00000002"
BASE_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_study_id(number):
    return f"NCT{number:08d}"


def make_nested_record(nct_id=STUDY_ID, title="Sleep and Memory", **modules):
    """Build a nested study record. ``status={...}`` becomes its ``statusModule``, and so on."""
    section = {f"{name}Module": module for name, module in modules.items()}
    section["identificationModule"] = {"nctId": nct_id, "briefTitle": title}
    return {"protocolSection": section}


def make_flat_record(nct_id=STUDY_ID, title="Sleep and Memory", **fields):
    return {"nct_id": nct_id, "title": title, **fields}


def make_api_page(*studies):
    return json.dumps({"studies": list(studies), "nextPageToken": "next"})


def make_staging_rows(
    *payloads, first_id=1, run_id=1, source="api:test", ingested_at=BASE_TIMESTAMP
):
    """Build staging table rows. String payloads are treated as already serialized JSON."""
    return [
        {
            "id": record_id,
            "run_id": run_id,
            "source": source,
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
            "ingested_at": ingested_at,
        }
        for record_id, payload in enumerate(payloads, start=first_id)
    ]


def make_staging_df(spark, *payloads, **lineage):
    return make_exchange_df(
        spark, "raw_studies", make_staging_rows(*payloads, **lineage)
    )


def make_file_rows(source_type, *bodies, first_id=1, delivery_id=None):
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id or file_id,
            "file_path": f"file-{file_id}",
            "source_type": source_type,
            "body": body,
        }
        for file_id, body in enumerate(bodies, start=first_id)
    ]


def make_exchange_df(spark, table, rows):
    """Build an exchange table from tuples or dicts. Columns missing from a dict are null."""
    return _make_df(spark, EXCHANGE_TABLES[table], rows)


def make_warehouse_tables(spark, **rows_by_table):
    """Build warehouse tables from tuples or dicts."""
    return {
        table: _make_df(spark, WAREHOUSE_TABLES[table], rows)
        for table, rows in rows_by_table.items()
    }


def write_tables(folder, **rows_by_table):
    """Write every exchange table to ``folder`` as Parquet. Unspecified tables are empty."""
    for table, schema in EXCHANGE_TABLES.items():
        pq.write_table(
            _make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _make_df(spark, schema, rows):
    """Create a DataFrame via Arrow to avoid starting Python workers for each job."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def _make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
