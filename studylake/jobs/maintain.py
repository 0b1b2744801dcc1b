"""Warehouse maintenance: compact tables, prune the issue log, and repair constraint violations."""

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from studylake.concurrency import run_concurrently, repartition_small_scan
from studylake.operators.conform import get_accepted_records
from studylake.operators.keys import join_aggregate
from studylake.quality import audits
from studylake.storage.scratch import materialize, temporary_folder
from studylake.storage.staging import Staging
from studylake.storage.store import Commit, Tables
from studylake.storage.warehouse import CHILD_TABLES, Warehouse

_log = logging.getLogger(__name__)

_ISSUE_KEY_COLUMNS = ["staged_id", "field_name", "issue_type"]


class RepairError(RuntimeError):
    """The repaired warehouse still violated a constraint and was not published."""


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact each table's increments into a full copy, dropping superseded rows.

    Readers see the same rows before and after, and log tables retain all rows. All tables are
    published atomically, so an interruption loses no data. Without new increments this is a no-op.
    The old folders are deleted if they were written through this same ``warehouse`` object;
    ``warehouse.superseded_folders()`` lists the others.
    """
    tables = [table for table in warehouse.schemas if warehouse.last_increment(table)]
    if not tables:
        _log.info("compaction: nothing to fold")
        return

    def compact_table(commit: Commit, table: str) -> None:
        df = commit.before[table]
        # Rebalancing merges the small files left by many loads.
        commit.replace(
            table, df.limit(0) if table == "replaced_keys" else df.hint("rebalance")
        )
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "compaction: wrote %d rows to %s", commit.read(table).count(), table
            )

    with warehouse.commit() as commit:
        run_concurrently(
            warehouse.spark, [partial(compact_table, commit, table) for table in tables]
        )
    warehouse.remove_own_superseded_folders()
    _log.info("compaction: published as version %d", commit.version)


def prune_issue_log(staging: Staging, warehouse: Warehouse) -> None:
    """Move stale and duplicate entries from the issue log to ``archived_issues``.

    An issue is stale once a later record for its study has been accepted. Deduplication keeps the
    first entry. The log and archive are updated in one commit, and pruning is idempotent.
    """
    accepted_df = get_accepted_records(
        repartition_small_scan(staging.records(), "id"), []
    )
    latest_ids_df = accepted_df.groupBy("nct_id").agg(F.max("id").alias("last_id"))
    entry_key = struct("load_no", "issue_no")
    with temporary_folder(warehouse.spark) as scratch_dir, warehouse.commit() as commit:
        issues_df = commit.before["data_quality_issues"]
        first_entries_df = issues_df.groupBy(_ISSUE_KEY_COLUMNS).agg(
            F.min(entry_key).alias("first_entry")
        )
        flagged_df = join_aggregate(
            issues_df.join(first_entries_df, _ISSUE_KEY_COLUMNS, "left"),
            latest_ids_df,
            "nct_id",
            "left",
        )
        should_archive = (col("staged_id") < col("last_id")) | (
            entry_key != col("first_entry")
        )
        flagged_df = materialize(
            flagged_df.withColumn("goes", should_archive.eqNullSafe(True)), scratch_dir
        )
        commit.replace("data_quality_issues", flagged_df.filter("NOT goes"))
        commit.append("archived_issues", flagged_df.filter("goes"))


def repair_warehouse(source: Tables, target: Warehouse) -> None:
    """Copy valid rows to a new warehouse and quarantine invalid rows in ``removed_rows``.

    A removed row gets the first reason that applies: ``bad_value``, ``missing_study``,
    ``study_removed`` or ``missing_name``. No row is modified, and dimension and log tables are
    copied in full. The copy is audited before it is published.
    """
    if not target.is_new():
        raise ValueError(f"{target.root} is already in use")
    tables_to_check = [
        table
        for table in ("studies", *CHILD_TABLES, "adverse_events")
        if table in source
    ]
    tables_to_copy = [
        table for table in source if table not in (*tables_to_check, "replaced_keys")
    ]
    with temporary_folder(target.spark) as scratch_dir, target.commit() as commit:
        tasks = (
            partial(materialize, _with_removal_reason(source, t), scratch_dir)
            for t in tables_to_check
        )
        flagged_dfs = dict(zip(tables_to_check, run_concurrently(target.spark, tasks)))
        removed_dfs = [
            _build_removed_rows(table, df) for table, df in flagged_dfs.items()
        ]
        removed_dfs += (
            [source["removed_rows"]] if "removed_rows" in tables_to_copy else []
        )
        commit.write_all(
            {table: source[table] for table in tables_to_copy}
            | {table: df.filter(isnull("reason")) for table, df in flagged_dfs.items()}
            | {"removed_rows": reduce(DataFrame.unionByName, removed_dfs)}
        )
        written = {table: commit.read(table) for table in commit.written}
        violation_dfs = (
            _build_removed_rows(table, _with_removal_reason(written, table))
            for table in tables_to_check
        )
        if violation := reduce(DataFrame.union, violation_dfs).first():
            raise RepairError(
                f"{violation.table_name} still holds a row with {violation.reason}"
            )


def _with_removal_reason(tables: Tables, table: str) -> DataFrame:
    """Return the table with a removal ``reason`` column, which is null for valid rows."""
    df = source_df = tables[table]
    has_bad_value = reduce(or_, audits.get_value_rules(table).values(), lit(False))
    reason = when(has_bad_value, "bad_value")
    if table != "studies":
        grouped_studies = _with_removal_reason(tables, "studies").groupBy("nct_id")
        study_validity_df = grouped_studies.agg(
            bool_or(isnull("reason")).alias("study_stays")
        )
        df = join_aggregate(df, study_validity_df, "nct_id", "left")
        reason = reason.when(isnull("study_stays"), "missing_study")
        reason = reason.when(~col("study_stays"), "study_removed")
    if table in audits.NAME_FOREIGN_KEYS:
        foreign_key, dim_table = audits.NAME_FOREIGN_KEYS[table]
        dim_keys_df = (
            tables[dim_table]
            .select(foreign_key, lit(True).alias("is_known"))
            .distinct()
        )
        df = join_aggregate(df, dim_keys_df, foreign_key, "left")
        reason = reason.when(
            isnotnull(foreign_key) & isnull("is_known"), "missing_name"
        )
    return df.select(*source_df.columns, reason.alias("reason"))


def _build_removed_rows(table: str, flagged_df: DataFrame) -> DataFrame:
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    row_json = to_json(struct(*flagged_df.drop("reason").columns), options).alias("row")
    removed_df = flagged_df.filter(isnotnull("reason"))
    return removed_df.select(
        lit(table).alias("table_name"), "nct_id", "reason", row_json
    )
