"""Load staged records into the warehouse.

Most staged records are superseded, so a load reads in two passes. The first extracts only issues
and dimension values from every record. The second fully cleans just the latest accepted record for
each study. Only changes are written, and they are published in one atomic commit, so an
interrupted load leaves no partial state and is safe to retry.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from studylake.concurrency import run_concurrently, repartition_small_scan
from studylake.operators import merge
from studylake.operators.conform import (
    get_accepted_records,
    conform,
    get_latest_records,
)
from studylake.operators.issues import explode_issues
from studylake.schemas import STUDY_FIELDS
from studylake.storage.scratch import materialize, temporary_folder
from studylake.storage.staging import Staging
from studylake.storage.store import Commit
from studylake.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


class _DimensionTable(NamedTuple):
    """A dimension's extract and merge functions, and the link table that references it."""

    mentioned: Callable[[DataFrame, str], DataFrame]
    merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    used_by: str


class _ChildTable(NamedTuple):
    """A child table of studies, built from one column of the latest records and any dimensions."""

    column: str
    build: Callable[..., DataFrame]
    names: tuple[str, ...] = ()
    key: str | None = None


_DIMENSION_TABLES = {
    "conditions": _DimensionTable(
        merge.extract_distinct_names, merge.find_new_conditions, "study_conditions"
    ),
    "sponsors": _DimensionTable(
        merge.extract_distinct_sponsors, merge.build_sponsor_upserts, "study_sponsors"
    ),
    "countries": _DimensionTable(
        merge.extract_distinct_names, merge.find_new_countries, "study_locations"
    ),
}
_LINK_TABLES = {dim.used_by for dim in _DIMENSION_TABLES.values()}
_CHILD_TABLES = {
    "study_conditions": _ChildTable(
        "conditions", merge.build_condition_links, ("conditions",)
    ),
    "study_sponsors": _ChildTable("sponsors", merge.build_sponsor_links, ("sponsors",)),
    "study_locations": _ChildTable(
        "locations", merge.build_site_rows, ("countries",), "location_id"
    ),
    "interventions": _ChildTable(
        "interventions", merge.build_intervention_rows, key="intervention_id"
    ),
    "outcomes": _ChildTable("outcomes", merge.build_outcome_rows, key="outcome_id"),
    "eligibility": _ChildTable("eligibility", merge.build_eligibility_rows),
    "adverse_events": _ChildTable(
        "adverse_events", merge.build_adverse_event_rows, key="adverse_event_id"
    ),
}

# The target tables of each pass, mapped to the conformed columns they require.
_RECORD_COLUMNS_BY_TABLE = {
    "conditions": ("conditions",),
    "sponsors": ("sponsor_spellings",),
    "countries": ("countries",),
    "data_quality_issues": ("issues",),
    "rejected_records": ("rejection", "rejected_payload"),
}
_LATEST_COLUMNS_BY_TABLE = {
    "studies": tuple(STUDY_FIELDS),
    **{table: (child.column,) for table, child in _CHILD_TABLES.items()},
}
ALL_TABLES = (*_RECORD_COLUMNS_BY_TABLE, *_LATEST_COLUMNS_BY_TABLE)


@dataclass(frozen=True)
class LoadStats:
    """Counts of a load's accepted records (not distinct studies), rejected records and issues."""

    loaded: int
    rejected: int
    issues: int


def process(
    staging: Staging,
    warehouse: Warehouse,
    run_id: int | None = None,
    job_time: datetime | None = None,
) -> LoadStats:
    """Load all staged records, or load one run and record its rejected count in the run log."""
    staged_df = repartition_small_scan(staging.records(run_id), "id")
    stats = load_records(staged_df, warehouse, run_id=run_id, job_time=job_time)
    if run_id is not None:
        staging.note_rejected(run_id, stats.rejected)
    return stats


def load_records(
    staged_df: DataFrame,
    warehouse: Warehouse,
    tables: Collection[str] = ALL_TABLES,
    *,
    run_id: int | None = None,
    job_time: datetime | None = None,
    only_newer: bool = False,
    tag: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> LoadStats:
    """Clean staged records and merge them into the warehouse in one commit.

    Args:
        staged_df: ``id`` (unique, in order of arrival), ``run_id``, ``source`` and ``payload``.
        tables: The tables to refresh. Selecting a link table also refreshes its dimension table.
        run_id: The run to log the issues under.
        job_time: The timestamp for changed studies and issues. Defaults to the current time.
        only_newer: Skip a study's latest record if it arrived before the one already loaded.
            Otherwise the last load wins, which allows an old run to be replayed deliberately.
        tag: A commit tag, used to detect replays.
        on_written: Called with each table's name once it is written. Raising aborts the load.
    """
    unknown = set(tables) - set(ALL_TABLES)
    if unknown:
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {', '.join(ALL_TABLES)}"
        )
    tables = {
        *tables,
        *(name for name, dim in _DIMENSION_TABLES.items() if dim.used_by in tables),
    }
    record_tables = [table for table in _RECORD_COLUMNS_BY_TABLE if table in tables]
    study_tables = [table for table in _LATEST_COLUMNS_BY_TABLE if table in tables]
    staged_df = staged_df.select("id", "run_id", "source", "payload")
    spark = warehouse.spark

    with temporary_folder(spark) as scratch_dir, warehouse.commit(tag) as commit:

        def validate_records() -> DataFrame:
            columns = [
                name
                for table in record_tables
                for name in _RECORD_COLUMNS_BY_TABLE[table]
            ]
            return materialize(
                conform(staged_df, columns).drop("brief_title"), scratch_dir
            )

        def clean_latest_records() -> DataFrame | None:
            if not study_tables:
                return None
            latest = get_latest_accepted_records(staged_df)
            if only_newer:
                latest = materialize(latest, scratch_dir)
                latest = merge.filter_newer_than_stored(
                    latest, warehouse.read("studies", studies=latest)
                )
            columns = [
                name
                for table in study_tables
                for name in _LATEST_COLUMNS_BY_TABLE[table]
            ]
            return materialize(conform(latest, columns), scratch_dir)

        def append(table: str) -> None:
            commit.append(table, builder.new_rows(table))
            if _log.isEnabledFor(logging.INFO):
                row_count = commit.read(table).count()
                _log.info(
                    "load %d: wrote %d rows to %s", commit.version, row_count, table
                )
            if on_written is not None:
                on_written(table)

        _log.info("load %d: checking and cleaning the staged records", commit.version)
        records_df, latest_df = run_concurrently(
            spark, [validate_records, clean_latest_records]
        )
        job_time = job_time or datetime.now(UTC)
        builder = _IncrementBuilder(
            warehouse, commit, scratch_dir, records_df, latest_df, run_id, job_time
        )
        stats = builder.stats()
        _log.info(
            "load %d: %d accepted, %d rejected, %d issues",
            commit.version,
            *astuple(stats),
        )
        # Write link tables last, since they need the ids of the new dimension rows.
        link_tables = [table for table in study_tables if table in _LINK_TABLES]
        non_link_writes = [
            partial(append, table)
            for table in ALL_TABLES
            if table in tables - {*link_tables}
        ]
        run_concurrently(spark, non_link_writes)
        write_replaced_keys = partial(
            builder.note_replaced_keys, study_tables, "sponsors" in tables
        )
        run_concurrently(
            spark,
            [write_replaced_keys, *(partial(append, table) for table in link_tables)],
        )
    _log.info("load %d: published", commit.version)
    return stats


def get_latest_accepted_records(staged_df: DataFrame) -> DataFrame:
    """Return the latest accepted staged record for each study, with its cleaned ``nct_id``.

    Each task deduplicates by study before the shuffle, so a hot key contributes only one record per
    task. Nothing is broadcast.
    """
    accepted_df = get_accepted_records(
        staged_df.withColumn("kept_payload", col("payload")), []
    )
    latest_df = get_latest_records(accepted_df.drop("layout", "brief_title"))
    return latest_df.withColumnRenamed("kept_payload", "payload")


@dataclass(frozen=True)
class _IncrementBuilder:
    """Builds each table's new rows from all ``records`` and the latest per study (``winners``)."""

    warehouse: Warehouse
    commit: Commit
    scratch: str
    records: DataFrame
    winners: DataFrame | None
    run_id: int | None
    job_time: datetime

    def stats(self) -> LoadStats:
        issue_count = (
            F.sum(array_size("issues")) if "issues" in self.records.columns else lit(0)
        )
        counts = (
            count_if(~col("rejected")),
            count_if("rejected"),
            zeroifnull(issue_count),
        )
        return LoadStats(*self.records.agg(*counts).first())

    def new_rows(self, table: str) -> DataFrame:
        snapshot = self.commit.before
        if table == "data_quality_issues":
            return self._new_issues()
        if table == "rejected_records":
            return self._rejected()
        if table == "studies":
            existing_df = self.warehouse.read("studies", studies=self.winners)
            return merge.build_study_upserts(existing_df, self.winners, self.job_time)
        if table in _DIMENSION_TABLES:
            dim = _DIMENSION_TABLES[table]
            accepted_df = self.records.filter(~col("rejected"))
            incoming_df = materialize(
                dim.mentioned(accepted_df, *_RECORD_COLUMNS_BY_TABLE[table]),
                self.scratch,
            )
            return dim.merge(snapshot[table], incoming_df, snapshot[dim.used_by])
        child = _CHILD_TABLES[table]
        dim_dfs = (
            snapshot[name].union(self.commit.read(name).drop("load_no"))
            for name in child.names
        )
        child_df = child.build(self.winners, *dim_dfs)
        return (
            child_df
            if child.key is None
            else merge.with_surrogate_keys(child_df, snapshot[table], child.key)
        )

    def note_replaced_keys(
        self, study_tables: list[str], include_sponsors: bool
    ) -> None:
        """Record replaced keys. Study keys come from the latest records, so empty lists clear old rows."""
        key_dfs = []
        if study_tables:
            key_dfs.append(self.winners.select("nct_id", lit(study_tables)))
        if include_sponsors:
            sponsors_df = self.commit.read("sponsors")
            key_dfs.append(
                sponsors_df.select(col("sponsor_id").cast("string"), lit(["sponsors"]))
            )
        if key_dfs:
            replaced_df = reduce(DataFrame.union, key_dfs).toDF("key", "tables")
            version = lit(self.commit.version)
            self.commit.append(
                "replaced_keys", replaced_df.withColumn("replaced_in", version)
            )

    def _new_issues(self) -> DataFrame:
        audit_columns = {
            "issue_no": monotonically_increasing_id(),
            "run_id": lit(self.run_id),
            "detected_at": lit(self.job_time),
        }
        return explode_issues(self.records).withColumns(audit_columns)

    def _rejected(self) -> DataFrame:
        rejected_df = self.records.filter("rejected").selectExpr(
            "id",
            "run_id",
            "nct_id",
            "rejection.*",
            "source",
            "rejected_payload AS payload",
        )
        return rejected_df.withColumn("detected_at", lit(self.job_time))
