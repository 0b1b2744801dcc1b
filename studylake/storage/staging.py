"""The staging area: unmodified raw records and the ingestion run log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from studylake.functions.dates import utc_date
from studylake.operators.keys import latest_per_key
from studylake.schemas import STAGING_TABLES, to_ddl
from studylake.storage.store import Commit, TableStore


class Staging(TableStore):
    """Append-only landing zone. Raw payloads are retained for reprocessing after a cleaning fix."""

    schemas = STAGING_TABLES
    log_tables = frozenset(STAGING_TABLES)

    def records(self, run_id: int | None = None) -> DataFrame:
        """Return the staged records for ``run_id``, or for all runs if omitted.

        The run log identifies the commit that contains a run. Within that commit, and in imported
        or compacted data, Parquet statistics let Spark skip the other runs.
        """
        if run_id is None:
            return self.read("raw_studies")
        run_filter = col("run_id") == run_id
        version = None
        if self.has_table("ingestion_runs"):
            version = (
                self.read("ingestion_runs")
                .filter(run_filter)
                .agg(F.max("staged_in"))
                .first()[0]
            )
        records_df = (
            self.written_by("raw_studies", version)
            if version
            else self.read("raw_studies")
        )
        return records_df.filter(run_filter)

    def record_stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future staged records."""
        reader = self.spark.readStream.schema(to_ddl(self.schemas["raw_studies"]))
        return reader.parquet(self.published_pattern("raw_studies"))

    def runs(self) -> DataFrame:
        """Return the latest revision of each ingestion run."""
        run_log_df = self.read("ingestion_runs")
        return latest_per_key(run_log_df, ["run_id"], coalesce("revision", lit(0)))

    def last_ids(self) -> tuple[int, int]:
        """Return the highest run ID and record ID in use, each defaulting to 0."""
        if self.is_new():
            return 0, 0
        run_log_df = self.read("ingestion_runs")
        run_id, record_id = run_log_df.agg(
            F.max("run_id"), F.max("last_record_id")
        ).first()
        if record_id is None:
            staged_run_id, record_id = (
                self.records().agg(F.max("run_id"), F.max("id")).first()
            )
            run_id = max(run_id or 0, staged_run_id or 0)
        return run_id, record_id or 0

    def last_api_pull_date(self) -> date | None:
        """Return the UTC start date of the latest successful API run, excluding limited runs."""
        api_runs_df = self.runs().filter(
            "source_type = 'json_api' AND status = 'success'"
        )
        complete_runs_df = api_runs_df.filter("is_limited IS NOT TRUE")
        return complete_runs_df.agg(utc_date(F.max("started_at"))).first()[0]

    def note_rejected(self, run_id: int, rejected_count: int) -> None:
        """Overwrite a run's rejected record count. Runs missing from the run log are ignored."""
        with self.commit() as commit:
            run_df = self.runs().filter(col("run_id") == run_id)
            record_runs(
                commit, run_df.withColumn("records_rejected", lit(rejected_count))
            )


def record_runs(commit: Commit, runs_df: DataFrame) -> None:
    """Append a new revision of each run to the run log, effective once the commit is published."""
    commit.write("ingestion_runs", runs_df.withColumn("revision", lit(commit.version)))
