"""The normalized warehouse: studies, their lookup and child tables, and the audit logs.

Writes are merge-on-read. A load appends only changed rows, tagged with its ``load_no``, and records
the keys it replaces and the affected tables in ``replaced_keys``. Readers filter out superseded
rows with a single anti-join until compaction merges the increments into a new snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, when, zeroifnull

from studylake.operators.keys import with_join_hint
from studylake.schemas import WAREHOUSE_TABLES, Schema
from studylake.storage.store import Tables, TableStore

NAME_TABLES = ("conditions", "sponsors", "countries")
CHILD_TABLES = (
    "study_conditions",
    "study_sponsors",
    "study_locations",
    "interventions",
    "outcomes",
    "eligibility",
)
BUSINESS_TABLES = ("studies", *NAME_TABLES, *CHILD_TABLES)

# Maps each table whose rows a load can replace to its key column.
REPLACE_KEYS = {
    "sponsors": "sponsor_id",
    **dict.fromkeys(("studies", *CHILD_TABLES, "adverse_events"), "nct_id"),
}


class Warehouse(TableStore):
    """Cleaned, typed tables for reporting. Each load commits all of its tables atomically."""

    schemas = WAREHOUSE_TABLES
    log_tables = frozenset(
        {
            "data_quality_issues",
            "archived_issues",
            "rejected_records",
            "removed_rows",
            "replaced_keys",
        }
    )
    # Cached row count of ``replaced_keys``, as (commit, count).
    _counted_keys = (0, 0)

    def stored_schema(self, table: str) -> Schema:
        """Return the table's schema, plus ``load_no`` if its rows can be replaced."""
        return self.schemas[table] | (
            {"load_no": "bigint"} if table in REPLACE_KEYS else {}
        )

    def create(self, contents: Tables | None = None) -> None:
        """Create missing tables. Ignores ``replaced_keys``, which is specific to one warehouse."""
        seed_tables = (self.schemas.keys() - {"replaced_keys"}) & set(contents or ())
        super().create({table: contents[table] for table in seed_tables})

    def read(
        self, table: str, version: int | None = None, studies: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of a commit, optionally filtered to the ``nct_id`` values in ``studies``.

        ``load_action`` holds the action that the latest load applied to each study.
        """
        snapshot_df, increments_df = self.parts(table, version)
        df = snapshot_df if increments_df is None else snapshot_df.union(increments_df)
        if studies is not None:
            df = df.join(
                with_join_hint(studies, studies.count()), "nct_id", "left_semi"
            )
        if table in REPLACE_KEYS and increments_df is not None:
            df = self._without_replaced(df, table, version)
            if table == "studies":
                is_latest = col("load_no") == self.last_increment(table, version)
                action = when(is_latest, col("load_action")).otherwise("kept")
                df = df.withColumn("load_action", action)
        return df.select(*self.schemas[table])

    def _without_replaced(
        self, df: DataFrame, table: str, version: int | None
    ) -> DataFrame:
        version = self.version() if version is None else version
        _, replaced_keys_df = self.parts("replaced_keys", version)
        if replaced_keys_df is None:
            return df
        key_matches = col(REPLACE_KEYS[table]).cast("string") == col("key")
        is_older = zeroifnull("load_no") < col("replaced_in")
        table_keys_df = replaced_keys_df.filter(array_contains("tables", table))
        table_keys_df = with_join_hint(
            table_keys_df, self._count_keys(replaced_keys_df, version)
        )
        return df.join(table_keys_df, key_matches & is_older, "left_anti")

    def _count_keys(self, replaced_keys_df: DataFrame, version: int) -> int:
        """Count the replaced keys. Committed keys are immutable, so all tables share one count."""
        last_commit = self.last_increment("replaced_keys", version)
        cached_commit, count = self._counted_keys
        if cached_commit != last_commit:
            count = replaced_keys_df.count()
            self._counted_keys = last_commit, count
        return count
