"""Read exchange-format folders, which contain one ``<table>.parquet`` per table."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    inline,
    isnotnull,
    monotonically_increasing_id,
)

from studylake.concurrency import repartition_small_scan
from studylake.functions.dates import duration_days
from studylake.schemas import EXCHANGE_TABLES, to_ddl
from studylake.storage.filesystem import FileSystem
from studylake.storage.warehouse import CHILD_TABLES, NAME_TABLES

_EMBEDDED_TABLES = ("outcomes", "eligibility")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from the folder using its declared schema."""
    return spark.read.schema(to_ddl(EXCHANGE_TABLES[table])).parquet(
        f"{folder}/{table}.parquet"
    )


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged records, repartitioned so that payload parsing uses every core."""
    return repartition_small_scan(read_table(spark, folder, "raw_studies"), "id")


def read_landing_files(
    spark: SparkSession, folder: str, source_type: str | None = None
) -> DataFrame:
    """Read the landing files, optionally of one source type, repartitioned like :func:`read_staged`."""
    files_df = repartition_small_scan(
        read_table(spark, folder, "landing_files"), "file_id"
    )
    return (
        files_df
        if source_type is None
        else files_df.filter(col("source_type") == source_type)
    )


class FolderTables(Mapping):
    """Lazily loaded mapping of an exchange folder's tables, by default the warehouse tables.

    The exchange format nests outcomes and eligibility in ``studies`` and omits the duration.
    This class exposes them as they appear in a :class:`~studylake.storage.warehouse.Warehouse`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Iterable[str] = ("studies", *NAME_TABLES, *CHILD_TABLES),
    ):
        self._spark = spark
        self._folder = folder
        self._tables = tuple(tables)

    @classmethod
    def all_present(cls, spark: SparkSession, folder: str) -> "FolderTables":
        """Return a mapping of every table that exists in the folder."""
        fs = FileSystem(spark, folder)
        existing_tables = [
            table for table in EXCHANGE_TABLES if fs.exists(f"{folder}/{table}.parquet")
        ]
        if not existing_tables:
            raise FileNotFoundError(f"no tables found in {folder}")
        return cls(
            spark,
            folder,
            [
                *existing_tables,
                *(_EMBEDDED_TABLES if "studies" in existing_tables else ()),
            ],
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(table)
        if table not in ("studies", *_EMBEDDED_TABLES):
            return read_table(self._spark, self._folder, table)
        studies_df = read_table(self._spark, self._folder, "studies")
        if table == "outcomes":
            outcomes_df = studies_df.select("nct_id", inline(array_compact("outcomes")))
            return outcomes_df.withColumn(
                "outcome_id", monotonically_increasing_id() + 1
            )
        if table == "eligibility":
            return studies_df.filter(isnotnull("eligibility")).select(
                "nct_id", "eligibility.*"
            )
        return studies_df.drop(*_EMBEDDED_TABLES).withColumn(
            "duration_days", duration_days()
        )

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)
