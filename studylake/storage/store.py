"""Versioned Parquet tables with atomic multi-table commits.

A job writes its tables to a hidden folder and publishes them with a single rename::

    <root>/_pending/<random>/<table>/    in progress, or left behind by an aborted job
    <root>/0000000007[-tag]/<table>/     published

A table consists of its latest full copy plus the increments published after it. Log table folders
are increments unless they end in ``.whole``; other table folders are full copies unless they end
in ``.added``. Nothing is overwritten. Like Spark's streaming checkpoints, this requires a file
system with atomic folder renames and a single writer at a time.
"""

import uuid
from collections import ChainMap
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studylake.concurrency import run_concurrently
from studylake.schemas import Schema, to_ddl
from studylake.storage.filesystem import FileSystem

Tables = Mapping[str, DataFrame]

# How many of its own commits a store instance tracks for cleanup once they are superseded.
MAX_TRACKED_COMMITS = 1000

_VERSION_DIGITS = 10
_MAX_VERSION = 10**_VERSION_DIGITS - 1
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first, leaving this job's writes based on stale data."""


class TableStore:
    """A collection of versioned tables under one root folder.

    ``seed`` provides the table contents before the first commit. It is read-only, so a job can
    start from external tables without copying them.
    """

    schemas: Mapping[str, Schema] = {}
    log_tables: frozenset[str] = frozenset()

    def __init__(self, spark: SparkSession, root: str, seed: Tables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed = {} if seed is None else seed
        self._files = FileSystem(spark, root)
        self._own_commits: list[Commit] = []

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return self._newest("", _MAX_VERSION)

    def is_new(self) -> bool:
        """Return whether the store has no seed and no commits."""
        return not self._seed and self.version() == 0

    def published_pattern(self, table: str) -> str:
        """Return a glob pattern for all folders that :meth:`Commit.write` published for a table."""
        return f"{self.root}/{_VERSION_GLOB}*/{table}"

    def has_table(self, table: str) -> bool:
        """Return whether any commit has written the table."""
        folders = self.whole_folder(table), self.increment_folder(table)
        return any(self._newest(folder, _MAX_VERSION) for folder in folders)

    def has_commit(self, tag: str) -> bool:
        """Return whether a commit with this tag was published, so that replays can be skipped."""
        return any(self._files.matches_descending(f"{self.root}/{_VERSION_GLOB}-{tag}"))

    def last_increment(self, table: str, version: int | None = None) -> int:
        """Return the version of the last increment since the table's latest full copy, or 0."""
        version = _MAX_VERSION if version is None else version
        increment_version = self._newest(self.increment_folder(table), version)
        return (
            increment_version
            if increment_version > self._newest(self.whole_folder(table), version)
            else 0
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table as of ``version``, by default the latest. A missing table reads as empty."""
        base_df, increments_df = self.parts(table, version)
        return base_df if increments_df is None else base_df.union(increments_df)

    def parts(
        self, table: str, version: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the table's latest full copy and its later increments (``None`` if there are none).

        Increments are read with a single glob pattern, regardless of the number of commits.
        """
        version = _MAX_VERSION if version is None else version
        base_version = self._newest(self.whole_folder(table), version)
        if base_version:
            base_df = self._read_commits(
                table, self.whole_folder(table), base_version, base_version
            )
        elif table in self._seed:
            base_df = align_to_schema(self._seed[table], self.stored_schema(table))
        else:
            base_df = align_to_schema(
                self.spark.sql("SELECT 1 WHERE false"), self.stored_schema(table)
            )
        increment_version = self._newest(self.increment_folder(table), version)
        if increment_version <= base_version:
            return base_df, None
        return base_df, self._read_commits(
            table, self.increment_folder(table), base_version + 1, increment_version
        )

    def written_by(self, table: str, version: int) -> DataFrame:
        """Read the rows that a single commit wrote to a table."""
        return self._read_commits(table, table, version, version)

    def rows_on_disk(self, table: str) -> int:
        """Count the rows in all published files of a table, including superseded ones."""
        folders_glob = f"{{{self.whole_folder(table)},{self.increment_folder(table)}}}"
        if not self.has_table(table):
            return 0
        return self.read_folder(table, self.published_pattern(folders_glob)).count()

    def read_folder(self, table: str, pattern: str) -> DataFrame:
        """Read the folders that match a glob pattern, using the table's stored schema."""
        return self.spark.read.schema(to_ddl(self.stored_schema(table))).parquet(
            pattern
        )

    def stored_schema(self, table: str) -> Schema:
        """Return the schema of the table's Parquet files."""
        return self.schemas[table]

    def whole_folder(self, table: str) -> str:
        """Return the folder name for a full copy of the table within a commit."""
        return f"{table}.whole" if table in self.log_tables else table

    def increment_folder(self, table: str) -> str:
        """Return the folder name for rows appended to the table within a commit."""
        return table if table in self.log_tables else f"{table}.added"

    def snapshot(self, version: int | None = None) -> Tables:
        """Return all tables as of ``version`` (default: latest), isolated from later commits."""
        return _Snapshot(self, self.version() if version is None else version)

    def superseded_folders(self) -> Iterator[str]:
        """Yield folders older than their table's latest full copy, which retention may delete."""
        for table in self.schemas:
            if base_version := self._newest(self.whole_folder(table), _MAX_VERSION):
                for folder in (self.whole_folder(table), self.increment_folder(table)):
                    yield from self._files.matches_descending(
                        self._pattern(folder, 0, base_version - 1)
                    )

    def remove_own_superseded_folders(self) -> None:
        """Delete the superseded folders that were written by this store instance.

        Other jobs' folders are kept, since only the store's owner knows who still reads them.
        """
        base_versions = {
            t: self._newest(self.whole_folder(t), _MAX_VERSION) for t in self.schemas
        }
        for commit in self._own_commits:
            for table in [
                table
                for table in commit.written
                if commit.version < base_versions[table]
            ]:
                self._files.remove(f"{commit.folder}/{commit.written.pop(table)}")
        self._own_commits = [commit for commit in self._own_commits if commit.written]

    @contextmanager
    def commit(self, tag: str | None = None) -> Iterator["Commit"]:
        """Atomically publish all tables written in the ``with`` block, or none if it raises."""
        commit = Commit(
            self, self.version() + 1, f"{self.root}/_pending/{uuid.uuid4().hex}"
        )
        self._files.make_folder(commit.folder)
        yield commit
        if self.version() >= commit.version:
            raise ConcurrentWriteError(f"{self.root} was changed by another job")
        published_folder = f"{self.root}/{commit.version:0{_VERSION_DIGITS}d}{f'-{tag}' if tag else ''}"
        self._files.rename(commit.folder, published_folder)
        commit.folder = published_folder
        self._own_commits = [*self._own_commits[1 - MAX_TRACKED_COMMITS :], commit]

    def create(self, initial_data: Tables | None = None) -> None:
        """Create any missing tables, either empty or from ``initial_data``.

        Idempotent: existing tables are left unchanged.
        """
        unseeded_tables = (table for table in self.schemas if table not in self._seed)
        missing_tables = [
            table for table in unseeded_tables if not self.has_table(table)
        ]
        if not missing_tables:
            return
        with self.commit() as commit:
            initial_tables = ChainMap(
                {} if initial_data is None else initial_data, commit.before
            )
            commit.write_all({table: initial_tables[table] for table in missing_tables})

    def _newest(self, folder: str, version: int) -> int:
        """Return the latest commit version up to ``version`` that contains ``folder``, or 0."""
        latest_path = next(
            self._files.matches_descending(self._pattern(folder, 0, version)), None
        )
        return (
            int(latest_path.split("/")[-2 if folder else -1][:_VERSION_DIGITS])
            if latest_path
            else 0
        )

    def _read_commits(
        self, table: str, folder: str, start_version: int, end_version: int
    ) -> DataFrame:
        return self.read_folder(
            table, self._pattern(folder, start_version, end_version)
        )

    def _pattern(self, folder: str, start_version: int, end_version: int) -> str:
        return f"{self.root}/{{{','.join(_version_patterns(start_version, end_version))}}}*/{folder}"


class Commit:
    """The table writes of one job, with ``before`` holding the snapshot that it started from.

    If a table has a ``load_no`` column and the input does not, it defaults to the commit version.
    """

    def __init__(self, store: TableStore, version: int, folder: str):
        self._store = store
        self.version = version
        self.folder = folder
        self.before = store.snapshot(version - 1)
        self.written: dict[str, str] = {}

    def write(self, table: str, df: DataFrame) -> None:
        """Replace a table with ``df``, or append to it if it is a log table."""
        self._write(table, table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to any table."""
        self._write(table, self._store.increment_folder(table), df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the contents of any table, including a log table."""
        self._write(table, self._store.whole_folder(table), df)

    def write_all(self, tables: Tables) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self._store.spark, [partial(self.write, *entry) for entry in tables.items()]
        )

    def read(self, table: str) -> DataFrame:
        """Read the rows this commit wrote. Call again after publishing, which moves the folder."""
        return self._store.read_folder(table, f"{self.folder}/{self.written[table]}")

    def _write(self, table: str, folder: str, df: DataFrame) -> None:
        schema = self._store.stored_schema(table)
        if "load_no" in schema and "load_no" not in df.columns:
            df = df.withColumn("load_no", lit(self.version))
        align_to_schema(df, schema).write.parquet(f"{self.folder}/{folder}")
        self.written[table] = folder


class _Snapshot(Mapping):
    def __init__(self, store: TableStore, version: int):
        self._store = store
        self._version = version

    def __getitem__(self, table: str) -> DataFrame:
        return self._store.read(table, self._version)

    def __iter__(self) -> Iterator[str]:
        return iter(self._store.schemas)

    def __len__(self) -> int:
        return len(self._store.schemas)


def align_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def _version_patterns(start_version: int, end_version: int) -> Iterator[str]:
    """Yield a compact set of glob patterns that match exactly the given inclusive version range."""
    while start_version <= end_version:
        aligned_digits = (
            digits
            for digits in range(_VERSION_DIGITS)
            if start_version % 10**digits == 0
        )
        wildcard_digits = max(
            digits
            for digits in aligned_digits
            if start_version + 10**digits <= end_version + 1
        )
        yield f"{start_version:0{_VERSION_DIGITS}d}"[
            : _VERSION_DIGITS - wildcard_digits
        ] + "[0-9]" * wildcard_digits
        start_version += 10**wildcard_digits
