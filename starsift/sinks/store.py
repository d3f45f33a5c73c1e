"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new folder, and a versioned manifest in
``commits`` lists the folders that make up each table. Publishing the manifest is the commit: a job
that fails earlier leaves no visible changes, and readers are unaffected. The manifest also stores
progress markers (``marks``), such as the last micro-batch ID, so that jobs can detect replays.
"""

import bisect
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.errors import ConcurrentWriteError, InputError
from starsift.filesystem import Location
from starsift.operators.joins import has_rows


class Store:
    """The tables under ``path``. Supports one writer at a time; a conflicting commit fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return self.snapshot().read(table, schema)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self, self._manifest(self._latest_version()))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the changes made in the ``with`` block, unless it raises."""
        version = self._latest_version()
        manifest = self._manifest(version)
        before = json.dumps(manifest)
        yield Transaction(self, manifest)
        after = json.dumps(manifest)
        if after != before and not self._commit_file(version + 1).publish_text(after):
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer; run again"
            )

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by superseded versions and interrupted jobs.

        These folders are safe to delete only while no job is reading or writing the store.
        """
        latest = self.snapshot()
        in_use = {
            folder for table in latest.names() for folder in latest.folders(table)
        }
        written = {
            f"{self.path}/{table}/{name}"
            for table in latest.names()
            for name in Location(self.spark, f"{self.path}/{table}").children()
        }
        partitioned = written & {folder.rpartition("/")[0] for folder in in_use}
        partition_folders = {
            f"{folder}/{name}"
            for folder in partitioned
            for name in Location(self.spark, folder).children()
            if "=" in name
        }
        return sorted((written - partitioned | partition_folders) - in_use)

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:012d}.json")

    def _latest_version(self) -> int:
        # Versions are contiguous, so a binary search avoids listing a long commit history.
        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(self._commit_file(version).read_text())


class Snapshot:
    """A view of the tables and progress markers as of one commit."""

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._tables = manifest["tables"]
        self.marks = manifest["marks"]

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the paths of the table's data folders."""
        entries = self._tables[table]["folders"] if table in self._tables else []
        return [
            name if ":/" in name else f"{self._store.path}/{name}" for name in entries
        ]

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        without: Collection[str] = (),
    ) -> DataFrame:
        """Read the table, excluding the folders in ``without``.

        If the table does not exist yet and ``schema`` is given, return an empty DataFrame.
        """
        if table in self._tables:
            schema = self._schema(table)
        elif schema is None:
            raise FileNotFoundError(f"No table '{table}' in {self._store.path}")
        spark = self._store.spark
        if folders := sorted(set(self.folders(table)).difference(without)):
            return spark.read.schema(schema).parquet(*folders)
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_columns).limit(0)

    def folders_holding(self, table: str, keys: DataFrame) -> list[str]:
        """Return the folders that contain any of the ``keys``. Scans only the key columns."""
        parent = F.regexp_extract("_metadata.file_path", "(.*)/", 1).alias("_folder")
        matching = (
            self.read(table)
            .select(*keys.columns, parent)
            .join(keys, keys.columns, "semi")
        )
        paths = {
            unquote(folder)
            for (folder,) in matching.select("_folder").distinct().collect()
        }
        spark = self._store.spark
        return [
            name
            for name in self.folders(table)
            if Location(spark, name).qualified() in paths
        ]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])


class Transaction(Snapshot):
    """Uncommitted changes. A transaction reads its own writes; others see them after the commit."""

    def create(
        self, table: str, schema: StructType, source_path: str | None = None
    ) -> None:
        """Create the table if missing, empty or by registering existing Parquet files in place."""
        if table not in self._tables:
            spark = self._store.spark
            folders = [Location(spark, source_path).qualified()] if source_path else []
            self._tables[table] = {"schema": schema.jsonValue(), "folders": folders}

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame backed by the written files.

        Columns outside the table schema are kept in the files and in the result, so a job can
        report on its output without recomputing it. An empty write adds no folder to the table.
        """
        folder, written_df = self._write(table, rows)
        if has_rows(written_df):
            self._tables[table]["folders"].append(folder)
        return written_df

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Like ``append``, but overwrite the table. ``rows`` may derive from the table itself."""
        folder, written_df = self._write(table, rows, partition_by)
        self._tables[table]["folders"] = [folder]
        return written_df

    def replace_folders(
        self,
        table: str,
        old_folders: Collection[str],
        rows: DataFrame,
        partition_by: str,
    ) -> None:
        """Replace ``old_folders`` with ``rows`` without rewriting the table's other folders.

        The output is partitioned by the extra column ``partition_by``, one folder per value.
        """
        self.create(table, rows.drop(partition_by).schema)
        folder, _ = self._write(table, rows, partition_by)
        names = Location(self._store.spark, f"{self._store.path}/{folder}").children()
        entries = zip(self._tables[table]["folders"], self.folders(table))
        self._tables[table]["folders"] = [
            *(name for name, path in entries if path not in old_folders),
            *(
                f"{folder}/{name}"
                for name in sorted(names)
                if name.startswith(f"{partition_by}=")
            ),
        ]

    def compact(self, table: str) -> None:
        """Compact a table fragmented by many small appends."""
        if len(self.folders(table)) > 1:
            self.replace(table, self.read(table).hint("rebalance"))

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> tuple[str, DataFrame]:
        self.create(table, rows.schema)
        actual_types = dict(rows.dtypes)
        for field in self._schema(table):
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise InputError(
                    f"Table '{table}' needs the column {field.simpleString()}"
                )
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self._store.path}/{folder}"
        rows.write.parquet(path, partitionBy=partition_by)
        return folder, self._store.spark.read.schema(rows.schema).parquet(path)
