"""Parquet tables with atomic multi-table commits.

Every write goes to a new, immutable folder. A versioned manifest lists the folders that make up
each table, and publishing commits the changes by atomically creating the next manifest version.
A run that fails before committing leaves only orphaned folders, which readers never see.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.storage.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    FileSystem,
    literal_path,
)
from nightledger.storage.scratch import new_scratch_path

_DAY_PARTITION_PREFIX = "day="
_BOOKMARK_PATH_TEMPLATE = "./_bookmarks/{}.json"
# Data folder names consist of a version number and a random ID.
_DATA_FOLDER_GLOB = "[0-9]*-" + "[0-9a-f]" * 32


def day_of_folder(folder: str) -> date | None:
    """Return a folder's partition date, or None if it is not a day partition."""
    name = folder.rpartition("/")[2]
    return (
        date.fromisoformat(name[len(_DAY_PARTITION_PREFIX) :])
        if name.startswith(_DAY_PARTITION_PREFIX)
        else None
    )


class PublicationConflict(Exception):
    """Concurrent runs modified the same table or metadata key. The later run committed nothing."""


class Snapshot:
    """A view of the tables at one version. ``snapshot[name]`` reads a table.

    ``notes`` holds job progress metadata, committed together with the tables.
    """

    def __init__(self, warehouse: "Warehouse", manifest: dict):
        self.spark = warehouse.spark
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self._warehouse = warehouse
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def days(self, name: str, predicate: Callable[[date], bool]) -> DataFrame:
        """Read the day partitions matching ``predicate``. Unpartitioned folders are read in full."""
        return self._read(
            name,
            (f for f in self.folders(name) if _matches_partition_filter(f, predicate)),
        )

    def divided_by(self, other: "Snapshot", name: str) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows from folders shared with ``other`` and the remaining rows."""
        folders = Counter(self.folders(name))
        other_folders = Counter(other.folders(name))
        shared = (folders & other_folders).elements()
        remaining = (folders - other_folders).elements()
        return self._read(name, shared), self._read(name, remaining)

    def added_to(self, name: str, previous_folders: Sequence[str]) -> DataFrame | None:
        """Return the rows added since ``previous_folders``, or None if any of those folders was removed."""
        current = Counter(self.folders(name))
        previous = Counter(previous_folders)
        return (
            None
            if previous - current
            else self._read(name, (current - previous).elements())
        )

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        if name not in self:
            raise KeyError(
                f"the warehouse at {self._warehouse.root} has no table {name}"
            )
        return [self._locate(folder) for folder in self._tables[name]["folders"]]

    def all_folders(self) -> list[str]:
        return [folder for name in self._tables for folder in self.folders(name)]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(
            *map(literal_path, folders)
        )

    def _locate(self, folder: str) -> str:
        return (
            f"{self._warehouse.root}/{folder[2:]}"
            if folder.startswith("./")
            else folder
        )


class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which others cannot see until it is published."""

    def __init__(self, warehouse: "Warehouse", manifest: dict):
        super().__init__(warehouse, deepcopy(manifest))
        self._base = manifest

    def replace(self, name: str, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Overwrite a table with ``df``, partitioned by ``day`` if given, and return the stored table."""
        self.attach(name, df.schema, self._write(name, df, day))
        return self[name]

    def append(self, name: str, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return the new rows as stored."""
        if name not in self:
            self.attach(name, df.schema)
        if df.schema.simpleString() != self._schema(name).simpleString():
            raise ValueError(
                f"{df.schema.simpleString()} does not fit the table {name}"
            )
        new_folders = self._write(name, df, day)
        self._tables[name]["folders"] += new_folders
        return self._read(name, map(self._locate, new_folders))

    def replace_apart_from(
        self, name: str, df: DataFrame, side_output_col: str
    ) -> DataFrame:
        """Overwrite a table with the rows where ``side_output_col`` is null, dropping that column.

        Return the column's non-null values. Both outputs come from a single pass over ``df``.
        """
        folder = self._new_folder(name)
        schema = df.drop(side_output_col).schema
        writer = df.withColumn(
            "is_aside", F.isnotnull(side_output_col)
        ).write.partitionBy("is_aside")
        writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(self._locate(folder))
        main_folders, side_folders = (
            self._subfolders(folder, f"is_aside={flag}") for flag in ("false", "true")
        )
        self.attach(name, schema, main_folders)
        paths = (
            literal_path(self._locate(side_folder)) for side_folder in side_folders
        )
        return self.spark.read.schema(df.select(side_output_col).schema).parquet(*paths)

    def attach(
        self, name: str, schema: StructType | str, folders: Sequence[str] = ()
    ) -> None:
        """Register a table over zero or more existing Parquet folders without copying them."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._tables[name] = {"schema": schema.jsonValue(), "folders": list(folders)}

    def share(self, name: str, schema: StructType, source_table: str) -> None:
        """Register a table as a column projection over the data files of ``source_table``."""
        self.attach(name, schema, self._tables[source_table]["folders"])

    def detach_days(self, name: str, predicate: Callable[[date], bool]) -> None:
        """Detach matching day partitions and all unpartitioned folders. Earlier snapshots keep them."""
        folders = self._tables[name]["folders"]
        self._tables[name]["folders"] = [
            f for f in folders if not _matches_partition_filter(f, predicate)
        ]

    def bookmark(self) -> str:
        """Save the draft's current state and return its bookmark name for ``Warehouse.bookmarked``."""
        name = uuid4().hex
        state = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._warehouse.files.write_text(
            self._locate(_BOOKMARK_PATH_TEMPLATE.format(name)), json.dumps(state)
        )
        return name

    def restore(self, snapshot: Snapshot, names: Iterable[str]) -> None:
        """Roll tables back to ``snapshot``. Tables missing from that snapshot become empty."""
        for name in filter(self.__contains__, names):
            empty_table = {**self._tables[name], "folders": []}
            self._tables[name] = deepcopy(snapshot._tables.get(name, empty_table))

    def has_changes(self) -> bool:
        return (self.notes, self._tables) != (self._base["notes"], self._base["tables"])

    def applied_to(self, latest_manifest: dict) -> dict:
        """Build the next manifest on top of ``latest_manifest``, which may include concurrent commits."""
        next_manifest = {"version": latest_manifest["version"] + 1}
        for section, entries in (("notes", self.notes), ("tables", self._tables)):
            base, current = self._base[section], latest_manifest[section]
            changed = {
                name: entry
                for name, entry in entries.items()
                if entry != base.get(name)
            }
            if conflicts := [
                name for name in changed if current.get(name) != base.get(name)
            ]:
                raise PublicationConflict(
                    f"another run has changed {', '.join(conflicts)}"
                )
            next_manifest[section] = current | changed
        return next_manifest

    def _write(self, name: str, df: DataFrame, day: Column | None) -> list[str]:
        folder = self._new_folder(name)
        path = self._locate(folder)
        if day is None:
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
            return [folder]
        # Rebalance so that small day partitions get one file and skewed ones are split across tasks.
        rebalanced = df.withColumn("day", day).hint("rebalance", "day")
        rebalanced.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            "day"
        ).parquet(path)
        return self._subfolders(folder, f"{_DAY_PARTITION_PREFIX}*")

    def _new_folder(self, name: str) -> str:
        return f"./{name}/{self.version + 1:08d}-{uuid4().hex}"

    def _subfolders(self, folder: str, pattern: str) -> list[str]:
        names = self._warehouse.files.names(self._locate(folder), pattern)
        return [f"{folder}/{name}" for name in names]


class Warehouse:
    """The published tables under ``root``, which defaults to a new path in scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or new_scratch_path(spark, "warehouse")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._manifests = f"{self.root}/_published"

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. It remains readable and unchanged after later commits."""
        return Snapshot(self, self._latest_manifest())

    def bookmarked(self, name: str) -> Snapshot:
        """Load the snapshot that a draft saved under the given bookmark name."""
        state = self.files.read_text(
            f"{self.root}/{_BOOKMARK_PATH_TEMPLATE.format(name)}"
        )
        return Snapshot(self, json.loads(state))

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and publish it if it has changes and the block exits without an error."""
        draft = Draft(self, self._latest_manifest())
        yield draft
        if draft.has_changes():
            self.publish(draft)

    def publish(self, draft: Draft) -> None:
        """Commit a draft. Concurrent jobs can share a warehouse if they modify different tables."""
        while True:
            manifest = draft.applied_to(self._latest_manifest())
            path = f"{self._manifests}/{manifest['version']:012d}.json"
            if self.files.claim(path, json.dumps(manifest)):
                return

    def unused_folders(self, kept_publications: int) -> list[str]:
        """List this warehouse's data folders unreferenced by the last ``kept_publications`` versions.

        Call only while no job is writing, since a draft's folders are not in a published manifest yet.
        """
        if kept_publications < 1:
            raise ValueError("the latest publication must be kept")
        referenced_folders = {
            folder_or_parent
            for name in self.files.names(self._manifests, "*.json")[-kept_publications:]
            for folder in Snapshot(self, self._manifest(name)).all_folders()
            for folder_or_parent in (folder, folder.rpartition("/")[0])
        }
        data_folders = (
            f"{self.root}/{table}/{folder}"
            for table in self.files.names(self.root, "[^_]*")
            for folder in self.files.names(f"{self.root}/{table}", _DATA_FOLDER_GLOB)
        )
        return [folder for folder in data_folders if folder not in referenced_folders]

    def _latest_manifest(self) -> dict:
        latest = self.files.last_name(self._manifests, "*.json")
        return (
            self._manifest(latest)
            if latest
            else {"version": 0, "notes": {}, "tables": {}}
        )

    def _manifest(self, name: str) -> dict:
        return json.loads(self.files.read_text(f"{self._manifests}/{name}"))


def publish_table(df: DataFrame, name: str, warehouse_dir: str | None) -> DataFrame:
    """Overwrite one warehouse table and return the published result."""
    with Warehouse(df.sparkSession, warehouse_dir).update() as draft:
        return draft.replace(name, df)


def _matches_partition_filter(folder: str, predicate: Callable[[date], bool]) -> bool:
    day = day_of_folder(folder)
    return day is None or predicate(day)
