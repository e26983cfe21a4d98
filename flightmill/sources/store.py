"""Versioned table storage with atomic commits.

``mode("overwrite")`` deletes the old output before the new one is complete. A store instead writes
each run's standard Spark output to a separate directory::

    <location>/<table>/_version=<name>/part-....parquet
    <location>/_versions/<name>

A job writes its tables and then commits a small manifest under ``_versions``. Readers only load
versions with a manifest, so they never see partial output from a failed job. A *full* version
replaces all earlier ones; a *delta* contains only the changes from a merge or micro-batch; a *fold*
compacts the preceding deltas into one. If two writers run concurrently, the last to finish fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from flightmill.functions.json_text import WRITE_OPTIONS
from flightmill.operators.joins import join_with_nulls, get_distinct_keys
from flightmill.operators.ranking import last_per_key
from flightmill.session import run_concurrently
from flightmill.sources.files import Folder

VERSION_COLUMN = "_version"
_MANIFEST_DIR = "_versions"
_FULL, _DELTA, _FOLD = "full", "delta", "fold"


class VersionNotFoundError(LookupError):
    """The location has no committed version, or none containing the requested table."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version while this job was writing."""


@dataclass(frozen=True)
class Table:
    """A DataFrame to store, with the settings that determine how deltas are merged into it.

    Without a ``key``, deltas are appended. With one, a delta must have one row per key and is
    upserted. If the key is the only column in ``partition_by``, deltas overwrite whole partitions.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def definition(self) -> dict[str, Any]:
        """Return the table metadata recorded in the manifest."""
        return {
            "schema": self.rows.schema.toNullable().jsonValue(),
            "key": list(self.key),
            "partition_by": list(self.partition_by),
            "format": self.format,
        }


def _as_table(table: Table | DataFrame) -> Table:
    return table if isinstance(table, Table) else Table(table)


def _table_from_definition(df: DataFrame, definition: dict[str, Any]) -> Table:
    return Table(
        df, definition["key"], definition["partition_by"], definition["format"]
    )


@dataclass(frozen=True, order=True)
class Version:
    """A single commit. ``attempt`` distinguishes it from files orphaned by a failed write."""

    number: int
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.attempt}-{self.label}".rstrip("-")

    @property
    def folder(self) -> str:
        return f"{VERSION_COLUMN}={self.name}"

    @classmethod
    def parse(cls, name: str) -> Version:
        number, kind, attempt, *label_parts = name.removeprefix(
            f"{VERSION_COLUMN}="
        ).split("-")
        return cls(int(number), kind, attempt, "-".join(label_parts))


@dataclass
class Snapshot:
    """A version and its manifest, which holds the table definitions and any small settings."""

    spark: SparkSession
    location: str
    version: Version
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    settings: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return this version's directory for a table or saved model."""
        return f"{self.location}/{name}/{self.version.folder}"

    def write(self, **tables: Table | DataFrame) -> None:
        """Write tables to this version before it is committed."""
        writes = [
            partial(self._write, name, _as_table(table))
            for name, table in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def _write(self, name: str, table: Table) -> None:
        writer = table.rows.write.format(table.format).partitionBy(*table.partition_by)
        writer.options(**(WRITE_OPTIONS if table.format == "json" else {})).save(
            self.path(name)
        )
        self.tables[name] = table.definition()

    def read(self, name: str) -> DataFrame:
        """Read only the rows that this version wrote to a table."""
        return self.scan(name, [self.version.folder]).drop(VERSION_COLUMN)

    def scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table, including each row's ``_version``."""
        definition = self.tables[name]
        root = f"{self.location}/{name}"
        schema = StructType.fromJson(definition["schema"]).add(
            VERSION_COLUMN, StringType()
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(definition["format"]).schema(schema)
        paths = [f"{root}/{folder}" for folder in folders]
        return reader.option("basePath", root).load(paths).select(*schema.names)


class Store:
    """A set of named tables under one location, committed atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.path

    def versions(self) -> list[Version]:
        """List all committed versions, oldest first."""
        names = self._folder.names(_MANIFEST_DIR)
        return [Version.parse(name) for name in names if name[0].isdigit()]

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def snapshot(self) -> Snapshot:
        """Return the snapshot of the latest full version."""
        return self._live()[0]

    @contextmanager
    def publishing(self, kind: str = _FULL, label: str = "") -> Iterator[Snapshot]:
        """Yield a staged version to write to, and commit it only if the block succeeds."""
        version = Version(self._next_number(), kind, uuid.uuid4().hex[:8], label)
        staged = Snapshot(self.spark, self.location, version)
        yield staged
        if self._next_number() != version.number:
            raise ConcurrentWriteError(
                f"{self.location} changed meanwhile; run this job again"
            )
        manifest = json.dumps({"tables": staged.tables, "settings": staged.settings})
        self._folder.write_text(f"{_MANIFEST_DIR}/_{version.name}", manifest)
        self._folder.rename(
            f"{_MANIFEST_DIR}/_{version.name}", f"{_MANIFEST_DIR}/{version.name}"
        )

    def create(self, **tables: Table | DataFrame) -> Store:
        """Create empty tables with the given tables' schemas, unless the store already exists."""
        if not self.versions():
            with self.publishing() as staged:
                for name, table in tables.items():
                    staged.tables[name] = _as_table(table).definition()
        return self

    def replace(self, **tables: Table | DataFrame) -> Store:
        """Replace the entire contents of the store with the given tables."""
        with self.publishing() as staged:
            staged.write(**tables)
        return self

    def append(self, label: str = "", **tables: DataFrame) -> Store:
        """Commit a delta to existing tables."""
        definitions = self.snapshot().tables
        with self.publishing(_DELTA, label) as staged:
            staged.write(
                **{
                    name: _table_from_definition(df, definitions[name])
                    for name, df in tables.items()
                }
            )
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        return self._reconciled(name, *self._written(name))

    def look_up(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the current rows matching ``changes`` on ``key``, merging deltas only for those.

        ``key`` is the table's key or a subset of it. Matching is null-safe.
        """
        key_filter = partial(
            join_with_nulls,
            right=get_distinct_keys(changes, key),
            keys=key,
            how="left_semi",
        )
        return self._reconciled(name, *self._written(name), key_filter)

    def history(self, name: str) -> DataFrame:
        """Return all rows from the active versions, with a sortable ``_version`` column."""
        base, folders = self._written(name)
        return base.scan(name, folders)

    def follow(self) -> DataFrame:
        """Stream the ``_version`` of each delta once it is committed."""
        reader = self.spark.readStream.option("pathGlobFilter", f"*-{_DELTA}-*")
        manifests = reader.text(f"{self.location}/{_MANIFEST_DIR}", wholetext=True)
        return manifests.select(col("_metadata.file_name").alias(VERSION_COLUMN))

    def written_by(self, name: str, versions: DataFrame) -> DataFrame:
        """Read the rows written to a table by the versions in a :meth:`follow` micro-batch."""
        version_rows = versions.select(VERSION_COLUMN).dropna().collect()
        return self.snapshot().scan(
            name, [Version.parse(v).folder for (v,) in version_rows]
        )

    def compact(self) -> Store:
        """Rewrite the store as one full version, so that reads have no deltas to merge."""
        if len(self._live()[1]) > 1:
            self._rewrite(_FULL, lambda version: True)
        return self

    def fold_deltas(self) -> Store:
        """Compact the deltas since the last fold into one version, without reading other data."""
        if self._live()[1][-1].kind == _DELTA:
            self._rewrite(_FOLD, lambda version: version.kind == _DELTA)
        return self

    def _rewrite(self, kind: str, is_included: Callable[[Version], bool]) -> None:
        with self.publishing(kind) as staged:
            for name, definition in self.snapshot().tables.items():
                base, folders = self._written(name)
                included = [
                    folder for folder in folders if is_included(Version.parse(folder))
                ]
                df = self._reconciled(name, base, included)
                staged.write(**{name: _table_from_definition(df, definition)})

    def superseded_paths(self) -> list[str]:
        """List paths older than the latest full version, for an external retention job to delete.

        The manifest of the last non-fold version before it is retained, because a restarted stream
        uses its label to detect that the last batch was already committed.
        """
        base_number = self.snapshot().version.number
        folders = [
            f"{name}/{folder}"
            for name in self._folder.names()
            for folder in self._folder.names(name)
            if folder.startswith(f"{VERSION_COLUMN}=")
            and Version.parse(folder).number < base_number
        ]
        superseded = [
            version for version in self.versions() if version.number < base_number
        ]
        retained = [version for version in superseded if version.kind != _FOLD][-1:]
        manifests = [
            f"{_MANIFEST_DIR}/{v.name}" for v in superseded if v not in retained
        ]
        return [f"{self.location}/{path}" for path in folders + manifests]

    def _next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def _live(self) -> tuple[Snapshot, list[Version]]:
        """Return the latest full snapshot and the active versions: base, folds, then deltas.

        A delta that raced with a compaction and got the same number is not part of that compaction.
        """
        versions = self.versions()
        if not versions:
            raise VersionNotFoundError(f"nothing has been published at {self.location}")
        base = max(version for version in versions if version.kind == _FULL)
        manifest = json.loads(self._folder.read_text(f"{_MANIFEST_DIR}/{base.name}"))
        snapshot = Snapshot(self.spark, self.location, base, **manifest)
        compacted = [base, *(v for v in versions if v.kind == _FOLD and v > base)]
        recent = [v for v in versions if v.number >= compacted[-1].number]
        return snapshot, [*compacted, *(v for v in recent if v.kind == _DELTA)]

    def _written(self, name: str) -> tuple[Snapshot, list[str]]:
        """Return the latest full snapshot and the table's directories in the active versions."""
        base, active_versions = self._live()
        if name not in base.tables:
            raise VersionNotFoundError(
                f"{self.location} holds {sorted(base.tables)}, not {name}"
            )
        folders = set(self._folder.names(name))
        return base, [
            version.folder for version in active_versions if version.folder in folders
        ]

    def _reconciled(
        self,
        name: str,
        base: Snapshot,
        folders: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge on read. Only deltas are deduplicated; the usually larger base is anti-joined."""
        key = base.tables[name]["key"]
        if key and key == base.tables[name]["partition_by"]:
            key, folders = (), self._newest_partitions(name, folders)
        if not key or len(folders) < 2:
            return row_filter(base.scan(name, folders)).drop(VERSION_COLUMN)
        deltas = [folder for folder in folders if folder != base.version.folder]
        changes = row_filter(base.scan(name, deltas))
        merged = (
            last_per_key(changes, key, [VERSION_COLUMN]) if len(deltas) > 1 else changes
        )
        if len(deltas) < len(folders):
            base_rows = row_filter(base.scan(name, [base.version.folder]))
            merged = join_with_nulls(base_rows, changes, key, "left_anti").unionByName(
                merged
            )
        return merged.drop(VERSION_COLUMN)

    def _newest_partitions(self, name: str, folders: Sequence[str]) -> list[str]:
        latest_paths = {
            partition: f"{folder}/{partition}"
            for folder in folders
            for partition in self._folder.names(f"{name}/{folder}")
            if "=" in partition
        }
        return list(latest_paths.values())
