"""Warehouse tables stored as plain Parquet with atomic, versioned commits.

Overwriting a Parquet folder destroys the version that a sync is still reading. Rows are therefore always written
to a new folder, and a small versioned manifest lists the folders that make up the table. The manifest also holds
job metadata (``notes``), such as the last batch applied, so that data and progress are always consistent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mirrorhouse.sources import storage

_PART = "_part"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


class Table:
    """A table handle, opened at the given version (default: latest) and advanced by each of its own commits.

    ``folders`` maps a label to a folder of Parquet files. In a partitioned table the label identifies a
    partition; otherwise it is just a unique folder identifier.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = 0
        self.schema = StructType()
        self.folders: dict[str, str] = {}
        self.notes: dict[str, Any] = {}
        names = (
            [_version_file_name(version)]
            if version
            else storage.list_names(spark, root)
        )
        if manifest_name := max(
            (name for name in names if name.endswith(".json")), default=None
        ):
            self._load(storage.read_text_file(spark, f"{root}/{manifest_name}"))

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version > 0

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``labels``. Later commits do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.root}")
        paths = [
            path
            for label, path in self.folders.items()
            if labels is None or label in labels
        ]
        return storage.read_parquet_folders(self.spark, paths, self.schema)

    def row_count(self) -> int:
        """Return the number of rows, or 0 if the table does not exist yet."""
        return self.read().count() if self.folders else 0

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        return self if self.exists else self.commit({}, schema)

    def adopt(self, path: str, schema: StructType) -> Table:
        """Register existing Parquet data as the table's contents. The data is never copied or modified."""
        return self.commit({"adopted": storage.full_uri(self.spark, path)}, schema)

    def publish(self, rows: DataFrame, **notes: Any) -> Table:
        """Replace the table's rows. ``rows`` may be derived from the table itself."""
        return self.commit(self.write(rows), rows.schema, **notes)

    def append(self, rows: DataFrame, **notes: Any) -> Table:
        """Append rows without rewriting existing files."""
        if not self.exists:
            return self.publish(rows, **notes)
        return self.commit(self.folders | self.write(rows.to(self.schema)), **notes)

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder, which is invisible to readers until it is passed to ``commit``."""
        label, folder = self._new_folder()
        rows.write.parquet(folder)
        return {label: folder}

    def write_split(
        self, rows: DataFrame, label: Column, columns: Sequence[str] = ("*",)
    ) -> dict[str, str]:
        """Like ``write``, but partition by ``label`` in a single pass. Label values must be short and path-safe."""
        _, folder = self._new_folder()
        rows.select(*columns, label.alias(_PART)).write.partitionBy(_PART).parquet(
            folder
        )
        partitions = [
            name
            for name in storage.list_names(self.spark, folder)
            if name.startswith(f"{_PART}=")
        ]
        return {
            name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in partitions
        }

    def commit(
        self,
        folders: Mapping[str, str] | None = None,
        schema: StructType | None = None,
        **notes: Any,
    ) -> Table:
        """Atomically commit the next version. Anything not specified carries over from the current version."""
        manifest = {
            "version": self.version + 1,
            "schema": (self.schema if schema is None else schema)
            .toNullable()
            .jsonValue(),
            "folders": dict(self.folders if folders is None else folders),
            "notes": self.notes | notes,
        }
        manifest_json = json.dumps(manifest)
        try:
            storage.create_file_atomically(
                self.spark,
                f"{self.root}/{_version_file_name(self.version + 1)}",
                manifest_json,
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {self.version}"
            ) from error
        self._load(manifest_json)
        return self

    def _new_folder(self) -> tuple[str, str]:
        label = f"rows-{uuid.uuid4().hex}"
        return label, storage.full_uri(self.spark, f"{self.root}/{label}")

    def _load(self, manifest_json: str) -> None:
        manifest = json.loads(manifest_json)
        self.version = manifest["version"]
        self.folders = manifest["folders"]
        self.notes = manifest["notes"]
        self.schema = StructType.fromJson(manifest["schema"])


def _version_file_name(version: int) -> str:
    return f"version-{version:010d}.json"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse namespace containing tables, their staging area, and related logs and reports."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> Table:
        """Open the replica of a source table."""
        return Table(self.spark, self._path("tables", name))

    def table_names(self) -> list[str]:
        """List the names of the tables that have a committed version."""
        names = map(unquote, storage.list_names(self.spark, f"{self.root}/tables"))
        return [name for name in names if self.table(name).exists]

    def log(self, name: str) -> Table:
        """Open an operational log table, such as an audit trail or a quarantine."""
        return Table(self.spark, self._path("logs", name))

    def stage(self, drop_name: str, table_name: str) -> str:
        """Return the staging path for one table's files from one drop. It is isolated from jobs on other tables."""
        return self._path("stage", drop_name, table_name)

    def _path(self, category: str, *names: str) -> str:
        # Names can come from file names, so escape them to prevent path traversal.
        if not all(names):
            raise ValueError("a name cannot be empty")
        segments = [
            quote(name, safe="") if name.strip(".") else name.replace(".", "%2E")
            for name in names
        ]
        return "/".join([self.root, category, *segments])
