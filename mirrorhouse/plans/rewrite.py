"""Rewrite the rows for a subset of keys in a large table with minimal I/O and shuffling.

* Partitions without changes are pruned and keep their existing files.
* The remaining rows are scanned once. If the changes are too large to broadcast, a Bloom filter of their keys splits
  the rows during that scan: definite non-matches go straight to the next version, and only the candidates are joined.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null
from mirrorhouse.operators.bloom import MAY_MATCH
from mirrorhouse.operators.grouping import with_may_match
from mirrorhouse.plans.partitions import Partitioning
from mirrorhouse.session import fits_broadcast
from mirrorhouse.sources.storage import read_parquet_folders
from mirrorhouse.sources.tables import Table

_CANDIDATES = "candidates"
_UNMATCHED = "-unmatched"


class Rewrite:
    """A partial rewrite of a table.

    ``rows`` holds every table row whose key appears in ``changes_df``, and possibly others. The written data replaces
    all of ``rows``. The table keeps its current partitioning unless ``partitioning`` is given. ``partitions``
    overrides which partitions are read; by default they are derived from the changes.
    """

    def __init__(
        self,
        table: Table,
        changes_df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        current_partitioning = Partitioning.of(table)
        self.table = table
        self._partitioning = partitioning or current_partitioning
        self._others: dict[str, str] = {}
        if (
            current_partitioning
            and current_partitioning == self._partitioning
            and current_partitioning.follows(keys)
        ):
            affected = (
                current_partitioning.partitions_of(changes_df, table)
                if partitions is None
                else partitions
            )
            self._others = {
                label: path
                for label, path in table.folders.items()
                if _partition_from_label(label) not in affected
            }
        self.rows = table.read(table.folders.keys() - self._others.keys())
        if current_partitioning == self._partitioning:
            self.rows, unmatched_folders = split_merge_candidates(
                table, self.rows, changes_df, keys, current_partitioning
            )
            self._others |= unmatched_folders

    def other_rows(self) -> int:
        """Count the table rows that are not included in ``rows``."""
        return (
            read_parquet_folders(
                self.table.spark, self._others.values(), self.table.schema
            ).count()
            if self._others
            else 0
        )

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Write the replacement rows, including any extra columns, and return all folders of the next version."""
        fields_to_cast = [
            field
            for field in self.table.schema
            if field.dataType != rows.schema[field.name].dataType
        ]
        rows = rows.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in fields_to_cast
            }
        )
        new_folders = (
            self._partitioning.write(rows, self.table)
            if self._partitioning
            else self.table.write(rows)
        )
        return self._others | new_folders

    def commit(self, folders: Mapping[str, str], **notes: Any) -> Table:
        """Commit the folders returned by ``write`` as a new table version."""
        if self._partitioning:
            notes |= self._partitioning.as_note(folders)
        return self.table.commit(folders, **notes)

    def publish(self, rows: DataFrame, **notes: Any) -> Table:
        """Write the replacement rows and commit the new table version."""
        return self.commit(self.write(rows), **notes)


def split_merge_candidates(
    table: Table,
    rows: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    partitioning: Partitioning | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the merge candidates in ``rows`` and the new folders that the remaining rows were written to.

    A row is a candidate if its key may appear in ``changes_df`` or contains a null. If splitting would not reduce
    shuffling, all rows are returned unchanged.
    """
    probed_df = (
        None
        if fits_broadcast(changes_df)
        else with_may_match(rows, changes_df.select(*keys), keys)
    )
    if probed_df is None:
        return rows, {}
    partition = partitioning.label(table) if partitioning else F.lit("rows")
    label = F.when(F.col(MAY_MATCH) | has_null(keys), _CANDIDATES).otherwise(
        F.concat(partition, F.lit(_UNMATCHED))
    )
    folders = table.write_split(probed_df, label, table.schema.names)
    candidate_paths = [folders.pop(_CANDIDATES)] if _CANDIDATES in folders else []
    return read_parquet_folders(table.spark, candidate_paths, table.schema), folders


def read_partitions(table: Table, partitions: Collection[str]) -> DataFrame:
    """Read the given partitions of a partitioned table."""
    return table.read(
        {label for label in table.folders if _partition_from_label(label) in partitions}
    )


def _partition_from_label(label: str) -> str:
    return label.removesuffix(_UNMATCHED)
