"""Partition large tables by key, one folder per partition, so changes rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.sources.tables import Table

# Capped because each partition adds an entry to the table's version file.
MOST_PARTITIONS = 50_000

_NOTE = "partitioning"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: a low-cardinality ``column``, such as a term, plus ``buckets`` hash buckets of other keys."""

    column: str
    bucket_keys: tuple[str, ...] = ()
    buckets: int = 1

    @classmethod
    def of(cls, table: Table) -> Partitioning | None:
        """Return the table's partitioning, or None if unset or a write with another layout changed the labels."""
        spec = table.notes.get(_NOTE)
        if spec is None or spec["labels"] != sorted(table.folders):
            return None
        return cls(spec["column"], tuple(spec["bucket_keys"]), spec["buckets"])

    def as_note(self, labels: Collection[str]) -> dict[str, Any]:
        """Serialize the spec and its folder ``labels`` as a table metadata entry."""
        return {_NOTE: asdict(self) | {"labels": sorted(labels)}}

    def follows(self, keys: Sequence[str]) -> bool:
        """Return whether ``keys`` determine the partition, so updates cannot move rows between partitions."""
        return {self.column, *self.bucket_keys} <= set(keys)

    def label(self, table: Table) -> Column:
        """Build the folder label, hashing all but short codes so null, empty and case variants stay distinct."""
        columns = self.column, *self.bucket_keys
        value, *hash_keys = (
            F.col(name).try_cast(table.schema[name].dataType) for name in columns
        )
        text = value.cast("string")
        name = (
            F.when(text.isNull(), "null-value")
            .when(text.rlike(r"\A[0-9A-Z]{1,24}\z"), text)
            .otherwise(F.md5(text))
        )
        return (
            F.concat_ws("-", name, F.pmod(F.xxhash64(*hash_keys), F.lit(self.buckets)))
            if self.buckets > 1
            else name
        )

    def partitions_of(self, rows: DataFrame, table: Table) -> dict[str, Any]:
        """Map the label of each partition that ``rows`` belong to, to its partition column value."""
        partitions = (
            rows.select(self.label(table), self.column)
            .distinct()
            .take(MOST_PARTITIONS + 1)
        )
        if len(partitions) > MOST_PARTITIONS:
            raise ValueError(
                f"{self.column} gives more than {MOST_PARTITIONS} partitions; choose a coarser column"
            )
        return dict(partitions)

    def write(self, rows: DataFrame, table: Table) -> dict[str, str]:
        """Write ``rows`` to a new folder per partition. Large partitions are written by multiple tasks.

        Rows are shuffled only when a table is first bucketed, as every task would otherwise write to every bucket.
        """
        if self.buckets > 1 and self != Partitioning.of(table):
            rows = (
                rows.withColumn("_label", self.label(table))
                .hint("rebalance", "_label")
                .drop("_label")
            )
        return table.write_split(rows, self.label(table))


def partition_table(table: Table, column: str) -> Table:
    """Partition the table by ``column`` if it is not already. Subsequent syncs preserve the partitioning."""
    partitioning = Partitioning(column)
    if Partitioning.of(table) == partitioning:
        return table
    partitioning.partitions_of(table.read(), table)
    folders = partitioning.write(table.read(), table)
    return table.commit(folders, **partitioning.as_note(folders))


def require_partition_column_in_key(column: str, keys: Sequence[str]) -> None:
    """Raise if the partition column is not part of the key, since updates could then move rows between partitions."""
    if column not in keys:
        raise ValueError(
            f"{column} is not part of the key, so the table cannot be synced by partition"
        )
