"""Apply typed changes to stored tables: single batches, backlogs, late-arriving changes and rollbacks."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null
from mirrorhouse.operators import backlog
from mirrorhouse.operators.backlog import BATCH, CHANGE_ID, KIND, is_delete, is_update
from mirrorhouse.operators.grouping import prefilter_by_keys, semi_join, anti_join
from mirrorhouse.operators.images import change_feed, compute_row_deltas
from mirrorhouse.operators.merge import (
    ACTION,
    DELETED,
    audit_counts,
    get_inserted_rows,
    is_modified,
    merge,
    get_surviving_rows,
)
from mirrorhouse.operators.repair import (
    DEDUP_STATUS,
    KEEP,
    select_survivors,
    flag_duplicates,
    repeated_keys,
)
from mirrorhouse.operators.replay import replay
from mirrorhouse.plans.partitions import (
    Partitioning,
    partition_table,
    require_partition_column_in_key,
)
from mirrorhouse.plans.rewrite import Rewrite, read_partitions, split_merge_candidates
from mirrorhouse.session import run_in_parallel
from mirrorhouse.sources.storage import materialize, read_parquet_folders
from mirrorhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Table metadata keys: the last applied batch date, and the number of late-arriving changes per batch date.
LAST_BATCH = "last_batch_date"
LATE_COUNTS = "late_changes_by_batch"

_LATE = "late_changes"
_KNOWN = "known_changes"

# A list of history segments. Each has a ``base`` table version, that version's last batch (``after``), the ``keys``,
# and a ``journal`` mapping each folder of applied changes to the last batch in it that is still valid.
_HISTORY = "batch_history"


def merge_batch(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Merge all ``changes`` into ``target`` as a single batch, regardless of batch date."""
    return merge(
        target,
        changes.filter(is_update()),
        changes.filter(is_delete()),
        keys,
        CHANGE_ID,
        null_safe,
    )


def get_modified_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows modified by ``merge_batch``. Most unaffected rows are filtered out before any shuffle."""
    return merge_batch(prefilter_by_keys(target, changes, keys), changes, keys).filter(
        is_modified()
    )


def preview_counts(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], group_column: str
) -> DataFrame:
    """Count each group's current rows and the rows that a sync would insert, update and delete."""
    modified = get_modified_rows(target, changes, keys).select(
        group_column, ACTION, DELETED
    )
    combined = modified.unionByName(
        target.select(group_column), allowMissingColumns=True
    )
    counts = audit_counts() | {"rows_before": F.count_if(F.isnull(ACTION))}
    return combined.groupBy(group_column).agg(
        *(count.alias(name) for name, count in counts.items())
    )


def sync_batch(
    table: Table, changes: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> Table:
    """Apply ``changes`` as a single batch and publish the table."""
    rewrite = Rewrite(table, changes, keys)
    return rewrite.publish(
        get_surviving_rows(merge_batch(rewrite.rows, changes, keys, null_safe))
    )


def sync_with_feed(
    table: Table, changes: DataFrame, keys: Sequence[str], feed: Table
) -> Table:
    """Like ``sync_batch``, but publish the row images to ``feed`` first, so the sync can always be rolled back."""
    rewrite = Rewrite(table, changes, keys)
    merged = merge_batch(rewrite.rows, changes, keys)
    tasks = [
        partial(rewrite.write, get_surviving_rows(merged)),
        partial(feed.publish, change_feed(merged)),
    ]
    folders, _ = run_in_parallel(table.spark, tasks)
    return rewrite.commit(folders)


def sync_partitions(
    table: Table, changes: DataFrame, keys: Sequence[str], partition_column: str
) -> list[Any]:
    """Apply one batch to a table partitioned by ``partition_column`` and return the rewritten partitions' values.

    Unlike ``sync_batch``, this also skips partitions whose changes are all no-ops.
    """
    require_partition_column_in_key(partition_column, keys)
    partitioning = Partitioning.of(partition_table(table, partition_column))
    get_partitions = partial(partitioning.partitions_of, table=table)
    label = partitioning.label(table)

    # Key columns are enough to find partitions with inserts. Only the remaining ones need a dry-run merge.
    candidates = get_partitions(changes)
    upsert_keys = changes.filter(is_update()).select(*keys)
    modified_partitions = get_partitions(
        get_inserted_rows(read_partitions(table, candidates), upsert_keys, keys)
    )
    if remaining := candidates.keys() - modified_partitions.keys():
        dry_run = merge_batch(
            read_partitions(table, remaining),
            changes.filter(label.isin(remaining)),
            keys,
        )
        modified_partitions |= get_partitions(dry_run.filter(is_modified()))
    if modified_partitions:
        effective_changes = changes.filter(label.isin(list(modified_partitions)))
        rewrite = Rewrite(
            table, effective_changes, keys, partitions=modified_partitions
        )
        rewrite.publish(
            get_surviving_rows(merge_batch(rewrite.rows, effective_changes, keys))
        )
    return list(modified_partitions.values())


def catch_up(
    table: Table, changes: DataFrame, keys: Sequence[str], keep_history: bool = False
) -> Table:
    """Apply all batches newer than the table's last applied batch, as if each had been synced in date order.

    Late-arriving changes for batches that were already applied are passed to ``quarantine_late`` instead.

    With ``keep_history``, the new version also stores a journal of these batches and their base version.
    ``restore`` and ``apply_late_changes`` need nothing else, and it takes no more space than the changes themselves.
    """
    if last_applied := table.notes.get(LAST_BATCH):
        quarantine_late(
            table, changes.filter(F.col(BATCH) <= date.fromisoformat(last_applied))
        )
        changes = changes.filter(F.col(BATCH) > date.fromisoformat(last_applied))
    latest_batch = changes.agg(F.max(BATCH).cast("string")).first()[0]
    if latest_batch is None:
        return table
    rewrite = Rewrite(table, changes, keys)
    folders, journal_folders = run_in_parallel(
        table.spark,
        [
            lambda: rewrite.write(replay(rewrite.rows, changes, keys)),
            lambda: table.write(changes if keep_history else changes.select(CHANGE_ID)),
        ],
    )
    journal = dict.fromkeys(journal_folders.values(), latest_batch)
    segment = {
        "after": last_applied,
        "base": table.version,
        "journal": journal,
        "keys": list(keys),
    }
    history = [*table.notes.get(_HISTORY, []), segment] if keep_history else []
    known_folders = [*table.notes.get(_KNOWN, []), *journal]
    return rewrite.commit(
        folders, **{LAST_BATCH: latest_batch, _HISTORY: history, _KNOWN: known_folders}
    )


def quarantine_late(table: Table, changes: DataFrame) -> Table:
    """Quarantine unseen ``changes`` for ``apply_late_changes`` and record their counts in the table metadata."""
    known_ids = read_parquet_folders(
        table.spark, table.notes.get(_KNOWN, []), changes.select(CHANGE_ID).schema
    )
    late = (
        changes.filter(is_update() | is_delete())
        .join(known_ids, CHANGE_ID, "left_anti")
        .select(*changes.columns)
    )
    folders = list(table.write(late).values())
    batch_counts = (
        read_parquet_folders(table.spark, folders, late.schema)
        .groupBy(F.col(BATCH).cast("string"))
        .count()
    )
    if not (counts := Counter(dict(batch_counts.collect()))):
        return table
    log.warning(
        "%d changes to %s came after their batch, and wait to be absorbed",
        counts.total(),
        table.root,
    )
    metadata = {
        name: [*table.notes.get(name, []), *folders] for name in (_LATE, _KNOWN)
    }
    return table.commit(
        **metadata, **{LATE_COUNTS: counts + Counter(table.notes.get(LATE_COUNTS))}
    )


def late_changes(table: Table) -> DataFrame | None:
    """Return the quarantined late changes, or None if there are none."""
    return (
        table.spark.read.parquet(*table.notes[_LATE])
        if table.notes.get(_LATE)
        else None
    )


def apply_late_changes(table: Table, keys: Sequence[str], corrections: Table) -> Table:
    """Apply quarantined changes as if each had arrived with its original batch.

    Only the affected keys are replayed from the stored history, so newer changes take precedence. Rows whose
    occurrence count changes are written to ``corrections`` with their ``row_delta``. The table is committed last,
    clearing the quarantine in the same commit, so reruns are idempotent.
    """
    if (late := late_changes(table)) is None:
        corrections.create(compute_row_deltas(table.read(), table.read()).schema)
        return table
    late_batches = table.notes[LATE_COUNTS]
    last_applied = table.notes.get(LAST_BATCH)
    current_segment = {
        "after": last_applied,
        "base": table.version,
        "journal": {},
        "keys": list(keys),
    }
    segments = [*table.notes.get(_HISTORY, []), current_segment]
    history = [
        segment for segment in segments if (segment["after"] or "") < min(late_batches)
    ]
    if not history:
        raise ValueError(
            f"the history of {table.root} does not reach back to {min(late_batches)}"
        )
    journal = {
        path: cutoff
        for segment in segments[len(history) - 1 :]
        for path, cutoff in segment["journal"].items()
    }
    journal |= dict.fromkeys(table.notes[_LATE], max(late_batches))

    base = Table(table.spark, table.root, history[-1]["base"]).read()
    replay_changes = semi_join(_read_journal(table, journal), late, keys).unionByName(
        late.filter(has_null(keys))
    )
    corrected = materialize(
        replay(materialize(semi_join(base, late, keys), "base"), replay_changes, keys),
        "corrected",
    )
    rewrite = Rewrite(table, late, keys)
    deltas = compute_row_deltas(semi_join(rewrite.rows, late, keys), corrected)
    rows = anti_join(rewrite.rows, late, keys).union(corrected)
    folders, written = run_in_parallel(
        table.spark, [partial(rewrite.write, rows), partial(corrections.write, deltas)]
    )
    # Label the deltas with the version they correct, so retrying an interrupted run does not duplicate them.
    corrections.commit(
        corrections.folders | {f"version {table.version}": written.popitem()[1]},
        deltas.schema,
    )
    history[-1] = history[-1] | {"journal": journal}
    metadata = {
        LAST_BATCH: max(last_applied or "", *late_batches),
        _HISTORY: history,
        _LATE: [],
        LATE_COUNTS: {},
    }
    return rewrite.commit(folders, **metadata)


def restore(table: Table, batch_date: date) -> Table:
    """Restore the table to its state as of ``batch_date``, using only its stored history.

    Later batches are discarded, including their quarantined changes, so corrected batches can replace them.
    """
    as_of = batch_date.isoformat()
    if as_of >= table.notes.get(LAST_BATCH, as_of):
        return table
    history = [
        segment
        for segment in table.notes[_HISTORY]
        if (segment["after"] or as_of) <= as_of
    ]
    if not history:
        raise ValueError(f"the history of {table.root} does not reach back to {as_of}")
    segment = history.pop()
    journal = {path: min(cutoff, as_of) for path, cutoff in segment["journal"].items()}
    metadata = {
        LAST_BATCH: as_of,
        _HISTORY: [*history, segment | {"journal": journal}],
        _LATE: [],
    }
    metadata[LATE_COUNTS] = {
        day: count
        for day, count in table.notes.get(LATE_COUNTS, {}).items()
        if day <= as_of
    }
    if metadata[LATE_COUNTS]:
        metadata[_LATE] = list(
            table.write(late_changes(table).filter(F.col(BATCH) <= batch_date)).values()
        )
    base = Table(table.spark, table.root, segment["base"]).read()
    return table.publish(
        replay(base, _read_journal(table, journal), segment["keys"]), **metadata
    )


def compact_backlog(
    changes: DataFrame, keys: Sequence[str], output: Table, quarantine: Table
) -> Table:
    """Publish one net change per key, with updates and deletes in separate folders. Quarantine unmatchable changes."""
    compacted = backlog.compact_changes(changes, keys)
    invalid_changes = changes.filter(~backlog.is_applicable(keys))
    folders, _ = run_in_parallel(
        output.spark,
        [
            partial(output.write_split, compacted, F.col(KIND)),
            partial(quarantine.publish, invalid_changes),
        ],
    )
    return output.commit(folders, compacted.schema)


def dedupe_table(
    table: Table,
    quarantine: Table,
    keys: Sequence[str],
    priority_columns: Sequence[str],
) -> Table:
    """Deduplicate the table by key, moving duplicates and rows with a null key to ``quarantine``.

    Both outputs are written in one pass, and the quarantine is committed first so a failure cannot lose rows.
    """
    if not table.folders:
        return table
    row_position = F.struct("_metadata.file_path", "_metadata.row_index")
    # Materialize both intermediate results so Spark sees their actual, usually small, size and avoids a table shuffle.
    duplicate_keys = materialize(repeated_keys(table.read(), keys), "repeated")
    candidates, unchanged_folders = split_merge_candidates(
        table, table.read(), duplicate_keys, keys
    )
    if not candidates.inputFiles():
        return table
    survivors = materialize(
        select_survivors(candidates, duplicate_keys, priority_columns, row_position),
        "winners",
    )
    flagged = flag_duplicates(candidates, survivors, keys, row_position)
    folders = table.write_split(flagged, F.col(DEDUP_STATUS), table.schema.names)
    # Label removed rows with their source version, so retrying an interrupted run does not quarantine them twice.
    removed = {
        f"{status} of version {table.version}": folder
        for status, folder in folders.items()
        if status != KEEP
    }
    quarantine.commit(quarantine.folders | removed, table.schema)
    return table.commit(
        unchanged_folders
        | {status: folder for status, folder in folders.items() if status == KEEP}
    )


def _read_journal(table: Table, journal: dict[str, str]) -> DataFrame:
    dfs = (
        table.spark.read.parquet(path).filter(F.col(BATCH) <= cutoff)
        for path, cutoff in journal.items()
    )
    return reduce(DataFrame.unionByName, dfs)
