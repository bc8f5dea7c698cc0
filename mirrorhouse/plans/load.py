"""Bulk loads: append whole files to a table, and run the initial load of a source table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorhouse.functions.delimited import EXPORT_FILE, LOAD_FILE, Dialect
from mirrorhouse.operators import parsing
from mirrorhouse.session import WriteMetrics, run_in_parallel, create_local_dataframe
from mirrorhouse.sources.drops import Drop
from mirrorhouse.sources.export import export_csv, read_export_fields
from mirrorhouse.sources.stage import read_stage, validate_record_count, stage_files
from mirrorhouse.sources.storage import materialize, read_parquet_folders
from mirrorhouse.sources.tables import Table

# Larger loads are committed in batches of this size, so a restart can resume from the last commit.
FILES_PER_STEP = 10_000

_VERDICTS = (
    "file_name string, header_id bigint, data_records bigint, bad_records bigint, accepted boolean, loaded boolean, "
    "signature bigint, content bigint, step int"
)
_REPORTED = ["file_name", "data_records", "bad_records", "accepted", "loaded"]
_HISTORY = "load_history"
_RECORD_HASH = "_record_hash"


class CountMismatchError(RuntimeError):
    """Raised when the loaded row count does not match the source row count."""


def load_csv(
    drop: Drop,
    table: Table,
    stage: str,
    dialect: Dialect = LOAD_FILE,
    files: DataFrame | None = None,
    file_column: str | None = None,
    reload_changed: bool = False,
    tags: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Append the drop's files to ``table``, mapping fields by position. Return the result for each file attempted.

    A single malformed record rejects the whole file. Files are tracked by name: previously loaded files are skipped
    without being read, and rejected files are retried. Results and rows are committed atomically, so an interruption
    cannot leave them inconsistent.

    With ``reload_changed``, a redelivered file is read again. It is ``accepted`` as usual, but only ``loaded`` if
    the same content has never been loaded under that name. Existing rows are always retained.

    ``files`` restricts the load to its ``file_name`` values. ``file_column`` names a table column populated with
    the file name instead of a field, and ``tags`` sets other columns to constants, such as a run ID.
    """
    candidate_files = (
        drop.files()
        if files is None
        else drop.files().join(files, "file_name", "left_semi")
    )
    join_keys = ["file_name", "signature"] if reload_changed else ["file_name"]
    pending_files = candidate_files.join(
        _read_load_history(table).filter("accepted"), join_keys, "left_anti"
    )
    metadata_columns = {name: F.lit(value) for name, value in (tags or {}).items()}
    if file_column:
        metadata_columns[file_column] = F.col(parsing.FILE)
    file_schema = StructType(
        [column for column in table.schema if column.name not in metadata_columns]
    )
    first_step = len(table.notes.get(_HISTORY, []))
    for signatures in _iter_file_batches(
        pending_files.select("file_name", "signature")
    ):
        staged = stage_files(drop.records(dialect, signatures), stage, dialect)
        records = parsing.parse_records(
            read_stage(table.spark, stage, dialect), file_schema, dialect
        )
        parsed, counts = materialize_parsed(
            records.withColumn(_RECORD_HASH, F.xxhash64(parsing.RECORD, parsing.TEXT))
        )
        validate_record_count(stage, staged, counts["records"])
        _append_accepted(
            parsed.withColumns(metadata_columns), signatures, table, dialect
        )
    return _read_load_history(table, first_step).select(*_REPORTED)


def load_history(table: Table) -> DataFrame:
    """Return the per-file results of all loads into ``table``."""
    return _read_load_history(table).select(*_REPORTED)


def get_rejected_files(table: Table) -> DataFrame:
    """Return the files that were rejected on their latest load attempt."""
    latest_status = (
        _read_load_history(table)
        .groupBy("file_name")
        .agg(F.max_by("accepted", "step").alias("accepted"))
    )
    return latest_status.filter("NOT accepted").select("file_name")


def accept_all_or_none(parsed: DataFrame) -> DataFrame:
    """Return all parsed records, or an empty DataFrame if any is malformed. Every field is validated eagerly."""
    rows, counts = materialize_parsed(parsed)
    return rows.limit(0) if counts["bad"] else rows


def materialize_parsed(parsed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``parsed`` to Parquet and count all ``records`` and ``bad`` ones. Only bad records keep raw text."""
    metrics = WriteMetrics(records=F.count("*"), bad=F.count(parsing.REASON))
    pruned = parsed.withColumn(
        parsing.TEXT, F.when(F.isnotnull(parsing.REASON), F.col(parsing.TEXT))
    )
    return materialize(metrics.watch(pruned), "parsed"), metrics.counts()


def bootstrap(
    source: DataFrame,
    table_name: str,
    schema: StructType,
    table: Table,
    export_folder: str,
) -> Table:
    """Create ``table`` with ``schema``, export ``source`` and load the export.

    The rows are committed only if their count matches the source. Otherwise the table stays empty.
    """
    spark = table.spark
    table.create(schema)
    _, source_count = run_in_parallel(
        spark,
        [
            lambda: export_csv(source.select(*schema.names), table_name, export_folder),
            source.count,
        ],
    )
    raw_df = read_export_fields(spark, table_name, export_folder, schema.names)
    values, parse_error = parsing.bind_fields(
        [raw_df[name] for name in schema.names], schema, EXPORT_FILE
    )
    metrics = WriteMetrics(records=F.count("*"), bad=F.count("_misfit"))
    folders = table.write(
        metrics.watch(raw_df.select(*values, parse_error.alias("_misfit"))).drop(
            "_misfit"
        )
    )
    counts = metrics.counts()
    if counts["bad"] or counts["records"] != source_count:
        raise CountMismatchError(
            f"{table_name} has {source_count} rows, but {counts['records'] - counts['bad']} could be loaded"
        )
    return table.commit(folders, schema)


def _iter_file_batches(files: DataFrame) -> Iterator[dict[str, int]]:
    """Yield ``{file_name: signature}`` batches of up to ``FILES_PER_STEP`` files, ordered by name."""
    remaining = files
    while signatures := dict(remaining.sort("file_name").take(FILES_PER_STEP)):
        yield signatures
        if len(signatures) < FILES_PER_STEP:
            return
        remaining = files.filter(F.col("file_name") > max(signatures))


def _append_accepted(
    parsed: DataFrame, signatures: Mapping[str, int], table: Table, dialect: Dialect
) -> None:
    history = table.notes.get(_HISTORY, [])
    signatures_df = create_local_dataframe(
        table.spark, list(signatures.items()), "file_name string, signature bigint"
    )
    loaded = (
        _read_load_history(table)
        .filter("loaded")
        .select("file_name", "content", F.col("step").alias("loaded_in"))
    )
    file_results = (
        parsing.summarize_file_validation(
            parsed, dialect.header, F.bit_xor(_RECORD_HASH).alias("content")
        )
        .join(signatures_df, "file_name", "left")
        .join(loaded, ["file_name", "content"], "left")
        .withColumns(
            {
                "loaded": F.col("accepted") & F.isnull("loaded_in"),
                "step": F.lit(len(history)),
            }
        )
    )
    metrics = WriteMetrics(rows=F.sum(F.when(F.col("loaded"), F.col("data_records"))))
    result_folders = list(table.write(metrics.watch(file_results)).values())
    rows = parsing.skip_bad_files(
        parsed,
        read_parquet_folders(table.spark, result_folders, _VERDICTS).filter("loaded"),
    )
    new_folders = table.write(rows.to(table.schema)) if metrics.counts()["rows"] else {}
    table.commit(table.folders | new_folders, **{_HISTORY: history + result_folders})


def _read_load_history(table: Table, first_step: int = 0) -> DataFrame:
    return read_parquet_folders(
        table.spark, table.notes.get(_HISTORY, [])[first_step:], _VERDICTS
    )
