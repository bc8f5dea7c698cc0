"""Tests for bulk loads and extracts using files on disk. The malformed records are synthetic."""

from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType

from mirrorhouse.functions.delimited import LOAD_FILE
from mirrorhouse.operators.counts import AuditColumns
from mirrorhouse.plans import extract, load
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.drops import FileDrop
from mirrorhouse.sources.tables import Table
from mirrorhouse.streaming.folders import load_arriving_files
from tests.support import to_multiset

EDITED_SCHEMA = (
    "v string, k int, src_sys_id string, data_origin string, updated_at timestamp_ntz"
)


@pytest.fixture
def folder(tmp_path, warehouse):
    warehouse.table("T").create(StructType.fromDDL("k int, v string"))
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def run_load(spark, folder, warehouse, **options):
    return load.load_csv(
        FileDrop(spark, str(folder)),
        warehouse.table("T"),
        warehouse.stage("landing", "T"),
        **options,
    )


def run_stream(spark, folder, warehouse):
    stage = warehouse.stage("landing", "T")
    load_arriving_files(
        FileDrop(spark, str(folder)), warehouse.table("T"), stage
    ).awaitTermination()


def read_sorted_text(folder):
    return "".join(
        sorted(
            line
            for part_file in folder.glob("part-*")
            for line in part_file.read_text().splitlines(True)
        )
    )


@pytest.mark.parametrize("run", [run_load, run_stream])
def test_incremental_load_ingests_each_valid_file_once(spark, folder, warehouse, run):
    (folder / "a.csv").write_text('0,lost as a header\n1,"x,\n""y"""\n')
    (folder / "bad.csv").write_text("k,v\n2,fine\nx,bad\n")
    (folder / "header.csv").write_text("k,v\n")
    run(spark, folder, warehouse)
    (folder / "copy.csv").write_text((folder / "a.csv").read_text())
    run(spark, folder, warehouse)
    version = warehouse.table("T").version
    run(spark, folder, warehouse)

    table = warehouse.table("T")
    assert to_multiset(table.read()) == to_multiset([(1, 'x,\n"y"')] * 2)
    assert to_multiset(load.get_rejected_files(table)) == to_multiset([("bad.csv",)])
    assert table.folders == Table(spark, table.root, version).folders


def test_unclosed_quote_rejects_only_its_own_file(
    spark, folder, warehouse, either_reader
):
    (folder / "bad.csv").write_text('k,v\n1,"open\n' + "2,swallowed\n" * 500)
    (folder / "good.csv").write_text("k,v\n" + "3,fine\n" * 500)
    report_df = run_load(spark, folder, warehouse)
    assert to_multiset(report_df) == to_multiset(
        [("bad.csv", 1, 1, False, False), ("good.csv", 500, 0, True, True)]
    )
    assert to_multiset(warehouse.table("T").read()) == {(3, "fine"): 500}


def test_crlf_terminator_is_opt_in_and_applies_only_outside_quotes(
    spark, folder, warehouse, either_reader
):
    (folder / "a.csv").write_bytes(
        b'k,v\r\n1,bare\r\n2,"two\r\nlines\r"\r\n3,unix\n4,\r\n'
    )
    assert not run_load(spark, folder, warehouse).first().accepted
    run_load(spark, folder, warehouse, dialect=replace(LOAD_FILE, crlf=True))
    assert to_multiset(warehouse.table("T").read()) == to_multiset(
        [(1, "bare"), (2, "two\r\nlines\r"), (3, "unix"), (4, None)]
    )


def test_reload_changed_loads_new_content_and_skips_previously_loaded_content(
    spark, folder, warehouse
):
    deliveries = [
        ("1,a\n2,b", True),
        ("1,a\n2,b", False),
        ("2,b\n1,a", True),
        ("1,a\n2,b", False),
        ("x,bad", False),
    ]
    for records, is_loaded in deliveries:
        (folder / "a.csv").write_text(f"k,v\n{records}\n")
        assert [
            row.loaded
            for row in run_load(spark, folder, warehouse, reload_changed=True).collect()
        ] == [is_loaded]
    assert to_multiset(warehouse.table("T").read()) == {(1, "a"): 2, (2, "b"): 2}
    assert to_multiset(load.get_rejected_files(warehouse.table("T"))) == {("a.csv",): 1}


def test_batched_load_processes_every_file(spark, folder, warehouse, monkeypatch):
    monkeypatch.setattr(load, "FILES_PER_STEP", 2)
    for key in "12x4":
        (folder / f"{key}.csv").write_text(f"k,v\n{key},a\n")
    report_df = run_load(spark, folder, warehouse).select("file_name", "accepted")
    assert to_multiset(report_df) == to_multiset(
        (f"{key}.csv", key != "x") for key in "12x4"
    )
    assert to_multiset(warehouse.table("T").read()) == to_multiset(
        [(1, "a"), (2, "a"), (4, "a")]
    )


def test_rejected_file_loads_after_being_fixed(spark, folder, warehouse):
    for text, accepted in (
        ("k,v\nx,a\n", [False]),
        ("k,v\n1,a\n", [True]),
        ("k,v\n2,b\n", []),
    ):
        (folder / "a.csv").write_text(text)
        assert [
            row.accepted for row in run_load(spark, folder, warehouse).collect()
        ] == accepted
    assert to_multiset(warehouse.table("T").read()) == to_multiset([(1, "a")])
    assert load.get_rejected_files(warehouse.table("T")).count() == 0


@pytest.mark.parametrize("run", [run_load, run_stream])
@pytest.mark.parametrize("published", [False, True])
def test_load_is_exactly_once_with_crash_before_or_after_commit(
    spark, folder, warehouse, monkeypatch, run, published
):
    (folder / "a.csv").write_text("k,v\n1,a\n")
    original_commit = Table.commit

    def failing_commit(*args, **kwargs):
        if published:
            original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Table, "commit", failing_commit)
        run(spark, folder, warehouse)
    run(spark, folder, warehouse)
    assert to_multiset(warehouse.table("T").read()) == to_multiset([(1, "a")])


@pytest.mark.parametrize("width", [1, 2])
def test_bootstrap_round_trips_special_characters(spark, warehouse, tmp_path, width):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a",\n\r\\ \t\0#\N{BOM}', repeat=length)
    ]
    texts.append("".join(texts) * 20)
    source_df = create_local_dataframe(
        spark,
        [[text] * width for text in texts],
        ", ".join(["a string", "b string"][:width]),
    )
    table = load.bootstrap(
        source_df,
        "T",
        source_df.schema,
        warehouse.table("T"),
        str(tmp_path / "exports"),
    )
    assert to_multiset(table.read()) == to_multiset(
        [text or None] * width for text in texts
    )


def test_bootstrap_is_not_published_on_row_count_mismatch(spark, warehouse, tmp_path):
    narrow_schema = StructType.fromDDL("id decimal(1,0)")
    with pytest.raises(load.CountMismatchError, match="12 rows, but 10"):
        load.bootstrap(
            spark.range(12),
            "T",
            narrow_schema,
            warehouse.table("T"),
            str(tmp_path / "exports"),
        )
    assert warehouse.table("T").row_count() == 0


def test_extract_advances_watermark_only_after_both_files_are_written(
    spark, warehouse, tmp_path, monkeypatch
):
    def build_change(k, operation, hour, source_system="CS"):
        return (
            f"v{k}",
            k,
            source_system,
            operation,
            hour and datetime(2024, 3, 10, hour, 30),
        )

    def run_extract(*changes):
        source_df = create_local_dataframe(spark, changes, EDITED_SCHEMA)
        target_df = create_local_dataframe(
            spark, [build_change(1, "I", 1)], EDITED_SCHEMA
        )
        watermark_log = warehouse.log("mark")
        extract.extract_since_watermark(
            source_df,
            target_df,
            "T",
            ["k"],
            str(tmp_path / "drop"),
            watermark_log,
            AuditColumns(),
        )
        return [
            read_sorted_text(tmp_path / "drop" / f"T_{kind}.csv")
            for kind in ("Update", "Delete")
        ]

    excluded_changes = [
        build_change(1, "U", 1),
        build_change(4, None, 4),
        build_change(5, "U", 5, "HR"),
        build_change(6, "U", None),
    ]
    changes = [build_change(2, "U", 2), build_change(3, "D", 3), *excluded_changes]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(extract, "write_change_files", lambda *_: 1 / 0)
        run_extract(*changes)
    assert run_extract(*changes) == [
        '2\t"v2"\t"CS"\t"U"\t"2024-03-10 02:30:00"\n',
        "3\n",
    ]
    assert run_extract(*changes, build_change(7, "D", 4)) == ["", "7\n"]
    assert run_extract(*changes) == ["", ""]
    assert warehouse.log("mark").notes == {"mark": "2024-03-10 04:30:00"}
