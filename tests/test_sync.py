"""Tests for syncing tables from real files in a drop folder. The malformed records are synthetic."""

import gzip
import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.types import StructType

from mirrorhouse.functions.delimited import CHANGE_FILE, EXTRACT_FILE
from mirrorhouse.operators.catalog_checks import find_stale_tables
from mirrorhouse.operators.validation import validate_records
from mirrorhouse.plans import audit, sync
from mirrorhouse.plans.extract import extract_by_comparison
from mirrorhouse.plans.partitions import partition_table
from mirrorhouse.plans.reconcile import describe_warehouse
from mirrorhouse.plans.resync import resync
from mirrorhouse.queries.file_syncs import rows_as_text
from mirrorhouse.session import run_in_parallel, create_local_dataframe
from mirrorhouse.sources.drops import FileDrop
from mirrorhouse.sources.stage import stage_files
from mirrorhouse.streaming.folders import finish_drop, sync_arriving_pairs
from tests.awkward_campus import iso2022cn
from tests.support import to_multiset, build_catalog

PLACE = "city string, kind string, id bigint"


@pytest.fixture
def catalog(spark):
    return build_catalog(
        spark,
        {
            "APP.PLACE": "CITY VARCHAR2, KIND VARCHAR2, ID NUMBER 19 0",
            "APP.LINK": "A VARCHAR2, B VARCHAR2",
            "APP.NOTE": "BODY VARCHAR2",
            "OLD.PLACE": "CITY VARCHAR2",
        },
        [
            ("APP.PLACE", "PLACE_U", "UNIQUE", "ID KIND"),
            ("APP.PLACE", "PLACE_X", "NONUNIQUE", "CITY"),
            ("APP.LINK", "LINK_U", "UNIQUE", "B A"),
            ("OLD.PLACE", "PLACE_X", "UNIQUE", "CITY"),
        ],
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def drop(spark, folder):
    return FileDrop(spark, str(folder))


@pytest.fixture(autouse=True)
def places(spark, warehouse):
    return warehouse.table("PLACE").publish(
        create_local_dataframe(spark, [("Oslo", "H", 1), ("Rome", "H", 7)], PLACE)
    )


def write_csv_files(folder, **contents):
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(iso2022cn(text))


def get_status_by_table(outcomes):
    return {outcome.table_name: outcome.status for outcome in outcomes}


def read_cities(warehouse):
    return sorted(row.city for row in warehouse.table("PLACE").read().collect())


def test_syncs_each_table_on_its_own_merge_key(folder, drop, catalog, warehouse):
    write_csv_files(
        folder, PLACE_Update='007\tH\tfirst\n7\tH\t"中\t""文""\n"\n2\tH\t \n'
    )
    write_csv_files(folder, NOTE_Update="x\n", NOWHERE_Delete="x\n")
    (folder / "PLACE_Delete.csv.gz").write_bytes(
        gzip.compress(b"1\tH\tignored\tfields\n")
    )
    (folder / "LINK_Update.csv").write_text("b\ta")
    (folder / "LINK_Delete.csv.bak").write_text("b\ta\n")

    outcomes = sync.sync_tables(sync.Feed(drop, "APP", stamp=True), catalog, warehouse)

    assert get_status_by_table(outcomes) == {
        "LINK": "synced",
        "NOTE": "no_key",
        "NOWHERE": "no_key",
        "PLACE": "synced",
    }
    assert to_multiset(warehouse.table("PLACE").read()) == to_multiset(
        [('中\t"文"\n', "H", 7), (" ", "H", 2)]
    )
    assert to_multiset(warehouse.table("LINK").read()) == to_multiset([("a", "b")])
    assert re.fullmatch(
        r"Updated at \d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.",
        warehouse.table("PLACE").notes["comment"],
    )
    assert find_stale_tables(describe_warehouse(warehouse, "APP")).count() == 0
    audit_row = (
        audit.audit_log(drop, warehouse).read().filter("table_name = 'PLACE'").first()
    )
    assert tuple(audit_row)[2:7] == (2, 1, 1, 1, 2)
    assert audit_row.staged_files == ["PLACE_Delete.csv", "PLACE_Update.csv"]


def test_syncs_table_with_hundreds_of_columns(spark, folder, drop, warehouse):
    types = ["VARCHAR2", "VARCHAR2", "NUMBER 9 0"] * 200
    columns = ", ".join(
        f"C{position} {data_type}" for position, data_type in enumerate(types)
    )
    sync_args = (
        sync.Feed(drop, "APP"),
        build_catalog(
            spark, {"APP.WIDE": columns}, [("APP.WIDE", "U", "UNIQUE", "C0")]
        ),
    )
    for last_value in (1, 22):
        write_csv_files(folder, WIDE_Update="1\t" * (len(types) - 1) + str(last_value))
        sync.sync_tables(*sync_args, warehouse)
    assert to_multiset(warehouse.table("WIDE").read()) == to_multiset(
        [("1", "1", 1) * 199 + ("1", "1", 22)]
    )


def test_syncs_only_the_named_table(folder, drop, catalog, warehouse):
    write_csv_files(folder, PLACE_Delete="1\tH\n", LINK_Update="b\ta\n")
    feed = sync.Feed(drop, "APP")
    assert sync.sync_named_table(" PLACE ", feed, catalog, warehouse).deleted == 1
    assert sync.sync_named_table("NOTE", feed, catalog, warehouse) is None
    assert warehouse.table_names() == ["PLACE"]
    assert "comment" not in warehouse.table("PLACE").notes


def test_skips_processed_files_but_applies_new_deliveries(
    folder, drop, catalog, warehouse
):
    write_csv_files(folder, PLACE_Update="\tH\tkeyless\n", PLACE_Delete="1\tH\n")
    for _ in range(2):
        sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert (read_cities(warehouse), audit.audit_log(drop, warehouse).row_count()) == (
        ["Rome", "keyless"],
        1,
    )

    write_csv_files(folder, PLACE_Update="1\tH\tback again\n")
    sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert read_cities(warehouse) == ["Rome", "back again", "keyless"]


def test_drop_folders_with_same_name_track_progress_separately(
    spark, tmp_path, catalog, warehouse
):
    folders = [tmp_path / region / "drop" for region in ("east", "west")]
    for folder in folders:
        folder.mkdir(parents=True)
        write_csv_files(folder, PLACE_Update=f"\tH\t{folder.parent.name}\n")
    for folder in folders * 2:
        sync.sync_tables(
            sync.Feed(FileDrop(spark, str(folder)), "APP"), catalog, warehouse
        )
    assert read_cities(warehouse) == ["Oslo", "Rome", "east", "west"]


def test_malformed_record_blocks_update_and_delete_files_until_fixed(
    folder, drop, catalog, warehouse
):
    feed = sync.Feed(drop, "APP", stamp=True, consume=True)
    write_csv_files(
        folder,
        PLACE_Update="2\tH\tBern\n",
        PLACE_Delete="1\tH\nx\tH\n",
        LINK_Update="b\t\n",
    )
    for run_id in ("first", "second"):
        outcomes = sync.sync_tables(feed, catalog, warehouse, run_id=run_id)
        assert get_status_by_table(outcomes) == {"LINK": "synced", "PLACE": "malformed"}
        assert {outcome.run_id for outcome in outcomes} == {"first"}
    assert (
        read_cities(warehouse),
        sync.list_pending_files(drop, warehouse).count(),
    ) == (["Oslo", "Rome"], 3)
    assert "comment" not in warehouse.table("PLACE").notes

    write_csv_files(folder, PLACE_Delete="1\tH\n")
    sync.sync_tables(feed, catalog, warehouse)
    assert (read_cities(warehouse), warehouse.table("LINK").row_count()) == (
        ["Bern", "Rome"],
        1,
    )
    assert sync.list_pending_files(drop, warehouse).count() == 0
    assert sync.sync_tables(feed, catalog, warehouse) == []
    assert len(list(folder.iterdir())) == 3


def test_quarantine_mode_applies_or_quarantines_each_record_once(
    folder, drop, catalog, warehouse, monkeypatch
):
    write_csv_files(
        folder,
        PLACE_Update='1\tH\tBern\n1\tH\t"Graz" late\n',
        PLACE_Delete="7.0\tH\n7\n",
    )
    feed = sync.Feed(drop, "APP", quarantine=True)
    with monkeypatch.context() as patch, pytest.raises(sync.SyncError):
        patch.setattr(sync, "merge", lambda *_: 1 / 0)
        sync.sync_tables(feed, catalog, warehouse)
    sync.sync_tables(feed, catalog, warehouse)
    assert read_cities(warehouse) == ["Bern", "Rome"]
    assert to_multiset(
        audit.quarantine_log("PLACE", warehouse)
        .read()
        .select("file_name", "text", "reason")
    ) == to_multiset(
        [
            ("PLACE_Update.csv", '1\tH\t"Graz" late', "quoting"),
            ("PLACE_Delete.csv", "7.0\tH", "bad_value"),
            ("PLACE_Delete.csv", "7", "field_count"),
        ]
    )


def test_stopped_run_leaves_table_unchanged_and_next_run_resumes(
    folder, drop, catalog, warehouse
):
    write_csv_files(folder, LINK_Update="b\t\n", PLACE_Update="\tH\tkeyless\n")
    sync_args = (sync.Feed(drop, "APP"), catalog, warehouse)
    outcomes = sync.sync_tables(
        *sync_args, run_id="1", should_stop=lambda name: name == "PLACE"
    )
    assert (get_status_by_table(outcomes), read_cities(warehouse)) == (
        {"LINK": "synced", "PLACE": "stopped"},
        ["Oslo", "Rome"],
    )
    assert [outcome.run_id for outcome in sync.sync_tables(*sync_args, run_id="2")] == [
        "1",
        "2",
    ]
    assert (read_cities(warehouse), warehouse.table("LINK").row_count()) == (
        ["Oslo", "Rome", "keyless"],
        1,
    )


def test_recovers_audit_row_after_crash_before_audit_write(
    folder, drop, catalog, warehouse, monkeypatch
):
    write_csv_files(folder, PLACE_Update="\tH\tkeyless\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(audit, "record_outcomes", lambda *_: 1 / 0)
        sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse, run_id="crashed")
    sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert to_multiset(
        audit.audit_log(drop, warehouse).read().select("run_id", "inserted")
    ) == to_multiset([("crashed", 1)])
    assert read_cities(warehouse) == ["Oslo", "Rome", "keyless"]


def test_table_failure_fails_job_without_blocking_other_tables(
    folder, drop, catalog, warehouse, tmp_path
):
    warehouse.table("LINK").adopt(
        str(tmp_path / "lost"), StructType.fromDDL("a string, b string")
    )
    write_csv_files(folder, LINK_Update="b\ta\n", PLACE_Delete="1\tH\n")
    with pytest.raises(sync.SyncError, match="LINK"):
        sync.sync_tables(sync.Feed(drop, "APP", consume=True), catalog, warehouse)
    assert get_status_by_table(audit.audit_log(drop, warehouse).read().collect()) == {
        "LINK": "failed",
        "PLACE": "synced",
    }
    assert (
        read_cities(warehouse),
        sync.list_pending_files(drop, warehouse).count(),
    ) == (["Rome"], 2)


def test_reports_column_missing_from_target(folder, drop, catalog, warehouse, places):
    places.publish(places.read().drop("city"))
    write_csv_files(folder, PLACE_Update="1\tH\tBern\n")
    (outcome,) = sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert (outcome.status, outcome.rows_before) == ("missing_column", 2)
    assert outcome.error == "the warehouse table lacks city"


def test_target_matches_source_after_syncing_extracted_files(
    spark, drop, catalog, warehouse, places
):
    for source_rows in (
        [(None, "H", 1), ('😀\t"\r\n', "H", 2)],
        [("Bern", "H", 7)],
        [],
    ):
        source_df = create_local_dataframe(spark, source_rows, PLACE)
        extract_by_comparison(
            source_df,
            warehouse.table("PLACE").read(),
            "PLACE",
            ["id", "kind"],
            drop.path,
        )
        sync.sync_tables(
            sync.Feed(drop, "APP", EXTRACT_FILE, null_safe=True), catalog, warehouse
        )
        assert to_multiset(warehouse.table("PLACE").read()) == to_multiset(source_rows)


def test_watcher_waits_for_complete_file_pair_or_end_of_drop(
    folder, drop, catalog, warehouse
):
    sync_args = (sync.Feed(drop, "APP"), catalog, warehouse)
    write_csv_files(folder, PLACE_Delete="2\tH\n1\tH\n", LINK_Update="b\ta\n")
    sync_arriving_pairs(*sync_args).awaitTermination()
    assert (read_cities(warehouse), warehouse.table("LINK").exists) == (
        ["Oslo", "Rome"],
        False,
    )

    write_csv_files(folder, PLACE_Update="2\tH\tdeleted at once\n\tH\tkeyless\n")
    sync_arriving_pairs(*sync_args).awaitTermination()
    assert (read_cities(warehouse), warehouse.table("LINK").exists) == (
        ["Rome", "keyless"],
        False,
    )

    finish_drop(*sync_args)
    assert (read_cities(warehouse), warehouse.table("LINK").row_count()) == (
        ["Rome", "keyless"],
        1,
    )


def test_watcher_applies_each_nightly_batch_when_file_names_are_reused(
    folder, drop, catalog, warehouse
):
    for batch_label, delete_records in (("first", "1\tH\n"), ("second", "")):
        write_csv_files(
            folder,
            PLACE_Update=f"\tH\t{batch_label} night\n",
            PLACE_Delete=delete_records,
        )
        for _ in range(2):
            sync_arriving_pairs(
                sync.Feed(drop, "APP"), catalog, warehouse
            ).awaitTermination()
    assert read_cities(warehouse) == ["Rome", "first night", "second night"]


def test_empty_file_or_empty_part_file_completes_file_pair(
    folder, drop, catalog, warehouse
):
    write_csv_files(
        folder, PLACE_Update="2\tH\tBern\n", PLACE_Delete="", LINK_Update="b\ta\n"
    )
    (folder / "LINK_Delete.csv").mkdir()
    (folder / "LINK_Delete.csv" / "part-00000").touch()
    outcomes = sync.sync_tables(
        sync.Feed(drop, "APP", consume=True), catalog, warehouse, pairs_only=True
    )
    assert get_status_by_table(outcomes) == {"LINK": "synced", "PLACE": "synced"}
    assert (
        read_cities(warehouse),
        sync.list_pending_files(drop, warehouse).count(),
    ) == (["Bern", "Oslo", "Rome"], 0)


def test_unclosed_quote_or_unreadable_file_blocks_only_its_table(
    folder, drop, catalog, warehouse, either_reader
):
    write_csv_files(
        folder,
        PLACE_Update='2\tH\t"open\n' + "3\tH\tswallowed\n" * 500,
        LINK_Update="b\ta\n",
    )
    (folder / "NOTE_Update.csv.gz").write_bytes(b"this is no gzip")
    with pytest.raises(sync.SyncError, match="NOTE"):
        sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    audit_statuses = get_status_by_table(
        audit.audit_log(drop, warehouse).read().collect()
    )
    assert audit_statuses == {"LINK": "synced", "NOTE": "failed", "PLACE": "malformed"}
    assert read_cities(warehouse) == ["Oslo", "Rome"]


def test_last_part_file_takes_precedence_for_duplicate_keys(
    folder, drop, catalog, warehouse
):
    (folder / "PLACE_Update.csv").mkdir()
    (folder / "PLACE_Update.csv" / "part-00000").write_text(
        "7\tH\tRome\n1\tH\tearlier\n"
    )
    (folder / "PLACE_Update.csv" / "part-00001").write_text("1\tH\tlater\n")
    sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert read_cities(warehouse) == ["Rome", "later"]


def test_syncing_another_table_between_staging_and_merge_loses_no_data(
    folder, drop, catalog, warehouse
):
    write_csv_files(folder, PLACE_Update="2\tH\tBern\n", LINK_Update="b\ta\n")
    sync_args = (sync.Feed(drop, "APP"), catalog, warehouse)
    sync.sync_tables(
        *sync_args,
        only=["PLACE"],
        on_staged=lambda _: sync.sync_named_table("LINK", *sync_args),
    )
    assert (read_cities(warehouse), warehouse.table("LINK").row_count()) == (
        ["Bern", "Oslo", "Rome"],
        1,
    )
    assert get_status_by_table(audit.audit_log(drop, warehouse).read().collect()) == {
        "LINK": "synced",
        "PLACE": "synced",
    }


def test_staged_record_count_mismatch_prevents_publish(
    folder, drop, catalog, warehouse
):
    def truncate_stage(table_name):
        stage_files(
            drop.records(CHANGE_FILE).limit(0),
            warehouse.stage(drop.name, table_name),
            CHANGE_FILE,
        )

    write_csv_files(folder, PLACE_Update="2\tH\tBern\n")
    with pytest.raises(
        sync.SyncError, match="1 records were staged .* but 0 were read"
    ):
        sync.sync_tables(
            sync.Feed(drop, "APP"), catalog, warehouse, on_staged=truncate_stage
        )
    sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert read_cities(warehouse) == ["Bern", "Oslo", "Rome"]


def test_audit_log_records_all_concurrent_runs(spark, drop, warehouse):
    outcomes = [audit.SyncOutcome(f"T{i}", "synced", run_id=str(i)) for i in range(6)]
    run_in_parallel(
        spark,
        [
            partial(audit.record_outcomes, drop, warehouse, [outcome])
            for outcome in outcomes
        ],
    )
    assert get_status_by_table(
        audit.audit_log(drop, warehouse).read().collect()
    ) == get_status_by_table(outcomes)


def test_hidden_key_column_is_used_in_merge_but_excluded_from_output(
    spark, folder, drop, warehouse
):
    columns = {"APP.RATE": "CODE VARCHAR2, FIXED NUMBER 38 10, OPEN NUMBER"}
    catalog = build_catalog(
        spark, columns, [("APP.RATE", "U", "UNIQUE", "HIDDEN$ CODE")]
    )
    for updates in ("x\ta\t9\t9\ny\ta\t2\t20\n", "x\ta\t1.5\t1.5\n"):
        write_csv_files(folder, RATE_Update=updates)
        outcomes = sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
    assert (outcomes[0].status, outcomes[0].updated) == ("synced", 1)
    expected = [
        ("RATE", ["a", "1.5000000000", "1.5"]),
        ("RATE", ["a", "2.0000000000", "20"]),
    ]
    assert to_multiset(rows_as_text(warehouse, outcomes)) == to_multiset(expected)


def test_validator_and_sync_agree_on_fractional_second_timestamps(
    spark, folder, drop, warehouse
):
    columns = {"APP.EVENT": "ID VARCHAR2, EXACT TIMESTAMP(6), DAY DATE"}
    catalog = build_catalog(spark, columns, [("APP.EVENT", "U", "UNIQUE", "ID")])
    table = warehouse.table("EVENT").create(
        StructType.fromDDL("id string, exact timestamp_ntz, day timestamp_ntz")
    )
    write_csv_files(
        folder,
        EVENT_Update="a\t2024-01-01 00:00:00.5\t\nb\tsoon\t\nc\t\t2024-01-01 00:00:00.5\n",
    )
    records_df = drop.records(CHANGE_FILE).selectExpr("*", "'APP' AS table_owner")
    validation_errors_df = validate_records(
        records_df, catalog, lambda owner, name: table.schema
    )
    sync.sync_tables(sync.Feed(drop, "APP", quarantine=True), catalog, warehouse)
    for malformed_df in (
        validation_errors_df,
        audit.quarantine_log("EVENT", warehouse).read(),
    ):
        assert to_multiset(
            malformed_df.selectExpr("record_id", "upper(column_name)")
        ) == to_multiset([(1, "EXACT"), (2, "DAY")])
    assert to_multiset(warehouse.table("EVENT").read()) == to_multiset(
        [("a", datetime(2024, 1, 1, microsecond=500_000), None)]
    )


def test_file_sync_does_not_rewrite_unaffected_partitions(
    spark, folder, drop, catalog, warehouse, large_batches
):
    table = warehouse.table("PLACE").append(
        create_local_dataframe(spark, [("Lima", "W", 1)], PLACE)
    )
    unaffected_partition = partition_table(table, "kind").folders["W"]
    for city in ("Bern", "Bonn"):
        write_csv_files(folder, PLACE_Update=f"1\tH\t{city}\n")
        (outcome,) = sync.sync_tables(sync.Feed(drop, "APP"), catalog, warehouse)
        assert (outcome.rows_before, outcome.updated, read_cities(warehouse)) == (
            3,
            1,
            [city, "Lima", "Rome"],
        )
        assert warehouse.table("PLACE").folders["W"] == unaffected_partition


def test_resync_leaves_one_row_per_source_row_and_is_idempotent(
    spark, drop, catalog, warehouse, places
):
    places.append(
        create_local_dataframe(
            spark, [("Oslo", "H", 1), ("Old", "H", 1), ("Nowhere", None, 3)], PLACE
        )
    )
    source_df = create_local_dataframe(spark, [("Bergen", "H", 1), ("", "H", 2)], PLACE)
    for expected_change_count in (3, 0):
        repaired_table = resync(
            source_df, "APP", "PLACE", ["id", "kind"], drop, catalog, warehouse
        )
        assert to_multiset(repaired_table.read()) == to_multiset(
            [("Bergen", "H", 1), (None, "H", 2)]
        )
        assert drop.records(EXTRACT_FILE).count() == expected_change_count
