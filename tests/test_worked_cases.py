"""Query tests on a small synthetic campus dataset, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from mirrorhouse.queries import backlogs, catalogs, merges, quality, reconciliation
from tests import awkward_campus
from tests.support import to_multiset, build_catalog_rows

DAY = datetime(2024, 1, 1)
MONDAYS = [date(2024, 9, day) for day in (2, 9, 16)]


def enrollment(
    person_id, term="T1", number=1, grade="A", fee=10, origin="I", system="CS"
):
    return (
        person_id,
        term,
        number,
        "E",
        None,
        grade,
        fee and Decimal(fee),
        None,
        None,
        system,
        origin,
        None,
    )


def person(sid, person_id, email, origin="I"):
    return sid, person_id, None, email, None, None, "CS", origin, None


def address(person_id, street, city=None):
    return person_id, "HOME", street, city, None, None, DAY, None


def build_change(change_id, week_index, change_type, row):
    return change_id, MONDAYS[week_index], change_type, DAY, *row


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query and collects the selected columns (all by default) as a multiset of rows.

    "6" is the only person ID whose MD5 hash starts with 0 or 1.
    """
    columns, indexes, index_columns = build_catalog_rows(
        {
            "DWH.READY": "ID NUMBER 5 0, NAME VARCHAR2",
            "DWH.MERGED": "A CHAR, B CHAR, C CHAR",
            "DWH.LINK": "A CHAR",
            "DWH.VIEWED": "A CHAR",
            "APP.HIDDEN": "A CHAR",
            "OLD.READY": "A CHAR",
        },
        [
            ("DWH.READY", "READY_U", "UNIQUE", "ID"),
            ("DWH.MERGED", "MERGED_1", "UNIQUE", "A B"),
            ("DWH.MERGED", "MERGED_2", "UNIQUE", "B"),
            ("DWH.LINK", "LINK_U", "UNIQUE", "A"),
            ("DWH.VIEWED", "VIEWED_U", "UNIQUE", "A"),
            ("APP.HIDDEN", "HIDDEN_U", "UNIQUE", "UNSEEN"),
            ("OLD.READY", "READY_U", "NONUNIQUE", "A"),
        ],
    )
    tables = {
        "src_enrollment": [
            enrollment("6"),
            enrollment("6", number=2, grade=None),
            enrollment("6", number=3),
            enrollment("twice", fee=None),
            enrollment("flagged", origin="D"),
            enrollment("other system", system="HR"),
        ],
        "wh_enrollment": [
            enrollment("6"),
            enrollment("6", number=2, grade="", fee=-4),
            enrollment("twice", fee=None),
            enrollment("twice", grade=None, fee=None),
            enrollment("flagged"),
            *[enrollment("6", term=None)] * 2,
        ],
        "enrollment_changes": [
            build_change(1, 0, "Update", enrollment("6", grade="B")),
            build_change(2, 0, "Update", enrollment("6", grade=None)),
            build_change(3, 0, "Update", enrollment("new", "T2")),
            build_change(4, 0, "Update", enrollment(None, "T2")),
            build_change(5, 0, "update", enrollment("ignored")),
            build_change(6, 1, "Delete", enrollment("new", "T2")),
            build_change(7, 1, "Update", enrollment("new", "T2")),
            build_change(8, 2, "Update", enrollment("6", grade=None)),
            build_change(9, 2, "Update", enrollment("new", "T2")),
            build_change(10, 2, "Delete", enrollment("flagged")),
        ],
        "src_person": [
            person(1, "6", "new@x"),
            person(2, "twice", None),
            person(3, "flagged", "f@x", origin="D"),
        ],
        "wh_person": [
            *(person(1, "6", email) for email in ("NEW@x", "NEW@x", "new@x")),
            person(2, None, "t@x"),
            person(9, None, ""),
        ],
        "src_address": [address("6", "中 ße\u0301😀", ""), address("7", "a\r\nb", "")],
        "wh_address": [address("6", None), address("6 ", None), address(None, None)],
        "landed_records": [
            (record_id, "dw", name, DAY, "x")
            for record_id, name in enumerate(
                [
                    "READY_Update.csv",
                    "READY_Delete.csv",
                    "NEW_Delete.csv",
                    "LINK_update.csv",
                ]
            )
        ],
        "src_columns": columns,
        "src_indexes": indexes,
        "src_index_columns": index_columns,
        "wh_catalog": [
            (
                "DWH",
                "READY",
                "BASE TABLE",
                0,
                None,
                [("ID", "NUMBER"), (None, "TEXT"), ("OLD", "TEXT")],
            ),
            ("DWH", "MERGED", "BASE TABLE", 7, None, None),
            ("DWH", "LINK", "BASE TABLE", None, None, None),
            ("DWH", "ENROLLMENT", "BASE TABLE", None, None, None),
            ("DWH", "VIEWED", "VIEW", None, None, None),
            ("APP", "hidden", "BASE TABLE", 3, None, None),
        ],
    }
    data_dir = awkward_campus.write(tmp_path_factory.mktemp("worked"), tables)
    return lambda query, *column_names: to_multiset(
        query(spark, data_dir).select(*column_names or ["*"])
    )


def test_reconcile_keys_classifies_mismatches(result):
    assert result(
        reconciliation.reconcile_keys,
        "person_id",
        "class_nbr",
        "verdict",
        "target_rows",
    ) == to_multiset(
        [
            ("6", 1, "null_key", 2),
            ("6", 2, "different", 1),
            ("6", 3, "missing", 0),
            ("twice", 1, "duplicated", 2),
            ("flagged", 1, "extra", 1),
        ]
    )


def test_row_audit_samples_by_person_and_excludes_null_keys(result):
    expected = [("6", 1, "equal"), ("6", 2, "different"), ("6", 3, "missing")]
    assert result(
        reconciliation.sampled_row_audit, "person_id", "class_nbr", "verdict"
    ) == to_multiset(expected)


def test_reports_drift_per_column(result):
    unchanged_columns = [
        "enrl_status",
        "units",
        "added_on",
        "remark",
        "data_origin",
        "updated_at",
    ]
    expected = [
        ("grade", 4, 2, 1, 1, 0),
        ("fee", 4, 3, 0, 0, 1),
        *((name, 4, 4, 0, 0, 0) for name in unchanged_columns),
    ]
    assert result(reconciliation.reconcile_columns) == to_multiset(expected)


def test_control_totals_distinguish_null_term_from_grand_total(result):
    assert result(reconciliation.reconcile_control_totals) == to_multiset(
        [
            ("class", "T1", 1, 2, 4, -2, 10, 20, -10),
            ("class", "T1", 2, 1, 1, 0, 10, -4, 14),
            ("class", "T1", 3, 1, 0, 1, 10, 0, 10),
            ("class", None, 1, 0, 2, -2, 0, 20, -20),
            ("term", "T1", None, 4, 5, -1, 30, 16, 14),
            ("term", None, None, 0, 2, -2, 0, 20, -20),
            ("all", None, None, 4, 7, -3, 30, 36, -6),
        ]
    )


def test_profiles_string_and_non_string_columns(result):
    profile = result(quality.column_profile)
    expected = [
        ("ADDRESS", "street", 2, 0, 2, 0, 1, 6),
        ("ADDRESS", "city", 2, 0, 1, 2, 0, 0),
        ("ADDRESS", "postal", 2, 2, 0, 0, 0, None),
        ("ENROLLMENT", "fee", 6, 1, 1, None, None, None),
    ]
    assert profile.total() == 8 + 12 + 9 and to_multiset(expected) < profile


def test_finds_unencodable_characters(result):
    assert result(quality.unencodable_values) == to_multiset(
        [("6", "HOME", DAY, "street", 3, 3, ord("ß"))]
    )


def test_finds_duplicate_target_keys(result):
    expected = [("twice", "T1", 1, "CS", 2, 2, False), ("6", None, 1, "CS", 2, 1, True)]
    assert result(quality.duplicate_target_keys) == to_multiset(expected)


def test_finds_stale_rows_keyed_by_previous_email(result):
    assert result(quality.wide_key_leftovers) == to_multiset(
        [(1, "NEW@x", "new@x", 2, True), (2, "t@x", None, 1, False)]
    )


def test_finds_orphan_rows_with_no_matching_person(result):
    assert result(quality.orphan_rows) == to_multiset(
        [
            ("ENROLLMENT", "twice", 2, "live"),
            ("ENROLLMENT", "flagged", 1, "not_live"),
            ("ADDRESS", "6 ", 1, "unknown"),
        ]
    )


def test_change_history_adds_version_for_reinsert_but_not_duplicate_update(result):
    assert result(
        backlogs.change_history,
        "person_id",
        "grade",
        "valid_from",
        "valid_to",
        "is_current",
    ) == to_multiset(
        [
            ("6", None, MONDAYS[0], None, True),
            ("new", "A", *MONDAYS[:2], False),
            ("new", "A", MONDAYS[2], None, True),
        ]
    )


def test_counts_conflicts_per_batch(result):
    expected = [
        (MONDAYS[0], 4, 0, 1, 1, 1, 0),
        (MONDAYS[1], 1, 1, 0, 0, 0, 1),
        (MONDAYS[2], 2, 1, 0, 0, 0, 0),
    ]
    assert result(backlogs.batch_conflicts) == to_multiset(expected)


def test_compares_batch_volume_with_other_batches_on_same_weekday(result):
    monday_rows = [
        (MONDAYS[0], "Update", 4, 1.5, "high"),
        (MONDAYS[1], "Update", 1, 3.0, "low"),
        (MONDAYS[2], "Update", 2, 2.5, "normal"),
        (MONDAYS[0], "Delete", 0, 1.0, "missing"),
        (MONDAYS[1], "Delete", 1, 0.5, "normal"),
        (MONDAYS[2], "Delete", 1, 0.5, "normal"),
    ]
    days = [date(2024, 9, day) for day in range(3, 16) if day != 9]
    zero_volume_rows = [
        (day, change_type, 0, 0.0, "normal")
        for day in days
        for change_type in ("Update", "Delete")
    ]
    assert result(backlogs.batch_volume_anomalies) == to_multiset(
        monday_rows + zero_volume_rows
    )


def test_reports_skipped_null_update_only_for_latest_update_per_key(result):
    assert result(merges.lost_null_updates) == to_multiset(
        [(8, "grade", "6", "T1", 1, "CS", "to_null", 1)]
    )


def test_soft_delete_flags_existing_and_inserted_rows_without_removing_them(result):
    expected = {
        ("6", "A", "I"): 3,
        ("6", "", "I"): 1,
        ("twice", "A", "I"): 1,
        ("twice", None, "I"): 1,
    }
    expected |= {("flagged", "A", "D"): 1, ("new", "A", "D"): 3, (None, "A", "I"): 1}
    assert (
        result(merges.sync_soft_delete, "person_id", "grade", "data_origin") == expected
    )


def test_reports_row_count_difference_per_term_before_and_after_sync(result):
    expected = [("T1", 4, 5, 4, -1, 0), ("T2", 0, 0, 1, 0, -1), (None, 0, 2, 2, -2, -2)]
    assert result(merges.sync_then_reconcile) == to_multiset(expected)


def test_sync_readiness_reports_first_failed_check_per_table(result):
    assert result(catalogs.sync_readiness) == to_multiset(
        [
            ("OLD", "READY", 0, 0, 1, "no_key"),
            ("APP", "HIDDEN", 1, 1, 1, "hidden_key_column"),
            ("DWH", "VIEWED", 1, 1, 0, "no_target"),
            ("DWH", "MERGED", 2, 2, 1, "merged_key"),
            ("DWH", "LINK", 1, 1, 0, "key_only"),
            ("DWH", "READY", 1, 1, 1, "ready"),
        ]
    )


def test_table_list_reconciliation_ignores_views_and_is_case_sensitive(result):
    assert result(catalogs.reconcile_table_lists) == to_multiset(
        [
            ("DWH", "VIEWED", "source_only", 1, None),
            ("APP", "HIDDEN", "source_only", 1, None),
            ("APP", "hidden", "warehouse_only", None, 3),
            ("DWH", "ENROLLMENT", "warehouse_only", None, None),
        ]
    )


def test_ranks_tables_by_row_count_then_name_with_null_counts_last(result):
    assert result(reconciliation.warehouse_row_counts) == to_multiset(
        [
            ("DWH", "ENROLLMENT", 7, 1, False, True),
            ("DWH", "MERGED", 7, 2, False, False),
            ("DWH", "READY", 0, 3, True, False),
            ("DWH", "LINK", None, 4, False, False),
            ("APP", "hidden", 3, 1, False, False),
        ]
    )


def test_returns_derived_ddl_with_current_schema(result):
    assert result(catalogs.derive_table_ddl) == to_multiset(
        [
            (
                "READY",
                2,
                "Create or replace TABLE READY (ID NUMBER,NAME VARCHAR (16777216))",
                "ID NUMBER,OLD TEXT",
            ),
            ("NEW", 0, "Create or replace TABLE NEW ()", None),
        ]
    )
