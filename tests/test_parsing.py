"""Tests for parsing delimited records and fields. All corrupted text is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorhouse.functions import charset, delimited
from mirrorhouse.functions.delimited import CHANGE_FILE, EXPORT_FILE, LOAD_FILE, Dialect
from mirrorhouse.operators import parsing
from mirrorhouse.session import create_local_dataframe
from tests import models
from tests.awkward_campus import iso2022cn
from tests.support import to_multiset, settings

RECORDS_SCHEMA = "file_name string, record_id bigint, text string"


def parse(spark, texts, schema, dialect=LOAD_FILE, **options):
    records_df = create_local_dataframe(
        spark,
        [("f", record_id, text) for record_id, text in enumerate(texts)],
        RECORDS_SCHEMA,
    )
    decoded_df = records_df.withColumn("text", dialect.decode(F.col("text")))
    return (
        parsing.parse_records(
            decoded_df, StructType.fromDDL(schema), dialect, **options
        )
        .sort(parsing.RECORD)
        .collect()
    )


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [(text,) for text in texts], "t string"
        )
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_split_fields_matches_reference_parser(spark, separator):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product(f'a"\n{separator}', repeat=length)
    ]
    fields = delimited.split_fields(F.col("t"), Dialect(separator))
    is_malformed = delimited.has_malformed_quotes(fields, Dialect(separator))
    unquoted = F.when(~is_malformed, F.transform(fields, delimited.field_text))
    assert evaluate(spark, unquoted, texts) == [
        models.fields(text, separator) for text in texts
    ]


def test_split_records_matches_reference_parser(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('a",\n', repeat=length)
    ]
    actual = evaluate(spark, delimited.split_records(F.col("t"), LOAD_FILE), texts)
    assert actual == [models.records(text, ",") for text in texts]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "decimal(7,2)",
            {
                "0000000001.5": Decimal("1.5"),
                "-99999.99": Decimal("-99999.99"),
                '"3"': 3,
                '""': None,
            },
            [
                "100000",
                "1.234",
                "1.230",
                "1.",
                ".5",
                "+1",
                " 1",
                '"1\n"',
                "1e2",
                "-",
                "１",
            ],
        ),
        ("bigint", {"007": 7, str(-(2**63)): -(2**63)}, [str(2**63), "1.0", "1L"]),
        (
            "timestamp_ntz",
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2024-03-10 02:00:00": datetime(2024, 3, 10, 2),
            },
            [
                "2023-02-29 00:00:00",
                "0000-01-01 00:00:00",
                "2024-01-01",
                "2024-01-01 23:59:60",
                "2024-01-01 00:00:00.5",
            ],
        ),
        ("double", {"1.5E10": 1.5e10, "-Infinity": float("-inf")}, ["1f", "0x1p3"]),
    ],
)
def test_field_values_are_parsed_strictly(spark, data_type, good, bad):
    rows = parse(spark, [*good, *bad], f"v {data_type}")
    assert [(row[parsing.REASON], row.v) for row in rows[: len(good)]] == [
        (None, value) for value in good.values()
    ]
    errors = [
        (row[parsing.REASON], row[parsing.BAD_COLUMN]) for row in rows[len(good) :]
    ]
    assert errors == [("bad_value", "v")] * len(bad)


def test_reports_first_parse_error_per_record(spark):
    rows = parse(
        spark, ['x,"1" late,x,x', "x,x,x", "x", "x,x", "1,x"], "text int, reason int"
    )
    assert [(row[parsing.REASON], row[parsing.BAD_COLUMN]) for row in rows] == [
        ("quoting", None),
        ("field_count", None),
        ("field_count", None),
        ("bad_value", "text"),
        ("bad_value", "reason"),
    ]


def test_extra_fields_skip_type_checks_but_require_closed_quotes(spark):
    rows = parse(
        spark,
        ["1\t2\tx\ty", "1", '1\t2\t"x'],
        "a int, b int",
        CHANGE_FILE,
        ignore_further_fields=True,
    )
    assert [row[parsing.REASON] for row in rows] == [None, "field_count", "quoting"]


def test_long_fields_are_not_truncated(spark):
    text = 'a"\n,中' * 60_000
    record = iso2022cn('"' + text.replace('"', '""') + '"\t1')
    assert parse(spark, [record], "a string, b int", CHANGE_FILE)[0].a == text
    assert evaluate(
        spark, delimited.split_records(F.col("t"), CHANGE_FILE), [f"{record}\nx\n"]
    ) == [[record, "x"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_format_record_quotes_non_numeric_values_and_round_trips(spark, ansi):
    schema = "k int, x double, d decimal(38,10), s string, n int, t timestamp_ntz, day date, b boolean, raw binary"
    timestamp = datetime(2020, 1, 30, 1, 2, 3, 120000)
    row = (
        1,
        1.5,
        Decimal(0),
        'a"b',
        None,
        timestamp,
        date(2020, 1, 30),
        True,
        b"\x00\xff",
    )
    df = create_local_dataframe(spark, [row], schema)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        (record,) = df.select(delimited.format_record(df.schema, EXPORT_FILE)).first()
        assert (
            record
            == '1,1.5,0.0000000000,"a""b","","2020-01-30 01:02:03.120000","2020-01-30","true","00FF"'
        )
        assert tuple(parse(spark, [record], schema, EXPORT_FILE)[0])[3:] == (
            *row,
            None,
            None,
        )


def test_every_gb2312_character_decodes(spark):
    text = charset.gb2312_grid().replace(charset.REPLACEMENT_CHAR, "")
    assert len(text) == 7445
    assert evaluate(
        spark, charset.decode_iso2022cn(F.col("t")), [iso2022cn(f"a{text}b")]
    ) == [f"a{text}b"]


def test_malformed_shift_sequences_preserve_surrounding_text(spark):
    cases = {
        "\x1b$)A\x0eVPND\x0f": "中文",
        "\x0e*!VP\x0fé": f"{charset.REPLACEMENT_CHAR}中é",
        "\x0eVPN\x0fa": f"中{charset.REPLACEMENT_CHAR}a",
        "a\x0fb\x1b$)A\x1bc": "ab\x1bc",
        "\x0e\x0fa\x0eVP": "a中",
    }
    assert evaluate(spark, charset.decode_iso2022cn(F.col("t")), list(cases)) == list(
        cases.values()
    )


def test_quote_byte_in_double_byte_character_is_not_parsed_as_quote(spark):
    record = '"\x1b$)A\x0eE"\x0f\nx"\t1'
    assert parse(spark, [record], "a string, b int", CHANGE_FILE)[
        0
    ].a == b"\xc5\xa2\nx".decode("gb2312")
    assert evaluate(
        spark, delimited.split_records(F.col("t"), CHANGE_FILE), [f"{record}\ny"]
    ) == [[record, "y"]]


def test_bad_record_rejects_its_file_regardless_of_column_pruning(spark):
    texts_by_file = {
        "a": ["1,1", "2,2"],
        "b": ["3,3", "4,x"],
        "c": ["5,5,5"],
        "d": ["6"],
        "e": ["7,"],
        "f": [],
    }
    rows = [
        (name, 10 * position, text)
        for name, texts in texts_by_file.items()
        for position, text in enumerate(["k,v", *texts])
    ]
    records_df = create_local_dataframe(spark, rows, RECORDS_SCHEMA)
    schema = StructType.fromDDL("k int, v int")
    parsed_df = parsing.parse_records(records_df, schema, LOAD_FILE)
    accepted_df = parsing.skip_bad_files(
        parsed_df, parsing.summarize_file_validation(parsed_df, header=True)
    )
    assert to_multiset(accepted_df.select("k")) == to_multiset([(1,), (2,), (7,)])
    validation_df = parsing.check_load_files(records_df, schema, LOAD_FILE).select(
        "file_name", "first_bad_record"
    )
    assert dict(validation_df.collect()) == {
        "a": None,
        "b": 3,
        "c": 2,
        "d": 2,
        "e": None,
        "f": None,
    }


@pytest.mark.parametrize("arguments", [('"',), ("ab",), (",", "UTF-16")])
def test_dialect_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Dialect(*arguments)
