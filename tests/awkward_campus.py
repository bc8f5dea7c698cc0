"""A small synthetic campus dataset in which most values are edge cases and some records are malformed."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorhouse.queries import file_syncs_sql as extra
from mirrorhouse.queries.campus import ADDRESS, ENROLLMENT, PERSON, SCHEMAS, TABLES
from mirrorhouse.queries.campus_sql import column_types, value_names
from tests.support import build_catalog_rows

TABLES_BY_DROP = {
    "cs": (ENROLLMENT, PERSON, extra.TEST_SCORE),
    "cs_nohk": (ADDRESS, extra.GROUP_MEMBER, extra.LOCKER, extra.PERMIT),
    "dw": (extra.D_CLASS, extra.F_PAYMENT, PERSON),
    "resend": (ADDRESS,),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "a",
    "A",
    " a ",
    "0a",
    "ab",
    'q"q',
    '"',
    '""',
    "a,b\tc",
    "l\nf",
    "c\r\nl\r",
    "\\",
    "\\N",
    "#",
]
EDGE_CASE_STRINGS += ["中文", "泞", "??", "é", "e\u0301", "😀x", "?x", "\ufeffb", "ß"]
# Includes a nonexistent and an ambiguous New York DST time, and a date before the Gregorian calendar.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(1500, 2, 28),
    datetime(1969, 12, 31, 23),
]
VALUES_BY_COLUMN = {
    "person_id": ["0000000001"] * 6
    + ["0000000002", "0000000002 ", "0000000103", "0001000000", "2", "", "6", "x😀"],
    "term_code": ["2248"] * 6
    + ["02248", "", "a/b=c", "NULL", "__HIVE_DEFAULT_PARTITION__"],
    "src_sys_id": ["CS"] * 8 + ["cs", "CS "],
    "data_origin": ["I", "U", "U", "D", "d", ""],
    "address_type": ["HOME", "MAIL", "home"],
    "email": ["a@campus.example", "A@campus.example", " "],
    "person_sid": list(range(12)),
}
MALFORMED_FIELDS = [
    '"never closed',
    '"closed" late',
    '"open\nline',
    "1.",
    ".5",
    "+1",
    " 1",
    "1e2",
    "1.234",
    "100000",
    "1\n",
]
MALFORMED_FIELDS += [
    "2023-02-29 00:00:00",
    "2024-01-01",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
]
MALFORMED_FIELDS += ["2024-01-01 00:00:00.5"]


def write(folder, rows_by_table):
    """Write all campus tables as Parquet and return the folder. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def tables(seed):
    """Generate rows for every campus table, keyed by table name."""
    rng, rows_by_table = random.Random(seed), {}
    for table in TABLES.values():
        key_cols = ["person_sid"] if table is PERSON else table.keys
        rows = [
            _row(rng, table, never_null=[*key_cols, "person_id", "src_sys_id"])
            for _ in range(200)
        ]
        source_rows = list(
            {tuple(row[name] for name in key_cols): row for row in rows}.values()
        )
        warehouse_rows = [
            _mutate_row(rng, table, row)
            for row in rng.choices(source_rows, k=len(source_rows))
        ] + rows[:60]
        (
            rows_by_table[f"src_{table.name.lower()}"],
            rows_by_table[f"wh_{table.name.lower()}"],
        ) = (source_rows, warehouse_rows)
    for row in rng.sample(rows_by_table["src_enrollment"], 25):
        rows_by_table["src_enrollment"][rows_by_table["src_enrollment"].index(row)] = (
            row | {"updated_at": datetime(2025, 3, 9, 2, 1)}
        )
    derived = {
        "enrollment_changes": _generate_changes(rng, rows_by_table["wh_enrollment"]),
        "landed_records": _build_raw_records(rng, rows_by_table),
    }
    return (
        {
            name: [tuple(row.values()) for row in rows]
            for name, rows in rows_by_table.items()
        }
        | derived
        | _generate_catalogs(rng)
    )


def _random_value(rng, name, data_type):
    if name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[name])
    if data_type == "timestamp":
        return rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            microseconds=rng.choice([0, 0, 0, 120000])
        )
    if data_type == "bigint":
        return rng.choice([7, 7, 7, 0, -1, 2**63 - 1])
    if data_type == "string":
        return rng.choice(EDGE_CASE_STRINGS)
    precision, scale = map(int, re.findall(r"\d+", data_type))
    return Decimal(rng.choice([0, 350, -5, 10**precision - 1])).scaleb(-scale)


def _row(rng, table, never_null=()):
    return {
        name: (
            _random_value(rng, name, data_type)
            if name in never_null or rng.random() > 0.12
            else None
        )
        for name, data_type in column_types(table).items()
    }


def _mutate_row(rng, table, row):
    random_row = _row(rng, table)
    return row | {
        name: rng.choice([random_row[name], None])
        for name in rng.sample(list(row), rng.choice([0, 1, 1, 2]))
    }


def _generate_changes(rng, warehouse_rows):
    changes = []
    for change_id in rng.sample(range(-50, 5000), 500):
        batch_date = rng.choice(
            [
                date(2024, 3, 9),
                *(date(2024, 9, day) for day in (2, 9, 10, 16, 18, 19, 23, 30)),
            ]
        )
        delay = timedelta(
            days=rng.choice([0, 1, 1, 1, 2, 8]), minutes=30 * rng.randrange(9)
        )
        delay += timedelta(microseconds=rng.randrange(2))
        change_type = rng.choice(["Update"] * 10 + ["Delete", "Delete", "update"])
        row = tuple(_mutate_row(rng, ENROLLMENT, rng.choice(warehouse_rows)).values())
        if changes and rng.random() < 0.1:
            _, batch_date, change_type, _, *row = rng.choice(changes)
        changes.append(
            (
                change_id,
                batch_date,
                change_type,
                datetime.fromordinal(batch_date.toordinal()) + delay,
                *row,
            )
        )
    return changes


def _format_field(rng, value, separator):
    text = (
        ""
        if value is None
        else str(value.replace(microsecond=0) if isinstance(value, datetime) else value)
    )
    if text.startswith('"') or separator in text or "\n" in text or rng.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return (
        "00" + text
        if isinstance(value, int | Decimal) and value > 0 and rng.random() < 0.2
        else text
    )


def _format_record(rng, values, separator, malformed_rate=0.0):
    fields = [_format_field(rng, value, separator) for value in values]
    if rng.random() < malformed_rate:
        typed_indices = [
            i for i, value in enumerate(values) if isinstance(value, Decimal | datetime)
        ] or [0]
        fields[rng.choice(typed_indices)] = rng.choice(
            [*MALFORMED_FIELDS, separator, separator]
        )
    return separator.join(fields)


def iso2022cn(text):
    """Encode ``text`` as ISO-2022-CN like the source system, replacing unsupported characters with ``?``."""

    def encode_non_ascii(match):
        return (
            "\x1b$)A\x0e"
            + bytes(byte & 0x7F for byte in match[0].encode("gb2312")).decode()
            + "\x0f"
        )

    return re.sub(
        r"[^\x00-\x7f]+",
        encode_non_ascii,
        text.encode("gb2312", "replace").decode("gb2312"),
    )


def _build_raw_records(rng, rows_by_table):
    files = {
        ("dw", name): ["x"]
        for name in (
            "_Update.csv",
            "a b+%_Delete.csv",
            "X_update.csv",
            "X_Update.csv.bak",
        )
    }
    for folder, drop_tables in TABLES_BY_DROP.items():
        for table in drop_tables:
            base_rows = rows_by_table.get(f"wh_{table.name.lower()}") or [
                _row(rng, table) for _ in range(20)
            ]
            malformed_rate = (
                0.4 if folder == "resend" or table is extra.TEST_SCORE else 0.0
            )
            for change_type, count, columns in (
                ("Update", 80, [*table.keys, *value_names(table)]),
                ("Delete", 8, table.keys),
            ):
                rows = [
                    _mutate_row(rng, table, rng.choice(base_rows)) for _ in range(count)
                ]
                extra_fields = (
                    [rng.choice(EDGE_CASE_STRINGS)] * rng.randrange(3)
                    if change_type == "Delete"
                    else []
                )
                texts = [
                    _format_record(
                        rng,
                        [*(row[name] for name in columns), *extra_fields],
                        "\t",
                        malformed_rate,
                    )
                    for row in rows
                ]
                files[folder, f"{table.name}_{change_type}.csv"] = [
                    iso2022cn(text) for text in texts
                ]
    for file_index, name in enumerate(
        ["a b+%2F.csv", "_x", ".y", "p/q=r*[.csv", "中.gz", "", "007", *"0123456789abc"]
    ):
        rows = [list(_row(rng, ADDRESS).values()) for _ in range(file_index % 7 * 2)]
        header = rng.choice(["A,B", '"never closed', "", "\ufeffA", "1,,,,,,,"])
        files["load", name] = [
            header,
            *(_format_record(rng, row, ",", 0.3 * (file_index > 9)) for row in rows),
        ]
    file_times = {file: datetime(2024, 10, 14, 12 - len(file[1]) % 2) for file in files}
    records = [
        (*file, file_times[file], text)
        for file, texts in files.items()
        for text in texts
    ]
    rows = [(7 * i - 99, *record) for i, record in enumerate(records)]
    return rng.sample(rows, len(rows))


def _generate_catalogs(rng):
    source_types = {"string": "VARCHAR2", "timestamp": "DATE", "bigint": "NUMBER 19 0"}
    table_schemas = {"OLD.ADDRESS": "CITY VARCHAR2"}
    indexes = [("OLD.ADDRESS", "ADDRESS_U1", "UNIQUE", "CITY")]
    for table in dict.fromkeys(
        table for drop_tables in TABLES_BY_DROP.values() for table in drop_tables
    ):
        table_schemas[f"{table.owner}.{table.name}"] = ", ".join(
            f"{name.upper()} {source_types.get(data_type) or ' '.join(['NUMBER', *re.findall('[0-9]+', data_type)])}"
            for name, data_type in column_types(table).items()
        )
        indexes.append(
            (
                f"{table.owner}.{table.name}",
                f"{table.name}_U1",
                "UNIQUE",
                " ".join(table.keys).upper(),
            )
        )
    table_names = [
        (owner, name)
        for owner in ("APP", "DWH", "OLD")
        for name in ("t0", "É", *(f"T{n}" for n in range(25)))
    ]
    column_names = ["A", "B", "C", "D", "E", "a", "É"]
    for owner, name in table_names:
        for suffix in rng.sample(["U1", "U10", "U2"], rng.randrange(3)):
            index_columns = " ".join(rng.sample(column_names, rng.randint(1, 4)))
            indexes.append(
                (
                    f"{owner}.{name}",
                    name + suffix,
                    rng.choice(["UNIQUE"] * 6 + ["unique", None]),
                    index_columns,
                )
            )
    columns, index_rows, index_columns = build_catalog_rows(table_schemas, indexes)

    types = ["VARCHAR2", "CLOB", "NUMBER", "NUMBER", "NUMBER", "DATE", "FLOAT", "BLOB"]
    types += ["TIMESTAMP(6)", "TIMESTAMP(6)\n"]
    for table in table_names[2:]:
        for name in rng.sample(column_names, rng.randint(1, 7)):
            precision_and_scale = rng.choice([None, 0, 5, 5, 38, 39]), rng.choice(
                [None, -2, 0, 2, 6]
            )
            columns.append(
                (
                    *table,
                    name,
                    rng.choice(types),
                    rng.randint(1, 4),
                    *precision_and_scale,
                )
            )
    timestamps = [
        "2024-03-11 02:30:00.",
        "2024-03-10 02:30:00.",
        "2024-03-10 02:29:59.",
        "2024-03-01 00:00:00.",
    ]
    timestamps += [
        "2025-02-30 00:00:00.",
        "2025-01-01 00:00:00",
        "2025-01-01 00:00:00.\n",
        "0000-01-01 00:00:00.",
    ]
    warehouse_catalog = []
    for table in [*table_names[:-2], ("DWH", "PERSON"), ("DWH", "D_CLASS")]:
        entries = [
            (
                rng.choice([*column_names, None]),
                rng.choice(["TEXT", "NUMBER", "TIMESTAMP", None]),
            )
            for _ in range(5)
        ]
        column_defs = rng.choice(
            [None, [], [None, *entries], entries, entries, entries]
        )
        comment = rng.choice(
            [None, *(f"Updated at {timestamp}" for timestamp in timestamps)]
        )
        table_type = rng.choice(["BASE TABLE"] * 6 + ["VIEW"])
        warehouse_catalog.append(
            (*table, table_type, rng.choice([0, 5, None]), comment, column_defs)
        )
    return {
        "src_columns": columns,
        "src_indexes": index_rows[:-2],
        "src_index_columns": index_columns,
        "wh_catalog": warehouse_catalog,
    }
