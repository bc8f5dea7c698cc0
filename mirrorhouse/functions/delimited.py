"""Column expressions for parsing and formatting delimited files.

A field may be enclosed in double quotes, with inner quotes doubled, and can then contain separators and line
breaks. Backslashes, and quotes inside an unquoted field, are literal characters. Values are never
trimmed, and an empty field is null whether it is quoted or not.

Spark's CSV reader is too permissive to validate warehouse loads: it repairs malformed quotes, drops extra decimal
places and validates only the columns that a query selects. Its writer cannot quote by data type.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from mirrorhouse.functions.charset import decode_iso2022cn
from mirrorhouse.functions.times import DATE_PATTERN, SECONDS_PATTERN
from mirrorhouse.functions.types import HAS_FRACTIONAL_SECONDS

UTF_8 = "UTF-8"
ISO_2022_CN = "ISO-2022-CN"


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    With ``crlf``, records may also end in CRLF. Line breaks inside quotes are preserved.
    All patterns are possessive, so they run in linear time and constant stack space on fields of any length.
    """

    separator: str
    encoding: str = UTF_8
    header: bool = False
    fractional_seconds: bool = False
    crlf: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        if self.encoding not in (UTF_8, ISO_2022_CN):
            raise ValueError(f"unsupported encoding {self.encoding!r}")

    @property
    def separator_pattern(self) -> str:
        """The regex-escaped separator, safe inside and outside a character class."""
        return rf"\x{{{ord(self.separator):X}}}"

    @property
    def record_pattern(self) -> str:
        """Regex for one record with no unclosed quote. The record may still be malformed, but its end is unambiguous."""
        quoted_text = self._run_without('"')
        unquoted_text = self._run_without(self.separator_pattern + r"\n")
        field = rf'(?:"{quoted_text}(?:""{quoted_text})*+"|(?!")){unquoted_text}'
        return rf"{field}(?:{self.separator_pattern}{field})*+"

    def decode(self, raw: Column) -> Column:
        """Decode a raw record, stripping the trailing carriage return if ``crlf`` is set."""
        if self.crlf:
            raw = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(
                raw
            )
        return decode_iso2022cn(raw) if self.encoding == ISO_2022_CN else raw

    def for_column(self, column: StructField) -> Dialect:
        """Return the dialect for ``column``, always enabling fractional seconds if its source type declares them."""
        return (
            replace(self, fractional_seconds=True)
            if column.metadata.get(HAS_FRACTIONAL_SECONDS)
            else self
        )

    def _run_without(self, stop_chars: str) -> str:
        if self.encoding == ISO_2022_CN:
            # The bytes of a double-byte character can look like a quote or a separator.
            return rf"(?:[^{stop_chars}\x0E]++|\x0E[^\x0F\n]*+)*+"
        return rf"[^{stop_chars}]*+"


# The four file formats exchanged between the source and the warehouse.
CHANGE_FILE = Dialect("\t", encoding=ISO_2022_CN)
LOAD_FILE = Dialect(",", header=True)
EXPORT_FILE = Dialect(",", fractional_seconds=True)
EXTRACT_FILE = Dialect("\t", fractional_seconds=True)


def is_complete_record(text: Column, dialect: Dialect) -> Column:
    """Return true if ``text`` has no unclosed quote and no line feed outside quotes."""
    return text.rlike(rf"\A{dialect.record_pattern}\z")


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split file contents into records on unquoted line feeds. An unclosed quote extends to the end of the file."""
    pattern = rf"(?s)\G(?!\z)({dialect.record_pattern}(?=\n|\z)|.*?(?=\n?\z))\n?"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a decoded record into fields, keeping their quotes. Validate them with ``has_malformed_quotes``."""
    separator = dialect.separator_pattern
    field = rf'"[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+'
    pattern = rf'(?s)\G((?:{field})(?={separator})|".*+){separator}?'
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.separator)), F.lit(pattern), 1
    )
    # Splitting on a single literal or escaped character takes a fast path that skips the regex engine.
    split_pattern = (
        dialect.separator if dialect.separator.isalnum() else "\\" + dialect.separator
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, split_pattern)
    )


def has_malformed_quotes(fields: Column, dialect: Dialect) -> Column:
    """Return true if any field starts with a quote but does not end with its closing quote.

    Such a field consumes the rest of the record, including the separator that ``split_fields`` appends.
    """
    return F.exists(fields, lambda field: field.endswith(dialect.separator))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    """Parse ``text`` strictly as ``data_type``, without trimming, rounding or coercion. Return null if invalid."""
    if isinstance(data_type, StringType):
        return text
    value = (
        F.unhex(text)
        if isinstance(data_type, BinaryType)
        else text.try_cast(data_type.simpleString())
    )
    return F.when(text.rlike(rf"\A(?:{_value_pattern(data_type, dialect)})\z"), value)


def format_value(
    value: Column, data_type: DataType, fractional_seconds: bool = True
) -> Column:
    """Format a value for output: decimals in plain notation, fractional seconds as six digits (omitted if zero)."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    # Unlike cast, try_cast never formats a decimal in scientific notation, regardless of the session's ANSI mode.
    text = value.try_cast("string")
    if not isinstance(data_type, TimestampNTZType | TimestampType):
        return text
    if not fractional_seconds:
        return F.substring_index(text, ".", 1)
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def format_record(schema: StructType, dialect: Dialect) -> Column:
    """Serialize the columns of ``schema`` as one record, quoting non-numeric values and writing nulls as ``""``."""
    quote, two_quotes = F.lit('"'), F.lit('""')
    fields = []
    for column in schema:
        text = format_value(
            F.col(column.name), column.dataType, dialect.fractional_seconds
        )
        if not isinstance(column.dataType, NumericType):
            text = F.concat(quote, F.replace(text, quote, two_quotes), quote)
        fields.append(F.coalesce(text, two_quotes))
    return F.concat_ws(dialect.separator, *fields)


def _value_pattern(data_type: DataType, dialect: Dialect) -> str:
    match data_type:
        case DecimalType(scale=0) | IntegralType():
            return r"-?\d++"
        case DecimalType(scale=scale):
            return rf"-?\d++(?:\.\d{{1,{scale}}})?"
        case FractionalType():
            return r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?|(?i:nan|-?inf(?:inity)?)"
        case TimestampNTZType() | TimestampType():
            return SECONDS_PATTERN + (
                r"(?:\.\d{1,6})?" if dialect.fractional_seconds else ""
            )
        case DateType():
            return DATE_PATTERN
        case BooleanType():
            return "(?i:true|false)"
        case BinaryType():
            return r"(?:\p{XDigit}{2})++"
    raise TypeError(f"a delimited field cannot hold {data_type.simpleString()}")
