"""Column expressions for ISO-2022-CN (RFC 1922), the encoding of the change files.

Spark decodes it only with session-wide legacy settings, which a library must not change because they affect
other jobs. The encoding is 7-bit, so the text can be read as UTF-8 and decoded by an expression instead.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The escape sequence that designates GB 2312, and the control codes that enter and leave double-byte mode.
GB2312_DESIGNATION = "\x1b$)A"
SHIFT_OUT = "\x0e"
SHIFT_IN = "\x0f"
REPLACEMENT_CHAR = "\ufffd"

# Each byte of a double-byte character is one of the 94 printable ASCII codes.
FIRST_BYTE = 0x21
GRID_SIZE = 94


@cache
def gb2312_grid() -> str:
    """Return the 94 x 94 GB 2312 code table in row-major order, with U+FFFD for unassigned cells."""
    high_bytes = [0x80 | (FIRST_BYTE + offset) for offset in range(GRID_SIZE)]
    return "".join(
        bytes([row, cell]).decode("gb2312", "replace")[0]
        for row in high_bytes
        for cell in high_bytes
    )


def decode_iso2022cn(raw: Column) -> Column:
    """Decode one record, removing escape and shift codes. Unmapped byte pairs become U+FFFD."""
    text = F.replace(raw, F.lit(GB2312_DESIGNATION))
    runs = F.regexp_extract_all(text, F.lit(r"\x0E[^\x0E\x0F]*+|[^\x0E\x0F]++"), 0)
    decoded = F.array_join(F.transform(runs, _decode_run), "")
    return F.when(raw.contains(SHIFT_OUT), decoded).otherwise(
        F.replace(text, F.lit(SHIFT_IN))
    )


def unencodable_characters(text: Column) -> Column:
    """Return the characters of ``text`` outside ASCII and GB 2312, preserving order and duplicates."""
    gb2312_chars = gb2312_grid().replace(REPLACEMENT_CHAR, "")
    return F.translate(non_ascii_characters(text), gb2312_chars, "")


def non_ascii_characters(text: Column) -> Column:
    """Return ``text`` with all ASCII characters removed."""
    return F.regexp_replace(text, r"\p{ASCII}++", "")


def _decode_run(run: Column) -> Column:
    pairs = F.regexp_extract_all(run, F.lit(r"[^\x0E]{1,2}"), 0)
    return F.when(
        run.startswith(SHIFT_OUT), F.array_join(F.transform(pairs, _decode_pair), "")
    ).otherwise(run)


def _decode_pair(pair: Column) -> Column:
    # Every cell is two bytes wide in UTF-16, so characters can be looked up by offset without a scan.
    code_table = F.lit(gb2312_grid().encode("utf-16-be"))
    cell_index = (
        (F.ascii(pair) - FIRST_BYTE) * GRID_SIZE
        + F.ascii(F.substring(pair, 2, 1))
        - FIRST_BYTE
    )
    character = F.decode(F.substring(code_table, cell_index * 2 + 1, 2), "UTF-16BE")
    return F.when(pair.rlike("[!-~]{2}"), character).otherwise(REPLACEMENT_CHAR)
