"""Helpers for timestamps without a time zone (``TIMESTAMP_NTZ``).

Many of Spark's time functions convert to the session time zone first, which shifts timestamps that fall in a
daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
SECONDS_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"

# The format of the table comment written by a sync, and the regex that extracts its timestamp.
_SYNC_COMMENT_FORMAT = "Updated at %Y-%m-%d %H:%M:%S."
_SYNC_COMMENT_PATTERN = rf"\AUpdated at ({SECONDS_PATTERN})\.\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``TIMESTAMP_NTZ`` literal; ``lit`` alone would attach a time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal, comparable with the difference of two timestamps."""
    return F.expr(f"INTERVAL {duration // timedelta(seconds=1)} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given ``width`` that contains ``timestamp``."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        / width.total_seconds()
    )


def format_sync_comment(synced_at: datetime) -> str:
    """Format the table comment for a sync that finished at ``synced_at``."""
    return synced_at.strftime(_SYNC_COMMENT_FORMAT)


def parse_sync_timestamp(comment: Column) -> Column:
    """Parse the sync timestamp from a table comment. Return null unless it fully matches and the timestamp is valid."""
    return F.regexp_extract(comment, _SYNC_COMMENT_PATTERN, 1).try_cast("timestamp_ntz")
