"""Parsing of event times written in mixed formats, one row at a time.

Each value is matched against an explicit list of accepted shapes; nothing is
guessed from other rows. Times without a zone are UTC (the session time zone).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally with a time joined by 'T' or a space (seconds and
# fraction optional) and a zone ('Z' or an offset).
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
# 'yyyy/MM/dd HH:mm:ss'
SLASH_PATTERN = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"
# Epoch seconds as plain digits, leading zeros allowed.
DIGITS_PATTERN = r"^\d+$"
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Largest epoch second that is still a four-digit year (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` into a UTC timestamp; anything outside the accepted shapes is null."""
    value = F.trim(text, F.lit(WHITE_SPACE))
    # Spark's cast needs seconds before a zone, so "10:30+01:00" becomes "10:30:00+01:00".
    iso = F.regexp_replace(value, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?=$|Z|[+-])", "$1T$2:00")
    slash = F.regexp_replace(value, "/", "-")
    seconds = F.regexp_replace(value, "^0+(?=[0-9])", "").try_cast("bigint")
    return (
        F.when(value.rlike(ISO_PATTERN), iso.try_cast("timestamp"))
        .when(value.rlike(SLASH_PATTERN), slash.try_cast("timestamp"))
        .when(
            value.rlike(DIGITS_PATTERN) & (seconds <= F.lit(MAX_EPOCH_SECONDS)),
            F.timestamp_seconds(seconds),
        )
    )


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp, e.g. ``2025-03-17T00:00:00Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc(ts: datetime) -> datetime:
    """``ts`` as an aware UTC datetime (naive values are taken as UTC)."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def timestamp_literal(ts: datetime | None) -> Column:
    """A timestamp literal for a run time given by the caller (naive values are UTC)."""
    if ts is None:
        return F.lit(None).cast("timestamp")
    return F.lit(utc(ts)).cast("timestamp")
