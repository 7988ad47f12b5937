"""Column functions for the text cells of the store: integer cells, row keys and times.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage
code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional sign and decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range that has a
# four-digit year and that Spark timestamps can hold.
MIN_TEXT_SECOND = -62135596800
MAX_TEXT_SECOND = 253402300799

SECONDS_PER_DAY = 86400


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def integer_value(text: Column, bits: int = 64) -> Column:
    """Integer text as INT (bits=32) or BIGINT (bits=64); null if not integer text in range."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))


def cell_int(text: Column) -> Column:
    """A stored number cell read as a 32-bit integer, ignoring surrounding spaces."""
    return integer_value(F.trim(text), 32)


def rowkey_second(rowkey: Column) -> Column:
    """The epoch second in a row key: the text after its last ``_`` as a 64-bit integer."""
    return F.when(rowkey.contains("_"), integer_value(F.substring_index(rowkey, "_", -1), 64))


def counted_second(rowkey: Column) -> Column:
    """The row key's second, or null when it is not an integer or is 0 (no message time)."""
    s = rowkey_second(rowkey)
    return F.when(s != 0, s)


def _in_text_range(seconds: Column) -> Column:
    return seconds.between(MIN_TEXT_SECOND, MAX_TEXT_SECOND)


def utc_day(seconds: Column) -> Column:
    """UTC calendar date (DATE) of an epoch second."""
    days = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    return F.when(_in_text_range(seconds), F.date_from_unix_date(days))


def utc_hour(seconds: Column) -> Column:
    """The epoch second truncated to its UTC hour, as a TIMESTAMP."""
    return F.when(_in_text_range(seconds), F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))


def utc_floor(seconds: Column, width: int) -> Column:
    """The epoch second truncated to a multiple of ``width`` seconds, as a TIMESTAMP."""
    return F.when(_in_text_range(seconds), F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(width))))


def utc_text(seconds: Column) -> Column:
    """UTC wall-clock text ``yyyy-MM-ddTHH:mm:ss.000`` of an epoch second.

    Computed with date and integer arithmetic instead of a formatter, so it is exact,
    fast and independent of the session time zone.
    """
    day = utc_day(seconds)
    sod = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.when(
        day.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.000",
            day.cast("string"),
            (sod / 3600).cast("int"),
            (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
        ),
    )


def zone_text(seconds: Column, tz: str, pattern: str) -> Column:
    """Local time of an epoch second in zone ``tz`` formatted with a datetime pattern.

    The CSV writer takes its own zone, so the result ignores the session time zone.
    Null for a null or out-of-range second.
    """
    ts = F.timestamp_seconds(seconds)
    text = F.to_csv(F.struct(ts.alias("t")), {"timeZone": tz, "timestampFormat": pattern})
    return F.when(seconds.isNotNull() & _in_text_range(seconds), text)


LOCAL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def local_text(seconds: Column, tz: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.000`` in zone ``tz``."""
    return zone_text(seconds, tz, LOCAL_PATTERN)


def offset_text(seconds: Column, tz: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus the zone offset (``Z`` when it is zero) in zone ``tz``."""
    return zone_text(seconds, tz, OFFSET_PATTERN)
