"""The stored row: how an accepted message becomes the all-text row of the store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devicelake.functions.text import utc_text


def row_key(device_id: Column, second: Column) -> Column:
    """``deviceId + "_" + second`` with the second unpadded; null if either is null."""
    return F.concat(device_id, F.lit("_"), second.cast("string"))


def number_cell(value: Column) -> Column:
    """A number as decimal text."""
    return value.cast("string")


def coordinate_cell(value: Column) -> Column:
    """A coordinate as decimal text, or the text ``null`` when the message had none."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def stored_columns(decoded: Column, raw_text: Column) -> list[Column]:
    """The stored row's cells from a :func:`decode_lenient` struct and the message text."""
    return [
        row_key(decoded["deviceId"], decoded["time"]).alias("rowkey"),
        raw_text.alias("rawValue"),
        decoded["deviceId"].alias("deviceId"),
        number_cell(decoded["temperature"]).alias("temperature"),
        coordinate_cell(decoded["latitude"]).alias("latitude"),
        coordinate_cell(decoded["longitude"]).alias("longitude"),
        utc_text(decoded["time"]).alias("time"),
    ]


def envelope_stored_columns(decoded: Column, raw_text: Column) -> list[Column]:
    """The stored row's cells from a :func:`decode_envelope` struct (coordinates are text)."""
    return [
        row_key(decoded["deviceId"], decoded["time"]).alias("rowkey"),
        raw_text.alias("rawValue"),
        decoded["deviceId"].alias("deviceId"),
        number_cell(decoded["temperature"]).alias("temperature"),
        decoded["latitude"].alias("latitude"),
        decoded["longitude"].alias("longitude"),
        utc_text(decoded["time"]).alias("time"),
    ]
