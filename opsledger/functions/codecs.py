"""Encodings of counts on keyed topics: signed 64-bit big-endian values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BYTES = 8


def long_to_hex(value: Column) -> Column:
    """16 upper-case hex digits of the 8-byte big-endian two's complement form."""
    return F.lpad(F.hex(value.cast("bigint")), 2 * LONG_BYTES, "0")


def long_to_bytes(value: Column) -> Column:
    """The 8-byte big-endian form of a signed 64-bit value."""
    return F.unhex(long_to_hex(value))


def bytes_to_long(data: Column) -> Column:
    """Signed 64-bit value of 8 big-endian bytes; NULL for NULL or other sizes."""
    decoded = F.conv(F.hex(data), 16, -10).cast("bigint")
    return F.when(F.octet_length(data) == LONG_BYTES, decoded)
