"""Strict calendar-date parsing from text, and the calendar day of a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit day, two-digit month, four-digit year: the sales date layout.
DAY_FIRST_LAYOUT = (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy")

# Four-digit year, two-digit month, two-digit day: the ISO layout.
ISO_LAYOUT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd")


def strict_date(text: Column, layout: tuple[str, str]) -> Column:
    """Date of text written exactly in ``layout``, NULL otherwise.

    The shape check rejects one-digit days or months and other layouts; the
    parse then rejects impossible dates such as 31/02/2024.
    """
    shape, pattern = layout
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def day_first_year(text: Column) -> Column:
    """Year of a real ``dd/MM/yyyy`` date, NULL for any other text."""
    return F.year(strict_date(text, DAY_FIRST_LAYOUT))


def iso_date(text: Column) -> Column:
    """Date of a real ``yyyy-MM-dd`` date, NULL for any other text."""
    return strict_date(text, ISO_LAYOUT)


def utc_day(at: Column) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(at, F.current_timezone()))
