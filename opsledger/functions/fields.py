"""Splitting delimited text into fields.

Two conventions are used by the inputs:

- Java's ``String.split``: every separator splits, empty fields at the end
  are dropped and empty fields at the start are kept.
- CSV: commas split, except inside a field enclosed in double quotes, which
  loses its quotes. Text with quotes elsewhere is kept as written.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text enclosed in double quotes; a doubled quote inside stands for one.
_ENCLOSED = r'"[^"]*+(?:""[^"]*+)*+"'

# One CSV field after a comma: an enclosed field, which may hold commas, or the
# text up to the next comma. Quotes enclose a field only if they end with it.
_CSV_FIELD = rf",({_ENCLOSED}(?=,|\z)|[^,]*)"

# Separators that mean themselves in a Java regular expression.
_PLAIN_SEPARATORS = {" ", ",", ";", ":", "\t"}


def split_dropping_trailing_empty(text: Column, separator: str) -> Column:
    """Fields of text split at every ``separator`` character.

    Trailing empty fields are dropped, so ``"a,b,,"`` has two fields, while a
    leading separator still yields an empty first field.
    """
    literal = separator if separator in _PLAIN_SEPARATORS else re.escape(separator)
    stripped = F.regexp_replace(text, f"(?:{literal})+\\z", "")
    return F.split(stripped, literal, -1)


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line, quotes removed, empty fields as NULL.

    A comma is put before the line, so that an empty first field is found too.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, _csv_value)


def _csv_value(value: Column) -> Column:
    inner = F.replace(value.substr(F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
    text = F.when(value.rlike(rf"\A{_ENCLOSED}\z"), inner).otherwise(value)
    return F.when(text != "", text)


def field(fields: Column, position: int) -> Column:
    """The field at 1-based ``position``, NULL when the line is shorter."""
    return F.get(fields, position - 1)
