"""Strict number parsing on text columns.

Spark's casts are lenient: they trim whitespace and accept ``inf`` or
``nan`` in any case. The rules here first check the exact accepted text
with a regular expression and cast only text that passes.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Optional sign and ASCII digits.
ASCII_INTEGER = r"\A[+-]?[0-9]+\z"

# Optional sign and decimal digits of any script (Unicode category Nd).
UNICODE_INTEGER = r"\A[+-]?\p{Nd}+\z"

# A plain decimal number: sign, digits with an optional point, exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The text a Java floating-point parser accepts: after optional leading and
# trailing characters up to U+0020, a signed decimal with optional point,
# exponent and d/D/f/F suffix; a hexadecimal floating literal; or exactly
# NaN or Infinity.
_JAVA_DOUBLE_BODY = (
    r"[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)
JAVA_DOUBLE = r"\A[\x00-\x20]*" + _JAVA_DOUBLE_BODY + r"[\x00-\x20]*\z"
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


@functools.cache
def decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and its ASCII digit.

    Built from the Unicode database so the table follows its rule (category
    Nd, with the digit's decimal value) rather than a hand-written list.
    """
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char) == "Nd" and not "0" <= char <= "9":
            source.append(char)
            target.append(str(unicodedata.decimal(char)))
    return "".join(source), "".join(target)


def ascii_digits(text: Column) -> Column:
    """Replace every decimal digit of another script by its ASCII digit."""
    source, target = decimal_digit_table()
    return F.translate(text, source, target)


def int32_from_text(text: Column, any_script_digits: bool = False) -> Column:
    """Signed 32-bit integer of text, NULL unless it is exactly one.

    The text must be an optional ``+`` or ``-`` followed only by digits, with
    a value in the 32-bit range. Leading zeros are fine; whitespace, points
    and exponents are not. With ``any_script_digits`` the digits may be
    decimal digits of any script, as Java's integer parser allows.
    """
    pattern = UNICODE_INTEGER if any_script_digits else ASCII_INTEGER
    digits = ascii_digits(text) if any_script_digits else text
    # try_cast gives NULL on overflow, so the range check costs nothing extra.
    return F.when(text.rlike(pattern), digits.try_cast("int"))


def int64_from_text(text: Column) -> Column:
    """Signed 64-bit integer of text made of an optional sign and ASCII digits."""
    return F.when(text.rlike(ASCII_INTEGER), text.try_cast("bigint"))


def is_java_double(text: Column) -> Column:
    """True when text is a floating-point literal as Java parses it."""
    return F.coalesce(text.rlike(JAVA_DOUBLE), F.lit(False))


def java_double(text: Column) -> Column:
    """Double value of a Java floating-point literal, NULL for anything else.

    Unlike a plain cast, lower-case ``nan``, ``inf`` and ``infinity`` are
    rejected, and only the exact spellings ``NaN`` and ``Infinity`` pass.
    """
    bare = F.regexp_replace(text, _EDGE_CONTROL, "")
    return F.when(is_java_double(text), bare.try_cast("double"))
