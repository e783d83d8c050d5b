"""Text building: published records and report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix appended to the user id to form a click record's value.
CLICK_SUFFIX = ":click"

# The published sentence for a station's means: temperature in Fahrenheit
# and humidity in percent, each with two decimals rounded half up.
AVERAGES_SENTENCE = "Température Moyenne = %.2f°F, Humidité Moyenne = %.2f%%"


def click_value(user: Column) -> Column:
    """The value of a click record: the user id followed by ``:click``."""
    return F.concat(user, F.lit(CLICK_SUFFIX))


def averages_sentence(avg_temp_f: Column, avg_humidity: Column) -> Column:
    """The averages sentence, NULL when either mean is NULL.

    ``format_string`` follows Java's formatter: the shortest decimal form of
    each double is rounded half up, NaN prints ``NaN`` and infinity
    ``Infinity``, and the decimal separator is always a point.
    """
    sentence = F.format_string(AVERAGES_SENTENCE, avg_temp_f, avg_humidity)
    return F.when(avg_temp_f.isNotNull() & avg_humidity.isNotNull(), sentence)
