"""Weather and click records of one live stream, routed by their topic.

Records have the columns of Spark's Kafka source: ``key, value`` (bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``. Each record is read and parsed once,
whatever its topic, and both kinds of running totals live in one keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.codecs import long_to_bytes
from opsledger.functions.dates import utc_day
from opsledger.functions.fields import field
from opsledger.functions.text import averages_sentence
from opsledger.operators import weather

WEATHER_TOPIC, CLICK_TOPIC = "weather-data", "clicks"
AVERAGES_TOPIC, COUNTS_TOPIC = "station-averages", "click-counts"

READING, CLICK = "reading", "click"


def _typed(records: DataFrame) -> DataFrame:
    """All records with text keys and values; those of the weather topic also with their numbers."""
    text = F.col("value").cast("string")
    messages = records.where(F.col("topic").isin(WEATHER_TOPIC, CLICK_TOPIC)).select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("user_key"),
        text.alias("text"),
        F.when(F.col("topic") == WEATHER_TOPIC, text).alias("msg_value"),
    )
    return weather.with_values(messages)


def _hot_reading() -> Column:
    return (F.col("topic") == WEATHER_TOPIC) & weather.is_valid() & weather.is_hot(F.col("temperature"))


def _entries(records: DataFrame, is_click: Column) -> DataFrame:
    """Hot readings, converted, and the click records for which ``is_click`` holds."""
    click = (F.col("topic") == CLICK_TOPIC) & is_click
    hot = _typed(records).where(_hot_reading() | click)
    return hot.select(
        F.when(click, F.lit(CLICK)).otherwise(F.lit(READING)).alias("point"),
        F.col("partition").alias("kpart"),
        F.col("offset").alias("msg_offset"),
        F.when(click, F.col("user_key")).otherwise(field(F.col(weather.FIELDS), 1)).alias("key"),
        F.when(~click, weather.celsius_to_fahrenheit(F.col("temperature"))).alias("temperature"),
        F.when(~click, F.col("humidity")).alias("humidity"),
    )


def log_entries(records: DataFrame) -> DataFrame:
    """``point, kpart, msg_offset, key, temperature, humidity`` for every record that the live job handles.

    Point ``reading`` sees each hot reading after its conversion to Fahrenheit, point
    ``click`` each record of the click topic, also those that are never counted.
    """
    return _entries(records, F.lit(True))


def running_totals(records: DataFrame) -> DataFrame:
    """Per station the sums and number of its hot readings, per user the number of clicks.

    ``topic`` is the one that the totals are published to. Works on a stream, where it
    is the stateful step; sums and counts combine within tasks before the shuffle, so a
    busy key adds one row per task.
    """
    counted = _entries(records, F.col("user_key").isNotNull() & F.col("text").isNotNull())
    topic = F.when(F.col("point") == CLICK, F.lit(COUNTS_TOPIC)).otherwise(F.lit(AVERAGES_TOPIC))
    return counted.groupBy(topic.alias("topic"), "key").agg(
        F.sum("temperature").alias("temp_sum"), F.sum("humidity").alias("humidity_sum"), F.count(F.lit(1)).alias("n")
    )


def output_records(totals: DataFrame) -> DataFrame:
    """``topic, key, value`` as published, with the numbers behind them: ``n, avg_temp_f, avg_humidity``.

    The value is a station's averages sentence, or a user's count as 8 big-endian bytes.
    """
    means = F.try_divide(F.col("temp_sum"), F.col("n")), F.try_divide(F.col("humidity_sum"), F.col("n"))
    value = F.when(F.col("topic") == COUNTS_TOPIC, long_to_bytes(F.col("n"))).otherwise(averages_sentence(*means).cast("binary"))
    return totals.select(
        "topic", "key", value.alias("value"), "n", means[0].alias("avg_temp_f"), means[1].alias("avg_humidity")
    )


def rejected_messages(records: DataFrame) -> DataFrame:
    """``kpart, msg_offset, raw, reason`` of weather records that the message rule rejects."""
    rejects = _typed(records).where((F.col("topic") == WEATHER_TOPIC) & ~weather.is_valid())
    return rejects.select(
        F.col("partition").alias("kpart"), F.col("offset").alias("msg_offset"), F.col("text").alias("raw"), weather.reject_reason().alias("reason")
    )


def archive_records(records: DataFrame) -> DataFrame:
    """Every record unchanged, with the UTC ``day`` of its timestamp."""
    return records.select("topic", "key", "value", "partition", "offset", "timestamp", utc_day(F.col("timestamp")).alias("day"))


def archive_contents(archive: DataFrame) -> DataFrame:
    """Per topic, day and partition: ``n_records, first_offset, last_offset, value_bytes``."""
    return archive.groupBy("topic", "day", F.col("partition").alias("kpart")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
    )
