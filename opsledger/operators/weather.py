"""Weather readings: message parsing, hot-reading filter, totals and means.

The weather message rule: a message is valid when it is not NULL and,
split at every comma (trailing empty fields dropped), has at least three
fields whose second and third are Java floating-point literals. The station
is the first field as written, possibly empty; later fields are ignored.

Readings strictly above the threshold (30 °C, NaN excluded, infinity kept)
are converted to Fahrenheit and summed per station; means and the published
sentence are derived from the sums, which merge across partitions and
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.dates import utc_day
from opsledger.functions.fields import field, split_dropping_trailing_empty
from opsledger.functions.numbers import java_double
from opsledger.functions.text import averages_sentence

HOT_THRESHOLD_C = 30.0
READING_COLUMNS = ("record_id", "station", "temperature", "humidity")

# Numbers are read as text, so that only the allowed strings become special values.
READING_TEXT_SCHEMA = "array<struct<station:string,temperature:string,humidity:string,_end:string>>"


# The column that holds a message's fields once it is split.
FIELDS = "_fields"


def with_values(messages: DataFrame) -> DataFrame:
    """Split every message once at commas and type its second and third fields.

    ``temperature`` and ``humidity`` are both non-NULL exactly on the
    messages the rule accepts: a valid third field is a non-empty number,
    so the plain split agrees with the rule's split (which drops trailing
    empty fields) wherever it matters. Both steps pass through ``explode`` of a one-element
    array: filters are not pushed below it, so each is computed once.
    """
    staged = messages.select("*", F.explode(F.array(F.split(F.col("msg_value"), ",", -1))).alias(FIELDS))
    fields = F.col(FIELDS)
    numbers = F.struct(
        java_double(field(fields, 2)).alias("temperature"), java_double(field(fields, 3)).alias("humidity")
    )
    staged = staged.select("*", F.explode(F.array(numbers)).alias("_numbers"))
    return staged.select("*", "_numbers.temperature", "_numbers.humidity").drop("_numbers")


def is_valid():
    """True for messages of ``with_values`` that the rule accepts."""
    return F.col("temperature").isNotNull() & F.col("humidity").isNotNull()


def reject_reason():
    """Why a message with a NULL value fails the rule."""
    kept = split_dropping_trailing_empty(F.col("msg_value"), ",")
    return (
        F.when(F.col("msg_value").isNull(), F.lit("null message"))
        .when(F.size(kept) < 3, F.lit("fewer than three fields"))
        .when(F.col("temperature").isNull(), F.lit("temperature is not a number"))
        .otherwise(F.lit("humidity is not a number"))
    )


def weather_readings(messages: DataFrame) -> DataFrame:
    """Valid messages as ``record_id, station, temperature, humidity`` (°C, %)."""
    return (
        with_values(messages)
        .where(is_valid())
        .select("record_id", field(F.col(FIELDS), 1).alias("station"), "temperature", "humidity")
    )


def weather_rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages as ``record_id, raw, reason``; reasons only for these."""
    return (
        with_values(messages)
        .where(~is_valid())
        .select("record_id", F.col("msg_value").alias("raw"), reject_reason().alias("reason"))
    )


def is_hot(temperature, threshold: float = HOT_THRESHOLD_C):
    """Strictly above ``threshold``; NaN is never hot (Spark orders NaN above all)."""
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def hot_readings(readings: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Readings strictly above ``threshold`` degrees Celsius, values unchanged."""
    return readings.where(is_hot(F.col("temperature"), threshold))


def celsius_to_fahrenheit(celsius):
    """``C * 9 / 5 + 32`` evaluated in that order in double precision."""
    return celsius.cast("double") * 9 / 5 + 32


def to_fahrenheit(readings: DataFrame) -> DataFrame:
    """Replace ``temperature`` by its Fahrenheit value."""
    return readings.withColumn("temperature", celsius_to_fahrenheit(F.col("temperature")))


def hot_fahrenheit_readings(messages: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Parse, keep hot readings and convert them: the input of the station totals."""
    return to_fahrenheit(hot_readings(weather_readings(messages), threshold))


def station_totals(readings_f: DataFrame, key: str = "station") -> DataFrame:
    """Per station: ``temp_sum, humidity_sum, n`` over Fahrenheit readings.

    Sums and counts combine map-side before the shuffle, so a station with a
    large share of readings adds one partial row per task, not a hot task.
    """
    return readings_f.groupBy(F.col(key).alias("station")).agg(
        F.sum("temperature").alias("temp_sum"),
        F.sum("humidity").alias("humidity_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def _means():
    return (
        F.try_divide(F.col("temp_sum"), F.col("n")),
        F.try_divide(F.col("humidity_sum"), F.col("n")),
    )


def totals_with_sentence(totals: DataFrame) -> DataFrame:
    """``station, temp_sum, humidity_sum, n, value``: totals and their sentence."""
    avg_t, avg_h = _means()
    return totals.select("station", "temp_sum", "humidity_sum", "n", averages_sentence(avg_t, avg_h).alias("value"))


def averages_from_totals(totals: DataFrame) -> DataFrame:
    """``station, n, avg_temp_f, avg_humidity, value`` from running totals."""
    avg_t, avg_h = _means()
    return totals.select(
        "station",
        "n",
        avg_t.alias("avg_temp_f"),
        avg_h.alias("avg_humidity"),
        averages_sentence(avg_t, avg_h).alias("value"),
    )


def readings_as_json(readings: DataFrame) -> DataFrame:
    """Keyed JSON records ``record_id, key, value``; NaN and infinities as strings."""
    return readings.select(
        "record_id",
        F.col("station").alias("key"),
        F.to_json(F.struct("station", "temperature", "humidity")).alias("value"),
    )


def totals_as_json(totals: DataFrame) -> DataFrame:
    """Keyed JSON state records ``key, value`` with ``tempSum, humiditySum, count``."""
    return totals.select(
        F.col("station").alias("key"),
        F.to_json(
            F.struct(
                F.col("temp_sum").alias("tempSum"),
                F.col("humidity_sum").alias("humiditySum"),
                F.col("n").alias("count"),
            )
        ).alias("value"),
    )


def decode_json_readings(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decode JSON reading objects; any invalid JSON fails the job.

    A NULL record gives NULL fields. Otherwise missing or NULL numbers are
    0.0, the strings ``NaN``, ``Infinity`` and ``-Infinity`` mean those
    values, and unknown fields are ignored. Adds ``station, temperature,
    humidity``.
    """
    value = F.col(value_col)
    # The parser ignores what follows the first JSON value. So the record is read as the first of two
    # objects in an array; the second holds the record's hash, which the record itself cannot supply.
    strict = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    end = F.xxhash64(value).cast("string")
    text = F.concat(F.lit("["), value, F.lit(',{"_end":"'), end, F.lit('"}]'))
    decoded = F.from_json(text, READING_TEXT_SCHEMA, strict)
    alone = (F.size(decoded) == 2) & decoded[0].isNotNull() & (F.get(decoded, F.lit(1))["_end"] == end)
    one = F.when(value.isNull() | alone, decoded)
    one = F.when(value.isNotNull() & one.isNull(), F.raise_error(F.lit("not one JSON object"))).otherwise(one)
    staged = records.select("*", F.explode(F.array(one)).alias("_decoded"))
    reading = F.col("_decoded")[0]

    def number(name: str):
        text = reading[name]
        return F.when(value.isNotNull(), F.when(text.isNull(), F.lit(0.0)).otherwise(text.cast("double")))

    typed = staged.select(
        "*", reading["station"].alias("station"), number("temperature").alias("temperature"), number("humidity").alias("humidity")
    )
    # The filter keeps every row. It needs the decoded values, so bad JSON also fails a plain count.
    kept = value.isNull() | (F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    return typed.where(kept).drop("_decoded")


def json_readings(records: DataFrame) -> DataFrame:
    """``record_id, station, temperature, humidity`` from JSON records."""
    return decode_json_readings(records).select(*READING_COLUMNS)


def reject_rate(messages: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Per topic partition: messages, valid readings, rejects and hot readings."""
    valid = is_valid()
    return with_values(messages).groupBy("kpart").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.count_if(valid & is_hot(F.col("temperature"), threshold)).alias("n_hot"),
    )


def station_quality(messages: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Per station: messages, valid readings, rejects, hot readings and hot share.

    The station is the first comma-separated field of the message as
    written, so rejected messages count against the station that sent
    them; NULL messages fall under a NULL station. ``hot_share`` is hot
    readings over valid readings, NULL for a station with no valid reading.
    A high reject count points at a broken sensor, a high hot share at a
    hot station. One partial aggregate per task precedes the shuffle of
    station keys, so a station holding most messages costs one row per task.
    """
    valid = is_valid()
    counted = with_values(messages).groupBy(field(F.col(FIELDS), 1).alias("station")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.count_if(valid & is_hot(F.col("temperature"), threshold)).alias("n_hot"),
    )
    return counted.select(
        "*",
        F.when(F.col("n_valid") > 0, F.col("n_hot") / F.col("n_valid")).alias("hot_share"),
    )


def heat_waves(messages: DataFrame, min_days: int = 3) -> DataFrame:
    """Longest runs of consecutive hot days per station: ``station, first_day, last_day, n_days, max_temperature``.

    A day is hot if the station sent a reading above 30 °C on it (UTC, by
    ``produced_at``). Readings are first reduced to one row per station and day; days
    of one run share the difference between their date and their rank.
    """
    hot = with_values(messages).where(is_valid() & is_hot(F.col("temperature")))
    day = utc_day(F.col("produced_at")).alias("day")
    days = hot.groupBy(field(F.col(FIELDS), 1).alias("station"), day).agg(F.max("temperature").alias("hottest"))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("station", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.max("hottest").alias("max_temperature"),
    )
    return runs.where(F.col("n_days") >= min_days).drop("run")
