"""Weather jobs over the ``weather_msgs`` topic and ``weather_json`` records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from opsledger.operators import weather
from opsledger.session import run_folder
from opsledger.sources.tables import (
    WEATHER_JSON,
    WEATHER_MESSAGES,
    read_table,
    table_path,
    weather_json_records,
    weather_messages,
)
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog
from opsledger.streaming.replay import STOP_ONCE, stream_table
from opsledger.streaming.runs import run_available, run_observed

STATION_CHANGE_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("temp_sum", DoubleType()),
        StructField("humidity_sum", DoubleType()),
        StructField("n", LongType()),
        StructField("value", StringType()),
    ]
)
TAP_SCHEMA = "batch_id BIGINT, n_rows BIGINT, n_updates BIGINT"
TOTAL_COLUMNS = ("station", "temp_sum", "humidity_sum", "n")


def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of valid messages."""
    return weather.weather_readings(weather_messages(spark, folder))


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages, written to a quarantine table and read back."""
    path = f"{run_folder(spark, 'weather_rejects')}/quarantine"
    weather.weather_rejects(weather_messages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def weather_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, valid, rejected and hot readings."""
    return weather.reject_rate(weather_messages(spark, folder))


def weather_station_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: messages, valid readings, rejects and the share above 30 °C."""
    return weather.station_quality(weather_messages(spark, folder))


def weather_hot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly above 30 °C."""
    return weather.hot_readings(weather.weather_readings(weather_messages(spark, folder)))


def weather_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    """Hot readings converted to Fahrenheit."""
    return weather.hot_fahrenheit_readings(weather_messages(spark, folder))


def weather_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Converted hot readings written as keyed JSON records and read back."""
    path = f"{run_folder(spark, 'weather_json_export')}/records"
    weather.readings_as_json(weather.hot_fahrenheit_readings(weather_messages(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)


def weather_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """JSON records decoded into readings; malformed JSON fails the job."""
    return weather.json_readings(weather_json_records(spark, folder))


def weather_averages_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's hot-weather averages recomputed in one batch."""
    readings = weather.hot_fahrenheit_readings(weather_messages(spark, folder))
    return weather.averages_from_totals(weather.station_totals(readings))


def publish_station_averages(messages: DataFrame, changelog: str) -> DataStreamWriter:
    """Keep hot-weather means per station over a stream of weather messages.

    ``messages`` is any streaming DataFrame with a ``msg_value`` column, a
    live topic for one. Per micro-batch the running totals of every station
    that received a hot reading go to a replay-safe changelog, with the
    averages sentence. Two ``observe`` taps count hot readings and updated
    stations without changing the published rows.
    """
    readings = weather.hot_fahrenheit_readings(messages).observe("hot_readings", F.count(F.lit(1)).alias("n_rows"))
    published = weather.totals_with_sentence(weather.station_totals(readings)).observe(
        "station_updates", F.count(F.lit(1)).alias("n_updates")
    )
    return published.writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


def quarantine_messages(messages: DataFrame, path: str) -> DataStreamWriter:
    """Append the malformed messages of a stream to the Parquet table at ``path``."""
    return weather.weather_rejects(messages).writeStream.outputMode("append").format("parquet").option("path", path)


def publish_json_averages(records: DataFrame, changelog: str) -> DataStreamWriter:
    """Keep means per record key over a stream of JSON readings, already in Fahrenheit.

    Records without a key or value are skipped. Malformed JSON stops the
    stream. Records group by their key, not the station inside the JSON.
    """
    keyed = records.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    readings = weather.decode_json_readings(keyed).select("msg_key", "temperature", "humidity")
    published = weather.totals_with_sentence(weather.station_totals(readings, key="msg_key"))
    return published.writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


@dataclass
class WeatherStreamRun:
    """What one run of the station-averages stream published."""

    changes: DataFrame
    taps: list[dict]

    def totals(self) -> DataFrame:
        return latest_totals(self.changes)


def latest_totals(changes: DataFrame) -> DataFrame:
    """The last published totals of every station."""
    return latest_per_key(changes.select(*TOTAL_COLUMNS, "batch_id"), "station").select(*TOTAL_COLUMNS)


def run_station_stream(
    spark: SparkSession, folder: str, job: str, arrivals: int | None = None, quarantine: bool = False
) -> WeatherStreamRun:
    """Run ``publish_station_averages`` over the message table, and ``quarantine_messages`` if asked."""
    run = run_folder(spark, job)
    changelog = f"{run}/changelog"
    taps: list[dict] = []

    def drain(messages: DataFrame) -> None:
        names = {"hot_readings": "n_rows", "station_updates": "n_updates"}
        writer = publish_station_averages(messages, changelog)
        taps.extend(run_observed(spark, writer, f"{run}/checkpoints/totals", names))
        if quarantine:
            run_available(quarantine_messages(messages, f"{run}/rejects"), f"{run}/checkpoints/rejects")

    messages, path = weather_messages(spark, folder), table_path(folder, WEATHER_MESSAGES)
    stream_table(messages, path, "record_id", arrivals, f"{run}/landing", drain)
    return WeatherStreamRun(changes=read_changelog(spark, changelog, STATION_CHANGE_SCHEMA), taps=taps)


def weather_station_averages(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """The whole weather job: running means per station from the raw topic.

    Returns the latest published state of every station, with its means
    and sentence; the changelog and quarantine stay under the run folder.
    """
    run = run_station_stream(spark, folder, "weather_station_averages", arrivals, quarantine=True)
    return weather.averages_from_totals(run.totals())


def weather_stream_totals(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """Running Fahrenheit and humidity sums and counts per station."""
    return run_station_stream(spark, folder, "weather_stream_totals", arrivals).totals()


def weather_averages_changelog(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """The published updates: one keyed sentence per station changed in a batch."""
    run = run_station_stream(spark, folder, "weather_averages_changelog", arrivals)
    return run.changes.select("batch_id", F.col("station").alias("key"), "value")


def weather_stream_tap(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """Per micro-batch: hot readings received and stations updated."""
    return spark.createDataFrame(run_station_stream(spark, folder, "weather_stream_tap", arrivals).taps, TAP_SCHEMA)


def weather_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Totals after a first run over part of the topic and a second run on its checkpoint."""
    return run_station_stream(spark, folder, "weather_stream_resume", 2).totals()


def weather_totals_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's final totals as keyed JSON state records, written and read back."""
    path = f"{run_folder(spark, 'weather_totals_json_export')}/records"
    readings = weather.hot_fahrenheit_readings(weather_messages(spark, folder))
    weather.totals_as_json(weather.station_totals(readings)).write.parquet(path)
    return spark.read.parquet(path)


def weather_json_averages(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Second stage: running means per record key over JSON readings."""
    run = run_folder(spark, "weather_json_averages")
    changelog = f"{run}/changelog"

    def drain(records: DataFrame) -> None:
        run_available(publish_json_averages(records, changelog), f"{run}/checkpoint")

    records, path = weather_json_records(spark, folder), table_path(folder, WEATHER_JSON)
    stream_table(records, path, "record_id", arrivals, f"{run}/landing", drain)
    return weather.averages_from_totals(latest_totals(read_changelog(spark, changelog, STATION_CHANGE_SCHEMA)))


def weather_heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's runs of three and more days in a row with readings above 30 °C."""
    return weather.heat_waves(read_table(spark, folder, WEATHER_MESSAGES, "msg_value", "produced_at"))
