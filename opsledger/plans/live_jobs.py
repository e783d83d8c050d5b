"""Jobs that follow the live weather and click topics until they are stopped.

``records`` is any streaming DataFrame with the columns of Spark's Kafka source, for
one ``sources.topics.read_topic(spark, servers, "weather-data,clicks")``. A job keeps
its checkpoints beside its output, so starting it again on the same folder goes on
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsledger.operators import live_topics
from opsledger.sources.topics import RECORD_SCHEMA
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog

PUBLISHED_SCHEMA = "topic string, key string, value binary, n long, avg_temp_f double, avg_humidity double"
LOG_SCHEMA = "point string, kpart int, msg_offset long, key string, temperature double, humidity double"
ARCHIVE_SCHEMA = f"{RECORD_SCHEMA}, day date"


def _append(rows: DataFrame, folder: str, name: str, every: str, *partitions: str) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/name``; a repeated batch adds nothing."""
    writer = rows.writeStream.queryName(name).outputMode("append").format("parquet").option("path", f"{folder}/{name}")
    if partitions:
        writer = writer.partitionBy(*partitions)
    return writer.option("checkpointLocation", f"{folder}/checkpoints/{name}").trigger(processingTime=every).start()


def follow_topics(
    records: DataFrame,
    folder: str,
    every: str = "10 seconds",
    publish: Callable[[DataFrame, int], None] | None = None,
    log: bool = False,
) -> list[StreamingQuery]:
    """Keep station averages and click counts up to date while records arrive.

    One query publishes every changed average and count to the changelog
    ``folder/published``, or hands each batch to ``publish``, which then sees columns
    ``topic, key, value`` and more, and may see a batch again after a failure. A second
    one puts malformed weather messages into ``folder/rejects``. With ``log``, a third
    writes every handled record to ``folder/log`` without touching what is published.
    The queries run until they are stopped.
    """
    totals = live_topics.output_records(live_topics.running_totals(records))
    publisher = totals.writeStream.queryName("published").outputMode("update")
    publisher = publisher.foreachBatch(publish or batch_folder_writer(f"{folder}/published"))
    publisher = publisher.option("checkpointLocation", f"{folder}/checkpoints/published").trigger(processingTime=every)
    queries = [publisher.start(), _append(live_topics.rejected_messages(records), folder, "rejects", every)]
    if log:
        queries.append(_append(live_topics.log_entries(records), folder, "log", every))
    return queries


def archive_topics(records: DataFrame, folder: str, every: str = "5 minutes") -> list[StreamingQuery]:
    """Store every record in ``folder/archive`` by topic and day, until stopped."""
    return [_append(live_topics.archive_records(records), folder, "archive", every, "topic", "day")]


def last_published(spark: SparkSession, folder: str) -> DataFrame:
    """The last record published per output topic and key: ``topic, key, n, avg_temp_f, avg_humidity, value``.

    ``value`` is text: the sentence of a station, or the 16 hex digits of a count's bytes.
    """
    changes = read_changelog(spark, f"{folder}/published", StructType.fromDDL(PUBLISHED_SCHEMA))
    text = F.when(F.col("topic") == live_topics.COUNTS_TOPIC, F.hex("value")).otherwise(F.col("value").cast("string"))
    last = latest_per_key(changes, ["topic", "key"])
    return last.select("topic", "key", "n", "avg_temp_f", "avg_humidity", text.alias("value"))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that ``follow_topics`` logged so far."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")


def read_archive(spark: SparkSession, folder: str, topic: str | None = None, day: date | None = None) -> DataFrame:
    """Archived records, of one topic or day if given; other folders are not read then."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/archive")
    if topic is not None:
        archive = archive.where(F.col("topic") == topic)
    return archive if day is None else archive.where(F.col("day") == F.lit(day))
