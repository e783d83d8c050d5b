"""Keyed message topics on Kafka: frames to message tables and back.

The jobs read topics as message tables (``record_id, kpart, msg_offset``,
a key column, a value column, ``produced_at``), whether the messages come
from Kafka or from Parquet files. These functions map Spark's Kafka source
frame (``key, value, topic, partition, offset, timestamp``) onto that shape,
and keyed results onto the frame Spark's Kafka sink writes. The Kafka
connector package must be on the classpath to read or write a broker; the
column mappings themselves need no broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The columns of Spark's Kafka source that the jobs use.
RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

# Bits of ``record_id`` that hold the offset; the partition fills the rest.
OFFSET_BITS = 48


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A streaming Kafka frame over ``topic`` (or several, by commas), from its first record by default."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def messages_from_kafka(
    frame: DataFrame, key_column: str = "msg_key", value_column: str = "msg_value", value_as_text: bool = True
) -> DataFrame:
    """A Kafka source frame as a message table.

    ``record_id`` puts the partition in the high bits and the offset in the
    low ``OFFSET_BITS`` bits, so it is unique and follows offset order
    within each partition. Keys become text; values become text unless
    ``value_as_text`` is false (for 8-byte counts).
    """
    value = F.col("value").cast("string") if value_as_text else F.col("value")
    return frame.select(
        (F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("kpart"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias(key_column),
        value.alias(value_column),
        F.col("timestamp").alias("produced_at"),
    )


def kafka_records(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``key, value`` as bytes, the frame Spark's Kafka sink writes; text is UTF-8."""
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    return df.select(key_col.cast("binary").alias("key"), value_col.cast("binary").alias("value"))


def write_topic(records: DataFrame, servers: str, topic: str):
    """A streaming writer of ``kafka_records`` output to ``topic``."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
    )
