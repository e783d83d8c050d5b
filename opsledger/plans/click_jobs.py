"""Click jobs over the ``click_msgs`` topic, the ``click_count_log`` changelog
and ``lookup_requests``.

The click job counts every click record per user on a running stream,
publishes each changed total as an 8-byte big-endian upsert, materializes
the latest published count per user and answers lookups against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from opsledger.functions.codecs import bytes_to_long
from opsledger.operators import clicks, visits
from opsledger.session import rocksdb_state, run_folder
from opsledger.sources.tables import (
    CLICK_COUNT_LOG,
    CLICK_MESSAGES,
    LOOKUP_REQUESTS,
    click_count_log,
    click_messages,
    lookup_requests,
    read_table,
    table_path,
    written,
)
from opsledger.streaming import fs
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog
from opsledger.streaming.replay import STOP_ONCE, stream_table
from opsledger.streaming.runs import run_available, run_observed

TOP_USERS = 10

# Partitions of the stored counts, by a hash of the user. A table keeps the number it began with.
COUNT_BUCKETS = 64
BUCKET = "bucket"

COUNT_CHANGE_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("clicks", LongType()),
        StructField("value", BinaryType()),
        StructField("value_hex", StringType()),
    ]
)
CURRENT_COUNTS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("clicks", LongType()),
        StructField("msg_offset", LongType()),
        StructField("kpart", IntegerType()),
    ]
)
VISIT_CHANGE_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("clicks", LongType()),
        StructField("removed", BooleanType()),
    ]
)
TAP_SCHEMA = "batch_id BIGINT, n_records BIGINT, n_clicks BIGINT, n_users BIGINT"


def clicks_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed click records, written to a records folder and read back."""
    path = f"{run_folder(spark, 'clicks_publish')}/records"
    clicks.click_records(click_messages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def click_counts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """All click counts recomputed in one batch over the whole topic."""
    return clicks.click_counts(click_messages(spark, folder))


def publish_click_counts(messages: DataFrame, changelog: str) -> DataStreamWriter:
    """Count clicks per user on a stream of click messages.

    ``messages`` is any streaming DataFrame with ``user_key`` and
    ``msg_value`` columns, a live topic for one. Every micro-batch publishes
    the new total of each user counted in it, with the total's 8-byte
    big-endian form, to a replay-safe changelog. Three ``observe`` taps count
    records received, clicks counted and users updated per batch without
    changing what is published.
    """
    received = messages.observe("received", F.count(F.lit(1)).alias("n_records"))
    counted = clicks.counted_clicks(received).observe("counted", F.count(F.lit(1)).alias("n_clicks"))
    totals = clicks.encode_counts(clicks.click_counts(counted)).observe("updated", F.count(F.lit(1)).alias("n_users"))
    return totals.writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


@dataclass
class ClickStreamRun:
    """What one run of the click counting stream published."""

    changes: DataFrame
    taps: list[dict]

    def counts(self) -> DataFrame:
        """The last published total of every user."""
        return latest_per_key(self.changes.select("user_id", "clicks", "batch_id"), "user_id").select("user_id", "clicks")


def run_click_stream(spark: SparkSession, folder: str, job: str, arrivals: int | None = None) -> ClickStreamRun:
    """Run ``publish_click_counts`` over the message table."""
    run = run_folder(spark, job)
    changelog = f"{run}/changelog"
    taps: list[dict] = []

    def drain(messages: DataFrame) -> None:
        names = {"received": "n_records", "counted": "n_clicks", "updated": "n_users"}
        taps.extend(run_observed(spark, publish_click_counts(messages, changelog), f"{run}/checkpoint", names))

    messages, path = click_messages(spark, folder), table_path(folder, CLICK_MESSAGES)
    stream_table(messages, path, "record_id", arrivals, f"{run}/landing", drain)
    return ClickStreamRun(changes=read_changelog(spark, changelog, COUNT_CHANGE_SCHEMA), taps=taps)


def clicks_stream_counts(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """Running click counts per user, as last published by the stream."""
    return run_click_stream(spark, folder, "clicks_stream_counts", arrivals).counts()


def clicks_stream_changelog(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """Per micro-batch, the changed totals as 16 hex digits of their 8 bytes."""
    run = run_click_stream(spark, folder, "clicks_stream_changelog", arrivals)
    return run.changes.select("batch_id", "user_id", "value_hex")


def clicks_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Counts after a first run over part of the topic and a second run on its checkpoint."""
    return run_click_stream(spark, folder, "clicks_stream_resume", 2).counts()


def clicks_stream_tap(spark: SparkSession, folder: str, arrivals: int | None = None) -> DataFrame:
    """Per micro-batch: records received, clicks counted, users updated."""
    return spark.createDataFrame(run_click_stream(spark, folder, "clicks_stream_tap", arrivals).taps, TAP_SCHEMA)


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest count per user from the published changelog, with its position."""
    return clicks.latest_counts(clicks.decode_count_log(click_count_log(spark, folder)))


def clicks_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot of current counts, written as the counts table and read back."""
    path = f"{run_folder(spark, 'clicks_latest_counts')}/current_counts"
    current_counts(spark, folder).select("user_id", "clicks").write.parquet(path)
    return spark.read.parquet(path)


def clicks_top_users(spark: SparkSession, folder: str, k: int = TOP_USERS) -> DataFrame:
    """The users with the most clicks in the current counts, for the click dashboard."""
    return clicks.top_users(current_counts(spark, folder), k)


def clicks_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup request answered from the current counts; 0 when unknown."""
    return clicks.lookup_counts(lookup_requests(spark, folder), current_counts(spark, folder))


def answer_lookups(requests: DataFrame, counts: DataFrame, answers: str) -> DataStreamWriter:
    """Answer a stream of lookup requests from ``counts``, appending to the table at ``answers``."""
    answered = clicks.lookup_counts(requests, counts)
    return answered.writeStream.outputMode("append").format("parquet").option("path", answers)


def clicks_lookup_stream(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Lookup requests answered as a stream against a fixed counts table.

    The counts snapshot is written once; a stream-static left join answers
    the requests into an append-only answers table.
    """
    run = run_folder(spark, "clicks_lookup_stream")
    counts_path = f"{run}/current_counts"
    current_counts(spark, folder).select("user_id", "clicks").write.parquet(counts_path)
    answers = f"{run}/answers"

    def drain(requests: DataFrame) -> None:
        run_available(answer_lookups(requests, spark.read.parquet(counts_path), answers), f"{run}/checkpoint")

    requests, path = lookup_requests(spark, folder), table_path(folder, LOOKUP_REQUESTS)
    stream_table(requests, path, "request_id", arrivals, f"{run}/landing", drain)
    return spark.read.parquet(answers)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current-counts table that ``upsert_counts`` keeps at ``path``; empty before the first batch."""
    table = StructType([*CURRENT_COUNTS_SCHEMA.fields, StructField(BUCKET, IntegerType())])
    if not fs.exists(spark, f"{path}/counts"):
        return spark.createDataFrame([], table)
    return spark.read.schema(table).parquet(f"{path}/counts")


def upsert_counts(path: str, batch: DataFrame, batch_id: int, buckets: int = COUNT_BUCKETS) -> None:
    """Merge one batch of changelog records into the stored current counts at ``path``.

    The table is partitioned by a hash of the user, and only partitions with users of the
    batch are read and rewritten. Their new content is written apart first: if the job
    dies while it replaces them, the repeated batch replaces them from there. Stored and
    arriving counts are treated alike, the latest offset wins, so a repeated batch
    changes nothing.
    """
    spark = batch.sparkSession
    merged = f"{path}/merging/batch={batch_id}"
    if not fs.exists(spark, f"{merged}/_SUCCESS"):
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias(BUCKET)
        incoming = written(clicks.latest_counts(clicks.decode_count_log(batch)).select("*", bucket), f"{merged}-incoming")
        # At most one number for each partition.
        touched = [row[BUCKET] for row in incoming.select(BUCKET).distinct().collect()]
        stored = stored_counts(spark, path).where(F.col(BUCKET).isin(touched))
        clicks.latest_counts(stored.unionByName(incoming)).select("*", bucket).write.mode("overwrite").parquet(merged)
        fs.remove_own(spark, f"{merged}-incoming")
    replaced = spark.read.parquet(merged).repartition(BUCKET)
    replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(f"{path}/counts")
    fs.remove_own(spark, merged)


def click_counts_upsert(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Keep a stored current-counts table up to date from the changelog stream.

    Every micro-batch is merged by ``upsert_counts`` from ``foreachBatch``.
    Redelivered records change nothing: their offsets are not newer.
    """
    run = run_folder(spark, "click_counts_upsert")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_counts(run, batch, batch_id)

    def drain(log: DataFrame) -> None:
        run_available(log.writeStream.foreachBatch(merge), f"{run}/checkpoint")

    log, path = click_count_log(spark, folder), table_path(folder, CLICK_COUNT_LOG)
    stream_table(log, path, "record_id", arrivals, f"{run}/landing", drain)
    return stored_counts(spark, run).select("user_id", "clicks", "msg_offset")


def click_count_app(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """The whole click job, from the click topic to answered lookups.

    Counts clicks per user on a restartable stream, publishes the running totals as 8-byte upserts,
    decodes that changelog back and keeps the latest count per user as the
    current counts table, then answers every lookup request from it. Returns
    the counts snapshot; the changelog, counts table and answers
    stay under the run folder.
    """
    run = run_folder(spark, "click_count_app")
    stream = run_click_stream(spark, folder, "click_count_app", arrivals)
    published = stream.changes.select(
        F.col("user_id").alias("user_key"), F.col("value").alias("count_value"), "batch_id"
    )
    decoded = published.select(
        F.col("user_key").alias("user_id"), bytes_to_long(F.col("count_value")).alias("clicks"), "batch_id"
    ).where(F.col("clicks").isNotNull())
    latest_per_key(decoded, "user_id").select("user_id", "clicks").write.parquet(f"{run}/current_counts")
    snapshot = spark.read.parquet(f"{run}/current_counts")

    clicks.lookup_counts(lookup_requests(spark, folder), snapshot).write.parquet(f"{run}/answers")
    return snapshot


def clicks_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each lookup request with the click count that was published when it was asked."""
    requests = read_table(spark, folder, LOOKUP_REQUESTS, "request_id", "user_key", "requested_at")
    log = read_table(spark, folder, CLICK_COUNT_LOG, "user_key", "count_value", "kpart", "msg_offset", "produced_at")
    return clicks.counts_as_of(requests, log)


def publish_visits(messages: DataFrame, changelog: str) -> DataStreamWriter:
    """Keep each user's visits over a stream of click messages; changed visits go to a replay-safe changelog.

    Start it in a session of ``build_session`` or within ``rocksdb_state``.
    """
    return visits.visit_changes(messages).writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


def current_visits(spark: SparkSession, changelog: str) -> DataFrame:
    """All visits as last published: ``user_id, started_at, ended_at, clicks``."""
    changes = read_changelog(spark, changelog, VISIT_CHANGE_SCHEMA)
    return latest_per_key(changes, ["user_id", "started_at"]).where("not removed").drop("removed", "batch_id")


def clicks_stream_sessions(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Group each user's clicks into visits while the stream runs; late clicks correct earlier visits."""
    run = run_folder(spark, "clicks_stream_sessions")
    changelog = f"{run}/changelog"

    def drain(messages: DataFrame) -> None:
        with rocksdb_state(spark):
            run_available(publish_visits(messages, changelog), f"{run}/checkpoint")

    columns = "record_id", "user_key", "msg_value", "produced_at"
    messages, path = read_table(spark, folder, CLICK_MESSAGES, *columns), table_path(folder, CLICK_MESSAGES)
    stream_table(messages, path, "record_id", arrivals, f"{run}/landing", drain)
    return current_visits(spark, changelog)


def click_counts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recount all clicks and compare them with the published counts, to find missing, wrong and reset ones."""
    return clicks.audit_counts(click_messages(spark, folder), click_count_log(spark, folder))


def click_count_log_compact(spark: SparkSession, folder: str, keep_days: int = 7) -> DataFrame:
    """Shrink the published count changelog to a snapshot and the records of its last days.

    Both are stored apart, so that current counts come from the snapshot and a short tail.
    """
    run = run_folder(spark, "click_count_log_compact")
    columns = "kpart", "msg_offset", "user_key", "count_value", "produced_at"
    kept = clicks.compact_log(read_table(spark, folder, CLICK_COUNT_LOG, *columns), keep_days)
    kept.write.partitionBy("in_snapshot").parquet(run)
    return spark.read.schema(kept.schema).parquet(run)
