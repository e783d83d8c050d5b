"""Click records, running counts, the latest published counts and lookups.

A click is a record with a non-NULL user key and a non-NULL value, whatever
the value says; retries count again. User ids compare exactly as stored:
case, spaces and Unicode composition make different users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.codecs import bytes_to_long, long_to_bytes, long_to_hex
from opsledger.functions.text import click_value

# Offsets of a topic partition that one task goes through when the falls of a count are counted.
OFFSETS_PER_RANGE = 1 << 16


def counted_clicks(messages: DataFrame) -> DataFrame:
    """Records that count as clicks: key and value both present."""
    return messages.where(F.col("user_key").isNotNull() & F.col("msg_value").isNotNull())


def click_counts(messages: DataFrame) -> DataFrame:
    """``user_id, clicks`` over all counted records, combined map-side first."""
    return (
        counted_clicks(messages)
        .groupBy(F.col("user_key").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def click_records(events: DataFrame) -> DataFrame:
    """Keyed click records ``record_id, key, value`` for events with a user."""
    return events.where(F.col("user_key").isNotNull()).select(
        "record_id", F.col("user_key").alias("key"), click_value(F.col("user_key")).alias("value")
    )


def encode_counts(counts: DataFrame) -> DataFrame:
    """Add ``value`` (8 big-endian bytes) and ``value_hex`` of ``clicks``."""
    return counts.withColumn("value", long_to_bytes(F.col("clicks"))).withColumn(
        "value_hex", long_to_hex(F.col("clicks"))
    )


def decode_count_log(log: DataFrame, *columns: str) -> DataFrame:
    """Changelog records as ``user_id, clicks, kpart, msg_offset`` and any further ``columns``.

    Records with a NULL key or a NULL (or not 8-byte) value delete nothing
    and are dropped.
    """
    clicks = bytes_to_long(F.col("count_value"))
    return log.select(
        F.col("user_key").alias("user_id"), clicks.alias("clicks"), "kpart", "msg_offset", *columns
    ).where(F.col("user_id").isNotNull() & F.col("clicks").isNotNull())


def latest_counts(changes: DataFrame) -> DataFrame:
    """The last value per user: the row with the greatest ``msg_offset`` wins.

    Latest, not largest: after a counter restart the lower, later total is
    kept. A user's records all stay in one topic partition, so offsets
    order them; exact redelivered copies share an offset and a value and
    change nothing. Each ``max_by`` pairs two fixed-width values, so the
    plan is a hash aggregate that combines map-side: a hot user is one
    partial row per task, and no task sorts its input.
    """
    offset = F.col("msg_offset")
    return changes.groupBy("user_id").agg(
        F.max_by("clicks", offset).alias("clicks"),
        F.max(offset).alias("msg_offset"),
        F.max_by("kpart", offset).alias("kpart"),
    )


def top_users(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most clicks, ties by user id.

    Planned as a top-k: each task keeps its best ``k`` rows and one final
    step merges them, so no full sort of the counts table happens.
    """
    return counts.select("user_id", "clicks").orderBy(F.desc("clicks"), F.asc("user_id")).limit(k)


def lookup_counts(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Answer each request with the user's count; 0 when unknown, empty or NULL.

    A left join that adaptive execution turns into a broadcast join when
    the counts table is small at run time, and otherwise a sort-merge join
    whose skewed partitions (a user asked for very often) it splits.
    """
    known = counts.select(F.col("user_id").alias("known_user"), F.col("clicks").alias("known_clicks"))
    joined = requests.join(known, requests["user_key"] == known["known_user"], "left")
    clicks = F.when(F.col("user_key") == "", F.lit(0).cast("bigint")).otherwise(
        F.coalesce(F.col("known_clicks"), F.lit(0).cast("bigint"))
    )
    return joined.select("request_id", "user_key", clicks.alias("clicks"))


def counts_as_of(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Answer each request with the count published when it was asked: ``request_id, user_key, requested_at, clicks``.

    Of the user's records up to ``requested_at`` the one with the greatest offset
    counts; 0 if there is none. Each user's requests and records are put in one timeline
    per hour, which starts with the best record of all hours before it. So no request is
    paired with every record of a busy user, and no task holds such a user's whole log.
    """
    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    record = F.struct("msg_offset", "clicks").alias("record")
    known = decode_count_log(log.select("*", F.col("produced_at").alias("at")), "at")
    known = known.where("at is not null").select(F.col("user_id").alias("user_key"), "at", hour, "msg_offset", "clicks")
    asked = requests.select("request_id", "user_key", F.col("requested_at").alias("at")).select("*", hour)

    best = known.groupBy("user_key", "hour").agg(
        F.max("msg_offset").alias("msg_offset"), F.max_by("clicks", "msg_offset").alias("clicks")
    )
    hours = best.select("user_key", "hour", record).unionByName(
        asked.where("user_key is not null").select("user_key", "hour").distinct(), allowMissingColumns=True
    )
    earlier = Window.partitionBy("user_key").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_key", "hour", F.max("record").over(earlier).alias("record")).where("record is not null")

    # What is carried has no time and so comes first; requests come after records of the same time.
    events = known.select("user_key", "hour", "at", record).unionByName(carried, allowMissingColumns=True)
    events = events.withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1)), allowMissingColumns=True)
    timeline = Window.partitionBy("user_key", "hour").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("latest", F.max("record").over(timeline)).where("asked = 1")
    clicks = F.coalesce(F.when(F.col("user_key") != "", F.col("latest.clicks")), F.lit(0)).cast("bigint")
    return answered.select("request_id", "user_key", F.col("at").alias("requested_at"), clicks.alias("clicks"))


def published_with_resets(changes: DataFrame, range_size: int = OFFSETS_PER_RANGE) -> DataFrame:
    """``user_id, published, resets``: the latest count of each user, and how often it fell.

    ``changes`` are records of ``decode_count_log``. Falls are counted in the order of
    offsets: first within ranges of ``range_size`` offsets, each of which also keeps its
    first and last count, and then between one range of the user and the next. A busy
    user's log is so spread over many tasks. A redelivered copy has the same count as the
    record before it and is no fall.
    """
    part = F.floor(F.col("msg_offset") / range_size).alias("part")
    in_part = Window.partitionBy("user_id", "part").orderBy("msg_offset")
    steps = changes.select("user_id", "msg_offset", "clicks", part)
    steps = steps.withColumn("fell", F.col("clicks") < F.lag("clicks").over(in_part))
    parts = steps.groupBy("user_id", "part").agg(
        F.count_if("fell").alias("falls"),
        F.min_by("clicks", "msg_offset").alias("first"),
        F.max_by("clicks", "msg_offset").alias("last"),
    )
    parts = parts.withColumn("fell", F.col("first") < F.lag("last").over(Window.partitionBy("user_id").orderBy("part")))
    return parts.groupBy("user_id").agg(
        F.max_by("last", "part").alias("published"), (F.sum("falls") + F.count_if("fell")).alias("resets")
    )


def audit_counts(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Compare all clicks, counted anew, with the published counts: one row per user of either.

    ``user_id, counted, published, difference, resets``; a user without clicks has 0 of
    them, one that was never published has a NULL count, which differs as 0 would.
    """
    counted = click_counts(messages)
    joined = counted.join(published_with_resets(decode_count_log(log)), "user_id", "full_outer")
    clicks, published = F.coalesce("clicks", F.lit(0)), F.coalesce("published", F.lit(0))
    return joined.select(
        "user_id",
        clicks.alias("counted"),
        "published",
        (clicks - published).alias("difference"),
        F.coalesce("resets", F.lit(0)).alias("resets"),
    )


def compact_log(log: DataFrame, keep_days: int = 7) -> DataFrame:
    """The records of a count changelog that still matter: ``kpart, msg_offset, user_key, clicks, produced_at, in_snapshot``.

    Kept are all records of the last ``keep_days`` days before the latest one, and of each
    user's older records only the last, which is the snapshot. Copies count once; records
    without a user, count or time are dropped. Compacting the result again keeps all of it.
    """
    known = decode_count_log(log, "produced_at").where("produced_at is not null")
    # One value: the cut.
    latest = known.agg(F.max("produced_at").alias("latest"))
    cut = F.col("latest") - F.make_dt_interval(F.lit(keep_days))
    known = known.join(F.broadcast(latest)).withColumn("recent", F.col("produced_at") > cut)
    recent = known.where("recent").dropDuplicates(["kpart", "msg_offset"])
    last = known.where("not recent").groupBy("user_id").agg(
        F.max_by("kpart", "msg_offset").alias("kpart"),
        F.max_by("clicks", "msg_offset").alias("clicks"),
        F.max_by("produced_at", "msg_offset").alias("produced_at"),
        F.max("msg_offset").alias("msg_offset"),
    )
    columns = "kpart", "msg_offset", F.col("user_id").alias("user_key"), "clicks", "produced_at"
    return recent.select(*columns, F.lit(False).alias("in_snapshot")).unionByName(last.select(*columns, F.lit(True).alias("in_snapshot")))
