"""The streaming plumbing: replay ranges, replay-safe changelogs, versioned stores."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from opsledger.plans import click_jobs, incident_jobs, sales_jobs, weather_jobs
from opsledger.session import run_folder
from opsledger.sources.topics import messages_from_kafka
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog
from opsledger.streaming.replay import TableReplay
from opsledger.streaming.runs import run_available, run_observed
from opsledger.streaming.store import VersionedStore

SCHEMA = "k string, v bigint"


def test_replay_ranges_cover_every_row_once(spark):
    table = spark.range(0, 1003).withColumnRenamed("id", "rid").withColumn("x", F.col("rid") % 7)
    replay = TableReplay(table, "rid", 4, f"{run_folder(spark, 'replay-test')}/landing")
    parts = [replay.part(k).select("rid").collect() for k in range(4)]
    seen = sorted(r.rid for part in parts for r in part)
    assert seen == list(range(1003))
    for k in range(4):
        replay.land(k)
    assert spark.read.parquet(replay.landing).count() == 1003


def test_replay_of_an_empty_table(spark):
    table = spark.createDataFrame([], "rid bigint")
    replay = TableReplay(table, "rid", 3, f"{run_folder(spark, 'replay-empty')}/landing")
    assert all(replay.part(k).count() == 0 for k in range(3))


def test_replayed_batch_replaces_itself(spark):
    path = f"{run_folder(spark, 'changelog-test')}/log"
    write = batch_folder_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    write(spark.createDataFrame([("a", 3)], SCHEMA), 1)
    write(spark.createDataFrame([("a", 3)], SCHEMA), 1)
    changes = read_changelog(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert changes.count() == 3
    latest = {r.k: r.v for r in latest_per_key(changes, "k").collect()}
    assert latest == {"a": 3, "b": 1}


def test_missing_changelog_reads_empty(spark):
    path = f"{run_folder(spark, 'changelog-missing')}/log"
    assert read_changelog(spark, path, spark.createDataFrame([], SCHEMA).schema).count() == 0


def test_null_is_an_ordinary_key(spark):
    changes = spark.createDataFrame([(None, 1, 0), (None, 2, 1), ("a", 5, 0)], "k string, v bigint, batch_id bigint")
    latest = {r.k: r.v for r in latest_per_key(changes, "k").collect()}
    assert latest == {None: 2, "a": 5}


def test_store_shows_only_committed_versions(spark):
    store = VersionedStore(spark, f"{run_folder(spark, 'store-test')}/store", {"t": spark.createDataFrame([], SCHEMA).schema})
    assert store.current_version() is None and store.read("t").count() == 0
    store.commit(0, {"t": spark.createDataFrame([("a", 1)], SCHEMA)})
    # A version written without its commit marker, as a merge that died half-way leaves it.
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(f"{store.path}/v=1/t")
    assert store.versions() == [0]
    assert [tuple(r) for r in store.read("t").collect()] == [("a", 1)]
    store.commit(1, {"t": spark.createDataFrame([("a", 2)], SCHEMA)})
    assert store.current_version() == 1 and store.current_version(before=1) == 0
    assert [tuple(r) for r in store.read("t").collect()] == [("a", 2)]


def test_taps_cover_more_batches_than_a_query_remembers(spark):
    run = run_folder(spark, "many-batches")
    spark.range(0, 1200, 1, 120).write.parquet(f"{run}/in")
    stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
    tapped = stream.observe("seen", F.count(F.lit(1)).alias("n"))
    taps = run_observed(spark, tapped.writeStream.format("noop"), f"{run}/checkpoint", {"seen": "n"})
    assert [tap["batch_id"] for tap in taps] == list(range(120))
    assert sum(tap["n"] for tap in taps) == 1200


def test_a_batch_that_fails_after_its_write_is_counted_once(spark):
    run = run_folder(spark, "failed-batch")
    spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "k string, t string").write.parquet(f"{run}/in")
    write, failures = batch_folder_writer(f"{run}/log"), [True]

    def write_then_fail_once(batch, batch_id):
        write(batch, batch_id)
        if failures:
            failures.pop()
            raise RuntimeError("lost after the write")

    def writer():
        counts = spark.readStream.schema("k string, t string").parquet(f"{run}/in").groupBy("k").count()
        return counts.writeStream.outputMode("update").foreachBatch(write_then_fail_once)

    with pytest.raises(StreamingQueryException):
        run_available(writer(), f"{run}/checkpoint")
    run_available(writer(), f"{run}/checkpoint")
    changes = read_changelog(spark, f"{run}/log", spark.createDataFrame([], "k string, count bigint").schema)
    assert sorted((r.k, r["count"], r.batch_id) for r in changes.collect()) == [("a", 2, 0), ("b", 1, 0)]


def test_jobs_run_on_streams_shaped_like_a_topic(spark):
    run = run_folder(spark, "live-topic")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    at = datetime(2026, 7, 1)

    def topic(name, records):
        rows = [(k and k.encode(), v and v.encode(), name, 0, i, at) for i, (k, v) in enumerate(records)]
        spark.createDataFrame(rows, schema).write.parquet(f"{run}/{name}")
        return spark.readStream.schema(schema).parquet(f"{run}/{name}")

    weather = messages_from_kafka(topic("weather", [(None, "S1,35,40"), (None, "S1,45,60"), (None, "S1,20,10"), (None, "bad")]))
    run_available(weather_jobs.publish_station_averages(weather, f"{run}/averages"), f"{run}/c1")
    run_available(weather_jobs.quarantine_messages(weather, f"{run}/rejects"), f"{run}/c2")
    totals = weather_jobs.latest_totals(read_changelog(spark, f"{run}/averages", weather_jobs.STATION_CHANGE_SCHEMA))
    assert [tuple(r) for r in totals.collect()] == [("S1", 208.0, 100.0, 2)]
    assert [r.raw for r in spark.read.parquet(f"{run}/rejects").collect()] == ["bad"]

    clicks = messages_from_kafka(topic("clicks", [("u1", "u1:click"), ("u1", "u1:click"), (None, "x"), ("u2", None)]), "user_key")
    run_available(click_jobs.publish_click_counts(clicks, f"{run}/counts"), f"{run}/c3")
    counts = read_changelog(spark, f"{run}/counts", click_jobs.COUNT_CHANGE_SCHEMA)
    assert [(r.user_id, r.clicks) for r in counts.collect()] == [("u1", 2)]


RESTARTED_JOBS = [
    click_jobs.click_count_app,
    click_jobs.click_counts_upsert,
    click_jobs.clicks_lookup_stream,
    incident_jobs.incidents_stream_by_service,
    sales_jobs.sales_stream_by_city_year,
    weather_jobs.weather_json_averages,
    weather_jobs.weather_station_averages,
]


@pytest.mark.parametrize("job", RESTARTED_JOBS, ids=lambda job: job.__name__)
def test_jobs_go_on_from_stored_state_after_a_stop(spark, small_folder, monkeypatch, job):
    starts = []
    start = DataStreamWriter.start

    def started(writer, *args, **kwargs):
        query = start(writer, *args, **kwargs)
        query.awaitTermination()
        starts.extend((query.id, progress.batchId) for progress in query.recentProgress if progress.numInputRows)
        return query

    monkeypatch.setattr(DataStreamWriter, "start", started)
    job(spark, small_folder)
    # A query keeps its id only on its own checkpoint, and goes on counting batches.
    for query_id in {query_id for query_id, _ in starts}:
        assert [batch for other, batch in starts if other == query_id] == [0, 1]


def test_upsert_merges_into_stored_counts(spark, small_folder, monkeypatch):
    bases = []
    merge = click_jobs.upsert_counts

    def merged(path, batch, batch_id):
        bases.append(click_jobs.stored_counts(spark, path).count())
        merge(path, batch, batch_id)

    monkeypatch.setattr(click_jobs, "upsert_counts", merged)
    click_jobs.click_counts_upsert(spark, small_folder)
    assert bases[0] == 0 and bases[1] > 0
