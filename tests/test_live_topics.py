"""Live jobs on a made-up topic that grows while they run."""

import datetime
import os

import pytest

from opsledger.plans import live_jobs
from opsledger.session import run_folder
from opsledger.sources.topics import RECORD_SCHEMA

AT = datetime.datetime(2026, 7, 1, 23, 30)

# Made-up records in three parts: (topic, key, value).
PARTS = [
    [("weather-data", None, "S1,35,40"), ("clicks", "u1", "u1:click"), ("weather-data", "k", "bad"), ("other", "u1", "x")],
    [("weather-data", None, "S1,45,60"), ("clicks", "u1", "35,40,50"), ("clicks", None, "x"), ("weather-data", None, "S1,20,1")],
    [("clicks", "u2", "u2:click"), ("clicks", "u2", None), ("weather-data", None, None), ("weather-data", None, "u1,31,50")],
]


@pytest.fixture()
def topic(spark):
    """A folder of topic records, a function that adds a part to it, and a stream over it."""
    run = run_folder(spark, "live-test")

    def add(part):
        rows = [
            (key and key.encode(), value and value.encode(), name, 0, 10 * part + place, AT + datetime.timedelta(hours=part))
            for place, (name, key, value) in enumerate(PARTS[part])
        ]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/topics")

    add(0)
    return run, add, lambda: spark.readStream.schema(RECORD_SCHEMA).parquet(f"{run}/topics")


def run_with_a_stop(topic, start):
    """Let records arrive while the job runs, stop it, and let more arrive before it starts again."""
    run, add, stream = topic
    for later in (1, 2):
        queries = start(stream(), run)
        for query in queries:
            query.processAllAvailable()
        if later == 1:
            add(1)
            for query in queries:
                query.processAllAvailable()
            add(2)
        assert all(query.isActive for query in queries)
        for query in queries:
            query.stop()
    return run


def test_averages_and_counts_follow_both_topics(spark, topic):
    run = run_with_a_stop(topic, lambda records, run: live_jobs.follow_topics(records, run, "0 seconds", log=True))
    found = {(r.topic, r.key): tuple(r)[2:] for r in live_jobs.last_published(spark, run).collect()}
    assert found == {
        ("station-averages", "S1"): (2, 104.0, 50.0, "Température Moyenne = 104.00°F, Humidité Moyenne = 50.00%"),
        ("station-averages", "u1"): (1, 87.8, 50.0, "Température Moyenne = 87.80°F, Humidité Moyenne = 50.00%"),
        ("click-counts", "u1"): (2, None, None, "0000000000000002"),
        ("click-counts", "u2"): (1, None, None, "0000000000000001"),
    }
    rejects = {(r.msg_offset, r.raw, r.reason) for r in spark.read.parquet(f"{run}/rejects").collect()}
    assert rejects == {(2, "bad", "fewer than three fields"), (22, None, "null message")}
    log = sorted((r.point, r.msg_offset, r.key, r.temperature) for r in live_jobs.read_log(spark, run).collect() if r.point == "reading")
    assert log == [("reading", 0, "S1", 95.0), ("reading", 10, "S1", 113.0), ("reading", 23, "u1", 87.8)]
    clicks = sorted((r.msg_offset, r.key) for r in live_jobs.read_log(spark, run).collect() if r.point == "click")
    assert clicks == [(1, "u1"), (11, "u1"), (12, None), (20, "u2"), (21, "u2")]


def test_published_batches_can_go_elsewhere(spark, topic):
    run, _, stream = topic
    seen = []
    queries = live_jobs.follow_topics(stream(), run, "0 seconds", publish=lambda batch, batch_id: seen.extend(batch.collect()))
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert {(r.topic, r.key, len(r.value)) for r in seen if r.topic == "click-counts"} == {("click-counts", "u1", 8)}


def test_archive_holds_every_record_once_by_day(spark, topic):
    run = run_with_a_stop(topic, lambda records, run: live_jobs.archive_topics(records, run, "0 seconds"))
    found = sorted((r.offset, r.topic, r.key and r.key.decode(), r.value and r.value.decode()) for r in live_jobs.read_archive(spark, run).collect())
    assert found == [(10 * part + place, *record) for part, records in enumerate(PARTS) for place, record in enumerate(records)]
    one_day = live_jobs.read_archive(spark, run, "clicks", datetime.date(2026, 7, 2))
    assert {r.offset for r in one_day.collect()} == {11, 12, 20, 21}
    assert one_day.inputFiles() and os.path.isdir(f"{run}/archive/topic=clicks/day=2026-07-01".removeprefix("file:"))
