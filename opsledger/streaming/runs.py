"""Run a streaming query over what is available, then stop.

``availableNow`` processes every input present at start in one or more
micro-batches and stops; starting the same query again on the same
checkpoint resumes after the last committed batch. Running once per arrival
is how the jobs here survive a stop between batches: state, source offsets
and sink progress all live in the checkpoint folder.
"""

from __future__ import annotations

import queue

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

LISTENER_TIMEOUT_SECONDS = 120


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint``, drain the available input, and stop.

    Raises when the query fails, so a bad record that must fail the job
    (malformed JSON, for one) stops the caller too.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_available_together(runs: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Start several independent queries, each on its own checkpoint, and drain them all.

    The queries run side by side in the session, so their start-up and
    commit work overlaps. If one fails, the others are still waited for
    before the first failure is raised.
    """
    queries = [
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        for writer, checkpoint in runs
    ]
    failure = None
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as exc:  # wait for the rest, then raise the first failure
            failure = failure or exc
    if failure is not None:
        raise failure
    return queries


class _QueryEvents(StreamingQueryListener):
    """Queues every progress report and the end of each query of the session."""

    def __init__(self):
        self.events: queue.Queue = queue.Queue()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.events.put(event.progress)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.events.put(event)


def run_observed(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, names: dict[str, str]
) -> list[dict]:
    """Run ``writer`` like ``run_available`` and return its ``observe`` taps per micro-batch.

    ``names`` maps an observation name to the metric column it holds. One
    small dict per batch comes back; batches without data are skipped. The
    taps come from a listener, as a query itself remembers only its latest
    progress reports.
    """
    listener = _QueryEvents()
    spark.streams.addListener(listener)
    try:
        run_id = str(run_available(writer, checkpoint).runId)
        rows = []
        while True:
            # Reports are delivered in order, so the end of the query comes after its last batch.
            event = listener.events.get(timeout=LISTENER_TIMEOUT_SECONDS)
            if str(event.runId) != run_id:
                continue
            if not isinstance(event, StreamingQueryProgress):
                return rows
            metrics = event.observedMetrics or {}
            if metrics:
                row = {"batch_id": event.batchId}
                for observation, column in names.items():
                    observed = metrics.get(observation)
                    row[column] = observed[column] if observed is not None else 0
                rows.append(row)
    finally:
        spark.streams.removeListener(listener)
