"""Visits: a user's clicks with no more than 30 minutes between one and the next.

A visit is known by its first and last click and their number, and two of them join
when they are no further apart than two clicks of one visit may be. So clicks are
first joined within each task, whatever their order, and a stream keeps only visits
per user. A user has at most two visits an hour, which keeps that state small however
much they click.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from opsledger.operators.clicks import counted_clicks

LONGEST_PAUSE_MINUTES = 30

PARTS = "user_id string, started long, ended long, clicks long"
CHANGES = f"{PARTS}, removed boolean"


def join_visits(visits: np.ndarray, pause: int) -> np.ndarray:
    """Join rows of ``started, ended, clicks`` that are at most ``pause`` apart; sorted by start."""
    visits = visits[np.argsort(visits[:, 0], kind="stable")]
    if not len(visits):
        return visits
    reached = np.maximum.accumulate(visits[:, 1])
    first = np.flatnonzero(np.concatenate(([True], visits[1:, 0] > reached[:-1] + pause)))
    last = np.append(first[1:], len(visits)) - 1
    return np.column_stack((visits[first, 0], reached[last], np.add.reduceat(visits[:, 2], first)))


def _parts_of_visits(pause: int):
    """Join the clicks of each batch, so that a busy user adds few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            users = batch["user_id"].dictionary_encode()
            codes, at = users.indices.to_numpy(), batch["at"].to_numpy()
            order = np.lexsort((at, codes))
            codes, at = codes[order], at[order]
            new = np.concatenate(([True], (codes[1:] != codes[:-1]) | (at[1:] - at[:-1] > pause)))
            first = np.flatnonzero(new)
            ends = np.append(first[1:], len(at))
            yield pa.RecordBatch.from_pydict(
                {
                    "user_id": users.dictionary.take(pa.array(codes[first])),
                    "started": pa.array(at[first]),
                    "ended": pa.array(at[ends - 1]),
                    "clicks": pa.array(ends - first),
                }
            )

    return run


class VisitKeeper(StatefulProcessor):
    """Keeps each user's visits and reports those that new clicks began, changed or joined away."""

    def __init__(self, pause: int):
        self.pause = pause

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("visits", "packed binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.held.get() if self.held.exists() else None
        before = np.frombuffer(known[0] if known else b"", np.int64).reshape(-1, 3)
        new = np.array([(row.started, row.ended, row.clicks) for row in rows], np.int64)
        after = join_visits(np.concatenate((before, new)), self.pause)
        self.held.update((after.tobytes(),))
        same = {tuple(visit) for visit in before.tolist()}
        starts = set(after[:, 0].tolist())
        for started, ended, clicks in after.tolist():
            if (started, ended, clicks) not in same:
                yield Row(user_id=key[0], started=started, ended=ended, clicks=clicks, removed=False)
        for started, ended, clicks in before.tolist():
            if started not in starts:
                yield Row(user_id=key[0], started=started, ended=ended, clicks=clicks, removed=True)

    def close(self) -> None:
        pass


def visit_changes(messages: DataFrame, pause_minutes: int = LONGEST_PAUSE_MINUTES) -> DataFrame:
    """On a stream of click messages, the visits that each micro-batch changed.

    Clicks may come in any order and however late: one can extend a visit or join two, of
    which the later one is then ``removed``. Rows are ``user_id, started_at, ended_at,
    clicks, removed``; the latest row for a user and start is the one that holds.
    """
    pause = pause_minutes * 60 * 10**6
    clicks = counted_clicks(messages).select(F.col("user_key").alias("user_id"), F.unix_micros("produced_at").alias("at"))
    parts = clicks.mapInArrow(_parts_of_visits(pause), PARTS)
    changes = parts.groupBy("user_id").transformWithState(VisitKeeper(pause), CHANGES, "update", "none")
    times = (F.timestamp_micros(column).alias(f"{column}_at") for column in ("started", "ended"))
    return changes.select("user_id", *times, "clicks", "removed")
