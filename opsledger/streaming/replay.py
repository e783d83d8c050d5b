"""Read a table as a stream: where it lies, or replayed as arriving files.

Topics and file drops are given here as tables. A stream can read such a
table in place, a bounded number of bytes per micro-batch.

To stop and restart a job at chosen points, the table is instead cut into
consecutive ranges of an ordering column (a record id or line id) and each
range is appended to a landing folder as new Parquet files. A file-source
stream over that folder then sees the ranges arrive one after another, as
it would see new exports land. Each range is one filtered scan of the
table: the filter is pushed into the Parquet reader, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input of one micro-batch, at most (one file is never split): 256 GB.
BATCH_BYTES = 256 * 10**9

# Arrivals of a job that is stopped and restarted once, in the middle of its table.
STOP_ONCE = 2


class TableReplay:
    """Lands ``table`` in ``n_parts`` consecutive ranges of ``order_col``."""

    def __init__(self, table: DataFrame, order_col: str, n_parts: int, landing: str):
        if n_parts < 1:
            raise ValueError("n_parts must be at least 1")
        self.table = table
        self.order_col = order_col
        self.n_parts = n_parts
        self.landing = landing
        self._bounds: list[tuple[int, int]] | None = None

    def bounds(self) -> list[tuple[int, int]]:
        """Half-open ``[low, high)`` ranges covering all values of the column."""
        if self._bounds is None:
            row = self.table.agg(F.min(self.order_col).alias("lo"), F.max(self.order_col).alias("hi")).first()
            lo, hi = row["lo"], row["hi"]
            if lo is None:
                self._bounds = [(0, 0)] * self.n_parts
            else:
                width = (hi - lo + 1 + self.n_parts - 1) // self.n_parts
                self._bounds = [(lo + k * width, lo + (k + 1) * width) for k in range(self.n_parts)]
        return self._bounds

    def part(self, k: int) -> DataFrame:
        """Rows of range ``k``."""
        low, high = self.bounds()[k]
        col = F.col(self.order_col)
        return self.table.where((col >= low) & (col < high))

    def land(self, k: int) -> None:
        """Append range ``k`` to the landing folder as new files."""
        self.part(k).write.mode("append").parquet(self.landing)

    def stream(self, spark: SparkSession) -> DataFrame:
        """A streaming DataFrame over the landing folder, with the table's schema."""
        return spark.readStream.schema(self.table.schema).parquet(self.landing)


def stream_in_place(table: DataFrame, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet file or folder at ``path``, with ``table``'s columns."""
    # The stream source takes a single file only by a pattern, here one that matches just this path.
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = table.sparkSession.readStream.schema(table.schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def stream_table(
    table: DataFrame, path: str, order_col: str, arrivals: int | None, landing: str, run: Callable[[DataFrame], None]
) -> None:
    """Let ``run`` drain a stream over all of ``table``, which is stored at ``path``.

    Without ``arrivals`` the table is streamed where it lies, in one run.
    With a number, it lands in that many parts, and ``run`` is called anew
    after each, as when a job is stopped and restarted on its checkpoint.
    """
    if arrivals is None:
        run(stream_in_place(table, path))
        return
    replay = TableReplay(table, order_col, arrivals, landing)
    for k in range(arrivals):
        replay.land(k)
        run(replay.stream(table.sparkSession))
