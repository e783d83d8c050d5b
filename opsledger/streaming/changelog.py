"""Replay-safe changelog sinks and latest-value reads.

Running aggregates in update mode emit, per micro-batch, one row per key
whose total changed. ``foreachBatch`` is at-least-once: after a failure the
same batch id may be delivered again. The sink therefore overwrites one
folder per batch id, so a replayed batch replaces itself instead of adding
rows. Readers take the latest row per key by batch id; rows carry totals,
never deltas, and are never summed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from opsledger.streaming import fs

BATCH_COLUMN = "batch_id"


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written by ``batch_folder_writer``, with a BIGINT ``batch_id``."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest_per_key(changes: DataFrame, keys: str | list[str], order: str = BATCH_COLUMN) -> DataFrame:
    """The row with the greatest ``order`` for each key, other columns kept.

    NULL is an ordinary key value. A key occurs at most once per batch, so
    taking each column's value at the greatest ``order`` (one ``max_by``
    per column) gives that row. With fixed-width value columns the plan is
    a hash aggregate that combines map-side, so a key with many updates
    adds one partial row per task rather than one hot task; select only
    the columns needed before calling to keep it so.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [c for c in changes.columns if c not in keys and c != order]
    position = F.col(order)
    return changes.groupBy(*keys).agg(
        *[F.max_by(c, position).alias(c) for c in values], F.max(position).alias(order)
    )
