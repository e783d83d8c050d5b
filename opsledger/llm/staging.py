"""Intermediate tables on shared storage.

A staged table cuts lineage: when an executor is lost, later steps read the
table again instead of recomputing everything before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.streaming.fs import remove_own

COUNT_BLOCK = 1 << 14


def stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``folder`` and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete tables that ``stage`` wrote in this run, once everything that reads them is written."""
    for name in names:
        remove_own(spark, f"{folder}/{name}")


def _pack(counts: np.ndarray) -> bytes:
    # Most counts are small, so a block shrinks to a fraction before it is written and shuffled.
    return zlib.compress(counts.astype("<i8").tobytes(), 1)


def _unpack(block: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(block), "<i8")


def count_blocks(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Cut one task's array of counts into numbered, compressed blocks."""
    for block in range(0, len(counts), COUNT_BLOCK):
        yield block // COUNT_BLOCK, _pack(counts[block : block + COUNT_BLOCK])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, block = np.zeros(COUNT_BLOCK, np.int64), None
    for batch in batches:
        for block, values in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            values = _unpack(values)
            total[: len(values)] += values
    if block is not None:
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [_pack(total)]})


def summed_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """Add up the tasks' ``block, counts`` rows to one array of ``size`` counts.

    The array has a fixed size, whatever the input's. Blocks are added as they
    stream in, first within lanes and then over the lanes.
    """
    lanes = blocks.select("block", "counts", F.pmod(F.spark_partition_id(), F.lit(32)).alias("lane"))
    added = lanes.groupBy("block", "lane").applyInArrow(_add_blocks, "block int, counts binary")
    added = added.groupBy("block").applyInArrow(_add_blocks, "block int, counts binary")
    total = np.zeros(size, np.int64)
    for row in added.collect():
        first = row["block"] * COUNT_BLOCK
        values = _unpack(row["counts"])[: size - first]
        total[first : first + len(values)] = values
    return total
