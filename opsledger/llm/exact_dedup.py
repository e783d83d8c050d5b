"""Exact duplicates, with very frequent texts settled without a shuffle.

A Misra-Gries summary of the text digests finds every digest that can hold more
than a small share of the rows. Their groups are counted exactly and joined back
by broadcast; all other digests go through an ordinary shuffle, where no group
can be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

# Digests that the summary can hold; the broadcast table has at most as many rows.
SUMMARY_SIZE = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def summarize(counts: dict, size: int) -> dict:
    """Reduce counts to at most ``size`` keys, as Misra-Gries does.

    The largest count that does not fit is taken off every key. A key that holds
    more than 1/(size + 1) of all rows always stays.
    """
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return {key: count - cut for key, count in counts.items() if count > cut}


def _task_summaries(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for pair in batch["digest"].value_counts().to_pylist():
                counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
            counts = summarize(counts, size)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.binary()), "rows": pa.array(list(counts.values()), pa.int64())}
        )

    return run


def frequent_digests(digests: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """At most ``size`` digests, among them each that holds over 1/(size + 1) of the rows."""
    summaries = digests.select("digest").mapInArrow(_task_summaries(size), "digest binary, rows long")
    return summaries.groupBy("digest").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), "digest").limit(size)


def duplicate_groups(docs: DataFrame, folder: str, size: int = SUMMARY_SIZE) -> DataFrame:
    """For every row, the row of its text that stays: ``doc_id, digest, keep_id, group_size``.

    Texts are equal when they are identical; NULL counts as empty. The largest
    ``doc_id`` of a text stays; a NULL id only if the text has no other.
    """
    digests = stage(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), folder, "digests")
    frequent = stage(frequent_digests(digests, size), folder, "frequent").select("digest")
    winners = stage(
        digests.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        folder,
        "winners",
    )
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "doc_id", "digest", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    settled = digests.join(F.broadcast(winners), "digest").select("doc_id", "digest", "keep_id", "group_size")
    return settled.unionByName(rest)


def keep_one_of_each_text(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without exact duplicates, with all their columns.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    groups = stage(duplicate_groups(docs, folder), folder, "groups").where("group_size > 1")
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    dropped = groups.where(~same_id).select(F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped_digest"))
    kept = docs.join(
        dropped,
        docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_digest(docs["text"]) == dropped["dropped_digest"]),
        "left_anti",
    )
    repeated = groups.where(same_id).groupBy("digest").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
