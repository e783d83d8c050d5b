"""Readers for raw files: text lines, CSV exports and JSON records.

These read files as they land on storage, before they are turned into line
tables. Spark splits large files across tasks and prunes unread columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bits of ``line_id`` that hold the line number; the file's rank fills the rest.
LINE_NO_BITS = 40


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as ``file_name, value``.

    Lines are kept exactly as written, empty ones included.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """The text files at ``path`` as a line table ``line_id, file_name, line_no, value``.

    ``line_no`` is the 1-based line number within its file, even when Spark
    splits a large file across tasks: each split's lines are counted, a
    prefix sum over the splits of the same file (a window partitioned by
    file, so no group is larger than one file's split count) gives the
    lines before each split, and a line's number is that plus its position
    in the split. ``line_id`` puts the file's rank by path in the high bits
    and the line number in the low ``LINE_NO_BITS`` bits, so it follows
    file order, then line order. The ranks come from the file list that
    Spark's file index already holds on the driver for planning, and are
    joined to the per-split table, never to the lines themselves.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    per_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    files = sorted(_same_uri_form(f) for f in spark.read.text(path).inputFiles())
    ranks = spark.createDataFrame(list(enumerate(files)), "_rank BIGINT, _path STRING")
    splits = (
        raw.groupBy("file_name", "_block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
        .select(
            "file_name",
            "_block",
            "_first_row",
            F.coalesce(F.sum("_n").over(per_file), F.lit(0)).alias("_before"),
            _empty_authority_as_short(F.col("file_name")).alias("_path"),
        )
        .join(ranks, "_path")
    )
    line_no = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    return raw.join(splits, ["file_name", "_block"]).select(
        (F.shiftleft(F.col("_rank"), LINE_NO_BITS) + line_no).alias("line_id"),
        "file_name",
        line_no.cast("int").alias("line_no"),
        "value",
    )


# A URI with an empty authority, ``scheme:///path``, written as ``scheme:/path``.
_EMPTY_AUTHORITY = (r"^([A-Za-z][A-Za-z0-9+.\-]*):///", "$1:/")


def _same_uri_form(path: str) -> str:
    pattern, replacement = _EMPTY_AUTHORITY
    return re.sub(pattern, replacement.replace("$1", r"\1"), path)


def _empty_authority_as_short(path):
    pattern, replacement = _EMPTY_AUTHORITY
    return F.regexp_replace(path, pattern, replacement)


def read_csv_inferred(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with a header line; types inferred unless ``schema`` is given.

    Inference reads the data once more before the query runs; passing the
    schema of a known layout skips that pass.
    """
    reader = spark.read.option("header", "true").option("encoding", "UTF-8")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line, every column kept as text."""
    return spark.read.option("header", "true").option("encoding", "UTF-8").csv(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON-lines files read with a declared schema, never an inferred one."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``, planned as a top-n, not a full sort."""
    return df.orderBy(order_by).limit(n)
