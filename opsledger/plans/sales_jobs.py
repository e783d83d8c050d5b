"""Sales jobs over the ``sale_text`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from opsledger.operators import sales
from opsledger.session import run_folder
from opsledger.sources.tables import SALE_LINES, sale_lines, table_path, written
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog
from opsledger.streaming.replay import STOP_ONCE, stream_table
from opsledger.streaming.runs import run_available_together
from opsledger.streaming.store import VersionedStore

DEFAULT_CITY = "Velmora"
DEFAULT_MIN_PRICE = 10000
MERGE_GROUPS = 3

CITY_YEAR_SCHEMA = StructType(
    [
        StructField("ville", StringType()),
        StructField("annee", IntegerType()),
        StructField("total_prix", LongType()),
    ]
)
FILES_SCHEMA = StructType([StructField("file_name", StringType())])


def sales_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line exactly as stored, with its origin."""
    return sale_lines(spark, folder)


def sales_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw lines, malformed ones included."""
    return sales.line_count(sale_lines(spark, folder).select("line_id"))


def sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid sales."""
    return sales.typed_sales(sale_lines(spark, folder))


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back from it."""
    quarantine = f"{run_folder(spark, 'sales_rejects')}/quarantine"
    sales.rejected_sales(sale_lines(spark, folder)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def sales_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per source file and reason, to see which feed breaks and how."""
    return sales.rejects_by_reason(sale_lines(spark, folder))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per city."""
    return sales.revenue_by_city(sales.typed_sales(sale_lines(spark, folder)))


def sales_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per city and year; the NULL year holds lines without a real date."""
    return sales.revenue_by_city_year(sales.typed_sales(sale_lines(spark, folder)))


def sales_by_city_year_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The city-and-year report through SQL over the ``ventes_view`` view."""
    return sales.revenue_by_city_year_sql(sales.typed_sales(sale_lines(spark, folder)))


def sales_sql_filter(
    spark: SparkSession, folder: str, city: str = DEFAULT_CITY, min_price: int = DEFAULT_MIN_PRICE
) -> DataFrame:
    """One city's sales at or above a price, parameters bound, not pasted."""
    return sales.sales_at_or_above(sales.typed_sales(sale_lines(spark, folder)), city, min_price)


def sales_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, valid, rejected, revenue."""
    return sales.file_quality(sale_lines(spark, folder))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales job; returns revenue per city and year.

    The raw text is read and parsed once: every line is written to one
    staged table split by outcome (``kind=valid`` or ``kind=rejected``).
    The line count, the quarantine and all reports then read that table,
    pruned to the partition and columns they need. Outputs land under the
    run folder: ``lines``, ``line_count``, ``rejects``, ``by_city``,
    ``by_city_year`` and ``by_city_year_sql``.
    """
    run = run_folder(spark, "sales_report")
    parsed = sales.parse_sale_lines(sale_lines(spark, folder))
    rejected = F.col("reject_reason").isNotNull()
    staged = parsed.select(
        "line_id",
        "file_name",
        "line_no",
        F.when(rejected, F.col("value")).alias("raw"),
        "date",
        "ville",
        "produit",
        "prix",
        "reject_reason",
        F.when(rejected, "rejected").otherwise("valid").alias("kind"),
    )
    staged.write.partitionBy("kind").parquet(f"{run}/lines")
    lines = spark.read.schema(staged.schema).parquet(f"{run}/lines")

    lines.agg(F.count(F.lit(1)).alias("total_ventes")).write.parquet(f"{run}/line_count")
    typed = lines.where(F.col("kind") == "valid").select(*sales.SALE_COLUMNS)
    lines.where(F.col("kind") == "rejected").select(
        "line_id", "file_name", "line_no", "raw", F.col("reject_reason").alias("reason")
    ).write.parquet(f"{run}/rejects")

    sales.revenue_by_city(typed).write.parquet(f"{run}/by_city")
    by_city_year = written(sales.revenue_by_city_year(typed), f"{run}/by_city_year")
    sales.revenue_by_city_year_sql(typed).write.parquet(f"{run}/by_city_year_sql")
    return by_city_year.orderBy(
        F.col("ville").asc_nulls_first(), F.col("annee").asc_nulls_first()
    )


def publish_sales_totals(lines: DataFrame, changelog: str) -> DataStreamWriter:
    """Keep revenue per city and year over a stream of sales lines.

    The changed totals of every micro-batch go to a replay-safe changelog.
    """
    totals = sales.revenue_by_city_year_unordered(sales.typed_sales(lines))
    return totals.writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


def quarantine_lines(lines: DataFrame, path: str) -> DataStreamWriter:
    """Append the rejected lines of a stream to the Parquet table at ``path``."""
    return sales.rejected_sales(lines).writeStream.outputMode("append").format("parquet").option("path", path)


def sales_stream_by_city_year(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Revenue per city and year kept up to date as sales lines arrive.

    Returns the latest published total of every group; the changelog and the
    rejected lines stay under the run folder.
    """
    run = run_folder(spark, "sales_stream_by_city_year")
    changelog = f"{run}/changelog"

    def drain(lines: DataFrame) -> None:
        run_available_together(
            [
                (publish_sales_totals(lines, changelog), f"{run}/checkpoints/totals"),
                (quarantine_lines(lines, f"{run}/rejects"), f"{run}/checkpoints/rejects"),
            ]
        )

    stream_table(
        sale_lines(spark, folder), table_path(folder, SALE_LINES), "line_id", arrivals, f"{run}/landing", drain
    )
    changes = read_changelog(spark, changelog, CITY_YEAR_SCHEMA)
    return latest_per_key(changes, ["ville", "annee"]).drop("batch_id")


def merge_sales_files(store: VersionedStore, arriving: DataFrame) -> int:
    """Merge newly arrived sales lines into stored revenue per city and year.

    Lines of files already merged are skipped (left anti join on the list
    of merged files). The new lines are read once: their totals per file,
    city and year are staged, and both the added totals and the newly
    merged files come from that small staged table. New totals are added
    to the stored ones by a union and regrouping, which keeps the NULL
    year an ordinary group. Returns the committed version number.
    """
    spark = arriving.sparkSession
    base = store.current_version()
    version = 0 if base is None else base + 1
    merged_files = store.read("files", base)
    new_lines = arriving.join(merged_files, "file_name", "left_anti")
    staged = f"{store.path}/staging/v={version}"
    sales.revenue_by_file_city_year(new_lines).write.mode("overwrite").parquet(staged)
    per_file = spark.read.parquet(staged)
    delta = per_file.where(F.col("ville").isNotNull()).select("ville", "annee", "total_prix")
    totals = (
        store.read("totals", base)
        .unionByName(delta)
        .groupBy("ville", "annee")
        .agg(F.sum("total_prix").alias("total_prix"))
    )
    files = merged_files.unionByName(per_file.select("file_name").distinct())
    store.commit(version, {"totals": totals, "files": files})
    return version


def sales_totals_merge(spark: SparkSession, folder: str, groups: int = MERGE_GROUPS) -> DataFrame:
    """Merge the sales files into stored totals, a group of files at a time.

    Files are dealt into ``groups`` arrival groups by a hash of their name and
    merged in turn. A file that was merged before changes nothing.
    """
    run = run_folder(spark, "sales_totals_merge")
    store = VersionedStore(spark, f"{run}/store", {"totals": CITY_YEAR_SCHEMA, "files": FILES_SCHEMA})
    lines = sale_lines(spark, folder)
    group = F.pmod(F.xxhash64("file_name"), F.lit(groups))
    for g in range(groups):
        merge_sales_files(store, lines.where(group == g))
    return store.read("totals")


def sales_product_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The three products with the most revenue in each city and year, with their share."""
    return sales.product_leaders(sales.typed_sales(sale_lines(spark, folder)))
