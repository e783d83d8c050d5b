"""Incident jobs over the ``incident_csv`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from opsledger.operators import incidents
from opsledger.session import run_folder
from opsledger.sources.files import line_table, preview, read_json_records
from opsledger.sources.tables import INCIDENT_LINES, incident_lines, table_path, written
from opsledger.streaming.changelog import batch_folder_writer, latest_per_key, read_changelog
from opsledger.streaming.replay import STOP_ONCE, stream_table
from opsledger.streaming.runs import run_available
from opsledger.streaming.store import VersionedStore

MERGE_GROUPS = 3
TOP_YEARS = 2
PREVIEW_ROWS = 5

INCIDENT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("Id", IntegerType()),
        StructField("titre", StringType()),
        StructField("description", StringType()),
        StructField("service", StringType()),
        StructField("date", DateType()),
    ]
)
SERVICE_COUNT_SCHEMA = StructType([StructField("service", StringType()), StructField("nb_incidents", LongType())])
SERVICE_YEAR_SCHEMA = StructType(
    [
        StructField("service", StringType()),
        StructField("year", IntegerType()),
        StructField("nb_incidents", LongType()),
    ]
)
FILES_SCHEMA = StructType([StructField("file_name", StringType())])


def incidents_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incident records, column names from each file's header."""
    return incidents.typed_incidents(incident_lines(spark, folder))


def incidents_csv_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Incident records with every field kept as text."""
    return incidents.incidents_as_text(incident_lines(spark, folder))


def incidents_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records written as JSON files and read back with a declared schema."""
    path = f"{run_folder(spark, 'incidents_json_scan')}/json"
    typed = incidents.typed_incidents(incident_lines(spark, folder))
    typed.write.option("dateFormat", "yyyy-MM-dd").json(path)
    return read_json_records(spark, path, INCIDENT_SCHEMA)


def incidents_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions, names from the header, and types inferred from all values."""
    return incidents.infer_incident_schema(incident_lines(spark, folder))


def incidents_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five first records in file and line order, every field in full."""
    return preview(incidents.typed_incidents(incident_lines(spark, folder)), "line_id", PREVIEW_ROWS)


def incidents_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per department, most first."""
    return incidents.incidents_by_service(incidents.typed_incidents(incident_lines(spark, folder)))


def incidents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per year of a real incident date; NULL year for the rest."""
    return incidents.incidents_by_year(incidents.typed_incidents(incident_lines(spark, folder)))


def incidents_top_years(spark: SparkSession, folder: str) -> DataFrame:
    """The two years with most incidents."""
    return incidents.top_years(incidents.typed_incidents(incident_lines(spark, folder)), TOP_YEARS)


def incidents_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines without five fields or an integer Id, written to quarantine."""
    path = f"{run_folder(spark, 'incidents_malformed_lines')}/quarantine"
    return written(incidents.malformed_lines(incident_lines(spark, folder)), path)


def incidents_by_service_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per department and year."""
    return incidents.incidents_by_service_year(incidents.typed_incidents(incident_lines(spark, folder)))


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole incident job; returns incidents per department.

    The CSV lines are parsed once into a table of named text fields, for the schema
    report and the typed table. The five-record preview (also printed, untruncated),
    the counts per department and the two busiest years come from the typed table.
    """
    run = run_folder(spark, "incident_report")
    named = incidents.named_fields(incident_lines(spark, folder))
    text = written(named.select("line_id", *incidents.INCIDENT_COLUMNS), f"{run}/text")
    written(incidents.schema_of_text_columns(text, list(incidents.INCIDENT_COLUMNS)), f"{run}/schema")
    typed = written(incidents.type_incidents(text), f"{run}/incidents")
    first = written(preview(typed, "line_id", PREVIEW_ROWS), f"{run}/preview")
    first.orderBy("line_id").show(PREVIEW_ROWS, truncate=False)
    written(incidents.top_years(typed, TOP_YEARS), f"{run}/top_years")
    by_service = written(incidents.incidents_by_service(typed), f"{run}/by_service")
    return by_service.orderBy(F.desc("nb_incidents"), F.col("service").asc_nulls_first())


def publish_service_counts(lines: DataFrame, changelog: str) -> DataStreamWriter:
    """Count incidents per department on a stream of export lines.

    The stream declares the five-column layout: fields are taken by position,
    and a file whose header (line 1) differs fails the job. The changed
    counts of every micro-batch go to a replay-safe changelog.
    """
    records = incidents.positional_fields(incidents.with_declared_header(lines))
    counts = records.groupBy("service").agg(F.count(F.lit(1)).alias("nb_incidents"))
    return counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(changelog))


def incidents_stream_by_service(spark: SparkSession, folder: str, arrivals: int | None = STOP_ONCE) -> DataFrame:
    """Incidents per department kept up to date as export lines arrive."""
    run = run_folder(spark, "incidents_stream_by_service")
    changelog = f"{run}/changelog"

    def drain(lines: DataFrame) -> None:
        run_available(publish_service_counts(lines, changelog), f"{run}/checkpoint")

    lines, path = incident_lines(spark, folder), table_path(folder, INCIDENT_LINES)
    stream_table(lines, path, "line_id", arrivals, f"{run}/landing", drain)
    changes = read_changelog(spark, changelog, SERVICE_COUNT_SCHEMA)
    return latest_per_key(changes, "service").drop("batch_id")


def merge_incident_files(store: VersionedStore, arriving_lines: DataFrame) -> int:
    """Add the record counts of newly arrived export files to the stored counts.

    Files already merged are skipped by a left anti join on the list of
    merged files, which is committed together with the counts. The new
    lines are read once: their counts per file, department and year are
    staged, and both the added counts and the newly merged files (header
    only files included) come from that small staged table.
    """
    spark = arriving_lines.sparkSession
    base = store.current_version()
    version = 0 if base is None else base + 1
    merged_files = store.read("files", base)
    new_lines = arriving_lines.join(merged_files, "file_name", "left_anti")
    staged = f"{store.path}/staging/v={version}"
    incidents.counts_by_file_service_year(new_lines).write.mode("overwrite").parquet(staged)
    per_file = spark.read.parquet(staged)
    delta = per_file.where(F.col("nb_incidents") > 0).select("service", "year", "nb_incidents")
    counts = (
        store.read("counts", base)
        .unionByName(delta)
        .groupBy("service", "year")
        .agg(F.sum("nb_incidents").alias("nb_incidents"))
    )
    files = merged_files.unionByName(per_file.select("file_name").distinct())
    store.commit(version, {"counts": counts, "files": files})
    return version


def incident_counts_merge(spark: SparkSession, folder: str, groups: int = MERGE_GROUPS) -> DataFrame:
    """Merge export files into stored counts per department and year.

    Files are dealt into ``groups`` by a hash of their name and merged in turn.
    """
    run = run_folder(spark, "incident_counts_merge")
    store = VersionedStore(spark, f"{run}/store", {"counts": SERVICE_YEAR_SCHEMA, "files": FILES_SCHEMA})
    lines = incident_lines(spark, folder)
    group = F.pmod(F.xxhash64("file_name"), F.lit(groups))
    for g in range(groups):
        merge_incident_files(store, lines.where(group == g))
    return store.read("counts")


def incidents_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of the raw CSV exports at ``path``, with each one's file and line number.

    ``file_name, line_no, Id, titre, description, service, date``. Only the first line of a
    file is its header, in whatever pieces Spark reads the file. The lines are numbered and
    stored once, so that the files are not read again for their headers.
    """
    lines = written(line_table(spark, path), f"{run_folder(spark, 'incidents_from_files')}/lines")
    return incidents.type_incidents(incidents.named_fields(lines), "file_name", "line_no")


def incident_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly incidents per department, against the average of the twelve months before."""
    return incidents.monthly_trend(incidents.typed_incidents(incident_lines(spark, folder)))
