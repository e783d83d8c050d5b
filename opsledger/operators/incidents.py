"""Incident CSV exports: parsing, schema inference and incident counts.

The incident CSV rule: within each file, line 1 is the header
``Id,titre,description,service,date``; empty lines are skipped; every other
line is one record. Fields are split at commas, except inside a field
enclosed in double quotes, which loses its quotes. Fields are not trimmed;
an empty field is NULL; missing trailing fields are NULL; fields after the
fifth are ignored. Nothing is deduplicated.

Column names come from the header lines: each record is joined by file name
to the positions that its own file's header gives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.dates import iso_date
from opsledger.functions.fields import csv_fields
from opsledger.functions.numbers import (
    ASCII_INTEGER,
    DECIMAL_NUMBER,
    INT32_MAX,
    INT32_MIN,
    int32_from_text,
    int64_from_text,
)
from opsledger.session import run_folder
from opsledger.sources.tables import written

INCIDENT_COLUMNS = ("Id", "titre", "description", "service", "date")
HEADER_LINE_NO = 1


def is_blank(value):
    """True for an empty line, or one made only of spaces and tabs."""
    return value.rlike(r"\A[ \t]*\z")


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines with their CSV ``fields``: headers and blank lines removed."""
    return lines.where(is_record()).withColumn("fields", csv_fields(F.col("value")))


def header_positions(lines: DataFrame) -> DataFrame:
    """``file_name, positions``: where each file's header puts the five columns, from 1, or 0.

    Written to a small table first, so that its size is known when records are joined to it.
    """
    header = csv_fields(F.col("value"))
    places = F.transform(F.lit(list(INCIDENT_COLUMNS)), lambda name: F.coalesce(F.array_position(header, name), F.lit(0)))
    headers = lines.where(F.col("line_no") == HEADER_LINE_NO).select("file_name", places.alias("positions"))
    return written(headers, f"{run_folder(lines.sparkSession, 'incident_headers')}/positions")


def is_record():
    """True on record lines: not a file's header line and not blank."""
    return (F.col("line_no") != HEADER_LINE_NO) & ~is_blank(F.col("value"))


def named_fields(lines: DataFrame, keep_other_lines: bool = False) -> DataFrame:
    """Record lines with one text column per name, placed as the file's header says.

    Records of a file without a header line have the usual order. With
    ``keep_other_lines``, header and blank lines stay too, with NULL fields and
    ``is_record`` false, so a single pass can also see every file.
    """
    records = lines.withColumn("is_record", is_record())
    if not keep_other_lines:
        records = records.where("is_record")
    fields = F.when(F.col("is_record"), csv_fields(F.col("value")))
    records = records.select("*", F.explode(F.array(fields)).alias("fields"))
    records = records.join(header_positions(lines), "file_name", "left")
    usual = F.lit(list(range(1, len(INCIDENT_COLUMNS) + 1)))
    picks = [
        F.get(F.col("fields"), (F.coalesce(F.col("positions"), usual)[place] - 1).cast("int")).alias(name)
        for place, name in enumerate(INCIDENT_COLUMNS)
    ]
    return records.select("line_id", "file_name", "line_no", "value", "fields", "is_record", *picks)


def with_declared_header(lines: DataFrame) -> DataFrame:
    """Record lines of files that must have the usual header; any other header fails the job."""
    usual = csv_fields(F.col("value")) == F.lit(list(INCIDENT_COLUMNS))
    wrong = (F.col("line_no") == HEADER_LINE_NO) & ~F.coalesce(usual, F.lit(False))
    message = F.concat(F.lit("unexpected incident header in "), F.col("file_name"))
    return lines.where(F.when(wrong, F.raise_error(message).cast("boolean")).otherwise(is_record())).withColumn(
        "fields", csv_fields(F.col("value"))
    )


def positional_fields(records: DataFrame, names=INCIDENT_COLUMNS) -> DataFrame:
    """Record lines with one text column per name, by position (declared layout)."""
    fields = F.col("fields")
    return records.select(
        "*", *[F.get(fields, i).alias(name) for i, name in enumerate(names)]
    )


def incidents_as_text(lines: DataFrame) -> DataFrame:
    """One row per record, the five fields as text after quote removal."""
    return named_fields(lines).select("line_id", *INCIDENT_COLUMNS)


def type_incidents(named: DataFrame, *place: str) -> DataFrame:
    """Typed records from named text fields, after the columns of ``place`` (``line_id`` by default).

    ``Id`` is an integer or NULL; ``date`` is a date when the text is a real
    ``yyyy-MM-dd`` date, else NULL.
    """
    return named.select(
        *(place or ("line_id",)),
        int32_from_text(F.col("Id")).alias("Id"),
        "titre",
        "description",
        "service",
        iso_date(F.col("date")).alias("date"),
    )


def typed_incidents(lines: DataFrame) -> DataFrame:
    """``line_id, Id, titre, description, service, date`` for every record."""
    return type_incidents(named_fields(lines))


def infer_incident_schema(lines: DataFrame) -> DataFrame:
    """The five columns, by name, and the type inferred from all values.

    A column is ``int`` when every non-NULL value is an optional sign and
    ASCII digits within 32 bits, else ``bigint`` within 64 bits, else
    ``double`` when every value is a decimal number, else ``date`` when every
    value is a real ``yyyy-MM-dd`` date, else ``string``. NULL fields are
    left out of every check; a column with no value is ``string``. One
    aggregate pass computes all five columns.
    """
    return schema_of_text_columns(named_fields(lines), list(INCIDENT_COLUMNS))


def schema_of_text_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """``position, column_name, data_type`` for text columns ``names`` of ``records``.

    The type rule of ``infer_incident_schema``, computed in one aggregate.
    """
    checks = []
    for name in names:
        value = F.col(name)
        wide = int64_from_text(value)
        present = value.isNotNull()
        checks += [
            F.count(value).alias(f"{name}__n"),
            F.count_if(present & ~F.coalesce(wide.between(INT32_MIN, INT32_MAX), F.lit(False))).alias(f"{name}__int"),
            F.count_if(present & wide.isNull()).alias(f"{name}__bigint"),
            F.count_if(present & ~value.rlike(DECIMAL_NUMBER)).alias(f"{name}__double"),
            F.count_if(present & iso_date(value).isNull()).alias(f"{name}__date"),
        ]
    summary = records.agg(*checks)

    def inferred(name: str):
        misses = {kind: F.col(f"{name}__{kind}") for kind in ("n", "int", "bigint", "double", "date")}
        return (
            F.when(misses["n"] == 0, "string")
            .when(misses["int"] == 0, "int")
            .when(misses["bigint"] == 0, "bigint")
            .when(misses["double"] == 0, "double")
            .when(misses["date"] == 0, "date")
            .otherwise("string")
        )

    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                inferred(name).alias("data_type"),
            )
            for i, name in enumerate(names)
        ]
    )
    return summary.select(F.inline(rows))


def incidents_by_service(incidents: DataFrame) -> DataFrame:
    """``service, nb_incidents``, most incidents first, ties by service, NULL first."""
    return (
        incidents.groupBy("service")
        .agg(F.count(F.lit(1)).alias("nb_incidents"))
        .orderBy(F.desc("nb_incidents"), F.col("service").asc_nulls_first())
    )


def incidents_by_year(incidents: DataFrame) -> DataFrame:
    """``year, nb_incidents``; records without a real date form the NULL year."""
    return incidents.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("nb_incidents"))


def top_years(incidents: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` years with most incidents; ties by year, NULL before any year.

    Planned as a top-k over the per-year counts, without a full sort.
    """
    return (
        incidents_by_year(incidents)
        .orderBy(F.desc("nb_incidents"), F.col("year").asc_nulls_first())
        .limit(k)
    )


def incidents_by_service_year(incidents: DataFrame) -> DataFrame:
    """``service, year, nb_incidents`` with NULL groups kept."""
    return incidents.groupBy("service", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("nb_incidents")
    )


def counts_by_file_service_year(lines: DataFrame) -> DataFrame:
    """``file_name, service, year, nb_incidents`` over raw lines, in one pass.

    Header and blank lines fall into their file's group with NULL service
    and year and count nothing, so every file gets at least one row even
    when it holds no record.
    """
    named = named_fields(lines, keep_other_lines=True)
    record = F.col("is_record")
    return named.groupBy(
        "file_name",
        F.when(record, F.col("service")).alias("service"),
        F.when(record, F.year(iso_date(F.col("date")))).alias("year"),
    ).agg(F.count_if(record).alias("nb_incidents"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Record lines without exactly five fields or with a non-integer first field.

    A report, not a filter: these records still count in the incident totals.
    """
    records = record_lines(lines)
    first = F.get(F.col("fields"), 0)
    n_fields = F.size("fields")
    good_id = first.rlike(ASCII_INTEGER) & int32_from_text(first).isNotNull()
    return records.where((n_fields != len(INCIDENT_COLUMNS)) | ~F.coalesce(good_id, F.lit(False))).select(
        "line_id", "file_name", "line_no", F.col("value").alias("raw"), n_fields.alias("n_fields")
    )


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [name and unicodedata.normalize("NFC", name) for name in batch["service"].to_pylist()]
        yield batch.append_column("composed", pa.array(names, pa.string()))


def united_departments(services: DataFrame) -> DataFrame:
    """``service, department`` for every distinct service: its spellings without outer spaces, composed, in lower case.

    Nothing left, or NULL, gives the NULL department. Only distinct names leave the JVM.
    """
    names = services.select("service").distinct().mapInArrow(_composed, "service string, composed string")
    department = F.lower(F.trim("composed"))
    return names.select("service", F.when(department != "", department).alias("department"))


def monthly_trend(incidents: DataFrame, months_before: int = 12) -> DataFrame:
    """Incidents per department and month, beside the mean of the months before.

    ``department, month, nb_incidents, avg_before`` from typed records. Of records that
    share an Id the last line counts, those without one all count, and then those without
    a date are left out. A department has a row for each month from its first incident to
    its last; months without incidents have 0. ``avg_before`` covers up to ``months_before``
    rows and is NULL in a department's first month.
    """
    records = incidents.select("line_id", "Id", "service", "date")
    last = records.where("Id is not null").groupBy("Id").agg(F.max_by(F.struct("service", "date"), "line_id").alias("record"))
    once = last.select("record.*").unionByName(records.where("Id is null").select("service", "date"))
    by_name = once.where("date is not null").groupBy("service", F.trunc("date", "month").alias("month")).agg(F.count("*").alias("n"))
    names = united_departments(by_name)
    same = by_name["service"].eqNullSafe(names["service"])
    counts = by_name.join(names, same).groupBy("department", "month").agg(F.sum("n").alias("n"))

    # Every month of a department, with its count where there is one.
    of_department = Window.partitionBy("department").orderBy("month")
    following = F.coalesce(F.lead("month").over(of_department), F.add_months("month", 1))
    filled = counts.select("department", "n", "month", following.alias("following"))
    months = F.explode(F.expr("sequence(month, add_months(following, -1), interval 1 month)")).alias("filled_month")
    filled = filled.select("department", "month", "n", months)
    filled = filled.select(
        "department",
        F.col("filled_month").alias("month"),
        F.when(F.col("filled_month") == F.col("month"), F.col("n")).otherwise(F.lit(0)).alias("nb_incidents"),
    )
    before = Window.partitionBy("department").orderBy("month").rowsBetween(-months_before, -1)
    return filled.withColumn("avg_before", F.avg("nb_incidents").over(before))
