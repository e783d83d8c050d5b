"""Incident jobs on hand-built CSV exports, checked against Python's csv reader."""

import csv
import datetime
import glob
import os
from collections import Counter
from itertools import permutations

import pytest

from opsledger.operators import incidents
from opsledger.plans import incident_jobs
from opsledger.sources.tables import incident_lines

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string"
HEADER = "Id,titre,description,service,date"

# Made-up incident exports, with the damage such exports carry.
EXPORTS = {
    "a.csv": [
        HEADER,
        "1,Panne,Serveur arrêté,Informatique,2024-03-01",
        '2,Fuite,"Eau, au sous-sol",Entretien,2023-07-14',
        "2,Fuite,Eau au sous-sol,Entretien,2023-07-14",
        "",
        "   ",
        "3,Bruit,L'alarme sonne,,2024-02-30",
        "4,Bruit,Alarme, sonne,Sécurité,2024-01-01",
        "5,Porte,Bloquée, informatique,2022-05-05",
        "6,Porte,Bloquée,Sécurité,inconnue",
        "7,Porte,Bloquée,Sécurité",
        "x8,Porte,Bloquée,Sécurité,2025-01-01",
        "9,Câble,Coupé,Informatique,01/02/2024",
        "10,Câble,Coupé, Informatique,2025-06-30",
    ],
    "b.csv": [
        "service,date,Id,titre,description",
        "Informatique,2024-05-05,11,Écran,Noir",
        "Entretien,2024-06-06,12,Toit,Fuite",
    ],
}


def export_rows():
    rows, line_id = [], 0
    for name, lines in EXPORTS.items():
        for no, value in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, value))
    return rows


def expected_records():
    """Each record as a dict of the five named text fields, NULL for empty or missing."""
    records = []
    for name, lines in EXPORTS.items():
        header = next(csv.reader([lines[0]]))
        for value in lines[1:]:
            if value.strip(" \t") == "":
                continue
            fields = next(csv.reader([value]))
            named = {}
            for column in ("Id", "titre", "description", "service", "date"):
                pos = header.index(column)
                text = fields[pos] if pos < len(fields) else None
                named[column] = text if text != "" else None
            records.append(named)
    return records


def real_date(text):
    try:
        if text is None or len(text) != 10:
            return None
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def folder_with_exports(table_folder):
    return table_folder(incident_csv=(export_rows(), LINE_SCHEMA))


def test_text_load_names_fields_by_each_files_header(spark, table_folder):
    folder = folder_with_exports(table_folder)
    got = incident_jobs.incidents_csv_strings(spark, folder).orderBy("line_id").collect()
    want = expected_records()
    assert [{k: r[k] for k in want[0]} for r in got] == want


def test_typed_load(spark, table_folder):
    folder = folder_with_exports(table_folder)
    got = incident_jobs.incidents_csv_inferred(spark, folder).orderBy("line_id").collect()
    for row, rec in zip(got, expected_records()):
        ident = rec["Id"]
        assert row.Id == (int(ident) if ident and ident.lstrip("+-").isdigit() else None)
        assert row.date == real_date(rec["date"])
        assert (row.service, row.titre) == (rec["service"], rec["titre"])


def test_counts_by_service_year_and_top_years(spark, table_folder):
    folder = folder_with_exports(table_folder)
    records = expected_records()
    by_service = Counter(r["service"] for r in records)
    got = [(r.service, r.nb_incidents) for r in incident_jobs.incidents_by_service(spark, folder).collect()]
    assert got == sorted(by_service.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))

    by_year = Counter(d.year if (d := real_date(r["date"])) else None for r in records)
    got_years = {r.year: r.nb_incidents for r in incident_jobs.incidents_by_year(spark, folder).collect()}
    assert got_years == dict(by_year)
    ranked = sorted(by_year.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or 0))
    top = [(r.year, r.nb_incidents) for r in incident_jobs.incidents_top_years(spark, folder).collect()]
    assert top == ranked[:2]

    pairs = Counter((r["service"], d.year if (d := real_date(r["date"])) else None) for r in records)
    got_pairs = {(r.service, r.year): r.nb_incidents for r in incident_jobs.incidents_by_service_year(spark, folder).collect()}
    assert got_pairs == dict(pairs)


def test_malformed_lines_report(spark, table_folder):
    folder = folder_with_exports(table_folder)
    got = {r.raw: r.n_fields for r in incident_jobs.incidents_malformed_lines(spark, folder).collect()}
    want = {}
    for name, lines in EXPORTS.items():
        for value in lines[1:]:
            if value.strip(" \t") == "":
                continue
            fields = next(csv.reader([value]))
            first = fields[0]
            good = first.lstrip("+-").isdigit() and first[:1].isdigit() or (first[:1] in "+-" and first[1:].isdigit())
            if len(fields) != 5 or not good:
                want[value] = len(fields)
    assert got == want


def test_schema_inferred_from_all_values(spark, table_folder):
    folder = folder_with_exports(table_folder)
    got = [(r.position, r.column_name, r.data_type) for r in incident_jobs.incidents_schema(spark, folder).collect()]
    # The first file's header names the columns; one Id is not a number and some dates are not dates.
    assert got == [(1, "Id", "string"), (2, "titre", "string"), (3, "description", "string"), (4, "service", "string"), (5, "date", "string")]

    clean = [HEADER, "1,a,b,c,2024-01-01", "2,a,b,c,", "3000000000,a,b,c,2024-01-02"]
    rows = [(i, "c.csv", i, v) for i, v in enumerate(clean, start=1)]
    folder = table_folder(incident_csv=(rows, LINE_SCHEMA))
    types = [r.data_type for r in incident_jobs.incidents_schema(spark, folder).collect()]
    assert types == ["bigint", "string", "string", "string", "date"]


def test_json_scan_round_trips_the_typed_table(spark, table_folder):
    folder = folder_with_exports(table_folder)
    csv_rows = incident_jobs.incidents_csv_inferred(spark, folder).orderBy("line_id").collect()
    json_rows = incident_jobs.incidents_json_scan(spark, folder).orderBy("line_id").collect()
    assert [tuple(r) for r in json_rows] == [tuple(r) for r in csv_rows]


def test_preview_is_the_first_five_records(spark, table_folder):
    folder = folder_with_exports(table_folder)
    got = incident_jobs.incidents_preview(spark, folder).orderBy("line_id").collect()
    assert [r.titre for r in got] == [r["titre"] for r in expected_records()[:5]]


def test_stream_and_merge_equal_the_batch_counts(spark, table_folder):
    # One layout only: the stream takes fields by their declared positions.
    rows = [r for r in export_rows() if r[1] == "a.csv"]
    folder = table_folder(incident_csv=(rows, LINE_SCHEMA))
    batch = sorted(
        (tuple(r) for r in incident_jobs.incidents_by_service(spark, folder).collect()), key=lambda r: str(r)
    )
    for arrivals in (1, 3):
        stream = incident_jobs.incidents_stream_by_service(spark, folder, arrivals=arrivals)
        assert sorted((tuple(r) for r in stream.collect()), key=lambda r: str(r)) == batch
    by_pair = sorted(
        (tuple(r) for r in incident_jobs.incidents_by_service_year(spark, folder).collect()), key=lambda r: str(r)
    )
    merged = incident_jobs.incident_counts_merge(spark, folder, groups=2)
    assert sorted((tuple(r) for r in merged.collect()), key=lambda r: str(r)) == by_pair


def test_per_file_counts_keep_files_without_records(spark, table_folder):
    rows = export_rows() + [(100, "empty.csv", 1, HEADER), (101, "empty.csv", 2, "  ")]
    folder = table_folder(incident_csv=(rows, LINE_SCHEMA))
    per_file = incidents.counts_by_file_service_year(incident_lines(spark, folder)).collect()
    assert {r.file_name for r in per_file} == {"a.csv", "b.csv", "empty.csv"}
    assert [r.nb_incidents for r in per_file if r.file_name == "empty.csv"] == [0]
    totals = Counter()
    for r in per_file:
        totals[(r.service, r.year)] += r.nb_incidents
    want = Counter((r["service"], d.year if (d := real_date(r["date"])) else None) for r in expected_records())
    assert +totals == want


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def report_outputs(spark, name):
    """Rows of one output of the latest incident report run."""
    from opsledger.session import working_root

    runs = sorted(glob.glob(f"{working_root(spark)}/incident_report/*"), key=os.path.getmtime)
    return spark.read.parquet(f"{runs[-1]}/{name}").collect()


def test_report_writes_schema_counts_and_top_years(spark, table_folder):
    one_layout = [r for r in export_rows() if r[1] == "a.csv"]
    for rows in (export_rows(), one_layout):
        folder = table_folder(incident_csv=(rows, LINE_SCHEMA))
        by_service = [tuple(r) for r in incident_jobs.incident_report(spark, folder).collect()]
        assert by_service == [tuple(r) for r in incident_jobs.incidents_by_service(spark, folder).collect()]
        schema = sorted_rows(report_outputs(spark, "schema"))
        assert schema == [tuple(r) for r in incident_jobs.incidents_schema(spark, folder).collect()]
        top = sorted_rows(report_outputs(spark, "top_years"))
        assert top == sorted_rows(incident_jobs.incidents_top_years(spark, folder).collect())
        typed = sorted_rows(report_outputs(spark, "incidents"))
        assert typed == sorted_rows(incident_jobs.incidents_csv_inferred(spark, folder).collect())


def test_empty_first_field_keeps_the_other_fields_in_place(spark, table_folder):
    header = "Id,titre,description,service,date"
    values = [header, ",Panne,Serveur,Info,2024-01-01", ",,,,", '"7",a,"b, c",Info,2024-01-02', "8,a,b,Info,"]
    rows = [(i + 1, "a.csv", i + 1, value) for i, value in enumerate(values)]
    folder = table_folder(incident_csv=(rows, "line_id long, file_name string, line_no int, value string"))
    found = {row.line_id: tuple(row)[1:] for row in incident_jobs.incidents_csv_strings(spark, folder).collect()}
    assert found == {
        2: (None, "Panne", "Serveur", "Info", "2024-01-01"),
        3: (None,) * 5,
        4: ("7", "a", "b, c", "Info", "2024-01-02"),
        5: ("8", "a", "b", "Info", None),
    }
    malformed = {row.line_id: row.n_fields for row in incident_jobs.incidents_malformed_lines(spark, folder).collect()}
    assert malformed == {2: 5, 3: 5}
    batch = {row.service: row.nb_incidents for row in incident_jobs.incidents_by_service(spark, folder).collect()}
    stream = {row.service: row.nb_incidents for row in incident_jobs.incidents_stream_by_service(spark, folder).collect()}
    assert batch == stream == {"Info": 3, None: 1}


def test_many_header_layouts_are_read_by_name(spark, table_folder):
    columns = ["Id", "titre", "description", "service", "date"]
    rows = []
    for number, order in enumerate(list(permutations(columns))[:70]):
        record = {"Id": str(number), "titre": "t", "description": "d", "service": "Info", "date": "2024-01-01"}
        for line_no, value in ((1, ",".join(order)), (2, ",".join(record[name] for name in order))):
            rows.append((len(rows), f"{number}.csv", line_no, value))
    folder = table_folder(incident_csv=(rows, "line_id long, file_name string, line_no int, value string"))
    assert [tuple(row) for row in incident_jobs.incidents_by_service(spark, folder).collect()] == [("Info", 70)]
    with pytest.raises(Exception, match="unexpected incident header"):
        incident_jobs.incidents_stream_by_service(spark, folder)
