"""Raw files and Kafka frames turned into the tables the jobs read."""

import datetime
import os

import pytest

from opsledger.functions.codecs import long_to_bytes
from opsledger.operators import clicks, incidents, sales, weather
from opsledger.sources.files import line_table, read_csv_inferred, read_csv_strings, read_text_lines
from opsledger.sources.topics import OFFSET_BITS, kafka_records, messages_from_kafka
from tests.test_sales import LINES, expected_sale

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture()
def small_splits(spark):
    """Make Spark cut even small files into several splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write_files(folder, files):
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("".join(line + "\n" for line in lines))


def test_line_table_numbers_lines_across_splits(spark, tmp_path, small_splits):
    files = {
        "b.txt": [f"b {i}" if i % 4 else "" for i in range(1, 200)],
        "a.txt": ["only", "", "three"],
        "c.txt": [],
    }
    write_files(tmp_path, files)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
    rows = line_table(spark, str(tmp_path)).orderBy("line_id").collect()
    got = [(os.path.basename(r.file_name), r.line_no, r.value) for r in rows]
    want = [(name, no, v) for name in sorted(files) for no, v in enumerate(files[name], start=1)]
    assert got == want
    assert len({r.line_id for r in rows}) == len(rows)
    assert sorted(r.value for r in read_text_lines(spark, str(tmp_path)).collect()) == sorted(v for _, _, v in want)


def test_sales_report_over_text_files(spark, tmp_path, small_splits):
    write_files(tmp_path, LINES)
    typed = sales.typed_sales(line_table(spark, str(tmp_path)))
    want = {}
    for lines in LINES.values():
        for value in lines:
            sale = expected_sale(value)
            if sale:
                want[sale[1]] = want.get(sale[1], 0) + sale[3]
    got = {r.ville: r.total_prix for r in sales.revenue_by_city(typed).collect()}
    assert got == want


def test_csv_readers_agree_with_the_line_rule(spark, tmp_path):
    # Made-up clean incident exports.
    files = {
        "one.csv": ["Id,titre,description,service,date", '1,Panne,"Arrêt, serveur",Informatique,2024-03-01', "2,Fuite,Eau,Entretien,2023-07-14"],
        "two.csv": ["Id,titre,description,service,date", "3,Bruit,Alarme,Sécurité,2025-01-02"],
    }
    write_files(tmp_path, files)
    inferred = read_csv_inferred(spark, str(tmp_path))
    assert dict(inferred.dtypes) == {"Id": "int", "titre": "string", "description": "string", "service": "string", "date": "date"}
    typed = incidents.typed_incidents(line_table(spark, str(tmp_path))).drop("line_id")
    assert sorted(map(tuple, inferred.collect())) == sorted(map(tuple, typed.collect()))
    assert (1, "Panne", "Arrêt, serveur", "Informatique", datetime.date(2024, 3, 1)) in map(tuple, typed.collect())

    strings = read_csv_strings(spark, str(tmp_path))
    assert set(dict(strings.dtypes).values()) == {"string"}
    as_text = incidents.incidents_as_text(line_table(spark, str(tmp_path))).drop("line_id")
    assert sorted(map(tuple, strings.collect())) == sorted(map(tuple, as_text.collect()))


def kafka_frame(spark, rows):
    stamp = datetime.datetime(2026, 7, 1, 12, 0)
    return spark.createDataFrame(
        [(k.encode() if k is not None else None, v, "topic", p, o, stamp) for k, v, p, o in rows], KAFKA_SCHEMA
    )


def test_kafka_frames_become_message_tables(spark):
    # Made-up weather messages as a Kafka source would deliver them.
    frame = kafka_frame(
        spark,
        [(None, b"Rabat,31,40", 0, 0), ("k", b"Rabat,35,60", 0, 1), (None, b"bad", 1, 0), (None, None, 1, 1)],
    )
    messages = messages_from_kafka(frame)
    assert messages.columns == ["record_id", "kpart", "msg_offset", "msg_key", "msg_value", "produced_at"]
    ids = [r.record_id for r in messages.orderBy("kpart", "msg_offset").collect()]
    assert ids == [0, 1, 1 << OFFSET_BITS, (1 << OFFSET_BITS) + 1]
    readings = weather.weather_readings(messages).orderBy("record_id").collect()
    assert [(r.station, r.temperature) for r in readings] == [("Rabat", 31.0), ("Rabat", 35.0)]


def test_count_records_round_trip_through_kafka_columns(spark):
    counts = spark.createDataFrame([("alice", 3), ("bob", -1)], "user_id string, clicks bigint")
    records = kafka_records(counts, "user_id", long_to_bytes(counts["clicks"]))
    assert records.dtypes == [("key", "binary"), ("value", "binary")]
    rows = [(bytes(r.key), bytes(r.value), 0, i) for i, r in enumerate(records.collect())]
    frame = spark.createDataFrame(
        [(k, v, "click-counts", p, o, datetime.datetime(2026, 7, 1)) for k, v, p, o in rows], KAFKA_SCHEMA
    )
    log = messages_from_kafka(frame, key_column="user_key", value_column="count_value", value_as_text=False)
    latest = clicks.latest_counts(clicks.decode_count_log(log))
    assert {r.user_id: r.clicks for r in latest.collect()} == {"alice": 3, "bob": -1}
