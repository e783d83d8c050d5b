"""Weather jobs on hand-built messages, checked against plain-Python sums."""

import json
import math
from collections import defaultdict

import pytest

from opsledger.operators import weather
from opsledger.plans import weather_jobs

MSG_SCHEMA = "record_id bigint, kpart int, msg_offset bigint, msg_key string, msg_value string"
JSON_SCHEMA = "record_id bigint, msg_key string, msg_value string"

# Made-up weather messages and how the rule reads each: (station, °C, humidity) or None.
MESSAGES = [
    ("Rabat,31.5,40", ("Rabat", 31.5, 40.0)),
    ("Rabat,35,60", ("Rabat", 35.0, 60.0)),
    ("Rabat,30,50", ("Rabat", 30.0, 50.0)),
    ("Rabat,30.0001,50", ("Rabat", 30.0001, 50.0)),
    ("Fès,3.2e1,10,extra", ("Fès", 32.0, 10.0)),
    ("Fès, 33 ,20d", ("Fès", 33.0, 20.0)),
    ("Fès ,40,0", ("Fès ", 40.0, 0.0)),
    (",36,1", ("", 36.0, 1.0)),
    ("Agadir,NaN,50", ("Agadir", math.nan, 50.0)),
    ("Agadir,Infinity,50", ("Agadir", math.inf, 50.0)),
    ("Oujda,-Infinity,50", ("Oujda", -math.inf, 50.0)),
    ("Oujda,nan,50", None),
    ("Oujda,inf,50", None),
    ("Oujda,31", None),
    ("Oujda,31,", None),
    ("Oujda;31;50", None),
    ('{"station":"Oujda","temperature":31}', None),
    ("garbage", None),
    ("", None),
    (None, None),
    ("Tanger,31,abc", None),
]


def message_rows():
    return [(i, i % 3, i // 3, None, value) for i, (value, _) in enumerate(MESSAGES, start=1)]


def expected_hot_totals():
    totals = defaultdict(lambda: [0.0, 0.0, 0])
    for value, reading in MESSAGES:
        if reading and reading[1] > 30 and not math.isnan(reading[1]):
            station, celsius, humidity = reading
            totals[station][0] += celsius * 9 / 5 + 32
            totals[station][1] += humidity
            totals[station][2] += 1
    return {k: tuple(v) for k, v in totals.items()}


def same_float(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def folder_with_messages(table_folder):
    return table_folder(weather_msgs=(message_rows(), MSG_SCHEMA))


def test_ingest_and_rejects_split_every_message(spark, table_folder):
    folder = folder_with_messages(table_folder)
    readings = {r.record_id: r for r in weather_jobs.weather_ingest(spark, folder).collect()}
    rejects = {r.record_id: r for r in weather_jobs.weather_rejects(spark, folder).collect()}
    for record_id, (value, want) in enumerate(MESSAGES, start=1):
        if want is None:
            assert record_id in rejects and record_id not in readings, value
            assert rejects[record_id].raw == value
        else:
            row = readings[record_id]
            assert row.station == want[0], value
            assert same_float(row.temperature, want[1]) and same_float(row.humidity, want[2]), value
    reasons = {r.raw: r.reason for r in rejects.values()}
    assert reasons[None] == "null message"
    assert reasons["Oujda,31,"] == "fewer than three fields"
    assert reasons["Oujda,nan,50"] == "temperature is not a number"
    assert reasons["Tanger,31,abc"] == "humidity is not a number"


def test_hot_readings_threshold(spark, table_folder):
    folder = folder_with_messages(table_folder)
    temps = sorted(r.temperature for r in weather_jobs.weather_hot_readings(spark, folder).collect())
    assert temps == [30.0001, 31.5, 32.0, 33.0, 35.0, 36.0, 40.0, math.inf]


def test_fahrenheit_and_backfill_match_brute_force(spark, table_folder):
    folder = folder_with_messages(table_folder)
    fahrenheit = sorted(r.temperature for r in weather_jobs.weather_fahrenheit(spark, folder).collect())
    assert fahrenheit[0] == 30.0001 * 9 / 5 + 32 and fahrenheit[-1] == math.inf
    want = expected_hot_totals()
    got = {r.station: r for r in weather_jobs.weather_averages_backfill(spark, folder).collect()}
    assert set(got) == set(want)
    for station, (temp_sum, hum_sum, n) in want.items():
        assert got[station].n == n
        assert same_float(got[station].avg_temp_f, temp_sum / n)
        assert same_float(got[station].avg_humidity, hum_sum / n)
    assert got["Rabat"].value == (
        f"Température Moyenne = {want['Rabat'][0] / 3:.2f}°F, Humidité Moyenne = {want['Rabat'][1] / 3:.2f}%"
    )
    assert got["Agadir"].value == "Température Moyenne = Infinity°F, Humidité Moyenne = 50.00%"


def totals_of(df):
    return {r.station: (r.temp_sum, r.humidity_sum, r.n) for r in df.collect()}


def assert_same_totals(got, want):
    assert set(got) == set(want)
    for station in want:
        assert all(same_float(float(a), float(b)) for a, b in zip(got[station], want[station])), station


def test_stream_totals_resume_and_changelog(spark, table_folder):
    folder = folder_with_messages(table_folder)
    want = expected_hot_totals()
    for arrivals in (1, 3):
        assert_same_totals(totals_of(weather_jobs.weather_stream_totals(spark, folder, arrivals=arrivals)), want)
    assert_same_totals(totals_of(weather_jobs.weather_stream_resume(spark, folder)), want)

    changes = weather_jobs.weather_averages_changelog(spark, folder, arrivals=3)
    per_batch = changes.groupBy("batch_id", "key").count().where("count > 1").count()
    assert per_batch == 0
    latest = {r.key: r.value for r in changes.orderBy("batch_id").collect()}
    final = {r.station: r.value for r in weather_jobs.weather_station_averages(spark, folder).collect()}
    assert latest == final


def test_tap_counts_every_hot_reading_once(spark, table_folder):
    folder = folder_with_messages(table_folder)
    taps = weather_jobs.weather_stream_tap(spark, folder, arrivals=3).collect()
    assert sum(r.n_rows for r in taps) == sum(n for _, _, n in expected_hot_totals().values())
    assert all(r.n_updates <= r.n_rows for r in taps)


def test_json_export_round_trips(spark, table_folder):
    folder = folder_with_messages(table_folder)
    exported = weather_jobs.weather_json_export(spark, folder)
    decoded = weather.decode_json_readings(exported, "value").select("record_id", "key", "station", "temperature", "humidity")
    original = {r.record_id: r for r in weather_jobs.weather_fahrenheit(spark, folder).collect()}
    rows = decoded.collect()
    assert len(rows) == len(original)
    for r in rows:
        assert r.key == r.station == original[r.record_id].station
        assert same_float(r.temperature, original[r.record_id].temperature)

    state = weather_jobs.weather_totals_json_export(spark, folder).collect()
    want = expected_hot_totals()
    for r in state:
        record = json.loads(r.value)
        assert record["count"] == want[r.key][2]
        assert same_float(float(record["tempSum"]), want[r.key][0])


def test_json_ingest_fills_missing_numbers(spark, table_folder):
    # Made-up JSON records, including missing, null and extra fields.
    records = [
        (1, "A", '{"station":"A","temperature":90.5,"humidity":40}'),
        (2, "A", '{"humidity":10, "station":"A"}'),
        (3, "B", '{"station":"B","temperature":null,"humidity":1e1,"extra":true}'),
        (4, None, '{"station":"C","temperature":100,"humidity":5}'),
        (5, "D", None),
    ]
    folder = table_folder(weather_json=(records, JSON_SCHEMA))
    got = {r.record_id: (r.station, r.temperature, r.humidity) for r in weather_jobs.weather_json_ingest(spark, folder).collect()}
    assert got == {
        1: ("A", 90.5, 40.0),
        2: ("A", 0.0, 10.0),
        3: ("B", 0.0, 10.0),
        4: ("C", 100.0, 5.0),
        5: (None, None, None),
    }
    means = {r.station: (r.n, r.avg_temp_f, r.avg_humidity) for r in weather_jobs.weather_json_averages(spark, folder).collect()}
    assert means == {"A": (2, 45.25, 25.0), "B": (1, 0.0, 10.0)}


def test_json_ingest_fails_on_bad_json(spark, table_folder):
    # A deliberately broken JSON record, made up for the test.
    records = [(1, "A", '{"station":"A","temperature":90'), (2, "A", '{"station":"A"}')]
    folder = table_folder(weather_json=(records, JSON_SCHEMA))
    with pytest.raises(Exception):
        weather_jobs.weather_json_ingest(spark, folder).collect()


def test_reject_rate_per_partition(spark, table_folder):
    folder = folder_with_messages(table_folder)
    got = {r.kpart: r for r in weather_jobs.weather_reject_rate(spark, folder).collect()}
    for part in range(3):
        msgs = [(v, w) for (i, (v, w)) in enumerate(MESSAGES, start=1) if i % 3 == part]
        assert got[part].n_messages == len(msgs)
        assert got[part].n_valid == sum(1 for _, w in msgs if w)
        assert got[part].n_rejected == sum(1 for _, w in msgs if not w)
        assert got[part].n_hot == sum(1 for _, w in msgs if w and w[1] > 30 and not math.isnan(w[1]))


def test_hot_station_sums_match(spark, table_folder):
    rows = [(i, i % 12, i, None, f"Hot,{31 + i % 5},{i % 100}") for i in range(1, 3001)]
    rows += [(5000 + i, 0, 5000 + i, None, f"S{i},40,1") for i in range(30)]
    folder = table_folder(weather_msgs=(rows, MSG_SCHEMA))
    got = {r.station: r.n for r in weather_jobs.weather_averages_backfill(spark, folder).collect()}
    assert got["Hot"] == 3000 and len(got) == 31


def test_station_quality_counts_rejects_against_sender(spark, table_folder):
    folder = folder_with_messages(table_folder)
    got = {r.station: r for r in weather_jobs.weather_station_quality(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for value, want in MESSAGES:
        station = None if value is None else value.split(",")[0]
        counts = expected[station]
        counts[0] += 1
        counts[1 if want else 2] += 1
        if want and want[1] > 30 and not math.isnan(want[1]):
            counts[3] += 1
    assert set(got) == set(expected)
    for station, (n, n_valid, n_rejected, n_hot) in expected.items():
        row = got[station]
        assert (row.n_messages, row.n_valid, row.n_rejected, row.n_hot) == (n, n_valid, n_rejected, n_hot), station
        assert row.hot_share == (n_hot / n_valid if n_valid else None), station
    assert got["Oujda"].n_valid == 1 and got["Oujda"].n_rejected == 4 and got[None].n_messages == 1


# Made-up records that are not one JSON object, some of which would close a list put around them.
BAD_JSON = ["", "{'station': 'A'}", '{"temperature": NaN}', '{"station": "A"} x', "{}, {}", "{", "5", "null"]
BAD_JSON += ['{"station": "A"}]', '{"station": "A"}] x', '{"station": "A"}],[{"station": "B"}', '{},{"_end":"1"}]', '{"station": "A']


@pytest.mark.parametrize("bad", BAD_JSON)
def test_invalid_json_fails_reading_and_counting(spark, bad):
    records = spark.createDataFrame([(1, '{"station": "A"}'), (2, bad)], "record_id long, msg_value string")
    with pytest.raises(Exception):
        weather.json_readings(records).collect()
    with pytest.raises(Exception):
        weather.json_readings(records).count()


def test_json_special_values_and_nulls(spark):
    values = ['{"station": "A", "temperature": "NaN", "humidity": "-Infinity"}', None, '{"humidity": 2, "x": {"y": 1}}']
    records = spark.createDataFrame(list(enumerate(values)), "record_id long, msg_value string")
    found = {row.record_id: tuple(row)[1:] for row in weather.json_readings(records).collect()}
    assert found[0][0] == "A" and found[0][1] != found[0][1] and found[0][2] == float("-inf")
    assert found[1] == (None, None, None) and found[2] == (None, 0.0, 2.0)
