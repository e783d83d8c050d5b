"""The column rules: splitting, CSV fields, strict numbers and dates, codecs, sentences."""

import datetime
import math

from pyspark.sql import functions as F

from opsledger.functions.codecs import bytes_to_long, long_to_bytes, long_to_hex
from opsledger.functions.dates import day_first_year, iso_date
from opsledger.functions.fields import csv_fields, split_dropping_trailing_empty
from opsledger.functions.numbers import int32_from_text, int64_from_text, java_double
from opsledger.functions.text import averages_sentence, click_value


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [row[0] for row in df.select(expr(F.col("t"))).collect()]


def test_split_drops_only_trailing_empty_fields(spark):
    got = one_column(spark, ["a,b,,", ",a", "", "a,,b", ",,,"], lambda c: split_dropping_trailing_empty(c, ","))
    assert got == [["a", "b"], ["", "a"], [""], ["a", "", "b"], [""]]


def test_csv_fields_remove_quotes_and_keep_empty_as_null(spark):
    got = one_column(spark, ['1,"a, b",c', "1,,c", "1,", '"x"', "é,à"], csv_fields)
    assert got == [["1", "a, b", "c"], ["1", None, "c"], ["1", None], ["x"], ["é", "à"]]


def test_csv_fields_lose_only_quotes_that_enclose_them(spark):
    # Made-up lines with quotes inside text, doubled quotes, and quotes that never close.
    lines = {
        '1,"Panne" serveur,x': ["1", '"Panne" serveur', "x"],
        '2,"dit ""non"" net",x': ["2", 'dit "non" net', "x"],
        '3,"a, b",x': ["3", "a, b", "x"],
        '4,"ouvert, puis,x': ["4", '"ouvert', " puis", "x"],
        ',"x"': [None, "x"],
        '5,"a" et "b",""': ["5", '"a" et "b"', None],
        '6,"' + "é," * 20_000 + '"': ["6", "é," * 20_000],
    }
    assert one_column(spark, list(lines), csv_fields) == list(lines.values())


def test_int32_accepts_sign_and_leading_zeros_within_range(spark):
    values = ["7", "+007", "-5", "2147483647", "-2147483648", "2147483648", "1.0", " 1", "1e3", "", None, "٤٢"]
    got = one_column(spark, values, int32_from_text)
    assert got == [7, 7, -5, 2147483647, -2147483648, None, None, None, None, None, None, None]


def test_int32_with_digits_of_any_script(spark):
    got = one_column(spark, ["٤٢", "+١٢", "४२", "12"], lambda c: int32_from_text(c, any_script_digits=True))
    assert got == [42, 12, 42, 12]


def test_int64_range(spark):
    got = one_column(spark, ["9223372036854775807", "9223372036854775808", "-1"], int64_from_text)
    assert got == [9223372036854775807, None, -1]


def test_java_double_literals(spark):
    values = ["31.5", " 31.5 ", "1d", "2F", "1e2", ".5", "0x1p3", "NaN", "Infinity", "-Infinity", "nan", "inf", "abc", "", "1,5"]
    got = one_column(spark, values, java_double)
    assert got[:7] == [31.5, 31.5, 1.0, 2.0, 100.0, 0.5, 8.0]
    assert math.isnan(got[7])
    assert got[8] == math.inf and got[9] == -math.inf
    assert got[10:] == [None] * 5


def test_strict_dates(spark):
    years = one_column(spark, ["15/03/2024", "31/02/2024", "1/4/2025", "2024-03-15", None], day_first_year)
    assert years == [2024, None, None, None, None]
    dates = one_column(spark, ["2024-03-15", "2024-02-30", "15/03/2024", "inconnue", "2024-3-5"], iso_date)
    assert dates == [datetime.date(2024, 3, 15), None, None, None, None]


def test_eight_byte_counts_round_trip(spark):
    values = [0, 1, 255, -1, 2**63 - 1, -(2**63), None]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = df.select(
        long_to_hex(F.col("n")).alias("hex"),
        long_to_bytes(F.col("n")).alias("raw"),
        bytes_to_long(long_to_bytes(F.col("n"))).alias("back"),
    ).collect()
    assert [r.hex for r in rows[:4]] == ["0000000000000000", "0000000000000001", "00000000000000FF", "FFFFFFFFFFFFFFFF"]
    assert [bytes(r.raw) if r.raw is not None else None for r in rows] == [
        v.to_bytes(8, "big", signed=True) if v is not None else None for v in values
    ]
    assert [r.back for r in rows] == values


def test_bytes_of_other_sizes_decode_to_null(spark):
    df = spark.createDataFrame([(b"\x00\x01",), (b"",), (bytes(9),)], "b binary")
    assert [r[0] for r in df.select(bytes_to_long(F.col("b"))).collect()] == [None, None, None]


def test_averages_sentence_rounds_half_up(spark):
    df = spark.createDataFrame([(87.125, 50.0), (float("nan"), 1.0), (None, 1.0)], "t double, h double")
    got = [r[0] for r in df.select(averages_sentence(F.col("t"), F.col("h"))).collect()]
    assert got[0] == "Température Moyenne = 87.13°F, Humidité Moyenne = 50.00%"
    assert got[1] == "Température Moyenne = NaN°F, Humidité Moyenne = 1.00%"
    assert got[2] is None


def test_click_value(spark):
    assert one_column(spark, ["u1", "Ünï "], click_value) == ["u1:click", "Ünï :click"]
