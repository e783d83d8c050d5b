"""Ranking, heat-wave and point-in-time reports on made-up rows."""

import datetime

from opsledger.operators import clicks, sales, weather


def test_product_leaders_share_and_ties(spark):
    rows = [("01/01/2024", "Lyon", product, price) for product, price in (("b", 5), ("a", 5), ("c", 9), ("d", 1), ("c", -1))]
    rows += [("bad", "Lyon", "x", 2), ("bad", "Lyon", "y", -2)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "line_id long, date string, ville string, produit string, prix int")
    found = {(row.annee, row.rang): (row.produit, row.total_prix, row.part) for row in sales.product_leaders(table).collect()}
    assert found == {
        (2024, 1): ("c", 8, 8 / 19), (2024, 2): ("a", 5, 5 / 19), (2024, 3): ("b", 5, 5 / 19),
        (None, 1): ("x", 2, None), (None, 2): ("y", -2, None),
    }


def test_heat_waves_end_at_a_day_without_heat(spark):
    day = lambda number: datetime.datetime(2026, 7, number, 23, 30)
    rows = [(f"A,{30 + number},1", day(number)) for number in (1, 2, 3, 5, 6)] + [("A,31.5,1", day(3)), ("A,20,1", day(4)), (None, day(4))]
    found = weather.heat_waves(spark.createDataFrame(rows, "msg_value string, produced_at timestamp")).collect()
    assert [tuple(row) for row in found] == [("A", datetime.date(2026, 7, 1), datetime.date(2026, 7, 3), 3, 33.0)]


def test_counts_as_of_take_the_latest_offset_published_by_then(spark):
    at = lambda minute: datetime.datetime(2026, 1, 1, 0, minute)
    log = [("u", (9).to_bytes(8, "big"), 0, 2, at(5)), ("u", (4).to_bytes(8, "big"), 0, 3, at(3)), ("u", None, 0, 9, at(1)), ("u", (7).to_bytes(8, "big"), 0, 8, at(9))]
    asked = [(1, "u", at(2)), (2, "u", at(3)), (3, "u", at(6)), (4, "u", at(9)), (5, None, at(9)), (6, "", at(9)), (7, "U", at(9))]
    found = clicks.counts_as_of(
        spark.createDataFrame(asked, "request_id long, user_key string, requested_at timestamp"),
        spark.createDataFrame(log, "user_key string, count_value binary, kpart int, msg_offset long, produced_at timestamp"),
    )
    assert {row.request_id: row.clicks for row in found.collect()} == {1: 0, 2: 4, 3: 4, 4: 7, 5: 0, 6: 0, 7: 0}
