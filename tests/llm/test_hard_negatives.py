"""Hard negatives against scores of all pairs, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from opsledger.llm import hard_negatives
from opsledger.llm.hard_negatives import mine_hard_negatives
from opsledger.session import run_folder

ROW = "vec_id long, embedding array<float>, label int, id string, vector int"


def brute_negatives(rows, every, positives=5, negatives=3):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    found = set()
    for anchor in (vec_id for vec_id in known if vec_id % every == 0):
        label, vector = known[anchor]
        score = {vec_id: sum(x * y for x, y in zip(vector, other)) for vec_id, (_, other) in known.items()}
        order = sorted(known, key=lambda vec_id: (-score[vec_id], vec_id))
        for positive in [x for x in order if known[x][0] == label and x != anchor][:positives]:
            fits = [
                x for x in order if known[x][0] != label and 50 * score[positive] <= 100 * score[x] <= 95 * score[positive]
            ]
            for rank, negative in enumerate(fits[:negatives], 1):
                found.add((anchor, positive, rank, negative, score[positive], score[negative]))
    return found


def mined(spark, rows, every):
    vectors = spark.createDataFrame(rows, ROW)
    result = mine_hard_negatives(vectors, F.col("vec_id") % every == 0, run_folder(spark, "hard-negatives-test"))
    found = [tuple(row) for row in result.collect()]
    assert len(found) == len(set(found))
    return set(found)


def made_up_vectors(size, width, values, seed=1):
    pick = random.Random(seed)
    return [(i, [float(pick.choice(values)) for _ in range(width)], pick.randrange(3), "x", 1) for i in range(size)]


@pytest.mark.parametrize("width,values", [(7, (0.0, 0.5, 1.0)), (64, (-0.3, 0.1, 0.2, 0.9)), (33, (0.25,))])
def test_negatives_equal_brute_force_with_many_ties(spark, monkeypatch, width, values):
    # Small cells and tiles, so that results come from several of them.
    for name, size in (("BLOCK_ROWS", 60), ("LANE_ROWS", 200), ("TILE_ROWS", 32), ("TILE_ANCHORS", 8)):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_vectors(500, width, values)
    want = brute_negatives(rows, 10)
    assert mined(spark, rows, 10) == want
    assert want or len(values) == 1


def test_odd_vectors(spark):
    rows = made_up_vectors(60, 4, (0.0, 0.5, 1.0), seed=2)
    rows += [
        (None, [1.0], 1, None, None),
        (100, None, 1, None, None),
        (101, [1.0, None], 1, None, None),
        (102, [float("nan"), 1.0], 1, None, None),
        (103, [float("inf"), 1.0], 1, None, None),
        (104, [1.0, 1.0], None, None, None),
        (105, [], 1, None, None),
        (110, [1.0, 1.0], 1, None, None),
        rows[10],
        rows[20],
        (20, [1.0, 1.0, 1.0, 1.0], 2, None, None),
    ]
    assert mined(spark, rows, 10) == brute_negatives(rows, 10)


def test_empty_tables_and_no_anchors(spark):
    assert mined(spark, [], 10) == set()
    assert mined(spark, made_up_vectors(5, 3, (1.0,))[1:], 10) == set()
