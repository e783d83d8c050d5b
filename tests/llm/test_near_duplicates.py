"""Groups of near copies: how much is compared, and rows without an id. All texts are made up."""

import itertools
import random

import numpy as np

from opsledger.llm import ngram_join
from opsledger.session import run_folder


def near_copies(size, words=120, changed=3):
    """Copies of one text, each with some other words."""
    rng = random.Random(7)
    base = [f"w{number}" for number in range(words)]
    for number in range(size):
        text = list(base)
        for place in rng.sample(range(words), rng.randint(0, changed)):
            text[place] = f"x{rng.randrange(10**9)}"
        yield " ".join(text)


def compared_pairs(spark, size):
    folder = run_folder(spark, "near-copies-test")
    docs = spark.createDataFrame(list(enumerate(near_copies(size))), "doc_id long, text string")
    groups = ngram_join.similar_groups(docs, folder, size=5, percent=70).select("component_id").distinct().count()
    return groups, spark.read.option("recursiveFileLookup", "true").schema("a long, b long").parquet(f"{folder}/pairs-*").count()


def test_pairs_grow_with_a_group_and_not_with_its_square(spark):
    (few_groups, few), (many_groups, many) = compared_pairs(spark, 150), compared_pairs(spark, 300)
    assert few_groups == many_groups == 1
    assert many < 2.8 * few
    assert many < 300 * 299 / 2 / 3


def test_rows_without_an_id_link_to_near_copies(spark):
    first, second, third = list(near_copies(3, changed=1))
    rows = [(5, first), (None, second), (None, third), (None, third), (9, "another text of some words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.similar_groups(docs, run_folder(spark, "no-id-test"))
    assert sorted((row["component_id"], row["doc_id"] or 0) for row in found.collect()) == [(5, 0), (5, 0), (5, 0), (5, 5), (9, 9)]
    kept = ngram_join.keep_one_of_each_group(docs, run_folder(spark, "no-id-test"))
    assert sorted(row["doc_id"] for row in kept.collect()) == [5, 9]


def test_rows_that_all_lack_an_id_are_grouped(spark):
    docs = spark.createDataFrame([(None, text) for text in near_copies(4, changed=1)], "doc_id long, text string")
    assert ngram_join.keep_one_of_each_group(docs, run_folder(spark, "no-id-test")).count() == 1


def test_long_texts_with_a_common_part_are_told_apart_without_their_sets(spark):
    rng = random.Random(5)
    parts = {pair: " ".join(str(rng.random()) for _ in range(1000)) for pair in itertools.combinations(range(6), 2)}
    rows = [(text, " ".join(part for pair, part in parts.items() if text in pair)) for text in range(6)]
    rows.append((6, rows[0][1] + " end"))
    folder = run_folder(spark, "long-texts-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.similar_groups(docs, folder, size=3, percent=90).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0}
    pairs = spark.read.option("recursiveFileLookup", "true").schema("a long, b long")
    assert pairs.parquet(f"{folder}/pairs-*").distinct().count() > 1
    assert pairs.parquet(f"{folder}/close-*").distinct().count() == 1


def test_detailed_spreads_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(3)
    for size in (1, 7, 40, 900, 20_000):
        for share in (0.0, 0.1, 0.5, 1.0):
            left = np.unique(rng.integers(0, 2**64, size, np.uint64))
            right = np.union1d(left[rng.random(len(left)) >= share], rng.integers(0, 2**64, int(size * share * 2), np.uint64))
            least = ngram_join.least_difference(ngram_join.detailed_spread(left), ngram_join.detailed_spread(right))
            assert least <= len(np.setxor1d(left, right))
            assert share or least == 0


def test_ngrams_are_moved_only_for_a_partner_of_similar_size(spark):
    rows = [
        (1, 10, 100, 0, 0), (1, 11, 112, 0, 0),  # too different in size at nine tenths
        (2, 10, 100, 0, 0), (2, 12, 111, 0, 0), (2, 12, 111, 0, 0), (2, 13, 300, 0, 0),  # the first two, each once
        (3, 10, 100, 9, 0), (3, 12, 111, 0, 0),  # so late that the rest of the smaller set is too little
        (4, 10, 100, 0, 0), (4, 10, 100, 0, 0),  # copies of one set
        (5, 10, 100, 0, 3),  # hot, so its partners may be elsewhere
    ]
    prefixes = spark.createDataFrame(rows, "gram long, node long, n int, pos int, part short")
    found = ngram_join._with_partner(prefixes, 90).select("gram", "node").collect()
    assert sorted(map(tuple, found)) == [(2, 10), (2, 12), (3, 12), (5, 10)]
