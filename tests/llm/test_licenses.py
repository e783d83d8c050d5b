"""Licence scans against a plain search for phrases, and on changed notices, in made-up texts."""

import random
import re

from opsledger.llm.licenses import LicenseIndex, scan_licenses
from opsledger.llm.license_notices import NOTICES, PHRASES

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ROW = "doc_id long, text string, n_words int"


def scanned(spark, texts):
    rows = [(number, text, 0) for number, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, ROW).repartition(3)).collect()
    return {row.doc_id: row for row in found}


def test_every_place_of_a_phrase_is_found(spark):
    pick = random.Random(5)
    parts = ["MIT", "mit", "License", "license,", "Apache-", "general", "PUBLIC", "public", "é", "licenseé", "x", "\n", "9"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(300)] + [None, "", " \n", "mit license " * 20_000]
    found = scanned(spark, texts)
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        want = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert found[number].n_words == len(words)
        assert [(place.start, place.label) for place in found[number].phrases] == want


def test_every_notice_is_found_by_its_label(spark):
    filler = ["plain words of another text stand here"] * 200
    texts = [f"Some words before. {text}. And after" for _, text, _ in NOTICES] + filler
    found = scanned(spark, texts)
    for number, (label, _, _) in enumerate(NOTICES):
        assert label in {notice.label for notice in found[number].notices}, label
    assert not any(found[len(NOTICES) + place].notices for place in range(len(filler)))


def labels(row):
    return {notice.label: notice for notice in row.notices}


def test_changed_notices_need_their_key_phrases(spark):
    mit = next(text for label, text, keys in NOTICES if label == "mit" and len(keys) == 2)
    texts = [
        mit.replace("any person", "any other person").replace("this software", "the software"),
        mit.replace("free of charge", "for a fee"),
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Permission is hereby granted",
        "the of and to a license terms under this in work",
    ] + ["no such words"] * 50
    found = scanned(spark, texts)
    assert 0.7 <= labels(found[0])["mit"].share < 1
    assert "mit" not in labels(found[1])
    assert set(labels(found[2])) == {"cc-by-nc"} and labels(found[2])["cc-by-nc"].start == 0
    assert set(labels(found[3])) == {"cc-by"}
    assert not found[4].notices and not found[5].notices


def test_a_notice_across_two_texts_does_not_count(spark):
    found = scanned(spark, ["Released under the MIT", "License", "general public", "license"])
    assert not any(row.phrases or row.notices for row in found.values())


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], ROW), LicenseIndex()).collect() == []
