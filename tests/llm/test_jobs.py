"""The ready-to-run corpus jobs and the pipeline over small made-up tables, against plain restatements."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from opsledger.llm import jobs

# Made-up credentials and licence lines among ordinary words.
TEXTS = [
    "The river is wide and the old mill stands near the bridge since many years.",
    "The river is wide and the old mill stands near the bridge since many years.",
    "Le moulin est près de la rivière, et le pont est vieux comme la ville.",
    'config: Password = "hunter2222" and api_key:abc/123=x token=12 AKIA' + "Q7" * 9 + " " + "0a" * 15 + " secret=" + "f" * 30,
    "Released under the MIT License. The Apache License and the general public license differ. mit license",
    "you are a stupid moron and an idiot", "", None, " \n\t", "½ ²", "word " * 3000 + "end",
]
SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(number, text, "fr" if number == 2 else "en", "site") for number, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(number, int(number == 5), int(number < 5)) for number in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    benchmark = [(1, "Le moulin est près de la rivière, et le pont est vieux")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows) == len(TEXTS)
    return found


def plain_ids(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_exact_duplicates(spark, folder):
    found = by_id(jobs.exact_duplicates(spark, folder))
    for doc_id, text in enumerate(TEXTS):
        equal = [other for other, copy in enumerate(TEXTS) if (copy or "") == (text or "")]
        row = found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(equal), len(equal), doc_id == max(equal))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_secrets(spark, folder):
    found = by_id(jobs.find_secrets(spark, folder))
    for doc_id, text in enumerate(TEXTS):
        spans = []
        for order, (kind, (pattern, holds)) in enumerate(SECRETS.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if holds(m)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        row = found[doc_id]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in SECRETS] == [sum(span[2] == kind for span in spans) for kind in SECRETS]
    assert found[3]["n_assign"] >= 2


def test_tokens_read_back_equal_plain_encoding(spark, folder):
    found, start = by_id(jobs.write_and_read_tokens(spark, folder)), 0
    for doc_id, text in enumerate(TEXTS):
        ids = plain_ids("byte_bpe_50k.json", text, 0)
        assert tuple(found[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def check_pieces(pieces, texts):
    """Each piece holds its part of the document's ids, documents are whole, and sequences have no gaps."""
    places, sequences = {}, {}
    for piece in pieces:
        ids = plain_ids("word_bpe_49k.json", texts[piece["doc_id"]], 1)
        assert piece["doc_tokens"] == len(ids)
        places.setdefault(piece["doc_id"], []).append((piece["start"], piece["length"]))
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
        if "ids_crc32" in piece:
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : piece["start"] + piece["length"]].tobytes())
    for parts in [*places.values(), *sequences.values()]:
        parts.sort()
        assert [start for start, _ in parts] == [0, *np.cumsum([size for _, size in parts])[:-1]]
    assert all(sum(size for _, size in parts) <= 2048 for parts in sequences.values())
    assert all(sum(size for _, size in parts) == len(plain_ids("word_bpe_49k.json", texts[doc_id], 1)) for doc_id, parts in places.items())
    return set(places)


def test_packed_pieces(spark, folder):
    pieces = [row.asDict() for row in jobs.pack_documents(spark, folder).collect()]
    assert check_pieces(pieces, dict(enumerate(TEXTS))) == set(range(len(TEXTS)))


def test_held_out_rows_and_scores(spark, folder):
    toxic, lang = by_id(jobs.score_toxicity(spark, folder)), by_id(jobs.identify_language(spark, folder))
    for doc_id in range(len(TEXTS)):
        checksum = zlib.crc32(str(doc_id).encode())
        assert toxic[doc_id]["held_out"] == (checksum % 5 == 0) and lang[doc_id]["held_out"] == (checksum % 3 == 1)
        assert 0 <= toxic[doc_id]["score"] <= 1 and toxic[doc_id]["predicted"] == int(toxic[doc_id]["score"] >= 0.5)
        lettered = any(letter.isalpha() for letter in TEXTS[doc_id] or "")
        assert (lang[doc_id]["lang_pred"] == "und") == (not lettered) and 0 <= lang[doc_id]["score"] <= 1
    assert toxic[5]["predicted"] == 1 and toxic[0]["predicted"] == 0


def test_licences(spark, folder):
    row = by_id(jobs.find_licenses(spark, folder))[4]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (16, 4, 3, 14)
    assert row["base_labels"] == "apache,gpl,mit" and set(row["labels"].split(",")) >= {"apache", "gpl", "mit"} and 0 < row["score"] <= 1


def test_near_duplicates(spark, folder):
    found = by_id(jobs.near_duplicate_groups(spark, folder))
    assert {doc_id: row["component_id"] for doc_id, row in found.items()} == {n: 0 if n == 1 else n for n in range(len(TEXTS))}
    assert found[0]["n_shingles"] == 13 and found[7]["n_shingles"] == 0 and found[5]["n_shingles"] == 6


def test_pipeline_keeps_clean_documents_once(spark, folder):
    pieces = [row.asDict() for row in corpus_pipeline.run(spark, folder).collect()]
    assert {doc_id for doc_id in check_pieces(pieces, dict(enumerate(TEXTS))) if doc_id not in (0, 1, 6, 7)} == {3, 4, 8, 9, 10}


def test_pipeline_on_odd_and_empty_tables(spark, folder, data_root, tmp_path):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).where("length > 0").count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
