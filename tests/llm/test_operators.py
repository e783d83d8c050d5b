"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up texts."""

import gzip
import io
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from opsledger.llm import (
    decontaminate,
    exact_dedup,
    language,
    ngram_join,
    packing,
    quality,
    secret_ledger,
    token_files,
    toxicity,
    warc,
)
from opsledger.llm.components import connected
from opsledger.llm.jobs import vocabulary
from opsledger.llm.tokens import TokenIds
from opsledger.session import run_folder

DOCS = "doc_id long, text string, digest string, node int"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki", "lo") for b in ("na", "re", "sti", "to", "vu", "xa")]


def made_up_text(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty and very long texts, repeated rows, a repeated id, and columns with clashing names."""
    long = made_up_text(1, 30_000)
    texts = [None, "", " \n", "one", long, long + " end", "two words", "two words", made_up_text(2, 60)]
    rows = [(number, text, "x", 1) for number, text in enumerate(texts)]
    rows += [rows[8], (8, "another text", "x", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(rows, size, percent):
    top = {doc_id: doc_id for doc_id, _ in rows}
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    changed = True
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, size, percent):
    rng, rows = random.Random(7), []
    for group in range(12):
        words = made_up_text(group, rng.choice([4, 40, 90, 200])).split()
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = ngram_join.similar_groups(docs, run_folder(spark, "test"), size, percent).collect()
    assert {row.doc_id: row.component_id for row in found} == brute_groups(rows, size, percent)
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(shingles(text, size)) for i, text in rows}


def test_rows_that_share_an_id_are_dropped_by_their_own_texts(spark):
    one, other = made_up_text(1, 60), made_up_text(2, 60)
    rows = [(1, one), (2, one + " end"), (2, "another text"), (3, other), (3, other + " end"), (None, other.upper()), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    kept = [tuple(row) for row in ngram_join.keep_one_of_each_group(docs, run_folder(spark, "test")).collect()]
    assert len(kept) == 5 and kept.count(rows[0]) == 1 and kept.count((4, "")) == 2 and (2, "another text") in kept
    assert sum(doc_id == 3 for doc_id, _ in kept) == 1
    benchmark = spark.createDataFrame([(10, other)], "item_id long, text string")
    docs = spark.createDataFrame([(1, one), (1, other), (None, other)], "doc_id long, text string")
    left = decontaminate.drop_benchmark_documents(docs, benchmark, run_folder(spark, "test")).collect()
    assert [tuple(row) for row in left] == [(1, one)]


def test_components_of_a_long_chain(spark):
    nodes = random.Random(3).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(nodes[:149], nodes[1:150])) + list(zip(nodes[150:], nodes[151:])), "a long, b long")
    found = {row.a: row.b for row in connected(links.repartition(7), run_folder(spark, "test")).collect()}
    low, other = min(nodes[:150]), min(nodes[150:])
    assert found == {n: low for n in nodes[:150] if n != low} | {n: other for n in nodes[150:] if n != other}


def test_exact_groups(spark, odd_docs):
    rows = [(i, f"text {i % 7 if i % 2 else 0}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.duplicate_groups(docs, run_folder(spark, "test"), size=2).collect()
    texts = dict(rows)
    for row in found:
        same = [i for i, text in rows if text == texts[row.doc_id]]
        assert (row.keep_id, row.group_size) == (max(same), len(same))
    assert len(found) == 300
    kept = exact_dedup.keep_one_of_each_text(odd_docs, run_folder(spark, "test"))
    assert kept.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(["1", "2", "3", "4", "5", "7", "8", "8", "None"])


def test_summary_keeps_every_frequent_key():
    rng = random.Random(5)
    for size in (1, 3, 10):
        stream = [rng.choice("aaab") if rng.random() < 0.6 else str(rng.random()) for _ in range(2000)]
        counts = {}
        for start in range(0, 2000, 50):
            for key in stream[start : start + 50]:
                counts[key] = counts.get(key, 0) + 1
            counts = exact_dedup.summarize(counts, size)
        assert len(counts) <= size
        assert {key for key in "ab" if stream.count(key) > 2000 / (size + 1)} <= set(counts)


def test_fullest_window_is_the_best_sum():
    rng = random.Random(11)
    for _ in range(200):
        lengths = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        used = packing.fullest_window(lengths, 40)
        pieces = [length for length, count in lengths.items() for _ in range(count)]
        pieces.remove(max(lengths))
        sums = {0}
        for length in pieces:
            sums |= {total + length for total in sums}
        best = max(lengths) + max(total for total in sums if total + max(lengths) <= 40)
        assert sum(length * count for length, count in used.items()) == best
        assert all(count <= lengths[length] for length, count in used.items())


def test_token_ids_equal_whole_encoding():
    texts = ["a  b", " lead", "x\n\n y", "\x1c a\x1d", "it's 'S", "<|endoftext|> x", "ΣΑΣ ΑΣ. é  ́e", "日本 　c", "", "a\0 b"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TokenIds(vocabulary(name))
        assert list(encoder.encode(texts)) == encoder.encode_whole(texts) == list(encoder.encode(texts))


def test_token_ids_of_random_texts():
    rng = random.Random(5)
    signs = [*"abzAZéßİñ½² ٣中क़éΣςǅK'.,!$_-\n\t09<|>", *" " * 12, "'s", "\n", "don't", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3000)] + ["ab" * 50_000 + "9"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TokenIds(vocabulary(name))
        assert list(encoder.encode([None, *texts])) == encoder.encode_whole(["", *texts])


def test_packed_pieces_cover_all_tokens_once(odd_docs):
    rows = packing.packed_pieces(odd_docs.where("doc_id < 8"), vocabulary("word_bpe_49k.json"), 64).collect()
    for key, first, limit in (("sequence_id", "offset", 64), ("doc_id", "start", None)):
        for value in {row[key] for row in rows}:
            end = 0
            for row in sorted((row for row in rows if row[key] == value), key=lambda row: row[first]):
                assert row[first] == end and len(row.tokens) == 4 * row.length
                end += row.length
            assert end <= limit if limit else end == row.doc_tokens


def test_token_file_round_trip_and_selective_reading(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    documents = [(None, b"\1\0\0\0")] + [(i * 3, np.arange(i % 9 + 1, dtype="<u4").tobytes()) for i in range(50)]
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    for document in documents:
        writer.add(*document)
    writer.close()
    reader = token_files.TokenFileReader(file)
    assert list(reader.read()) == documents
    loaded, frame = [], reader.frame
    reader.frame = lambda number: loaded.append(number) or frame(number)
    assert list(reader.read([9, 12])) == documents[4:6]
    assert len(loaded) <= 2
    damaged = bytearray(file.getvalue())
    damaged[10] ^= 1
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(io.BytesIO(damaged)).read())


def test_token_files_hold_every_row(spark, odd_docs):
    target = run_folder(spark, "test")
    files = token_files.write_token_files(odd_docs, vocabulary("byte_bpe_50k.json"), target)
    found = token_files.read_token_files(files, target).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8]
    assert [row.start for row in found] == [0, *itertools.accumulate(len(row.tokens) // 4 for row in found)][:-1]


def test_toxicity_folds_disguises_and_excuses_phrases():
    scorer = toxicity.Scorer(toxicity.Lexicon({"moron": 4.0, "trash ": 4.0}))
    for text in ("You moron", "you M0R0N!", "mоrоn", "morons"):  # the third has Cyrillic letters
        assert scorer.score(scorer.strength(text)) >= 0.5
    for text in ("the trash can", "oxymoron", "trashy", "", None, "fine " * 2000 + "moron"):
        assert scorer.score(scorer.strength(text)) < 0.5


def test_toxicity_learned_from_labels_holds_on_other_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels.where("doc_id % 4 <> 0"), run_folder(spark, "test"))
    found = toxicity.toxicity_scores(docs, lexicon).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(row.score >= 0.5) == (row.toxic == 1) for row in found]) > 0.95


def test_language_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.learn_centroids(docs.where("doc_id % 3 <> 1"), run_folder(spark, "test"))
    found = language.predict_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 3 = 1").collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97
    other = spark.createDataFrame([(1, None), (2, "12 !"), (3, "日本語のテキスト")], "doc_id long, text string")
    rows = {row.doc_id: row for row in language.predict_language(other, model).collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == "und" and rows[3].rejected


def test_resampling_prefers_the_target(spark):
    good = [(i, made_up_text(i, 50)) for i in range(200)]
    bad = [(i, made_up_text(i, 50).upper().replace(" ", "!! ")) for i in range(200, 400)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    rows = quality.resample(docs, docs.where("doc_id < 50"), 0.5, run_folder(spark, "test")).collect()
    assert sum(row.selected for row in rows) == 200 and all(row.selected == (row.doc_id < 200) for row in rows)
    keys = spark.createDataFrame([(float(i % 50),) for i in range(1000)], "key double")
    assert [quality.kth_largest(keys, k, enough=30) for k in (1, 20, 21, 500, 1000)] == [49, 49, 48, 25, 0]


def test_secrets_are_scanned_once_and_joined_to_all_rows(spark, monkeypatch):
    # Made-up credentials.
    text = 'é API_key: "abc123" and password=x AKIA' + "A1" * 8 + " " + "ab12" * 7
    assert secret_ledger.find_secrets(text) == [(2, 18, "assign"), (35, 55, "access"), (56, 84, "hex")]
    versions = spark.createDataFrame([(1, text), (2, text), (3, None), (3, text)], "doc_id long, text string")
    target = run_folder(spark, "test")
    first = secret_ledger.scan_versions(versions, f"{target}/ledger", f"{target}/1").collect()
    assert sorted((row.doc_id, len(row.spans)) for row in first) == [(1, 3), (2, 3), (3, 0), (3, 3)]
    more = versions.unionByName(spark.createDataFrame([(4, "new")], versions.schema))
    assert secret_ledger.scan_versions(more, f"{target}/ledger", f"{target}/2").count() == 5
    assert secret_ledger.read_ledger(spark, f"{target}/ledger").count() == 3
    secret_ledger.scan_versions(more, f"{target}/ledger", f"{target}/3", rule_version="next")
    assert secret_ledger.read_ledger(spark, f"{target}/ledger").count() == 6


def test_changed_questions_are_found_only_if_values_are_consistent(spark):
    item = "A train leaves at 9 and Tom waits 9 minutes for it while Anna walks 4 km to the old station near the river"
    changed = item.replace("9", "7").replace("Tom", "Bob").replace("4", "12")
    mixed = item.replace("at 9", "at 7").replace("waits 9", "waits 8")
    rows = [(1, f"Before. {item}. After"), (2, changed), (3, mixed), (4, "Nothing of the kind stands here, not at all."), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, ""), (12, None)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark, run_folder(spark, "test"), minimum=0.9).collect()
    assert {row.doc_id: row.changed for row in found} == {1: False, 2: True}
    left = decontaminate.drop_benchmark_documents(docs, benchmark, run_folder(spark, "test"))
    assert {row.doc_id for row in left.collect()} == {3, 4, 5}


def benchmark_coverage(spark, item, texts):
    """Coverage of one item by number of the text, and whether it was changed."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark, run_folder(spark, "test")).collect()
    return {row.doc_id: (round(row.coverage, 2), row.changed) for row in found}


def test_questions_are_found_in_any_letter_case(spark):
    item = "A train leaves at 9 and Tom waits for it while Anna walks 4 km to the old station near the Łódź river"
    texts = [f"Before. {item}. After".upper(), item.lower(), item.replace("4", "5").upper(), "NOTHING OF THE KIND STANDS HERE, NOT AT ALL"]
    assert benchmark_coverage(spark, item, texts) == {0: (1, False), 1: (1, False), 2: (1, True)}


def test_short_questions_are_found_inside_documents(spark):
    around = "Many words stand before it. {} And many more words follow after that one."
    texts = [around.format(text) for text in ("What is 3 plus 5?", "WHAT IS 4 PLUS 9?", "What is left?")]
    assert benchmark_coverage(spark, "What is 3 plus 5?", texts) == {0: (1, False), 1: (1, True)}


def test_questions_of_numbers_are_found_with_equal_values(spark):
    item = "Sort 31 7 22 5 18 40 3 11 29"
    texts = [f"The task was this. {item}. It took long.", "The task was this. Sort 32 8 23 6 19 41 4 12 30. It took long."]
    assert benchmark_coverage(spark, item, texts) == {0: (1, False)}
    assert benchmark_coverage(spark, "12 cm 5", ["It is 12 cm 5 or so, as far as anyone can tell from here", "It is 13 cm 6"]) == {0: (1, False)}


def test_one_other_value_leaves_the_rest_of_a_question_found(spark):
    item = "At 9 the baker opens the shop and sells bread until noon, then rests, and at 9 the baker closes the door again"
    once = item.replace("and at 9", "and at 8")
    assert benchmark_coverage(spark, item, [item, once]) == {0: (1, False), 1: (0.56, True)}


def test_different_values_may_become_equal(spark):
    item = "Tom buys 3 apples and 5 pears at the market and carries them home"
    assert benchmark_coverage(spark, item, [item.replace("3", "4").replace("5", "4")]) == {0: (1, True)}


def test_derived_records_refer_to_their_response(spark):
    page = "<html lang=fr><title>A &amp; B</title><script>var t='</p>'</script><p>One<br>two &lt;3</p></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{page}"
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {}\r\n\r\n"
    records = [(head.format(kind, len(http)) + http + "\r\n\r\n").encode() for kind in ("response", "request")]
    table = spark.createDataFrame([(1, records[0]), (2, records[1]), (3, None), (4, b"")], "page_id long, record binary")
    found = {row.record_type: row for row in warc.derived_records(table, ["page_id"]).collect()}
    assert set(found) == {"metadata", "conversion"}
    assert found["conversion"].text == "A & B\nOne\ntwo <3"
    assert "title: A & B\r\n" in found["metadata"].text and "language: fr" in found["metadata"].text
    for row in found.values():
        top, block = warc.split_block(bytes(row.record))
        headers = warc.parse_headers(top)
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:x>" and headers["WARC-Date"] == "2024-01-01T00:00:00Z"
        assert block[: int(headers["Content-Length"])].decode() == row.text
    written = warc.write_warc(warc.derived_records(table), run_folder(spark, "test")).collect()
    assert sum(row.records for row in written) == 2


def response(headers, body):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{headers}\r\n".encode() + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Block-Digest: sha1:B\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_bodies_are_decoded_as_their_headers_say():
    page = "<p>Où est la gare ?</p><p>Là-bas.</p>".encode()
    chunked = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (data[:5], data[5:])) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    brotli = pa.compress(page, codec="brotli", asbytes=True)
    bodies = [
        ("Transfer-Encoding: chunked\r\n", chunked(page)),
        ("Content-Encoding: gzip\r\n", gzip.compress(page)),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", chunked(gzip.compress(page))),
        ("Content-Encoding: deflate\r\n", zlib.compress(page)),
        ("Content-Encoding: deflate\r\n", bare.compress(page) + bare.flush()),
        ("Content-Encoding: br\r\n", brotli),
        # Headers kept from the transfer, body stored decoded.
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", page),
    ]
    for headers, body in bodies:
        assert [row[5] for row in warc.derive(response(headers, body)) if row[1] == "conversion"] == ["Où est la gare ?\nLà-bas."]


def test_headers_and_digests_of_the_response_are_kept():
    made = {row[1]: row for row in warc.derive(response("Server: a\r\nSet-Cookie: b=1\r\nSet-Cookie: c=2\r\n", b"<p>Text</p>"))}
    digest, described = made["metadata"][4], made["metadata"][5].split("\r\n")
    expected = ["Content-Type: text/html; charset=utf-8", "Server: a", "Set-Cookie: b=1", "Set-Cookie: c=2"]
    assert [line for line in described if line.startswith("http-header: ")] == [f"http-header: {line}" for line in expected]
    assert "source-block-digest: sha1:B" in described and f"source-payload-digest: {digest}" in described
    assert warc.parse_headers(warc.split_block(made["conversion"][6])[0])["WARC-Payload-Digest"] == digest


def operators(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, made_up_text(2, 40))], "item_id long, text string")
    folder = lambda: run_folder(spark, "test")
    model = language.Centroids([], np.zeros((0, 1 << language.FEATURE_BITS), np.float32), np.ones(1 << language.FEATURE_BITS, np.float32), np.zeros(0))
    return {
        "packing": lambda docs: packing.packed_pieces(docs, vocabulary("word_bpe_49k.json")),
        "matches": lambda docs: decontaminate.benchmark_matches(docs, benchmark, folder()),
        "groups": lambda docs: ngram_join.similar_groups(docs, folder()),
        "toxicity": lambda docs: toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, labels, folder())),
        "language": lambda docs: language.predict_language(docs, model),
        "sampling": lambda docs: quality.resample(docs, docs, 0.5, folder()),
        "secrets": lambda docs: secret_ledger.scan_versions(docs, folder(), folder()),
        "exact": lambda docs: exact_dedup.duplicate_groups(docs, folder()),
    }


@pytest.mark.parametrize("name", ["packing", "matches", "groups", "toxicity", "language", "sampling", "secrets", "exact"])
def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs, name):
    apply = operators(spark)[name]
    assert apply(no_docs).count() == 0
    found = [row.doc_id for row in apply(odd_docs).collect()]
    assert set(found) == ({8} if name == "matches" else {None, *range(9)})
    if name not in ("packing", "matches"):
        assert len(found) == 12


def test_language_sample_takes_the_lowest_hashes(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "case when id % 100 = 0 then 'fi' when id % 7 > 0 then 'en' end as lang")
    found = {row.doc_id for row in language.sampled_ids(rows, 80).collect()}
    hashed = rows.where("lang is not null").selectExpr("lang", "xxhash64(doc_id) as hash", "doc_id").collect()
    expected = set()
    for lang in ("en", "fi"):
        expected |= {doc_id for _, doc_id in sorted((row.hash, row.doc_id) for row in hashed if row.lang == lang)[:80]}
    assert found == expected and len(found) == 140
