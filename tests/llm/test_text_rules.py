"""Rules on single texts: disguised insults, letters, short questions, unclosed markup. All texts are made up."""

import time

import numpy as np
import pytest

from opsledger.llm import decontaminate, language, quality, toxicity, warc
from opsledger.session import run_folder


@pytest.mark.parametrize(
    "text",
    [
        "you are trash!", "you are TR@SH", "tra$h it is", "you m!serable moron", "МORON", "ＭＯＲＯＮ", "mo​ron", "mor­on", "wow!!!moron",
        "ΜΟRON",
    ],
)
def test_disguised_insults_are_found(text):
    scorer = toxicity.Scorer(toxicity.Lexicon({"moron": 4.0, "trash ": 4.0}))
    assert scorer.score(scorer.strength(text)) >= 0.5


def test_signs_that_are_no_letters_stay():
    assert toxicity.fold("Stop! Pay $5, a@b, 100% !important") == "stop! pay $s, aab, ioo% !important"


def test_numbers_are_no_letters(spark):
    model = language.Centroids(["de"], np.ones((1, 1 << language.FEATURE_BITS), np.float32), np.ones(1 << language.FEATURE_BITS, np.float32), np.zeros(1))
    docs = spark.createDataFrame([(1, "½ ²"), (2, "½ é"), (3, "٣ 4_"), (4, "")], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in language.predict_language(docs, model).collect()}
    assert found == {1: "und", 2: "de", 3: "und", 4: "und"}


def test_very_short_questions_match_whole_texts_only(spark):
    texts = ["Yes", "5", "yes.", "Yes, there are 5 of them", "Say yes", None, "", "What is 3 plus 5?", "They ask: what is 3 plus 5? Nobody knows"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "5"), (3, "What is 3 plus 5?")], "item_id long, text string")
    left = decontaminate.drop_benchmark_documents(docs, benchmark, run_folder(spark, "short-questions"))
    assert {row["doc_id"] for row in left.collect()} == {3, 4, 5, 6}


def test_filter_holds_every_window_and_grows_with_them(spark):
    def passing(rows):
        grams = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, rows)
        packed = decontaminate.window_filter(spark.createDataFrame([(int(gram),) for gram in grams], "gram long"))
        wanted = np.unpackbits(packed, bitorder="little")
        one, other = decontaminate.filter_places(grams.view(np.uint64), len(wanted))
        assert (wanted[one] & wanted[other]).all()
        return len(wanted), wanted.mean()

    (small, _), (large, filled) = passing(10), passing(20_000)
    assert small < large and filled < 0.15


def test_samples_differ_by_seed_and_favour_the_target(spark):
    rng = np.random.default_rng(3)
    words = [["river", "click", "prize", "winner"], ["river", "mill", "bridge", "stone"]]
    texts = [" ".join(rng.choice(words[row % 4 > 0], 20)) for row in range(800)]
    docs = spark.createDataFrame(list(enumerate(map(str, texts))), "doc_id long, text string")
    target = docs.where("doc_id % 4 <> 0 and doc_id < 200")
    samples = []
    for seed in (1, 2):
        rows = quality.resample(docs, target, 0.4, run_folder(spark, "seeds"), seed).where("selected").collect()
        samples.append({row["doc_id"] for row in rows})
    assert len(samples[0] - samples[1]) > 40
    assert all(sum(doc_id % 4 == 0 for doc_id in sample) < 0.15 * len(sample) for sample in samples)


@pytest.mark.parametrize("piece", ["<svg ", "<svg>", "<!-- ", "<a ", "<title>", "<title ", "<html ", "<script", "</script ", "<p lang="])
def test_unclosed_markup_takes_linear_time(piece):
    page, began = piece * (4_000_000 // len(piece)), time.monotonic()
    for part in (warc.page_text, warc.page_title, warc.page_language):
        part(page)
        part(page + "</b>")
    assert time.monotonic() - began < 30


def test_unseen_parts_of_pages_are_left_out():
    page = '<HTML xml:lang="x" lang="fi"><title>A &amp; <b>B</b></title><!-- <p>no --><script>1 < 2</SCRIPT ><p>Yes<svg><style>no</style> it <!-- is'
    assert warc.page_text(page) == "A & B\nYes it <!-- is"
    assert warc.page_title(page) == "A & <b>B</b>"
    assert warc.page_language(page) == "fi"
    assert warc.page_title("<title>never closed") == warc.page_title("no title") == ""
