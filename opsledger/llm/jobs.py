"""Ready-to-run corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import decontaminate, exact_dedup, language, licenses, ngram_join, packing, quality, secret_ledger, token_files, toxicity
from opsledger.session import run_folder
from opsledger.sources.tables import read_table


def _id_checksum() -> Column:
    """Documents are held out of learning by this checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string"))


def vocabulary(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    pieces = packing.packed_pieces(docs, vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers and names."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark", "item_id", "text")
    return decontaminate.benchmark_matches(docs, benchmark, run_folder(spark, "benchmark-matches"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return ngram_join.similar_groups(docs, run_folder(spark, "similar-groups"), size=3, percent=90)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out of learning."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(_id_checksum() % 5 != 0)
    lexicon = toxicity.learn_lexicon(docs, labels, run_folder(spark, "toxic-lexicon"))
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select(
        "doc_id", (_id_checksum() % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files and report what reading them back gives."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    target = run_folder(spark, "token-files")
    files = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), target)
    found = token_files.read_token_files(files, target)
    size = (F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", "start", size, F.crc32("tokens").alias("ids_crc32"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out of learning."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.learn_centroids(docs.where(_id_checksum() % 3 != 1), run_folder(spark, "language-centroids"))
    found = language.predict_language(docs, model)
    return found.select("doc_id", (_id_checksum() % 3 == 1).alias("held_out"), "lang_pred", "score", "rejected")


def sample_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 85 % of the documents towards those labelled as good; every document has a row."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    good = read_table(spark, folder, "labels", "doc_id", "quality").where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.TARGET_ROWS)
    # Bounded by TARGET_ROWS.
    target = docs.join(F.broadcast(good), "doc_id", "left_semi")
    return quality.resample(docs, target, 0.85, run_folder(spark, "good-documents"))


def _spans_text(spans: Column) -> Column:
    parts = F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
    return F.array_join(parts, ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, through a new ledger of scanned texts."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    target = run_folder(spark, "secret-scan")
    found = secret_ledger.scan_versions(docs, f"{target}/ledger", target)
    counts = [
        F.size(F.expr(f"filter(spans, span -> span.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
        for kind in secret_ledger.KINDS
    ]
    spans = _spans_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    groups = exact_dedup.duplicate_groups(docs, run_folder(spark, "exact-duplicates"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return groups.select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents", "doc_id", "text"))
    starts = F.transform("phrases", lambda phrase: phrase["start"])
    base, noticed = (F.transform(places, lambda place: place["label"]) for places in ("phrases", "notices"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    shares = F.transform("notices", lambda notice: notice["share"])
    # A phrase alone names a licence without its notice.
    phrase_score = F.when(F.size("phrases") > 0, F.lit(licenses.LEAST_SHARE)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, noticed)).alias("labels"),
        F.greatest(phrase_score, F.array_max(shares)).alias("score"),
    )
