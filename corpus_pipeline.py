"""Prepare a corpus for training: filter, remove duplicates and test questions, and pack.

Each stage takes the documents that the stage before it kept. Its result is
written to shared storage and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.llm import decontaminate, exact_dedup, ngram_join, packing, toxicity
from opsledger.llm.jobs import vocabulary
from opsledger.llm.staging import stage
from opsledger.session import run_folder
from opsledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a lexicon learned from the labelled ones does not find toxic."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    return toxicity.keep_clean(docs, toxicity.learn_lexicon(docs, labels, run_folder(spark, "toxic-lexicon")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_one_of_each_text(docs, run_folder(spark, "exact-copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.keep_one_of_each_group(docs, run_folder(spark, "near-copies"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    return decontaminate.drop_benchmark_documents(docs, benchmark, run_folder(spark, "benchmark-documents"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048."""
    return packing.packed_pieces(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder, docs = run_folder(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), folder, str(number))
    return docs
