"""Choose documents that resemble a target collection, by importance resampling.

Hashed n-gram models of the target and of all raw text give each document a ratio
of likelihoods. Adding Gumbel noise to its logarithm and taking the largest keys
samples documents without replacement in proportion to their ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import count_blocks, stage, summed_counts
from opsledger.llm.words import mix, text_pieces

GRAM_BYTES = 4
FEATURE_BITS = 16
TARGET_ROWS = 4000

# A document's ratio is that of this many of its n-grams, so that length does not decide.
# More of them make the sample a plain choice of the highest ratios, fewer a random one.
EFFECTIVE_GRAMS = 20


def hashed_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hashed feature of every run of four bytes, upper case and signs included."""
    for _, data, offsets in text_pieces(texts):
        codes = data.astype(np.uint64)
        grams = codes[: max(0, len(codes) - GRAM_BYTES + 1)].copy()
        for place in range(1, GRAM_BYTES):
            grams |= codes[place : place + len(grams)] << np.uint64(8 * place)
        features = mix(grams) >> np.uint64(64 - FEATURE_BITS)
        for begin, end in zip(offsets[:-1], offsets[1:]):
            yield features[begin : max(begin, end - GRAM_BYTES)].astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for features in hashed_grams(batch["text"]):
            counts += np.bincount(features, minlength=len(counts))
    blocks, values = zip(*count_blocks(counts))
    yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(values, pa.binary())], ["block", "counts"])


def log_likelihoods(texts: DataFrame) -> np.ndarray:
    """The model of a table's ``text``: smoothed log-probability of every feature, over all its rows."""
    counts = summed_counts(texts.select("text").mapInArrow(_count, "block int, counts binary"), 1 << FEATURE_BITS)
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def _ratios(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [ratios[features].mean() if len(features) else 0.0 for features in hashed_grams(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(means, pa.float64())], ["doc_id", "log_ratio"])

    return run


def kth_largest(keys: DataFrame, k: int, enough: int = 10_000) -> float:
    """The ``k``-th largest ``key``, from counts in ever narrower ranges; at most ``enough`` keys are gathered."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        inside = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        width = (high - low) / 1000
        count = inside.count()
        if count <= enough or not low < low + width < high:
            rows = inside.select("key").orderBy(F.desc("key")).limit(min(k, enough)).collect()
            return rows[-1]["key"]
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(999)).alias("place")
        counts = inside.groupBy(place).agg(F.count("*"), F.min("key"), F.max("key")).orderBy(F.desc("place")).collect()
        for _, rows, first, last in counts:
            if rows >= k:
                low, high = first, last
                break
            k -= rows


def resample(
    docs: DataFrame, target: DataFrame, share: float, folder: str, seed: int = 0, effective_grams: float = EFFECTIVE_GRAMS
) -> DataFrame:
    """Sample a ``share`` of ``docs`` that resembles ``target``: ``doc_id, log_ratio, key, selected``.

    Every row of ``docs`` is returned. ``log_ratio`` is the mean over the text's n-grams;
    it is 0 for NULL and for texts shorter than an n-gram. ``effective_grams`` weighs it
    against chance. The same seed gives the same sample. Rows that tie with the last
    selected key are selected too.
    """
    ratios = log_likelihoods(target) - log_likelihoods(docs)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_ratios(ratios), "doc_id long, log_ratio double")
    # The upper 52 bits of a hash as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    scored = scored.withColumn("key", F.col("log_ratio") * float(effective_grams) - F.log(-F.log(uniform)))
    scored = stage(scored, folder, "keys")
    k = round(share * scored.count())
    selected = F.col("key") >= kth_largest(scored, k) if k else F.lit(False)
    return scored.withColumn("selected", selected)
