"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams of its letters, weighted by TF-IDF and
scaled to length one. Each language has several centroids, from clustering a
bounded sample of its texts; the nearest by cosine names the language. A text
farther from its centroid than nearly all training texts are is marked rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage
from opsledger.llm.words import LOWER, text_pieces

FEATURE_BITS = 13
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
UNDETERMINED = "und"

# Letters by byte: a-z and all bytes of longer characters. Everything else is a gap.
_LETTERS = LOWER.copy()
_LETTERS[[byte for byte in range(128) if not 97 <= LOWER[byte] <= 122]] = 32


@dataclass
class Centroids:
    """A trained model: one row of ``vectors`` per centroid."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    nearest_allowed: np.ndarray


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each hashed run of two and of three bytes occurs."""
    for _, data, offsets in text_pieces(texts):
        codes = _LETTERS[data].astype(np.uint32)
        pairs = codes[:-1] << np.uint32(8) | codes[1:]
        triples = pairs[:-1] << np.uint32(8) | codes[2:]
        shift = np.uint32(32 - FEATURE_BITS)
        pairs, triples = (grams * np.uint32(0x9E3779B1) >> shift for grams in (pairs, triples))
        for begin, end in zip(offsets[:-1], offsets[1:]):
            found = np.bincount(pairs[begin : max(begin, end - 1)], minlength=1 << FEATURE_BITS)
            yield found + np.bincount(triples[begin : max(begin, end - 2)], minlength=1 << FEATURE_BITS)


def _vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    rows = np.array([np.log1p(counts) for counts in gram_counts(texts)], np.float32).reshape(-1, len(weights)) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
    for batch in batches:
        for counts in gram_counts(batch["text"]):
            total += counts > 0
            rows += 1
    features = np.append(np.flatnonzero(total), -1)
    yield pa.RecordBatch.from_pydict({"feature": features, "docs": np.append(total[features[:-1]], rows)})


def _cluster(weights: np.ndarray, centroids: int):
    """Spherical k-means over one language's sample, which is bounded."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        vectors = _vectors(table["text"].combine_chunks(), weights)
        centres = vectors[np.linspace(0, len(vectors) - 1, min(centroids, len(vectors))).astype(int)]
        for _ in range(10):
            nearest = np.argmax(vectors @ centres.T, axis=1)
            sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosines = vectors @ centres.T
        nearest = np.argmax(cosines, axis=1)
        allowed = [np.quantile(cosines[nearest == k, k], 0.01) if (nearest == k).any() else 0.0 for k in range(len(centres))]
        return pa.table(
            {
                "lang": pa.array([key[0].as_py()] * len(centres)),
                "vector": pa.array([c.astype("<f4").tobytes() for c in centres], pa.binary()),
                "allowed": pa.array(allowed, pa.float64()),
            }
        )

    return run


def sampled_ids(docs: DataFrame, sample: int) -> DataFrame:
    """The ``doc_id`` of at most ``sample`` rows per language: those whose ids have the lowest hashes.

    A language's row count tells below which hash its sample lies, with ample room,
    so few rows of even the most common language are sorted in one task.
    """
    rows = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    shares = rows.groupBy("lang").agg((F.lit(2 * sample + 50) / F.count("*")).alias("share"))
    # One row per language, as the centroids that are learned from them.
    rows = rows.join(F.broadcast(shares), "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("share"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.select("doc_id", F.row_number().over(order).alias("place")).where(F.col("place") <= sample).select("doc_id")


def learn_centroids(
    docs: DataFrame, folder: str, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS
) -> Centroids:
    """Fit centroids on ``docs`` with ``doc_id, text, lang``; rows without a language are left out.

    At most ``sample`` rows per language are used, picked by a hash of the id.
    """
    picked = stage(sampled_ids(docs.where("text is not null"), sample), folder, "picked")
    # Bounded by the sample size and the number of languages, so it can be sent to every task.
    texts = docs.select("doc_id", "text", "lang").where("lang is not null").join(F.broadcast(picked), "doc_id", "left_semi")
    texts = stage(texts.select("text", "lang"), folder, "sample")
    counts = texts.select("text").mapInArrow(_document_counts, "feature long, docs long").groupBy("feature").sum("docs")
    found = {row[0]: row[1] for row in counts.collect()}
    rows, seen = found.pop(-1, 0), np.zeros(1 << FEATURE_BITS)
    seen[list(found)] = list(found.values())
    weights = np.log((1 + rows) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    fitted = texts.groupBy("lang").applyInArrow(_cluster(weights, centroids), "lang string, vector binary, allowed double")
    fitted = fitted.orderBy("lang", "vector").collect()
    return Centroids(
        [row["lang"] for row in fitted],
        np.array([np.frombuffer(row["vector"], "<f4") for row in fitted], np.float32).reshape(-1, len(weights)),
        weights,
        np.array([row["allowed"] for row in fitted]),
    )


def _predict(model: Centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                cosines = _vectors(part["text"], model.weights) @ model.vectors.T
                lettered = np.array([any(map(str.isalpha, text.as_py() or "")) for text in part["text"]])
                if len(model.languages):
                    nearest = np.argmax(cosines, axis=1)
                    best = np.clip(cosines[np.arange(len(nearest)), nearest], 0, 1) * lettered
                    names = [model.languages[k] if known else UNDETERMINED for k, known in zip(nearest, lettered)]
                    rejected = best < model.nearest_allowed[nearest]
                else:
                    best, names, rejected = np.zeros(len(lettered)), [UNDETERMINED] * len(lettered), np.ones(len(lettered), bool)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names), pa.array(best.astype(float)), pa.array(rejected | ~lettered)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    return run


def predict_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs``.

    ``lang_pred`` is ``und`` for a NULL text or one without letters; ``score`` is the
    cosine to the nearest centroid; ``rejected`` marks texts unlike any learned language.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, rejected boolean")
