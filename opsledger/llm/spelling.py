"""Groups of spelling variants: words that differ by one letter, led by the most frequent spelling.

Letters are hashed to a few symbols. Two words that differ by one letter then have
reduced forms that are equal or differ by one symbol, and there are few one-symbol
edits of a reduced word. Their hashes are joined with those of the reduced vocabulary,
and the words behind a match are compared letter by letter.

An edit leads both ways, so each is generated from one side only: deletions from the
longer word, which are the insertions into the shorter one, and replacements of a
symbol by a higher one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage
from opsledger.llm.words import LOWER, mix

LETTERS = re.compile("[a-zÀ-ÿ]+")

# Distinct words that a task counts before it passes the counts on, and edits that it generates at once.
WORDS_AT_ONCE = 200_000
EDITS_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER.tobytes()).decode("utf-8", "surrogatepass")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def drain() -> pa.RecordBatch:
        words, numbers = list(counts.keys()), list(counts.values())
        counts.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(numbers, pa.int64())})

    for batch in batches:
        for text in batch["text"].to_pylist():
            if text:
                counts.update(LETTERS.findall(lower_ascii(text)))
                if len(counts) > WORDS_AT_ONCE:
                    yield drain()
    yield drain()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters stands in all texts, A-Z in lower case."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places, symbols from 1, powers of the base, and sums of hash terms."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    reduced = mix(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        powers = np.full(length + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        places = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // (length * symbols + 1))
        for first in range(0, len(places), step):
            chosen = places[first : first + step]
            rows = reduced[starts[chosen, None] + np.arange(length)]
            sums = np.zeros((len(chosen), length + 1), np.uint64)
            np.cumsum(rows * powers[:-1], axis=1, dtype=np.uint64, out=sums[:, 1:])
            yield chosen, rows, powers, sums


def _reduce(symbols: int):
    """Add each word's hash and the hash of its reduced form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for chosen, _, _, sums in _by_length(batch["word"].to_pylist(), symbols):
                keys[chosen] = sums[:, -1]
            yield batch.append_column("reduced", pa.array(keys.view(np.int64)))

    return run


def _edits(symbols: int):
    """Per word, the hashes of its reduced form and of that form's edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for chosen, rows, powers, sums in _by_length(batch["word"].to_pylist(), symbols):
                total = sums[:, -1:]
                found = [(chosen, total[:, 0])]
                # Deleting either of two equal neighbours gives the same form, so only the first is deleted.
                fresh = np.ones(rows.shape, bool)
                fresh[:, 1:] = rows[:, 1:] != rows[:, :-1]
                deleted = sums[:, :-1] + (total - sums[:, 1:]) * _INVERSE
                found.append((chosen[np.nonzero(fresh)[0]], deleted[fresh]))
                for symbol in range(2, symbols + 1):
                    lower = rows < symbol
                    replaced = total + (np.uint64(symbol) - rows) * powers[:-1]
                    found.append((chosen[np.nonzero(lower)[0]], replaced[lower]))
                words = np.concatenate([places for places, _ in found])
                edits = np.concatenate([hashes for _, hashes in found])
                yield pa.RecordBatch.from_pydict({"edit": pa.array(edits.view(np.int64)), "id": pa.array(ids[words])})

    return run


def near_words(vocabulary: DataFrame, folder: str, symbols: int = 8) -> DataFrame:
    """``word, near, near_n``: for every word of ``word, n``, each word that is one edit away.

    An edit inserts, deletes or replaces one code point. More ``symbols`` give more
    edits to join but fewer words to compare.
    """
    words = vocabulary.select("word", "n", F.xxhash64("word").alias("id"))
    words = stage(words.mapInArrow(_reduce(symbols), "word string, n long, id long, reduced long"), folder, "reduced")
    edits = words.select("word", "id").mapInArrow(_edits(symbols), "edit long, id long")
    left, right = words.alias("x"), words.alias("y").hint("shuffle_hash")
    pairs = edits.alias("e").join(right, (F.col("e.edit") == F.col("y.reduced")) & (F.col("e.id") != F.col("y.id")))
    pairs = pairs.select("e.id", F.struct("y.word", "y.n", "y.reduced").alias("y"))
    # Words of equal reduced forms meet twice.
    once = (F.col("x.reduced") != F.col("y.reduced")) | (F.col("x.word") < F.col("y.word"))
    one_edit = F.levenshtein(F.col("x.word"), F.col("y.word"), 1) == 1
    pairs = pairs.join(left.hint("shuffle_hash"), "id").where(once & one_edit)
    both = F.array(
        F.struct(F.col("x.word").alias("word"), F.col("y.word").alias("near"), F.col("y.n").alias("near_n")),
        F.struct(F.col("y.word").alias("word"), F.col("x.word").alias("near"), F.col("x.n").alias("near_n")),
    )
    return stage(pairs.select(F.inline(both)), folder, "near")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Follow ``word, form`` to the end: ``word, root`` for every word that has a form.

    Each step doubles the distance covered, and a form is at least twice as frequent as
    its word, so there are few steps.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    for step in count(1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(further, "root", "left").select("word", "root", "further"), folder, f"roots-{step}")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, folder: str, shortest: int = 5, least: int = 3, ratio: int = 2, symbols: int = 8) -> DataFrame:
    """Words of all texts with their usual spelling: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z in lower case, of at least ``shortest`` code
    points and ``least`` occurrences ``n``. Of the ``n_near`` words one edit away, the most
    frequent one (the first in code-point order, if several are) is the word's ``form`` if
    it is at least ``ratio`` times as frequent, else the form is NULL. ``root`` is reached
    by going from form to form, and is the word itself if it has none. NULL texts, texts
    without letters and empty tables add no word.
    """
    counts = word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least))
    vocabulary = stage(counts, folder, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(vocabulary, folder, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    )
    words = stage(words, folder, "forms")
    roots = _last_forms(words.where("form is not null"), folder)
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
