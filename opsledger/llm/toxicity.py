"""Toxicity scores from a weighted lexicon.

Terms are whole words or beginnings of words, found at word starts with an
Aho-Corasick automaton after look-alike letters and digits in place of letters
are folded. Terms inside an exception phrase do not count. The weight found is
set against the text's length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

# Insults to start from; labelled documents add the rest.
STARTING_TERMS = (
    "asshole", "bastard", "bitch", "cretin", "dimwit", "disgusting", "dumbass", "fuck", "idiot", "imbecile",
    "jackass", "loser", "moron", "motherfucker", "pathetic", "retard", "scum", "scumbag", "shithead", "slut",
    "stupid", "whore", "worthless",
)
STARTING_WEIGHT = 4.0

# Harmless phrases that hold a term.
EXCEPTIONS = (
    "clown fish", "clownfish", "circus clown", "fuck-me-not", "pond scum", "soap scum", "trash bag", "trash bin",
    "trash can", "trash collection", "trash pickup", "worthless stock",
)

# Cyrillic and Greek letters that look like Latin ones, small and capital, and digits written for letters.
LOOK_ALIKES = dict(zip("аеіјорсухѕԁһӏνοαιρτυκвкмнт", "aeijopcyxsdhlvoaiptukbkmht"))
LOOK_ALIKES |= dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")) | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx"))
LOOK_ALIKES |= {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# Characters that take no room: soft hyphen, zero-width space, joiners and marks of direction.
LOOK_ALIKES |= dict.fromkeys("\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff", "")
_FOLD = str.maketrans(LOOK_ALIKES)
# Signs written for letters, where a letter follows.
_SIGNS, _SIGN_LETTERS = re.compile(r"[!@$]+(?=[^\W\d_])"), str.maketrans("!@$", "ias")
_WORD = re.compile(r"[^\W\d_]{3,}")

# Labelled rows of each class that the lexicon is learned from, at most.
ROWS_PER_CLASS = 4000
SHORTEST_STEM, LONGEST_STEM = 4, 8


def _letters_for_signs(signs: re.Match) -> str:
    # An exclamation mark is a letter only if it stands alone inside a word.
    inside = signs.start() > 0 and signs.string[signs.start() - 1].isalnum()
    shouted = "!" in signs[0] and not (inside and "!!" not in signs[0])
    return signs[0] if shouted else signs[0].translate(_SIGN_LETTERS)


def fold(text: str) -> str:
    """Lower-case ``text`` and put Latin letters for look-alikes, digits, and signs inside words."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return _SIGNS.sub(_letters_for_signs, text).translate(_FOLD).lower()


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and word beginnings of each text, with a number that near copies mostly share."""
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            words = set(_WORD.findall(fold(text or "")))
            if not words:
                continue
            terms = {word + " " for word in words}
            terms.update(word[:size] for word in words for size in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
            lowest = min(zlib.crc32(word.encode()) for word in words)
            columns = [
                pa.array([lowest] * len(terms), pa.int64()),
                pa.array([toxic] * len(terms), pa.int32()),
                pa.array(sorted(terms), pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["copies", "toxic", "term"])


@dataclass
class Lexicon:
    """Weights by term, where whole words end in a space, and the strength from which a text is toxic."""

    weights: dict[str, float]
    threshold: float = STARTING_WEIGHT / 2


def learn_lexicon(docs: DataFrame, labels: DataFrame, folder: str, rows_per_class: int = ROWS_PER_CLASS) -> Lexicon:
    """Learn terms that tell toxic documents from others, weighted by their log-odds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``rows_per_class`` rows of
    each class are used, picked by a hash of the id. Near copies mostly count once, and
    a toxic document credits only terms that explain about as many toxic documents as
    its best one does; both leave out words that it merely shares with its copies. The
    threshold is the one with the fewest errors on the same rows. Without labels, only
    the starting terms remain.
    """
    lexicon = {term: STARTING_WEIGHT for term in STARTING_TERMS}
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    picked = None
    for toxic in (0, 1):
        rows = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        picked = rows if picked is None else picked.unionByName(rows)
    picked = stage(picked, folder, "labelled")
    sizes = {row["toxic"]: row["count"] for row in picked.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon(lexicon)
    # Bounded by rows_per_class, so the labelled rows can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    texts = stage(texts, folder, "texts")
    terms = texts.mapInArrow(_terms, "copies long, toxic int, term string").distinct()
    terms = stage(terms, folder, "terms")
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))
    odds = F.log((F.col("hits") + 0.5) / sizes[1]) - F.log((F.col("misses") + 0.5) / sizes[0])
    telling = stage(counts.where("hits >= 2").withColumn("weight", odds).where("weight > 2.5"), folder, "telling")
    best = F.max("hits").over(Window.partitionBy("copies"))
    credited = terms.where("toxic = 1").join(telling, "term").withColumn("best", best).where("hits >= 0.5 * best")
    found = credited.groupBy("term", "weight").count().where("count >= 2").orderBy("term").collect()
    for row, following in zip(found, [*found[1:], None]):
        # A beginning that says no more than a longer one is left out.
        if not (following and following["term"].startswith(row["term"]) and following["weight"] == row["weight"]):
            lexicon[row["term"]] = float(row["weight"])
    strengths = texts.select(F.col("toxic").cast("long").alias("doc_id"), "text").mapInArrow(_apply(Lexicon(lexicon, 1.0)), SCORES)
    return Lexicon(lexicon, _best_threshold([(row["strength"], row["doc_id"]) for row in strengths.collect()]))


def _best_threshold(rows: list[tuple[float, int]]) -> float:
    """The strength that splits toxic rows from others with the fewest errors."""
    rows = sorted(rows)
    errors = fewest = sum(1 for _, toxic in rows if not toxic)
    best = 0.0
    for (strength, toxic), (following, _) in zip(rows, [*rows[1:], (rows[-1][0] + 1, 1)]):
        errors += 1 if toxic else -1
        if following > strength and errors < fewest:
            fewest, best = errors, (strength + following) / 2
    return best or STARTING_WEIGHT / 2


class Scorer:
    """Measure texts with a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self._automaton, self._threshold = ahocorasick.Automaton(), lexicon.threshold
        for term, weight in lexicon.weights.items():
            whole, term = term.endswith(" "), fold(term.strip())
            _, stem, word = self._automaton.get(term, (0, 0.0, 0.0))
            stem, word = (stem, max(weight, word)) if whole else (max(weight, stem), word)
            self._automaton.add_word(term, (len(term), stem, word))
        for phrase in EXCEPTIONS:
            self._automaton.add_word(fold(phrase), (len(phrase), None, None))
        self._automaton.make_automaton()

    def strength(self, text: str | None) -> float:
        """Weight of the terms found, for each hundred words."""
        folded = fold(text or "")
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, stem, word) in self._automaton.iter(folded):
            start = end + 1 - size
            if start and folded[start - 1].isalpha():
                continue
            if stem is None:
                excused.append((start, end))
            elif end + 1 == len(folded) or not folded[end + 1].isalpha():
                found[start] = max(stem, word, found.get(start, 0.0))
            elif stem:
                found[start] = max(stem, found.get(start, 0.0))
        for first, last in excused:
            for start in [start for start in found if first <= start <= last]:
                del found[start]
        return sum(found.values()) / (1 + folded.count(" ") / 100) if found else 0.0

    def score(self, strength: float) -> float:
        """0 to 1, with 0.5 at the lexicon's threshold."""
        return strength / (strength + self._threshold)


SCORES = "doc_id long, strength double, score double"


def _apply(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            strengths = [scorer.strength(text.as_py()) for text in batch["text"]]
            columns = [batch["doc_id"], pa.array(strengths, pa.float64()), pa.array(map(scorer.score, strengths), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "strength", "score"])

    return run


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, strength, score`` for every row of ``docs``; a score of 0.5 and more is toxic.

    A text without terms, an empty text and NULL have a score of 0.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_apply(lexicon), SCORES)


def keep_clean(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns; empty and NULL texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(scorer.strength(text.as_py())) < 0.5 for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
