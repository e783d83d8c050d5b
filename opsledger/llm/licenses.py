"""Licence notices and phrases in texts, found through an index of their rare words.

The index holds every word of the known notices with its places in them. How many
documents hold each of these words says how rare it is. In a text, the rarest words
of a notice are looked up; where they stand in the notice says where in the text the
notice would begin, and only places on which they agree are compared with its whole
wording. A notice counts if enough of it is there, by rarity, and its key phrases
stand in it word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.license_notices import NOTICES, PHRASES
from opsledger.llm.words import LOWER, text_pieces, word_hashes, word_spans

# Every byte but 0-9, a-z and those of letters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[97:123] = SEPARATORS[128:] = False

# Rarest words of a notice that are looked up, and how many must agree on where it begins.
LOOKED_UP, AGREEING = 5, 2

# Words that may have been added or left out around any place in a notice.
SLACK = 2

# Share of a notice's words, weighted by rarity, that must be there.
LEAST_SHARE = 0.7

# Possible beginnings that are compared with a wording at once.
BEGINNINGS_AT_ONCE = 1 << 15

NOT_INDEXED = -1


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For pieces of a column of texts: first row, hashes of all words, and where each text's words begin."""
    for first, data, offsets in text_pieces(texts):
        data = LOWER[data]
        starts, ends = word_spans(data, SEPARATORS)
        yield first, word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _hashes(text: str) -> np.ndarray:
    return next(hashed_words(pa.array([text])))[1]


class LicenseIndex:
    """Words of phrases and notices with their places."""

    def __init__(self, phrases=PHRASES, notices=NOTICES):
        texts = [text for _, text in phrases] + [text for _, text, _ in notices]
        self.words = np.unique(np.concatenate([_hashes(text) for text in texts]))
        # Most words of a text fail this small test and need no search.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.words >> np.uint64(48)] = True
        self.phrases = [(label, self.codes(_hashes(text))) for label, text in phrases]
        self.notices = []
        for label, text, keys in notices:
            wording = self.codes(_hashes(text))
            places = []
            for key in map(self.codes, map(_hashes, keys)):
                windows = np.lib.stride_tricks.sliding_window_view(wording, len(key))
                found = np.flatnonzero((windows == key).all(axis=1))
                if not len(found):
                    raise ValueError(f"a key phrase of notice {label} is not part of its wording")
                places.append((int(found[0]), key))
            self.notices.append((label, wording, places))
        # For each notice, the longer ones that begin with its wording, as CC BY-NC begins with CC BY.
        self.longer = [
            [other for other, (_, longer, _) in enumerate(self.notices) if len(longer) > len(short) and (longer[: len(short)] == short).all()]
            for _, short, _ in self.notices
        ]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the index, or NOT_INDEXED."""
        found = np.full(len(words), NOT_INDEXED)
        maybe = np.flatnonzero(self._maybe[words >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.words, words[maybe]), len(self.words) - 1)
        found[maybe] = np.where(self.words[place] == words[maybe], place, NOT_INDEXED)
        return found


def _stands_at(codes: np.ndarray, phrase: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, whether all words of ``phrase`` stand there in a row."""
    fits = (starts >= 0) & (starts + len(phrase) <= len(codes))
    for place, code in enumerate(phrase):
        fits[fits] = codes[starts[fits] + place] == code
    return fits


def find_phrase(codes: np.ndarray, phrase: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """All starts of ``phrase``: places of its rarest word, kept where the other words stand around it."""
    rarest = int(np.argmax(rarity[phrase]))
    starts = np.flatnonzero(codes == phrase[rarest]) - rarest
    return starts[_stands_at(codes, phrase, starts)]


def find_notice(codes: np.ndarray, wording: np.ndarray, keys: list, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a notice begins, and the share of its wording found there."""
    places = np.argsort(-rarity[wording], kind="stable")[:LOOKED_UP]
    begins = np.concatenate([np.flatnonzero(codes == wording[place]) - place for place in places])
    # Words that were added or left out move a beginning, so close ones agree.
    begins, votes = np.unique(begins, return_counts=True)
    near = np.concatenate(([0], np.cumsum(votes)))
    votes = near[np.searchsorted(begins, begins + SLACK, "right")] - near[np.searchsorted(begins, begins - SLACK)]
    begins = begins[votes >= min(AGREEING, len(wording))]
    weights = rarity[wording] / max(rarity[wording].sum(), 1e-9)
    padded = np.concatenate((np.full(SLACK, NOT_INDEXED), codes, np.full(len(wording) + SLACK, NOT_INDEXED)))
    shares = np.zeros(len(begins))
    for first in range(0, len(begins), BEGINNINGS_AT_ONCE):
        part = slice(first, first + BEGINNINGS_AT_ONCE)
        start = np.maximum(begins[part], 0)
        for place, code in enumerate(wording):
            there = np.zeros(len(start), bool)
            for moved in range(2 * SLACK + 1):
                there |= padded[np.minimum(start + place + moved, len(padded) - 1)] == code
            shares[part] += weights[place] * there
    held = shares >= LEAST_SHARE
    for offset, key in keys:
        around = begins[:, None] + offset + np.arange(-SLACK, SLACK + 1)
        held &= _stands_at(codes, key, around.ravel()).reshape(around.shape).any(axis=1)
    return begins[held], np.minimum(shares[held], 1.0)


def _indexed_word_counts(index: LicenseIndex):
    """Per task, the number of texts that hold each indexed word, and of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(index.words), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, words, bounds in hashed_words(batch["text"]):
                codes = index.codes(words)
                places = np.flatnonzero(codes >= 0)
                texts = np.searchsorted(bounds, places, "right")
                once = np.unique(texts * len(counts) + codes[places])
                counts += np.bincount(once % len(counts), minlength=len(counts))
        codes = np.append(np.arange(len(counts)), NOT_INDEXED)
        yield pa.RecordBatch.from_pydict({"code": pa.array(codes), "n": pa.array(np.append(counts, rows))})

    return run


def word_rarity(docs: DataFrame, index: LicenseIndex) -> np.ndarray:
    """Inverse document frequency of every indexed word, over all texts."""
    counts = docs.select("text").mapInArrow(_indexed_word_counts(index), "code long, n long")
    # One row for each word of the index.
    found = {row["code"]: row["n"] for row in counts.groupBy("code").agg(F.sum("n").alias("n")).collect()}
    texts = np.array([found.get(code, 0) for code in range(len(index.words))])
    return np.log((found.get(NOT_INDEXED, 0) + 1) / (texts + 1)) + 1e-3


def _scan(index: LicenseIndex, rarity: np.ndarray, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            phrases: list[list] = [[] for _ in range(batch.num_rows)]
            notices: list[dict] = [{} for _ in range(batch.num_rows)]
            for first, words, bounds in hashed_words(batch["text"]):
                sizes = np.diff(bounds)
                n_words[first : first + len(sizes)] = sizes
                # A gap after every text, wider than the slack, keeps finds within one text.
                gap = SLACK + 1
                shift = np.repeat(np.arange(len(sizes)), sizes) * gap
                codes = np.full(len(words) + gap * len(sizes), NOT_INDEXED)
                codes[np.arange(len(words)) + shift] = index.codes(words)
                begins = bounds[:-1] + gap * np.arange(len(sizes))

                def places(starts: np.ndarray) -> Iterator[tuple[int, int]]:
                    texts = np.searchsorted(begins, starts, "right") - 1
                    # Searching from the right takes the last of several texts that begin here: the one with words.
                    return zip((first + texts).tolist(), (starts - begins[texts]).tolist())

                for label, phrase in index.phrases:
                    for row, start in places(find_phrase(codes, phrase, rarity)):
                        phrases[row].append({"label": label, "start": start})
                copies = [find_notice(codes, wording, keys, rarity) for _, wording, keys in index.notices]
                for (label, _, _), longer, (starts, shares) in zip(index.notices, index.longer, copies):
                    alone = ~np.isin(starts, np.concatenate([copies[other][0] for other in longer] or [[]]))
                    for (row, start), share in zip(places(np.maximum(starts[alone], 0)), shares[alone].tolist()):
                        held = notices[row].get(label)
                        if held is None or share > held["share"]:
                            notices[row][label] = {"label": label, "start": start, "share": share}
            found = [batch[name] for name in columns]
            kinds = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
            found += [pa.array(n_words), pa.array([sorted(row, key=lambda x: x["start"]) for row in phrases], kinds)]
            kinds = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))
            found.append(pa.array([list(row.values()) for row in notices], kinds))
            yield pa.RecordBatch.from_arrays(found, [*columns, "n_words", "phrases", "notices"])

    return run


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Licence phrases and notices of every row: ``doc_id, n_words, phrases, notices``.

    Words are runs of digits, letters a-z (A-Z are lower-cased) and characters beyond
    ASCII. ``phrases`` holds every place of every known phrase: its label and first word,
    counted from 0. ``notices`` holds, for each label whose notice is there, where the
    best copy begins and the ``share`` of its wording found. Both are empty for a text
    that is NULL or has no words. Repeated rows are scanned each on its own.
    """
    index = index or LicenseIndex()
    rarity = word_rarity(docs, index)
    places = "array<struct<label: string, start: long>>"
    schema = f"doc_id long, n_words long, phrases {places}, notices array<struct<label: string, start: long, share: double>>"
    return docs.select("doc_id", "text").mapInArrow(_scan(index, rarity, ["doc_id"]), schema)
