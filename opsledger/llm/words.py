"""Word and word n-gram hashes of whole texts, computed with numpy.

The words of many texts are hashed at once: a polynomial hash of every word
comes from prefix sums over the bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes, which bounds the
# temporary arrays; one longer text is a piece of its own.
PIECE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into pieces: first row, joined bytes, start of each text.

    Every text is followed by one line feed, so words never join. NULL counts as empty.
    """
    rows = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
    first = 0
    while first < len(rows):
        end, size = first, 0
        while end < len(rows) and (end == first or size + len(rows[end]) <= PIECE_BYTES):
            size += len(rows[end]) + 1
            end += 1
        lengths = np.fromiter((len(row) + 1 for row in rows[first:end]), np.int64, end - first)
        yield first, np.frombuffer(b"\n".join(rows[first:end]) + b"\n", np.uint8), np.concatenate(([0], np.cumsum(lengths)))
        first = end


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not separators."""
    inside = np.concatenate(([False], ~separators[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data))[starts])


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; all words as one run if there are fewer."""
    count = min(size, len(words))
    if not count:
        return words
    total = np.full(len(words) - count + 1, count, np.uint64)
    for place in range(count):
        total = mix(total + words[place : len(words) - count + 1 + place])
    return total


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with
    fewer words has its whole word sequence as one shingle; a NULL text or one
    without words has none.
    """
    for _, data, offsets in text_pieces(texts):
        data = LOWER[data]
        starts, ends = word_spans(data, WHITE_SPACE)
        words = word_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        grams = gram_hashes(words, size) if len(words) >= size else words[:0]
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= size:
                yield np.unique(grams[begin : end - size + 1])
            else:
                yield gram_hashes(words[begin:end], size)
