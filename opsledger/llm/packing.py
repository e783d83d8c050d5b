"""Pack token sequences into fixed windows with minimum bin slack.

Documents are cut into full windows and one remainder each. Windows for the
remainders are chosen one pattern at a time: a subset-sum over the waiting
lengths, kept as a bitset, finds the multiset of lengths that comes closest to
the window's size, and the same pattern is used as often as the lengths allow.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from opsledger.llm.tokens import ROWS_AT_ONCE, shared_encoder

# Remainders that a task gathers before it fills windows; bounds its memory.
WAITING_PIECES = 4096

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def fullest_window(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of ``lengths`` (length to count) whose sum comes closest to ``capacity``.

    The longest length is always used, so that long pieces are not left for last.
    """
    longest = max(lengths)
    room = capacity - longest
    reachable, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(lengths, reverse=True):
        left, take = lengths[length] - (length == longest), 1
        while left > 0 and length <= room and not reachable >> room & 1:
            count = min(take, left, max(1, room // length))
            steps.append((length, count, reachable))
            reachable |= (reachable << (length * count)) & within
            left, take = left - count, take * 2
    total, used = reachable.bit_length() - 1, Counter({longest: 1})
    for length, count, before in reversed(steps):
        if not before >> total & 1:
            total -= length * count
            used[length] += count
    return dict(used)


def fill_windows(lengths: dict[int, int], capacity: int, only_full: bool) -> Iterator[tuple[dict[int, int], int]]:
    """Patterns of lengths and how often each is used, until the lengths are used up.

    With ``only_full``, stop at the first pattern that leaves slack.
    """
    left = dict(lengths)
    while left:
        pattern = fullest_window(left, capacity)
        if only_full and sum(length * count for length, count in pattern.items()) < capacity:
            return
        times = min(left[length] // count for length, count in pattern.items())
        yield pattern, times
        for length, count in pattern.items():
            left[length] -= count * times
            if not left[length]:
                del left[length]


def _pack(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(vocabulary), end_id.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, deque] = {}
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

        def place(only_full: bool) -> None:
            nonlocal next_sequence
            counts = {length: len(pieces) for length, pieces in waiting.items() if pieces}
            for pattern, times in fill_windows(counts, capacity, only_full):
                for _ in range(times):
                    offset = 0
                    for length, count in pattern.items():
                        for _ in range(count):
                            rows.append((*waiting[length].popleft(), next_sequence, offset))
                            offset += length
                    next_sequence += 1

        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            for first in range(0, len(ids), ROWS_AT_ONCE):
                tokens = encoder.encode(texts.slice(first, ROWS_AT_ONCE).to_pylist())
                for doc_id, found in zip(ids[first : first + ROWS_AT_ONCE], tokens):
                    found += end
                    size = len(found) // 4
                    for start in range(0, size, capacity):
                        piece = found[4 * start : 4 * (start + capacity)]
                        length = len(piece) // 4
                        if length == capacity:
                            rows.append((doc_id, start, length, piece, size, next_sequence, 0))
                            next_sequence += 1
                        else:
                            waiting.setdefault(length, deque()).append((doc_id, start, length, piece, size))
                if sum(map(len, waiting.values())) >= WAITING_PIECES:
                    place(only_full=True)
                    if sum(map(len, waiting.values())) >= WAITING_PIECES:
                        place(only_full=False)
                if rows:
                    yield batch_of(rows)
                    rows.clear()
        place(only_full=False)
        if rows:
            yield batch_of(rows)

    return run


def packed_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's tokens, cut and placed into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. ``end_id`` ends each document;
    a NULL or empty text is that id alone. ``vocabulary`` is the content of a
    tokenizer file. Rows that repeat a ``doc_id`` are packed one by one.

    Each task packs the documents it reads, so nothing is shuffled; only the last
    windows of a task can hold more slack than the best fill leaves.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(vocabulary, capacity, end_id), PIECES)
