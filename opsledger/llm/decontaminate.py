"""Find benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, names and units are replaced by typed
placeholders; names also stay as words, which finds texts in capitals. Windows of
template words are joined by hash. A window counts if its values are unchanged, or if
each of them always stands for the same value in that place of the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.exact_dedup import text_digest
from opsledger.llm.staging import stage
from opsledger.llm.words import LOWER, gram_hashes, text_pieces, word_hashes, word_spans

WINDOW = 8
MINIMUM_COVERAGE = 0.5

# Units that follow a number.
UNITS = (
    "cm", "dollars", "euros", "feet", "ft", "g", "hours", "inches", "kg", "km", "l", "lb", "m", "meters", "miles",
    "minutes", "ml", "mm", "mph", "pounds", "seconds", "years",
)

# Items of so few words stand in many texts by chance, so they only match texts that consist of them.
WHOLE_TEXT_WORDS = 2

# The filter of benchmark windows that every task holds has 16 to 32 bits a window, between these powers of two.
FEWEST_FILTER_BITS, MOST_FILTER_BITS = 16, 27

_BREAKS = np.zeros(256, bool)
_BREAKS[[byte for byte in range(128) if not chr(byte).isalnum()]] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:;\n")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)

WINDOWS = "gram long, pos int, slots array<long>, nameable boolean, size int"
_SLOTS = pa.list_(pa.int64())


def _unit_hashes() -> np.ndarray:
    spaced = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(word_hashes(spaced, *word_spans(spaced, _BREAKS)))


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes separate words, and each word's start and end; a point or comma between digits belongs to the number."""
    breaks, digits = _BREAKS[data], _DIGIT[data]
    breaks[1:-1] &= ~(((data[1:-1] == 46) | (data[1:-1] == 44)) & digits[:-2] & digits[2:])
    return breaks, *word_spans(breaks.astype(np.uint8), np.array([False, True]))


def _folded(data: np.ndarray) -> np.ndarray:
    """The bytes without differences of letter case, in any script; the words stay as many."""
    text = data.tobytes()
    if text.isascii():
        return LOWER[data]
    return np.frombuffer(text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape"), np.uint8)


def templates(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in pieces: first row, first word of each text, the words' hashes, and the same with placeholders.

    Placeholders stand for numbers, names and units. A name is a capitalised word that
    does not begin a sentence. A decimal number is one word.
    """
    units = _unit_hashes()
    for first, data, offsets in text_pieces(texts):
        breaks, starts, ends = _spans(data)
        folded = _folded(data)
        words = word_hashes(folded, *_spans(folded)[1:])
        # Capital letters A-Z, and those of two bytes that begin with C3.
        upper = _UPPER[data]
        upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        sentences = np.concatenate(([0], np.cumsum(_ENDS[data] & breaks)))
        begins = np.ones(len(starts), bool)
        begins[1:] = sentences[starts[1:]] > sentences[ends[:-1]]
        number = _DIGIT[data[starts]]
        unit = np.zeros(len(starts), bool)
        unit[1:] = number[:-1] & np.isin(words[1:], units)
        shapes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(upper[starts] & ~begins, _NAME, words)))
        yield first, np.searchsorted(starts, offsets), words, shapes


def _mostly_replaced(shapes: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` words, whether over half of them are placeholders."""
    counts = np.concatenate(([0], np.cumsum(shapes <= _UNIT)))
    return 2 * (counts[size:] - counts[:-size]) > size


def text_windows(
    texts: pa.Array, wanted: np.ndarray | None = None, sizes: Sequence[int] = ()
) -> Iterator[tuple[int, int, int, list[int], bool, int]]:
    """The texts' template windows: row, hash, position, values replaced, whether names can be replaced there, and words.

    A window is given with placeholders for numbers, units and names, and again with the
    names as words. The second one is the same in any letter case, so it also finds texts
    in capitals, where nearly every word looks like a name. A window that is mostly
    placeholders is given only with all its words as they are.

    A text shorter than a window is one run of all its words. With ``wanted``, every text
    gives its runs of each of ``sizes`` words whose hash passes that filter; runs of at most
    WHOLE_TEXT_WORDS words only if they are all of the text.
    """
    for first, bounds, words, shapes in templates(texts):
        lengths = np.diff(bounds)
        owners = np.repeat(np.arange(len(lengths)), lengths)
        for size in range(1, WINDOW + 1) if wanted is None else sizes:
            if len(words) < size:
                continue
            inside = owners[: len(owners) - size + 1] == owners[size - 1 :]
            if wanted is None:
                inside &= np.minimum(lengths, WINDOW)[owners[size - 1 :]] == size
            elif size <= WHOLE_TEXT_WORDS:
                inside &= lengths[owners[size - 1 :]] == size
            named, plain = gram_hashes(shapes, size), np.where(shapes == _NAME, words, shapes)
            nameable, replaceable = ~_mostly_replaced(shapes, size), ~_mostly_replaced(plain, size)
            unnamed = np.where(replaceable, gram_hashes(plain, size), gram_hashes(words, size))
            kinds = [(shapes, named, inside & nameable), (plain, unnamed, inside & (unnamed != named))]
            seen = set()
            for kind, grams, chosen in kinds:
                if wanted is not None:
                    one, other = filter_places(grams, len(wanted))
                    chosen = chosen & wanted[one] & wanted[other]
                for place in np.flatnonzero(chosen).tolist():
                    owner, gram, values = int(owners[place]), int(grams[place].astype(np.int64)), []
                    if kind is shapes or replaceable[place]:
                        values = words[place : place + size][kind[place : place + size] <= _UNIT].view(np.int64).tolist()
                    if size < WINDOW:
                        # Such a run is a whole question: once per text is enough.
                        if (owner, gram, *values) in seen:
                            continue
                        seen.add((owner, gram, *values))
                    yield first + owner, gram, place - int(bounds[owner]), values, bool(nameable[place]), size


def filter_places(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a filter of ``size`` bits, a power of two."""
    return grams >> np.uint64(65 - size.bit_length()), grams & np.uint64(size - 1)


def _windows(key: str, bits: np.ndarray | None = None, sizes: Sequence[int] = ()):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if bits is None else np.unpackbits(bits, bitorder="little").view(bool)
        for batch in batches:
            rows = list(text_windows(batch["text"], wanted, sizes))
            if rows:
                places, *columns = zip(*rows)
                columns = [pa.array(column, kind) for column, kind in zip(columns, [pa.int64(), pa.int32(), _SLOTS, pa.bool_(), pa.int32()])]
                ids = batch[key].take(pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], [key, "gram", "pos", "slots", "nameable", "size"])

    return run


def window_filter(items: DataFrame) -> np.ndarray:
    """The filter of all ``gram`` of ``items``, packed to bytes; its size follows from their number."""
    power = min(MOST_FILTER_BITS, max(FEWEST_FILTER_BITS, items.count().bit_length() + 4))
    gram = F.col("gram")
    places = F.array(F.shiftrightunsigned(gram, 64 - power), gram.bitwiseAND((1 << power) - 1))
    places = items.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    # One row for each 64 bits of the filter, whatever the number of windows.
    rows = places.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    words = np.zeros(1 << (power - 6), "<i8")
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint8)


def _matches(texts: DataFrame, key: str, benchmark: DataFrame, folder: str, minimum: float) -> DataFrame:
    """Benchmark items in ``texts``, whose columns are ``key`` and ``text``: ``key, item_id, coverage, changed``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = stage(items.mapInArrow(_windows("item_id"), f"item_id long, {WINDOWS}"), folder, "items")
    sizes = items.groupBy("item_id").agg(
        F.count_distinct("pos").alias("windows"), F.count_distinct(F.when(F.col("nameable"), F.col("pos"))).alias("nameable_windows")
    )
    # At most WINDOW rows.
    lengths = sorted(row[0] for row in items.select("size").distinct().collect())
    found = texts.mapInArrow(_windows(key, window_filter(items), lengths), f"{key} {texts.schema[key].dataType.simpleString()}, {WINDOWS}").drop("nameable", "size")
    found = stage(found, folder, "windows")

    asked = items.select("item_id", "gram", F.col("pos").alias("item_pos"), F.col("slots").alias("item_slots"), "nameable")
    place = F.struct("item_pos", "nameable", F.arrays_zip("item_slots", "slots").alias("pairs"))
    runs = found.join(asked, "gram").groupBy(key, "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"))
    runs = runs.agg(F.collect_set(place).alias("places"))
    runs = runs.withColumn("pairs", F.sort_array(F.array_distinct(F.flatten("places.pairs"))))
    # Values of the item that stand for several values of the document.
    unclear = F.filter("pairs", lambda pair, at: F.get("pairs", at - 1)["item_slots"] == pair["item_slots"])["item_slots"]
    places = runs.select(key, "item_id", unclear.alias("unclear"), F.explode("places").alias("place"))
    same = F.forall("place.pairs", lambda pair: pair["item_slots"] == pair["slots"])
    counts = same | ~F.arrays_overlap("place.pairs.item_slots", "unclear")
    places = places.groupBy(key, "item_id", "place.item_pos").agg(
        F.max("place.nameable").alias("nameable"), F.max(same).alias("same"), F.max(counts).alias("counts")
    )
    matches = places.groupBy(key, "item_id").agg(
        F.count_if("counts").alias("matched"),
        F.count_if(F.col("counts") & F.col("nameable")).alias("nameable_matched"),
        F.max(~F.col("same")).alias("changed"),
    )
    covered = F.greatest(F.col("matched") / F.col("windows"), F.try_divide("nameable_matched", "nameable_windows")).alias("coverage")
    return matches.join(sizes, "item_id").select(key, "item_id", covered, "changed").where(F.col("coverage") >= minimum)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, folder: str, minimum: float = MINIMUM_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, coverage, changed``.

    ``coverage`` is the share of the item's windows found with consistent values, at
    least ``minimum``: of all windows, or of those that are not mostly numbers, names and
    units, whichever is larger. ``changed`` is true if some stand there only with other
    numbers, names or units. Letter case plays no part. Windows that are mostly numbers
    and units, and items shorter than a window, are found too: the former only with equal
    values, the latter as a whole. Items of one or two words are found only in texts that
    consist of them. Empty and NULL texts match nothing. Rows that repeat an
    id count as one text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _matches(texts, "doc_id", benchmark, folder, minimum)


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns; empty and NULL texts stay."""
    texts = docs.select(text_digest(docs["text"]).alias("digest"), "text")
    found = _matches(texts, "digest", benchmark, folder, MINIMUM_COVERAGE).select(F.col("digest").alias("leaked_digest")).distinct()
    found = stage(found, folder, "leaked")
    return docs.join(found, text_digest(docs["text"]) == found["leaked_digest"], "left_anti")
