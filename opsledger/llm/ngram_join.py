"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

Every set is put in one global order, rare n-grams first. Two sets that are
similar enough must share an n-gram within a short prefix of that order, so only
prefixes are shuffled. Length, position and spread of the sets rule out most of
the remaining pairs; each pair left is compared exactly, once.

Documents with equal sets are one class and are never paired with each other. A
group of many near copies is joined by few links: each class is first compared
with a random neighbour per shared n-gram, then with the most linked classes of
other groups, as long as that joins groups. Only classes that are still apart
after that are paired in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.components import connected
from opsledger.llm.exact_dedup import text_digest
from opsledger.llm.staging import count_blocks, drop_staged, stage, summed_counts
from opsledger.llm.words import mix, shingle_sets

# Number of counters, as a power of two, that n-gram frequencies are kept in. N-grams
# that share a counter share its frequency, which changes only how rare they are taken for.
COUNTER_BITS = 20

# Counts of a set's n-grams per range of hashes, for the spread filter. Cut off at the
# most that a byte holds, which can only make two sets seem closer.
SPREAD_BITS = 5
MOST_SPREAD = 127

# The same counts in finer ranges of so many n-grams or more, which tell long texts apart too.
DETAIL_GRAMS = 8

# An n-gram in so many rows more than usual is dealt to this many tasks, not to one.
HOT_ROWS = 50_000
HOT_PARTS = 256

# Most linked classes per n-gram that the others are compared with at once.
CENTRAL = 8


def set_key(grams: np.ndarray) -> int:
    """A 64-bit identity of a set of hashes."""
    total = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(grams), len(grams)], np.uint64)
    return int(mix(mix(mix(total[:1]) + total[1:2]) + total[2:])[0].astype(np.int64))


def detailed_spread(grams: np.ndarray) -> bytes:
    """Counts of the n-grams per range of hashes; a power of two of ranges, in proportion to the set."""
    bits = (len(grams) // (2 * DETAIL_GRAMS)).bit_length()
    # In two steps, as no range may be a shift by 64.
    ranges = (grams >> np.uint64(1)) >> np.uint64(63 - bits)
    return np.minimum(np.bincount(ranges.astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """The least number of n-grams that stand in only one of two sets with these detailed spreads."""
    ranges = min(len(left), len(right))
    left, right = (np.frombuffer(side, np.uint8).reshape(ranges, -1).sum(axis=1, dtype=np.int64) for side in (left, right))
    return int(np.abs(left - right).sum())


def _profile(size: int):
    """Per document its set's size and key; per task the frequencies of n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        shift = np.uint64(64 - COUNTER_BITS)

        def rows(ids, digests, sizes, keys, spreads, details, blocks=(), values=()):
            free = [None] * len(blocks)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids or free, pa.int64()),
                    pa.array(digests or free, pa.binary()),
                    pa.array(sizes or free, pa.int64()),
                    pa.array(keys or free, pa.int64()),
                    pa.array(spreads or free, pa.list_(pa.int8())),
                    pa.array(details or free, pa.binary()),
                    pa.array(list(blocks) or [None] * len(ids), pa.int32()),
                    pa.array(list(values) or [None] * len(ids), pa.binary()),
                ],
                ["doc_id", "digest", "n_shingles", "node", "spread", "detail", "block", "counts"],
            )

        for batch in batches:
            ids, sizes, keys, spreads, details = batch["doc_id"].to_pylist(), [], [], [], []
            gathered, waiting = [], 0
            for grams in shingle_sets(batch["text"], size):
                sizes.append(len(grams))
                keys.append(set_key(grams) if len(grams) else None)
                spread = np.bincount(grams >> np.uint64(64 - SPREAD_BITS), minlength=1 << SPREAD_BITS)
                spreads.append(np.minimum(spread, MOST_SPREAD).astype(np.int8))
                details.append(detailed_spread(grams))
                gathered.append(grams)
                waiting += len(grams)
                if waiting > 1 << 20:
                    counts += np.bincount(np.concatenate(gathered) >> shift, minlength=len(counts))
                    gathered, waiting = [], 0
            if gathered:
                counts += np.bincount(np.concatenate(gathered) >> shift, minlength=len(counts))
            if ids:
                yield rows(ids, batch["digest"].to_pylist(), sizes, keys, spreads, details)
        numbers, values = zip(*count_blocks(counts))
        yield rows([], [], [], [], [], [], numbers, values)

    return run


def prefix_length(n: int | np.ndarray, percent: int):
    """How many of ``n`` ordered n-grams a similar set must share one of."""
    return n + percent * n // -100 + 1


def frequency_ranks(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each count among all distinct ones, and the first place of those that are hot."""
    values, ranks = np.unique(counts, return_inverse=True)
    return ranks.astype(np.uint32), int(np.searchsorted(values, 2 * counts.mean() + HOT_ROWS, "right"))


def _prefixes(size: int, percent: int, frequency: np.ndarray, hot: int):
    """The rarest n-grams of each set, once per set and task; ``part`` is 0 but for n-grams ranked ``hot`` or higher."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        shift, low = np.uint64(64 - COUNTER_BITS), np.uint64(COUNTER_BITS)
        for batch in batches:
            found: list[tuple[int, int, np.ndarray, np.ndarray]] = []
            for grams in shingle_sets(batch["text"], size):
                if not len(grams) or (key := set_key(grams)) in seen:
                    continue
                seen.add(key)
                ranks = frequency[grams >> shift].astype(np.uint64)
                order = np.argsort((ranks << (np.uint64(64) - low)) | (grams >> low), kind="stable")
                order = order[: prefix_length(len(grams), percent)]
                found.append((key, len(grams), grams[order], np.where(ranks[order] >= hot, 1 + key % HOT_PARTS, 0)))
            if found:
                lengths = np.array([len(grams) for _, _, grams, _ in found])
                place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "gram": pa.array(np.concatenate([grams for _, _, grams, _ in found]).view(np.int64)),
                        "node": pa.array(np.repeat(np.array([key for key, _, _, _ in found], np.int64), lengths)),
                        "n": pa.array(np.repeat(np.array([n for _, n, _, _ in found], np.int32), lengths)),
                        "pos": pa.array(place.astype(np.int32)),
                        "part": pa.array(np.concatenate([parts for _, _, _, parts in found]).astype(np.int16)),
                    }
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                keys, sets = [], []
                for grams in shingle_sets(batch["text"].slice(first, 500), size):
                    if len(grams):
                        keys.append(set_key(grams))
                        sets.append(grams.tobytes())
                yield pa.RecordBatch.from_pydict({"node": pa.array(keys, pa.int64()), "grams": pa.array(sets, pa.binary())})

    return run


def _close(percent: int):
    """Keep the pairs whose detailed spreads allow them to be similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = pa.compute.add(batch["left_n"], batch["right_n"]).to_pylist()
            details = zip(totals, batch["left_detail"].to_pylist(), batch["right_detail"].to_pylist())
            close = [
                (100 + percent) * (total - least_difference(left, right)) >= 2 * percent * total for total, left, right in details
            ]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return run


def _similar(percent: int):
    """Keep the pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left_grams"], batch["right_grams"]):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate((left, right))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _may_link(left: str, right: str, percent: int) -> Column:
    """Length, position and spread filters: False only for pairs that cannot be similar."""

    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}").cast("long")

    total = of(left, "n") + of(right, "n")
    # A pair passes at its first common n-gram, after which only the rest of each set can be shared.
    rest = F.least(of(left, "n") - of(left, "pos"), of(right, "n") - of(right, "pos"))
    apart = sum(
        F.abs(F.col(f"{left}.spread")[place].cast("int") - F.col(f"{right}.spread")[place]) for place in range(1 << SPREAD_BITS)
    )
    return (
        (100 * F.least(of(left, "n"), of(right, "n")) >= percent * F.greatest(of(left, "n"), of(right, "n")))
        & ((100 + percent) * rest >= percent * total)
        & ((100 + percent) * (total - apart) >= 2 * percent * total)
    )


def _with_partner(prefixes: DataFrame, percent: int) -> DataFrame:
    """Each set's n-grams once, of those that also stand in the prefix of another set of similar size; and hot ones."""
    by_size = Window.partitionBy("gram", "part").orderBy("n", "node")
    once = prefixes.withColumn("before", F.lag("node").over(by_size)).where("before is null or before <> node").drop("before")
    n, smaller, larger = F.col("n").cast("long"), F.col("smaller").cast("long"), F.col("larger").cast("long")
    # The next sets in order of size are the closest ones; if neither is close enough, none is.
    below = 100 * smaller >= percent * n
    above = (100 * n >= percent * larger) & ((100 + percent) * (n - F.col("pos")) >= percent * (n + larger))
    beside = once.select("*", F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"))
    return beside.where((F.col("part") > 0) | below | above).drop("smaller", "larger")


def _ordered(left: str, right: str) -> list[Column]:
    left, right = F.col(left), F.col(right)
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _linked_sets(docs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """For every row of ``doc_id, text, digest``: ``doc_id, digest, n_shingles, top``; linked rows have the same ``top``."""
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    kinds = "doc_id long, digest binary, n_shingles long, node long, spread array<tinyint>, detail binary, block int, counts binary"
    profile = stage(docs.mapInArrow(_profile(size), kinds), folder, "profile")
    counts = summed_counts(profile.where("block is not null"), 1 << COUNTER_BITS)
    profile = profile.where("block is null").select("doc_id", "digest", "n_shingles", "node", "spread", "detail")

    columns = "gram long, node long, n int, pos int, part short"
    prefixes = texts.mapInArrow(_prefixes(size, percent, *frequency_ranks(counts)), columns)
    shared = stage(_with_partner(prefixes, percent), folder, "shared")
    # Of these, the ones for which some pair passes the filters.
    carriers = profile.join(shared.select("node").distinct(), "node").groupBy("node")
    set_columns = [F.any_value(name).alias(name) for name in ("n_shingles", "spread", "detail")]
    carriers = stage(carriers.agg(*set_columns, F.min("doc_id").alias("carrier")), folder, "carriers")
    shared = shared.join(carriers.select("node", "spread"), "node")
    shared = stage(shared, folder, "filtered")
    drop_staged(spark, folder, "shared")
    # An n-gram is hot in all its rows or in none. With that column both sides are the same rows, which are shuffled once.
    partner = (F.col("x.gram") == F.col("y.gram")) & ((F.col("x.part") > 0) == (F.col("y.part") > 0))
    partner &= (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent)
    shared = stage(shared.alias("x").join(shared.alias("y"), partner, "left_semi"), folder, "candidates")
    drop_staged(spark, folder, "filtered")

    compared = carriers.join(shared.select("node").distinct(), "node").select("node", "carrier", "n_shingles", "detail")
    compared = stage(compared, folder, "compared")
    drop_staged(spark, folder, "carriers")

    def sets_of(pairs: DataFrame, step: str) -> DataFrame:
        # One row's text gives a class's set; a class whose rows all lack an id is found among the rows without one.
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        carriers = stage(compared.join(nodes, "node", "left_semi").select("carrier").distinct(), folder, f"carriers-{step}")
        carried = texts.join(carriers, texts["doc_id"].eqNullSafe(carriers["carrier"]), "left_semi")
        sets = stage(carried.mapInArrow(_sets(size), "node long, grams binary"), folder, f"sets-{step}")
        if sets.groupBy("node").count().where("count > 1").isEmpty():
            return sets
        # Rows that repeat an id, or lack one, bring the same set several times.
        return stage(sets.dropDuplicates(["node"]), folder, f"distinct-sets-{step}")

    def similar(pairs: DataFrame, step: str) -> DataFrame:
        # Most pairs are told apart by their spreads; only the sets of the others are moved.
        if pairs.isEmpty():
            return pairs
        for end, side in (("a", "left"), ("b", "right")):
            known = compared.select(F.col("node").alias(end), F.col("n_shingles").alias(f"{side}_n"), F.col("detail").alias(f"{side}_detail"))
            pairs = pairs.join(known, end)
        pairs = stage(pairs.mapInArrow(_close(percent), "a long, b long"), folder, f"close-{step}")
        if pairs.isEmpty():
            return pairs
        sets = sets_of(pairs, step)
        left = sets.join(pairs.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
        right = sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
        left = left.select(F.col("node").alias("a"), F.col("grams").alias("left_grams"))
        right = right.select(F.col("node").alias("b"), F.col("grams").alias("right_grams"))
        found = pairs.join(left, "a").join(right, "b").select("a", "b", "left_grams", "right_grams")
        found = stage(found.mapInArrow(_similar(percent), "a long, b long"), folder, f"links-{step}")
        drop_staged(spark, folder, f"sets-{step}", f"distinct-sets-{step}")
        return found

    # Each class against a random neighbour per shared n-gram.
    order = Window.partitionBy("gram", "part").orderBy(F.xxhash64("node", "gram"), "node")
    near = shared.select(F.struct("node", "n", "pos", "spread").alias("x"), "gram", "node", "part")
    near = near.select("x", F.lag("x").over(order).alias("y")).where(F.col("y").isNotNull() & _may_link("x", "y", percent))
    tested = stage(near.select(*_ordered("x.node", "y.node")).distinct(), folder, "pairs-near")
    found = links = similar(tested, "near")
    labels = connected(found, f"{folder}/groups-near")

    def grouped() -> DataFrame:
        named = shared.join(labels.select(F.col("a").alias("node"), F.col("b").alias("top")), "node", "left")
        return named.withColumn("top", F.coalesce("top", "node"))

    # In a group of near copies, the most linked ones are close to nearly all others.
    for step in count(1):
        if found.isEmpty():
            break
        if step > 1:
            links, labels = links.unionByName(found), connected(labels.unionByName(found), f"{folder}/groups-{step - 1}")
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
        named = stage(grouped(), folder, f"grouped-{step}")
        first = Window.partitionBy("gram").orderBy(F.desc("links"), "node")
        central = named.join(degrees, "node").withColumn("place", F.row_number().over(first)).where(F.col("place") <= CENTRAL)
        apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.top") != F.col("y.top")) & _may_link("x", "y", percent)
        pairs = named.alias("x").join(central.alias("y"), apart).select(*_ordered("x.node", "y.node")).distinct()
        pairs = stage(pairs.join(tested, ["a", "b"], "left_anti"), folder, f"pairs-{step}")
        drop_staged(spark, folder, f"grouped-{step}")
        tested, found = tested.unionByName(pairs), similar(pairs, str(step))

    # All pairs of groups that are still apart.
    tops = grouped()
    several = tops.groupBy("gram").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low <> high")
    named = stage(tops.join(several.select("gram"), "gram", "left_semi"), folder, "apart")
    drop_staged(spark, folder, "candidates")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.top") != F.col("y.top"))
    rest = named.alias("x").join(named.alias("y"), apart & _may_link("x", "y", percent))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    found = similar(stage(rest.join(tested, ["a", "b"], "left_anti"), folder, "pairs-rest"), "rest")
    if not found.isEmpty():
        labels = connected(labels.unionByName(found), f"{folder}/groups-rest")

    tops = profile.join(labels.select(F.col("a").alias("node"), "b"), "node", "left")
    tops = stage(tops.select("doc_id", "digest", "n_shingles", F.coalesce("b", "node").alias("top")), folder, "tops")
    drop_staged(spark, folder, "profile", "compared", "apart")
    return tops


def similar_groups(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """For every row, its group of near-duplicates: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable by links. A text without words, or NULL, has an empty set
    and no links. Rows that repeat a ``doc_id`` are compared by their own texts.
    """
    tops = _linked_sets(docs.select("doc_id", "text", F.lit(None).cast("binary").alias("digest")), folder, size, percent)
    lowest = tops.where("top is not null").groupBy("top").agg(F.min("doc_id").alias("lowest"))
    return tops.join(lowest, "top", "left").select(
        "doc_id", "n_shingles", F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row with the smallest ``doc_id`` stays.

    A NULL id stays only if its group has no other. Rows are told apart by id and text.
    """
    tops = _linked_sets(docs.select("doc_id", "text", text_digest(docs["text"]).alias("digest")), folder, size, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    rows = tops.where("top is not null").select("top", row.alias("row"))
    rows = rows.join(rows.groupBy("top").agg(F.min("row").alias("first")), "top")
    rows = rows.groupBy("row", (F.col("row") == F.col("first")).alias("stays")).count().where("not stays or count > 1")
    rows = stage(rows.select(F.col("row.doc_id").alias("known_id"), F.col("row.digest").alias("known_digest"), "stays"), folder, "dropped")
    same = docs["doc_id"].eqNullSafe(rows["known_id"]) & (text_digest(docs["text"]) == rows["known_digest"])
    kept, repeated = docs.join(rows, same, "left_anti"), rows.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
