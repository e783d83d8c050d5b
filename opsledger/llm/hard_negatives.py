"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Every vector keeps the mean and the deviation of each of its segments. For two
segments of n components, n * (mean * mean +- deviation * deviation) bounds their
inner product, so sums over segments bound a score from both sides. Bounds are
taken over few long segments first, then over shorter ones; only pairs that could
still count are scored exactly.

Anchors meet all rows in cells: a block of anchors and a lane of rows, both of
bounded size. Each cell keeps the best few rows per anchor, and the best of all
lanes follow from those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

# Components become whole numbers of at most this size: exact in single precision, and their scores in double precision.
LARGEST_COMPONENT = 1 << 22

# Numbers of segments, in the order in which bounds are refined.
SEGMENTS = (4, 16, 32)

# Most vectors in a packed block, in a lane of blocks, and most anchors in a block.
BLOCK_ROWS = 16_384
LANE_ROWS = 65_536
ANCHOR_ROWS = 16_384

# Anchors and rows that are scored at once in a cell.
TILE_ANCHORS = 128
TILE_ROWS = 4_096

NO_ID = np.iinfo(np.int64).max
PACKED = "ids binary, labels binary, vectors binary, summaries binary"
ANCHOR_PACKED = f"{PACKED}, floors binary, ceilings binary"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``vector`` times ``scale``, rounded down; NULL if a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = float(LARGEST_COMPONENT)
    scaled = F.transform(
        vector, lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * scale).cast("double")))
    )
    return F.when(finite, scaled)


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means and deviations of the shortest segments: one row per vector."""
    parts = vectors.reshape(len(vectors), SEGMENTS[-1], -1)
    return np.concatenate((parts.mean(axis=2), parts.std(axis=2)), axis=1)


def coarser(summary: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` longer segments, from those of the shortest ones."""
    count = SEGMENTS[-1]
    means = summary[:, :count].reshape(len(summary), segments, -1)
    squares = means**2 + summary[:, count:].reshape(means.shape) ** 2
    mean = means.mean(axis=2)
    return np.concatenate((mean, np.sqrt(np.maximum(squares.mean(axis=2) - mean**2, 0))), axis=1)


def _pack(width: int, most: int):
    """Pack a task's vectors into blocks, each in the order of ids."""

    def block(ids, labels, vectors, limits) -> dict:
        order = np.argsort(ids, kind="stable")
        vectors = vectors[order]
        packed = {"ids": ids[order], "labels": labels[order]}
        packed |= {"vectors": vectors.astype(np.float32), "summaries": summaries(vectors).astype(np.float32)}
        packed |= {name: values[order] for name, values in limits.items()}
        return {name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0

        def drain() -> pa.RecordBatch:
            ids, labels, vectors, *limits = (np.concatenate(parts) for parts in zip(*waiting))
            waiting.clear()
            return pa.RecordBatch.from_pydict(block(ids, labels, vectors, dict(zip(("floors", "ceilings"), limits))))

        for batch in batches:
            for first in range(0, batch.num_rows, most):
                part = batch.slice(first, most)
                if size + part.num_rows > most:
                    yield drain()
                    size = 0
                lists = part["vector"]
                vectors = np.zeros((part.num_rows, width))
                lengths = np.diff(lists.offsets.to_numpy())
                rows = np.repeat(np.arange(part.num_rows), lengths)
                vectors[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
                columns = [part["id"].to_numpy(), part["label"].to_numpy(), vectors]
                for name in ("floors", "ceilings"):
                    if name in part.schema.names:
                        columns.append(part[name].flatten().to_numpy().reshape(part.num_rows, -1))
                waiting.append(tuple(columns))
                size += part.num_rows
        if waiting:
            yield drain()

    return run


class _Side:
    """One side of a cell: ids, labels, vectors, and the summaries of each refinement."""

    def __init__(self, table: pa.Table, width: int, places: int = 0):
        def joined(name: str, kind=np.float64) -> np.ndarray:
            return np.concatenate([np.frombuffer(value.as_buffer(), kind) for value in table[name]])

        self.ids, self.labels = joined("ids", np.int64), joined("labels", np.int64)
        self.vectors = joined("vectors", np.float32).astype(np.float64).reshape(-1, width)
        self.longest = np.sqrt((self.vectors**2).sum(axis=1).max())
        summary = joined("summaries", np.float32).astype(np.float64).reshape(len(self.ids), -1)
        self.levels = [coarser(summary, segments) for segments in SEGMENTS]
        if places:
            self.floors, self.ceilings = joined("floors").reshape(-1, places), joined("ceilings").reshape(-1, places)


def _best_rows(keep: int, width: int, places: int, same_label: bool):
    """For a cell, the ``keep`` best rows of every anchor and of each of its ``places`` ranges of scores."""
    signs = [np.concatenate((np.ones(segments), -np.ones(segments))) for segments in SEGMENTS]

    def possible(anchors: _Side, a: np.ndarray, rows: _Side, r: slice, least: np.ndarray, most: np.ndarray) -> tuple:
        """The rows of a tile that some anchor may take, and for which anchors."""
        wanted = (anchors.labels[a, None] == rows.labels[None, r]) == same_label
        left_over = np.flatnonzero(wanted.any(axis=0))
        wanted = wanted[:, left_over]
        # Summaries are kept in single precision; this is well above what that can change in a bound.
        room = 1e-6 * anchors.longest * rows.longest
        for level, segments in enumerate(SEGMENTS):
            left, right = anchors.levels[level][a] * (width / segments), rows.levels[level][r][left_over]
            wanted &= left @ right.T >= least[:, None] - room
            if not same_label:
                wanted &= (left * signs[level]) @ right.T <= most[:, None] + room
            alive = wanted.any(axis=0)
            left_over, wanted = left_over[alive], wanted[:, alive]
        return left_over, wanted

    def run(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "place": [], "row_id": [], "score": []}
        if anchor_table.num_rows and row_table.num_rows:
            anchors, rows = _Side(anchor_table, width, 0 if same_label else places), _Side(row_table, width)
            for first in range(0, len(anchors.ids), TILE_ANCHORS):
                a = np.arange(first, min(first + TILE_ANCHORS, len(anchors.ids)))
                scores = np.full((len(a), places, keep), -np.inf)
                ids = np.full(scores.shape, NO_ID)
                low = np.full((len(a), places), -np.inf) if same_label else anchors.floors[a]
                high = np.full((len(a), places), np.inf) if same_label else anchors.ceilings[a]
                for start in range(0, len(rows.ids), TILE_ROWS):
                    r = slice(start, start + TILE_ROWS)
                    # A row must reach the last place held so far; equal scores can still win by their id.
                    least = np.maximum(low, scores[:, :, -1]).min(axis=1)
                    left_over, wanted = possible(anchors, a, rows, r, least, high.max(axis=1))
                    if not len(left_over):
                        continue
                    row_ids = rows.ids[r][left_over]
                    exact = anchors.vectors[a] @ rows.vectors[r][left_over].T
                    exact = np.where(wanted & (row_ids[None] != anchors.ids[a, None]), exact, -np.inf)
                    for place in range(places):
                        fits = np.where((exact >= low[:, place, None]) & (exact <= high[:, place, None]), exact, -np.inf)
                        _merge(scores[:, place], ids[:, place], fits, row_ids)
                anchor, place, _ = held = np.nonzero(np.isfinite(scores))
                found["anchor_id"].append(anchors.ids[a][anchor])
                found["place"].append(place)
                found["row_id"].append(ids[held])
                found["score"].append(scores[held].astype(np.int64))
        columns = {name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in found.items()}
        return pa.Table.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    return run


def _merge(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, row_ids: np.ndarray) -> None:
    """Put the best of ``fits`` among the held ``scores`` and ``ids``, in place; ties go to smaller ids."""
    keep = scores.shape[1]
    last = min(keep, fits.shape[1])
    # Everything at or above the last score that can be held, ties included.
    limit = np.maximum(-np.partition(-fits, last - 1, axis=1)[:, last - 1], scores[:, -1])
    anchor, row = np.nonzero((fits >= limit[:, None]) & np.isfinite(fits))
    if not len(anchor):
        return
    changed = np.unique(anchor)
    held = np.repeat(changed, keep)
    all_anchors = np.concatenate((held, anchor))
    all_scores = np.concatenate((scores[changed].ravel(), fits[anchor, row]))
    all_ids = np.concatenate((ids[changed].ravel(), row_ids[row]))
    order = np.lexsort((all_ids, -all_scores, all_anchors))
    all_anchors = all_anchors[order]
    rank = np.arange(len(order)) - np.searchsorted(all_anchors, all_anchors)
    top = rank < keep
    scores[all_anchors[top], rank[top]] = all_scores[order][top]
    ids[all_anchors[top], rank[top]] = all_ids[order][top]


def _best_in_cells(anchors: DataFrame, blocks: int, rows: DataFrame, n_rows: int, search) -> DataFrame:
    """Bring every block of anchors together with every lane of row blocks, and search each cell."""
    lanes = max(1, math.ceil(n_rows / LANE_ROWS))
    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    left = anchors.select("*", lane)
    right = rows.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")).select("*", block)
    cells = left.groupBy("block", "lane").cogroup(right.groupBy("block", "lane"))
    return cells.applyInArrow(search, "anchor_id long, place long, row_id long, score long")


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` rows per anchor and place over all lanes, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    folder: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``vec_id, embedding, label``; anchors are the rows for which
    ``is_anchor`` holds. A score is the inner product of vectors whose components
    were multiplied by ``scale`` and rounded down (and limited to +-2^22). An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores. The negatives of a positive are the ``negatives`` best rows of other
    labels that score between ``least_percent`` and ``most_percent`` of it. Ties go to
    smaller ids, and fewer rows come back where fewer fit.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a NULL id, label, vector or component, or with one
    that is not finite, take no part. Missing components of shorter vectors count as
    zero. Of rows that repeat an id, the one with the smallest label and vector counts.
    An empty table gives an empty result.
    """
    vector = whole_numbers(F.col("embedding"), scale)
    label = F.col("label").cast("long")
    valid = vectors.select(F.col("vec_id").alias("id"), F.struct(label.alias("label"), vector.alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
    valid = valid.where("id is not null and row.label is not null and row.vector is not null")
    valid = stage(valid.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), folder, "vectors")
    sizes = valid.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    n_rows, n_anchors, longest = sizes[0], sizes[1], sizes[2] or 1
    width = SEGMENTS[-1] * math.ceil(max(1, longest) / SEGMENTS[-1])
    rows = stage(valid.select("id", "label", "vector").mapInArrow(_pack(width, BLOCK_ROWS), PACKED), folder, "blocks")

    # As many anchor blocks as keep the cluster busy, and more where their size would pass its bound.
    cores = valid.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n_anchors / ANCHOR_ROWS), min(cores, math.ceil(n_anchors / TILE_ANCHORS)))
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    anchors = valid.where("is_anchor").select("id", "label", "vector", number)

    def packed(chosen: DataFrame, schema: str, name: str) -> DataFrame:
        def pack(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = None

            def without_block():
                nonlocal block
                for batch in table:
                    if batch.num_rows:
                        block = batch["block"][0].as_py()
                        yield batch.drop_columns(["block"])

            for batch in _pack(width, BLOCK_ROWS)(without_block()):
                yield batch.append_column("block", pa.array([block] * batch.num_rows, pa.int32()))

        return stage(chosen.groupBy("block").applyInArrow(pack, f"{schema}, block int"), folder, name)

    search = _best_rows(positives, width, 1, same_label=True)
    found = _best_in_cells(packed(anchors, PACKED, "anchors"), blocks, rows, n_rows, search)
    pairs = stage(_ranked(found, positives), folder, "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    )

    # The range of scores that each positive leaves; unused places take nothing.
    ranges = pairs.groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores")
    )
    places = F.lit(list(range(positives)))

    def limits(percent: int, unused: float) -> Column:
        return F.transform(places, lambda place: F.coalesce(F.col("scores")[place] * percent / F.lit(100.0), F.lit(unused)))

    with_ranges = anchors.join(ranges, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", limits(least_percent, math.inf).alias("floors"), limits(most_percent, -math.inf).alias("ceilings"), "block"
    )
    search = _best_rows(negatives, width, positives, same_label=False)
    found = _best_in_cells(packed(with_ranges, ANCHOR_PACKED, "anchors-with-ranges"), blocks, rows, n_rows, search)
    ranked = _ranked(found, negatives).withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
    return ranked.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
