"""Hard negatives for contrastive training, by bounds along a spanning tree of the anchors.

A hard negative of an anchor and one of its positives has another label and a
score in a window below the positive's score.  The steps:

1. Every anchor meets the rows of its own label and gets its best positives,
   whose scores set its windows.
2. Anchors are packed in blocks, each with a minimum spanning tree over their
   distances.  A block of rows is scored in full only for the tree's root.
   Further on, the score of a row lies within the parent's score plus or minus
   the edge's length times the row's norm, and only rows whose bounds overlap a
   window are scored again.
3. Every block of rows passes on a few negatives for each positive, which are
   then ranked.

Rows stay where they are; blocks of anchors are sent to them, so many at a time
as a check of their size allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.components import saved

BLOCK_ROWS = 4096
ANCHOR_ROWS = 256
#: Bytes of anchors that are sent to all rows at a time.
SENT_BYTES = 64 << 20

_BLOCK = "size int, label long, ids array<long>, labels array<long>, data array<double>"


def _blocks(rows: DataFrame, most: int, by_label: bool) -> DataFrame:
    """Pack rows (``id``, ``label``, ``v``) into blocks of equally long vectors, and of one label if asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            size = pc.list_value_length(batch.column(2)).to_numpy()
            kind = np.unique(np.stack([size, label if by_label else 0 * label]), axis=1, return_inverse=True)[1].ravel()
            order = np.argsort(kind, kind="stable")
            cuts = np.searchsorted(kind[order], np.arange(kind.max(initial=-1) + 2))
            for start, end in zip(cuts[:-1], cuts[1:]):
                for at in range(start, end, most):
                    part = batch.take(pa.array(order[at:min(at + most, end)]))
                    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size[order[at]]], pa.int32()), part.column(1)[:1] if by_label else pa.nulls(1, pa.int64()),
                         whole(part.column(0)), whole(part.column(1)), whole(part.column(2).flatten())],
                        ["size", "label", "ids", "labels", "data"])

    return rows.select("id", "label", "v").mapInArrow(run, _BLOCK)


def _beside(blocks: DataFrame, anchors: DataFrame, on: list[str]) -> DataFrame:
    """Blocks of rows with all blocks of anchors that equal them in ``on``."""
    held = anchors.agg(F.sum(F.size("a_data"))).first()[0] or 0
    shares = 1 + 8 * held // SENT_BYTES
    met = None
    for share in range(shares):
        sent = F.broadcast(anchors.where(F.pmod(F.xxhash64("a_ids"), F.lit(shares)) == share))
        part = blocks.join(sent, on)
        met = part if met is None else met.union(part)
    return met


def _numbers(batch: pa.RecordBatch, row: int, *names: str) -> list[np.ndarray]:
    return [batch.column(n)[row].values.to_numpy(zero_copy_only=False) for n in names]


def positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label: ``anchor``, ``place`` from 1, ``positive``, ``score``."""
    asked = _blocks(anchors, ANCHOR_ROWS, True).select(
        "size", "label", F.col("ids").alias("a_ids"), F.col("data").alias("a_data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, data, a_ids, a_data = _numbers(batch, row, "ids", "data", "a_ids", "a_data")
                scores = a_data.reshape(len(a_ids), -1) @ data.reshape(len(ids), -1).T
                scores[a_ids[:, None] == ids[None, :]] = -np.inf
                most = min(k, len(ids))
                least = -np.partition(-scores, most - 1, axis=1)[:, most - 1:most]
                at, place = np.nonzero((scores >= least) & np.isfinite(scores))
                order = np.lexsort((ids[place], -scores[at, place], at))
                at, place = at[order], place[order]
                best = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, place = at[best], place[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a_ids[at]), pa.array(ids[place]), pa.array(scores[at, place].astype(np.int64))],
                    ["anchor", "positive", "score"])

    ranked = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive")
    return (_beside(_blocks(rows, BLOCK_ROWS, True), saved(asked, "anchors"), ["size", "label"])
            .mapInArrow(run, "anchor long, positive long, score long")
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k))


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree: the points in an order with parents first, each point's parent and distance to it."""
    n = len(points)
    parent, order = np.zeros(n, np.int64), np.zeros(n, np.int64)
    length = np.linalg.norm(points - points[0], axis=1)
    outside = np.arange(n) > 0
    for i in range(1, n):
        order[i] = new = np.argmin(np.where(outside, length, np.inf))
        outside[new] = False
        distance = np.linalg.norm(points - points[new], axis=1)
        nearer = outside & (distance < length)
        parent[nearer], length[nearer] = new, distance[nearer]
    return order, parent, length


def _trees(anchors: DataFrame, k: int) -> DataFrame:
    """Blocks of anchors with their spanning tree and the ``k`` scores of their positives, missing ones as -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                same = same[np.argsort(batch.column(1).to_numpy()[same], kind="stable")]
                for at in range(0, len(same), ANCHOR_ROWS):
                    part = batch.take(pa.array(same[at:at + ANCHOR_ROWS]))
                    data = part.column(2).flatten().to_numpy(zero_copy_only=False)
                    tree = spanning_tree(data.reshape(part.num_rows, -1))
                    lists = [part.column(0), part.column(1), data, part.column(3).flatten(), *tree]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
                                                         for x in lists)],
                        ["size", "a_ids", "a_labels", "a_data", "windows", "order", "parent", "length"])

    scores = F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), F.lit(k) - F.size("scores")))
    return anchors.select("id", "label", "v", scores).mapInArrow(
        run, "size int, a_ids array<long>, a_labels array<long>, a_data array<double>, windows array<long>, "
             "order array<long>, parent array<long>, length array<double>")


def _in_window(low: int, high: int, positive: int) -> tuple[int, int]:
    """Least and greatest whole score from ``low`` to ``high`` percent of a positive's score."""
    return -(-low * positive // 100), high * positive // 100


def hard_negatives(rows: DataFrame, anchors: DataFrame, k_positives: int = 5, k_negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive the best rows of other labels with ``low`` to ``high`` percent of its score.

    Both tables have ``id`` long, ``label`` long and ``v`` array<double> of whole
    numbers; an anchor's positives are its ``k_positives`` best other rows of its
    label, and ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive with a negative score has no negatives.  Rows
    without id, label or vector take no part, and vectors are only compared with
    those of equal length.  Rows that repeat an id count one by one, but of
    those of an anchor only the smallest is the anchor.
    """
    usable = lambda t: t.select("id", "label", "v").where(
        "id is not null and label is not null and v is not null and size(v) > 0")
    rows = usable(rows)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("of")).select("id", "of.label", "of.v")
    found = saved(positives(rows, anchors, k_positives), "positives")
    windows = found.groupBy("anchor").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda x: x["score"]).alias("scores"))
    trees = saved(_trees(anchors.join(windows, F.col("id") == F.col("anchor")), k_positives), "anchor-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield mine(*_numbers(batch, row, "ids", "labels", "data", "a_ids", "a_labels", "a_data",
                                     "windows", "order", "parent", "length"))

    def mine(ids, labels, data, a_ids, a_labels, a_data, windows, order, parent, length) -> pa.RecordBatch:
        data, a_data, windows = data.reshape(len(ids), -1), a_data.reshape(len(a_ids), -1), windows.reshape(len(a_ids), -1)
        norm = np.linalg.norm(data, axis=1)
        least, most, out = np.empty((len(a_ids), len(ids))), np.empty((len(a_ids), len(ids))), [[], [], [], []]
        for i, anchor in enumerate(order):
            bounds = [(place, *_in_window(low, high, int(p))) for place, p in enumerate(windows[anchor]) if p >= 0]
            if i:
                reach = length[anchor] * norm
                least[anchor], most[anchor] = least[parent[anchor]] - reach, most[parent[anchor]] + reach
                again = np.zeros(len(ids), bool)
                if bounds:  # scores are whole, so half a point makes up for rounded square roots
                    again = ((labels != a_labels[anchor]) & (most[anchor] > min(b[1] for b in bounds) - 0.5)
                             & (least[anchor] < max(b[2] for b in bounds) + 0.5))
            else:
                again = np.ones(len(ids), bool)
            scores = data[again] @ a_data[anchor]
            least[anchor, again] = most[anchor, again] = scores
            other = labels[again] != a_labels[anchor]
            scores, candidates = scores[other], ids[again][other]
            best = np.lexsort((candidates, -scores))
            scores, candidates = scores[best], candidates[best]
            for place, bottom, top in bounds:
                first = np.searchsorted(-scores, -top)
                end = max(first, min(first + k_negatives, np.searchsorted(-scores, -bottom, "right")))
                found_here = (np.full(end - first, a_ids[anchor]), np.full(end - first, place + 1),
                              candidates[first:end], scores[first:end])
                for column, values in zip(out, found_here):
                    column.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *column]).astype(np.int64)) for column in out],
                                          ["anchor", "place", "negative_id", "negative_score"])

    ranked = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    mined = (_beside(_blocks(rows, BLOCK_ROWS, False).drop("label"), trees, ["size"])
             .mapInArrow(run, "anchor long, place long, negative_id long, negative_score long")
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k_negatives))
    return mined.join(found, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id",
        F.col("score").alias("positive_score"), "negative_score")
