"""Hard negatives against scores of all pairs; vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sensorflow.llm import negatives
from sensorflow.llm.nearest import whole_numbers


def expected(rows, is_anchor):
    """Negatives of (id, label, vector) rows, every score worked out."""
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and v]
    out = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(v, w)), i, l) for i, l, w in rows if i != anchor and len(w) == len(v))
        for ps, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, l in scored if l != label and 30 * -ps <= 100 * -s <= 90 * -ps][:10]
            out += [(anchor, positive, rank + 1, i, -ps, s) for rank, (i, s) in enumerate(near)]
    return sorted(out)


def mined(rows, anchors):
    return sorted(tuple(r) for r in negatives.hard_negatives(rows, anchors).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


@pytest.mark.parametrize("sent", [64 << 20, 2000])
def test_negatives_equal_all_pairs(spark, monkeypatch, sent):
    rng = random.Random(1)
    monkeypatch.setattr(negatives, "SENT_BYTES", sent)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    centres = [[rng.randrange(-9, 30) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [float(x + rng.randrange(-4, 5)) for x in centres[i % 5]]) for i in range(300)]
    rows += [(300 + i, rng.randrange(3), rows[7][2]) for i in range(40)]  # ties
    rows += [(400, None, rows[0][2]), (410, 1, None), (420, 1, []), (430, 1, [1.0, 2.0]), (431, 2, [1.0, 1.0]),
             (432, 1, [3.0, 1.0]), (440, 9, rows[0][2]), (450, 1, [0.0] * 6), ((1 << 60) + 1, 1, rows[3][2])]
    frame = spark.createDataFrame(rows, "id long, label long, v array<double>").withColumn("score", F.lit(1)).repartition(4)
    assert mined(frame, frame.where("id % 10 = 0")) == expected(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "id long, label long, v array<double>")
    assert mined(nothing, nothing) == []


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(3).normal(size=(40, 5))
    order, parent, length = negatives.spanning_tree(points)
    place = {p: i for i, p in enumerate(order)}
    assert sorted(place) == list(range(40)) and all(place[parent[p]] < place[p] for p in order[1:])
    edges = sorted((math.dist(points[a], points[b]), a, b) for a in range(40) for b in range(a))
    group, total = list(range(40)), 0.0
    for d, a, b in edges:
        if group[a] != group[b]:
            total += d
            group = [group[a] if g == group[b] else g for g in group]
    assert math.isclose(total, length.sum())


def test_whole_table(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole_numbers(F.col("embedding")).alias("v"))
    found = mined(rows, rows.where("id % 50 = 0"))
    assert found and found == expected([tuple(r) for r in rows.collect()], lambda i: i % 50 == 0)
