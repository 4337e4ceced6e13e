"""Fingerprint groups against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from conftest import data_dir
from sensorflow.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    found = WORD.findall((text or "").translate(UPPER))
    runs = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """The least connected value of each, by comparing all pairs."""
    reach = {v: v for v in values}

    def top(v):
        while reach[v] != v:
            v = reach[v]
        return v
    for a, b in itertools.combinations(sorted(values), 2):
        if (a ^ b).bit_count() <= 4:
            one, other = top(a), top(b)
            reach[max(one, other)] = min(one, other)
    return {v: top(v) for v in values}


def check(docs, rows):
    found = {tuple(r) for r in simhash.similar_documents(docs).select("doc_id", "fingerprint", "component_id").collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    of = components({p for _, p in prints})
    least = {}
    for i, p in prints:
        if i is not None:
            least[of[p]] = min(i, least.get(of[p], i))
    assert found == {(i, f"{p:016x}", least.get(of[p])) for i, p in prints}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(9)
    words = [f"W{i}" for i in range(40)] + ["É", "é", "K"]
    base = [rng.choices(words, k=rng.randrange(1, 120)) for _ in range(60)]
    near = [b[:-1] + ["end"] for b in base] + [["start", *b] for b in base[:30]]
    texts = [None, "", " \n", "a", "A", *map(" ".join, base + near), "\tone  two\r\nthree\x0bfour five ", " ".join(words * 400)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, "a"), (3, texts[9]), (3, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("clash")).repartition(3)
    check(docs, rows)


def test_no_documents(spark):
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_a_probe_meets_every_linked_fingerprint(segments):
    cuts = simhash.probes(segments)
    rng = random.Random(4)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        assert any((a ^ b) >> start & (1 << width) - 1 == flips for start, width, flips in cuts)


@pytest.mark.parametrize("part_rows", [4096, 8])
def test_frequent_segments_lose_no_link(spark, part_rows):
    rng = random.Random(2)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64) & ~0x3FFFFF | 77
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    values |= {rng.getrandbits(42) << 22 | 77 for _ in range(80)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    found = dict(tuple(r) for r in simhash.linked_fingerprints(prints, part_rows=part_rows).collect())
    groups = {}
    for v, c in components(values).items():
        groups.setdefault(c, set()).add(signed(v))
    assert found == {v: min(g) for g in groups.values() for v in g if v != min(g)}
