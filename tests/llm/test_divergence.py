"""Source divergence against a count of everything in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from sensorflow.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """Ranked gaps of (lang, source, text) rows, every pair and term worked out one by one."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate(UPPER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        others = {s: c for (l, s), c in counts.items() if l == lang}
        everywhere = sum(others.values(), Counter())

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // q

        p, q = shares(own), shares(everywhere)
        of = {s: shares(c) for s, c in others.items() if s != source}
        pairs = [(-sum(gap(p[t], r[t]) for t in kept), s) for s, r in of.items()]
        terms = [(-gap(p[t], q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def gaps(spark, rows, **kind):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumnRenamed("x", "term")
    found = [tuple(r) for r in divergence.source_gaps(docs.repartition(3), **kind).select(
        "lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_gaps_equal_a_full_count(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["The", "the", "É", "é", "naïve", "x1y", "don't", "世界", "K", "a\x00b", "a b", *(f"w{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(60))]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "hot", "hot", "hot", None]),
             "".join(w + rng.choice([" ", "\n", " - ", "9"]) for w in rng.choices(vocabulary, k=rng.randrange(40)))) for _ in range(150)]
    rows += [("en", "empty", ""), ("en", "null", None), ("de", "one", "alone"), ("de", "two", None), ("", "", " "), *rows[:9]]
    assert gaps(spark, rows) == expected(rows)
    monkeypatch.setattr(divergence, "_PAIRS_AT_ONCE", 5)
    batch = divergence.pa.RecordBatch.from_pydict({"term": ["a", "b"], "sources": [["x", "y"], ["x"]], "counts": [[4, 1], [2]]})
    parts = divergence.pa.Table.from_batches(divergence._language_gaps("en", batch, {"x": 6, "y": 1, "z": 0}, 2))
    whole = parts.group_by(["source", "item", "part"]).aggregate([("value", "sum")]).to_pylist()
    monkeypatch.undo()
    again = divergence.pa.Table.from_batches(divergence._language_gaps("en", batch, {"x": 6, "y": 1, "z": 0}, 2))
    assert sorted(map(str, whole)) == sorted(map(str, again.group_by(["source", "item", "part"]).aggregate([("value", "sum")]).to_pylist()))


def test_no_documents_have_no_gaps(spark):
    assert gaps(spark, []) == set()


def test_counts_beyond_32_bits_stay_exact():
    for count, total in ((0, 1), (10**12, 3 * 10**12 + 7), (9 * 10**14, 9 * 10**14 + 5)):
        assert int(divergence.share(count, total)) == 1 + 10**9 * (count + 1) // total


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet")).select("lang", "source", "text")
    found = divergence.source_divergence(spark, data_dir(folder))
    assert {tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()} == expected(
        [tuple(r) for r in docs.collect()])
