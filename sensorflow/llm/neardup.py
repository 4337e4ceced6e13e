"""Near-duplicate documents by min-hash signatures posted in an inverted table.

A document is the set of its distinct word pairs; two are linked if their sets
overlap by ``SIMILAR`` percent or more.  The steps:

1. Documents with equal sets form a class, known by its smallest id.
2. Every class has ``COORDINATES`` min-hash values, its coordinate-value pairs.  A
   linked pair of classes agrees in at least ``MATCHES`` of them but for about one
   in 100,000.  With the pairs in one order for all classes, rarest first, two
   such classes share one of their first ``PREFIX``.  So a class is posted under
   this prefix only, and what lies behind it is skipped.
3. Classes that meet under a posted pair have their collisions counted over all
   coordinates, on one byte of each value, which never counts too few.  Those
   with ``MATCHES`` or more make up clusters (see :mod:`sensorflow.llm.meeting`).
4. Within clusters links are decided on the full sets, in blocks of bounded
   size.  In a cluster of many blocks, each block is first compared with itself
   and the cluster's smallest document; only what is not yet connected to that
   one is then compared with all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import words
from sensorflow.llm.components import connected_components, saved
from sensorflow.llm.meeting import connected_where_near
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.settings import BROADCAST_MAX_ROWS

SIMILAR = 80
COORDINATES = 32
MATCHES = 15
PREFIX = COORDINATES - MATCHES + 1
#: A pair found in more classes than this is posted behind rarer ones.
FREQUENT = 32
_BYTES = [f"bytes_{i}" for i in range(COORDINATES // 8)]
BLOCK_DOCS = 512

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    0, 2**63, size=(COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_COLUMN = np.arange(COORDINATES, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int = 2) -> Iterator[np.ndarray]:
    """Each text's sorted distinct runs of ``size`` words, hashed; a shorter text is one run, an empty one none."""
    hashes, first = words.word_hashes(texts)
    runs = hashes[:max(0, len(hashes) - size + 1)].copy()
    for step in range(1, size):
        runs = words.combine(runs, hashes[step:len(hashes) - size + 1 + step])
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= size:
            own = np.sort(runs[start:end - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            whole = np.full(int(end > start), end - start, np.uint64)
            for word in hashes[start:end]:
                whole = words.combine(whole, word[None])
            yield whole


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate-value pairs of a set: per coordinate the least of its shingles' values."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, at:at + 4096] * _FACTORS).min(1))
    return ((words.mix(least) & np.uint64(0xFFFFFFFFFFFFFFE0)) | _COLUMN).view(np.int64)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, two checksums of its set and its signature ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                counts, sums, others, keys = [], [], [], []
                for own in shingle_sets(part.column(1), size):
                    counts.append(len(own))
                    sums.append(own.sum(dtype=np.uint64))
                    others.append(words.mix(own).sum(dtype=np.uint64))
                    keys.append(signature(own) if len(own) else np.zeros(COORDINATES, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(np.array(sums).view(np.int64)),
                     pa.array(np.array(others).view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(keys) * COORDINATES + 1, COORDINATES, dtype=np.int32),
                                              pa.array(np.concatenate(keys)))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>")


def _posted(classes: DataFrame) -> DataFrame:
    """Every class ``id`` under the rarest of its coordinate-value pairs, with a byte of each of its values."""
    every = classes.select("id", F.explode("keys").alias("key"))
    frequent = saved(every.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > FREQUENT), "frequent-pairs")
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key")
    prefix = every.join(sized_for_broadcast(frequent, BROADCAST_MAX_ROWS), "key", "left").groupBy("id").agg(
        F.slice(F.array_sort(F.collect_list(order)), 1, PREFIX).alias("prefix"))
    one_byte = lambda i: F.shiftleft(F.shiftrightunsigned(F.get("keys", F.lit(i)), 40).bitwiseAND(F.lit(255)), 8 * (i % 8))
    brief = [reduce(lambda a, b: a.bitwiseOR(b), map(one_byte, range(8 * j, 8 * j + 8))).alias(name)
             for j, name in enumerate(_BYTES)]
    return prefix.join(classes.select("id", *brief), "id").select(
        F.explode("prefix").alias("at"), "id", *_BYTES).select("at.key", F.lit(True).alias("own"), "id", *_BYTES)


def _collide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which signatures agree in ``MATCHES`` or more coordinates."""
    return (a.view(np.uint8) == b.view(np.uint8)).sum(1) >= MATCHES


def colliding_classes(classes: DataFrame) -> DataFrame:
    """``id`` and ``component`` of classes (``id``, ``keys``) that chains of enough collisions connect."""
    return connected_where_near(_posted(classes), _BYTES, _collide)


def _components_in_block(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it is connected to, through overlaps counted on the full sets."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    ranked = shingles[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    column, row = np.cumsum(new) - 1, owner[order]
    shared = np.bincount(column)[column] > 1
    column, row = column[shared], row[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (4 << 20) // len(sets))
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[at:end], column[at:end] - column[at]] = 1
        both += has @ has.T
        at = end
    linked = (100 * both >= SIMILAR * (n[:, None] + n[None, :] - both)) | np.eye(len(sets), dtype=bool)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def block_links(members: DataFrame, size: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is connected within each ``block`` of (``block``, ``id``, ``text``)."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = block.column("id").to_numpy()
        label = _components_in_block(list(shingle_sets(block.column("text"), size)))
        apart = label != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[apart], pa.int64()), "b": pa.array(ids[label[apart]], pa.int64())})

    return members.groupBy("block").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 2) -> DataFrame:
    """Every document's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``.

    ``size`` is the number of words in a shingle.  Documents without a word are
    linked with nothing.  Ids are whole numbers; rows that repeat an id count as
    one document more with the same component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = saved(sketch(docs, size), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = saved(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min(F.struct("doc_id", "keys")).alias("first")).select(
        *same, F.col("first.doc_id").alias("id"), F.col("first.keys").alias("keys")), "classes")
    clusters = saved(colliding_classes(classes), "clusters")
    clusters = clusters.union(clusters.select("component", "component").distinct())
    counts = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    placed = clusters.join(counts, "component")
    inside = F.pmod(F.xxhash64("id"), "blocks")
    # The smallest document of a cluster takes part in each of its blocks.
    first_blocks = placed.select("id", F.explode(F.when(
        F.col("id") == F.col("component"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array(inside))).alias("number"), F.xxhash64("component", "number").alias("block"))
    texts = saved(docs.join(sized_for_broadcast(clusters.select(F.col("id").alias("doc_id")), BROADCAST_MAX_ROWS),
                             "doc_id").select(F.col("doc_id").alias("id"), "text"), "clustered-texts")
    links = saved(block_links(first_blocks.join(texts, "id").select("block", "id", "text"), size), "links")
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        found = connected_components(links).select("id", F.col("component").alias("reached"))
        large = large.join(found, "id", "left").withColumn(
            "apart", F.coalesce("reached", "id") != F.col("component"))
        rest = large.groupBy("component").agg(
            F.ceil(F.count_if("apart") / BLOCK_DOCS).alias("rest_blocks")).where("rest_blocks > 0")
        large = large.join(rest, "component")
        numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
        with_all = large.select("id", "component", inside.alias("x"), F.explode(numbers("rest_blocks")).alias("y"))
        of_rest = large.where("apart").select(
            "id", "component", F.explode(numbers("blocks")).alias("x"),
            F.pmod(F.xxhash64("id"), "rest_blocks").alias("y"))
        crossed = with_all.union(of_rest).distinct().select("id", F.xxhash64("component", "x", "y").alias("block"))
        links = links.union(block_links(crossed.join(texts, "id").select("block", "id", "text"), size))
    reached = connected_components(links)
    of_class = classes.select(*same, "id").join(reached, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    return sketched.drop("keys").join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, one of each kept."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
