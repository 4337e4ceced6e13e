"""Near-duplicate documents by SimHash fingerprints in a multi-index table.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it; documents are linked if their fingerprints differ in
``BITS`` bits or fewer.  The steps:

1. Equal fingerprints are one row from here on.
2. A fingerprint is cut into ``segments``.  Two that are linked differ so
   little in one of them that a small Hamming ball around the one's segment
   holds the other's (see :func:`probes`).  Every fingerprint is posted in the
   table under its segments and under the values in these balls.
3. What meets under one value is verified on the complete distance (see
   :mod:`sensorflow.llm.meeting`, which also splits frequent values).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.components import saved
from sensorflow.llm.meeting import connected_where_near

BITS = 4
SHINGLE_WORDS = 4
#: Three segments serve up to about a billion different fingerprints, two serve more.
SEGMENTS = 3
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, shingles of ``size`` words joined by a space, repeats included.

    A shorter text is one shingle; a text without words has fingerprint zero.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(joined))
    n = max(1, len(starts) - size + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed whole number, of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, bits long")


def probes(segments: int = SEGMENTS, most: int = BITS) -> list[tuple[int, int, int]]:
    """(start, width, flips) of every probe: a value in the ball around a segment, by the bits flipped in it.

    With ``most = a * segments + b``, two linked fingerprints differ in at most
    ``a`` bits in one of the first ``b + 1`` segments, or in fewer than ``a`` in
    another: else there would be more than ``most`` bits in all.
    """
    radius, more = divmod(most, segments)
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(start, end - start, sum(1 << bit for bit in flipped))
            for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
            for r in range(radius + (i <= more))
            for flipped in combinations(range(end - start), r)]


def posted(prints: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Every fingerprint ``bits`` under the ``key`` of each of its probes; ``own`` marks its unchanged segments.

    Of two fingerprints whose segments differ, the one that has the highest
    differing bit probes for the other.
    """
    def value(start: int, width: int, flips: int) -> Column:
        segment = F.shiftrightunsigned("bits", start).bitwiseAND(F.lit((1 << width) - 1))
        key = F.lit(start << 58) if start < 32 else F.lit((start << 58) - (1 << 64))
        here = F.struct(segment.bitwiseXOR(F.lit(flips)).bitwiseXOR(key).alias("key"), F.lit(not flips).alias("own"))
        return F.when(segment.bitwiseAND(F.lit(1 << flips.bit_length() - 1)) != 0, here) if flips else here

    every = F.array(*(value(*probe) for probe in probes(segments)))
    return prints.select("bits", F.explode(F.filter(every, lambda x: x.isNotNull())).alias("at")).select(
        "at.key", "at.own", "bits")


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which fingerprints differ in few bits."""
    return np.bitwise_count((a ^ b).view(np.uint64))[:, 0] <= BITS


def linked_fingerprints(prints: DataFrame, segments: int = SEGMENTS, part_rows: int | None = None) -> DataFrame:
    """``id`` and ``component``, the least reachable fingerprint, of all different ``bits`` that are not that least one."""
    return connected_where_near(posted(prints, segments).withColumnRenamed("bits", "id"), ["id"], _near, part_rows)


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, segments: int = SEGMENTS) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    Null texts count as empty; documents without words share fingerprint zero
    and are linked like others.  Rows that repeat an id are documents of their
    own; a row without an id joins its component but never names it.
    """
    prints = saved(fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), size), "fingerprints")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    reached = linked_fingerprints(classes.select("bits"), segments).withColumnRenamed("id", "bits")
    of_class = saved(classes.join(reached, "bits", "left").withColumn("component", F.coalesce("component", "bits")), "classes")
    least = of_class.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(of_class.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
