"""Exact top-k search by inner product in three phases with one cutoff per query.

A score is the sum of partial scores over ``SLICES`` slices of the components.
First, every block of rows lists its best rows by each partial score, with
their whole scores; the k-th best of these is a cutoff that the answer cannot
fall below.  A whole score of at least the cutoff needs one partial score of at
least its ``SLICES``-th part, so in the second phase each block keeps just the
rows that have one.  Last, their scores are resolved exactly and those at or
above the cutoff, ties included, are ranked.

The stated queries meet all rows in blocks: one task compares one block of
queries with one block of rows, and passes on a few rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICES = 4
BLOCK_ROWS = 4096
QUERY_ROWS = 512


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null if any is null or not finite, or the vector is null."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.transform(vector, lambda x: x.cast("double"))
    return F.when(F.forall(values, finite), F.transform(values, lambda x: F.floor(scale * x).cast("double")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors (``id`` long, ``v`` array<double>) of equal length into blocks of up to ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pc.list_value_length(batch.column(1)))
            for size in np.unique(lengths):
                same = batch.filter(pa.array(lengths == size))
                for at in range(0, same.num_rows, rows):
                    part = same.slice(at, rows)
                    ids = part.column(0).to_numpy().astype(np.int64)
                    values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
                        ["size", "ids", "data"])

    return vectors.mapInArrow(run, "size int, ids binary, data binary")


def _unpack(row: dict, ids: str, data: str) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(row[ids], np.int64)
    return numbers, np.frombuffer(row[data], np.float64).reshape(len(numbers), -1)


def _pairs_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{n} {'double' if n in ('score', 'cutoff') else 'long'}" for n in names)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows for every query: ``query_id``, ``rank``, ``vec_id``, ``score``; ties to the smaller id.

    Both tables have ``id`` long and ``v`` array<double> of whole numbers.  A
    query never finds its own id.  Null vectors take no part; vectors are only
    compared with those of equal length.  Fewer than ``k`` rows give all.
    """
    usable = lambda t: t.select("id", "v").where("id is not null and v is not null and size(v) > 0")
    blocks = _blocks(usable(vectors), BLOCK_ROWS)
    asked = _blocks(usable(queries), QUERY_ROWS).select("size", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    met = blocks.join(asked, "size").repartition(F.xxhash64("ids", "q_ids"))

    def partial(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of queries and rows, and the partial scores by slice; a query's own row scores minus infinity."""
        (q_ids, q), (ids, v) = _unpack(row, "q_ids", "q_data"), _unpack(row, "ids", "data")
        parts = np.stack([a @ b.T for a, b in zip(np.array_split(q, SLICES, 1), np.array_split(v, SLICES, 1))])
        parts[:, q_ids[:, None] == ids[None, :]] = -np.inf
        return q_ids, ids, parts

    def first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids, parts = partial(row)
                most = min(k, len(ids))
                best = np.argpartition(-parts, most - 1, axis=2)[:, :, :most]
                whole = parts.sum(0)
                near = np.concatenate(list(best), axis=1)
                near.sort(axis=1)
                scores = np.take_along_axis(whole, near, 1)
                scores[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
                scores = -np.sort(-scores, axis=1)[:, :most]
                at, place = np.nonzero(np.isfinite(scores))
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[at]), pa.array(scores[at, place])], ["query_id", "score"])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (met.mapInArrow(first_lists, _pairs_schema(("query_id", "score")))
               .withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k)
               .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))
    packed = asked.select("size", "q_ids", "q_data")

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["q_ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.arange(len(ids))), pa.array([row["q_ids"]] * len(ids))],
                    ["query_id", "place", "q_ids"])

    # Cutoffs travel with their block of queries, in the block's order.
    per_block = (packed.select("q_ids").mapInArrow(ids_of, "query_id long, place long, q_ids binary")
                 .join(cutoffs, "query_id", "left").groupBy("q_ids")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "cutoff")))["cutoff"].alias("cutoffs")))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids, parts = partial(row)
                cutoff = np.array([-np.inf if c is None else c for c in row["cutoffs"]])[:, None]
                at, place = np.nonzero((parts >= cutoff / SLICES).any(0))
                scores = parts[:, at, place].sum(0)
                good = (scores >= cutoff[at, 0]) & np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[at[good]]), pa.array(ids[place[good]]), pa.array(scores[good])],
                    ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.join(per_block, "q_ids").mapInArrow(resolve, _pairs_schema(("query_id", "vec_id", "score")))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("v"))
    return top_k(vectors, vectors.where("id % 50 = 0"), 5)
