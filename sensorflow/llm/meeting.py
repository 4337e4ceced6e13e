"""Connect rows that meet under a common key of an inverted table and are near each other.

Rows under one key are compared in sorted stretches of the table, inside tasks,
and only links that connect what is near are passed on, never all pairs.  A key
with many rows would make one long stretch.  It is cut into parts, which are
first compared by themselves; then only rows outside the key's main component
meet all of its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components, saved
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.settings import BROADCAST_MAX_ROWS

#: Rows of one key that are compared as one stretch.
PART_ROWS = 4096
_STRETCH_ROWS = 1 << 16

#: Tells for two equally long arrays of rows which of them are near each other.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least row that each row is connected to, after adding the links (a, b)."""
    while (label[a] != label[b]).any():
        one, other = label[a], label[b]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]
    return label


def stretch_links(key: np.ndarray, ids: np.ndarray, data: np.ndarray, near: Near) -> tuple[np.ndarray, np.ndarray]:
    """Links of ids that connect what is near under one key; keys are in order.

    Every row is compared with the first of its key, and then with the rows
    after it that it is not yet connected to.
    """
    first, end = np.searchsorted(key, key), np.searchsorted(key, key, "right")
    label = np.where(near(data, data[first]), first, np.arange(len(key)))
    left, step, found, held = np.arange(len(key)), 1, [], 0
    while len(left := left[left + step < end[left]]):
        apart = left[label[left] != label[left + step]]
        linked = apart[near(data[apart], data[apart + step])]
        found.append((linked, linked + step))
        held += len(linked)
        if held > _STRETCH_ROWS or step & (step - 1) == 0:
            label, found, held = _joined(label, *np.concatenate(found, axis=1)), [], 0
        step += 1
    if found:
        label = _joined(label, *np.concatenate(found, axis=1))
    apart = ids[label] != ids
    return ids[apart], ids[label[apart]]


def _links(table: DataFrame, data: list[str], near: Near) -> DataFrame:
    """Links (``a``, ``b``) that connect what is near under each ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2 + len(data)), np.int64)
        links = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(x) for x in stretch_links(rows[:, 0].copy(), rows[:, 1].copy(), rows[:, 2:].copy(), near)], ["a", "b"])
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
            if whole >= _STRETCH_ROWS:
                yield links(held[:whole])
                held = held[whole:]
        if len(held):
            yield links(held)

    columns = [F.col(c).alias(f"data_{i}") for i, c in enumerate(data)]
    return table.select("key", "id", *columns).repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _numbers(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def connected_where_near(table: DataFrame, data: list[str], near: Near, part_rows: int | None = None) -> DataFrame:
    """``id`` and ``component``, the least reachable id, of all ids but that least one.

    ``table`` has rows (``key``, ``own``, ``id``) and the long columns ``data`` that
    ``near`` compares.  ``own`` marks the rows that tell how frequent a key is.
    """
    frequent = saved(table.where("own").groupBy("key").agg(
        F.ceil(F.count("*") / (part_rows or PART_ROWS)).alias("parts")).where("parts > 1"), "frequent-keys")
    if frequent.isEmpty():
        return connected_components(saved(_links(table, data, near), "links"))
    frequent = sized_for_broadcast(frequent, BROADCAST_MAX_ROWS)
    # Under a frequent key, rows first meet those of their own part.
    place = F.xxhash64("id")
    part = F.when(F.col("parts").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.pmod(place, "parts")))
    links = saved(_links(table.join(frequent, "key", "left").withColumn("key", part), data, near), "links")
    members = saved(table.join(frequent, "key").join(connected_components(links), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "frequent-members")
    main = members.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max_by("component", "n").alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")).select(
        "key", "main", F.ceil((F.col("all") - F.col("most")) / (part_rows or PART_ROWS)).alias("rest")).where("rest > 0")
    members = members.join(sized_for_broadcast(main, BROADCAST_MAX_ROWS), "key")
    with_all = members.withColumn("x", F.pmod(place, "parts")).withColumn("y", F.explode(_numbers("rest")))
    of_rest = members.where("component <> main").withColumn("x", F.explode(_numbers("parts"))).withColumn(
        "y", F.pmod(place, "rest"))
    crossed = with_all.union(of_rest).select(F.xxhash64("key", "x", "y").alias("key"), "id", *{*data} - {"id"}).distinct()
    return connected_components(links.union(saved(_links(crossed, data, near), "links")))
