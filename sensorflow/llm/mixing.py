"""Mixing sources to target weights by a proportionate-fair schedule of their blocks.

Each source's documents, in hash order, are cut into blocks of about
``block_bytes``.  With weight ``m`` out of ``q`` slots, block ``i`` of a source
may not start before slot ``floor(i * q / m)`` and must be done by slot
``ceil((i + 1) * q / m)``.  Serving the released block with the earliest
deadline in every slot meets all deadlines, so at any point of the mix each
source is less than one block away from its weight.  The pattern repeats every
``q`` slots, so only one round of it is ever computed, whatever the input size.

Every document is kept once: when a source runs out, its slots close up and the
others keep their proportions to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.session import new_work_dir
from sensorflow.settings import BROADCAST_MAX_ROWS

#: Runs of a source's hash order per block; blocks are made of whole runs.
RUNS_PER_BLOCK = 8
#: Slots in a round when weights are derived from sizes.
ROUND_SLOTS = 400


def size_weights(sizes: DataFrame, power: float = 0.7, slots: int = ROUND_SLOTS) -> DataFrame:
    """Weights (``source``, ``weight`` in slots) proportional to ``bytes`` ** ``power``; at least one slot each.

    A power below 1 gives small sources more than their share.
    """
    raised = F.pow(F.col("bytes").cast("double"), F.lit(power))
    total = sizes.agg(F.sum(raised).alias("total"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(slots * raised / F.col("total"))).cast("int").alias("weight"))


def fair_round(weights: DataFrame) -> DataFrame:
    """One round of the schedule: ``source``, ``weight``, ``slots`` per round and ``turns``, the slot of each block.

    ``weights`` is the mixture's specification, one row per source.
    """
    spec = weights.agg(F.array_sort(F.collect_list(F.struct("source", "weight"))).alias("sources"))
    spec = spec.where(F.size("sources") > 0).withColumn(
        "slots", F.aggregate("sources", F.lit(0), lambda n, s: n + s["weight"]))
    slots = F.col("slots")

    def serve(state: Column, slot: Column) -> Column:
        """Give the slot to the released block with the earliest deadline."""
        waiting = F.transform("sources", lambda s, i: F.struct(
            F.ceil((F.get(state["served"], i) + 1) * slots / s["weight"]).alias("deadline"),
            i.alias("source"),
            F.floor(F.get(state["served"], i) * slots / s["weight"]).alias("release"),
            F.get(state["served"], i).alias("block")))
        released = F.filter(waiting, lambda b: (b["release"] <= slot))
        chosen = F.array_min(released)["source"]
        return F.struct(
            F.transform(state["served"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0)).alias("served"),
            F.concat(state["order"], F.array(chosen)).alias("order"))

    start = F.struct(F.transform("sources", lambda s: F.lit(0)).alias("served"),
                     F.array().cast("array<int>").alias("order"))
    order = spec.select("sources", "slots", F.aggregate(
        F.sequence(F.lit(0), slots - 1), start, serve)["order"].alias("order"))
    return order.select("slots", "order", F.posexplode("sources").alias("number", "s")).select(
        F.col("s.source").alias("source"), F.col("s.weight").alias("weight"), "slots",
        F.filter(F.transform("order", lambda who, slot: F.when(who == F.col("number"), slot)),
                 lambda slot: slot.isNotNull()).alias("turns"))


def mix_positions(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = 1 << 20,
                  source: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every run of documents in the mix: ``source``, ``run``, ``block``, ``release``, ``deadline``, ``slot``.

    A document belongs to the run given by :func:`run_of`.  Null sources form a
    source of their own, as does any source that ``weights`` leaves out, with a
    weight of one slot.  Null texts count one byte.
    """
    runs = F.greatest(F.lit(1), F.ceil(F.col("bytes") * RUNS_PER_BLOCK / block_bytes)).cast("long")
    rows = docs.select(F.coalesce(F.col(source), F.lit("")).alias("source"), F.xxhash64(doc_id).alias("hash"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("bytes"))
    sizes = rows.groupBy("source").agg(F.sum("bytes").alias("bytes")).withColumn("runs", runs)
    spec = sizes.select("source").join(weights, "source", "left").select(
        "source", F.coalesce("weight", F.lit(1)).alias("weight")) if weights is not None else size_weights(sizes)
    cut = rows.join(sizes.select("source", "runs"), "source").groupBy("source", "runs", run_of("hash", "runs")).agg(
        F.sum("bytes").alias("bytes"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.select("source", "runs", "run", "bytes",
                        F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / block_bytes).alias("block"))
    turn = (F.col("block") % F.col("weight")).cast("int")
    share = F.col("slots") / F.col("weight")
    return blocks.join(fair_round(spec), "source").select(
        "source", "runs", "run", "bytes", "block", F.floor(F.col("block") * share).alias("release"),
        F.ceil((F.col("block") + 1) * share).alias("deadline"),
        (F.floor(F.col("block") / F.col("weight")) * F.col("slots") + F.get("turns", turn)).alias("slot"))


def run_of(hash_column: str, runs: str) -> Column:
    """Number of a document's run in its source's hash order."""
    return F.floor((F.shiftrightunsigned(hash_column, 11) / float(1 << 53)) * F.col(runs)).cast("long").alias("run")


def in_mix_order(placed: DataFrame, slot: str = "slot", doc_id: str = "doc_id") -> DataFrame:
    """Documents sorted by their slot in the mix and, within a slot, by the hash order of their source."""
    return placed.orderBy(slot, F.xxhash64(doc_id))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = 1 << 20,
                    source: str = "source", doc_id: str = "doc_id", text: str = "text",
                    slot: str | None = None) -> DataFrame:
    """All documents with their columns, each once, in the order of the mix.

    Written as files, that order runs through the files by name, but Spark reads
    files back in another order.  ``slot`` names a column to add with each
    document's slot, from which :func:`in_mix_order` restores the order.
    """
    names = {"source": "__mix_source", "run": "__mix_run", "runs": "__mix_runs", "slot": "__mix_slot"}
    place = mix_positions(docs, weights, block_bytes, source, doc_id, text).select(
        *(F.col(old).alias(new) for old, new in names.items()))
    path = new_work_dir(docs.sparkSession, "mix-places")
    place.write.parquet(path)
    place = docs.sparkSession.read.schema(place.schema).parquet(path)
    counts = sized_for_broadcast(place.select("__mix_source", "__mix_runs").distinct(), BROADCAST_MAX_ROWS)
    keyed = docs.withColumn("__mix_source", F.coalesce(F.col(source), F.lit(""))).join(counts, "__mix_source")
    keyed = keyed.withColumn("__mix_hash", F.xxhash64(doc_id)).withColumn(
        "__mix_run", run_of("__mix_hash", "__mix_runs"))
    placed = keyed.join(sized_for_broadcast(place.drop("__mix_runs"), BROADCAST_MAX_ROWS), ["__mix_source", "__mix_run"])
    added = [F.col("__mix_slot").alias(slot)] if slot else []
    return placed.orderBy("__mix_slot", "__mix_hash").select(*(F.col(f"`{c}`") for c in docs.columns), *added)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the mix: its source's block, the block's window of slots, and its slot."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    place = mix_positions(docs)
    keyed = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("doc_id").alias("hash"))
    keyed = keyed.join(place.select("source", "runs").distinct(), "source")
    return keyed.withColumn("run", run_of("hash", "runs")).join(place.drop("runs", "bytes"), ["source", "run"]).select(
        "doc_id", "source", "block", "release", "deadline", "slot")
