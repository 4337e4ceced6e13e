"""Sharding: cut ordered groups of equal texts into shards whose largest is as small as possible.

Documents with equal texts form a group that is never split.  Groups are
ordered by a hash of their text.  A binary search finds the smallest capacity
with which a greedy pass over the groups needs no more than the wanted number
of shards; the same pass then cuts.

The groups grow with the input, so the search first sees them as runs of
neighbours in that order.  Taking the runs as indivisible gives a capacity that
surely suffices, taking them as divisible anywhere gives one that is surely
needed.  While the two differ, the runs in which a cut may fall are split
further; in the end the capacity is the smallest for the real groups.
Everything is SQL expressions on tables of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import new_work_dir

#: Bits of the hash that name a run at first, and how many more each split adds.
FIRST_BITS, MORE_BITS = 14, 8
#: Parts in which the documents of a shard are numbered.
NUMBERED_PARTS = 1 << 10


def _fill(runs: Column, capacity: Column, divisible: bool = False) -> Column:
    """Fill shards in order; gives the number of the last ``shard`` and, in summed sizes, its ``cuts``.

    With ``divisible``, runs of ``several`` groups are cut where a shard is full.
    """
    zero = F.lit(0).cast("long")

    def add(at: Column, run: Column) -> Column:
        room = F.greatest(capacity - at["load"], zero)
        fits = at["load"] + run["size"] <= capacity
        part = F.when(run["several"], F.least(room, run["size"])).otherwise(zero) if divisible else zero
        return F.struct((at["shard"] + (~fits).cast("int")).alias("shard"),
                        F.when(fits, at["load"] + run["size"]).otherwise(run["size"] - part).alias("load"),
                        (at["done"] + run["size"]).alias("done"),
                        F.when(fits, at["cuts"]).otherwise(F.concat(at["cuts"], F.array(at["done"] + part))).alias("cuts"))

    return F.aggregate(runs, F.struct(F.lit(0).alias("shard"), zero.alias("load"), zero.alias("done"),
                                      F.array().cast("array<bigint>").alias("cuts")), add)


def smallest_capacity(runs: Column, shards: int, divisible: bool = False) -> Column:
    """The least capacity with which the greedy pass needs at most ``shards`` shards."""
    total = F.aggregate(runs["size"], F.lit(0).cast("long"), lambda a, b: a + b)
    whole = F.filter(runs, lambda r: ~r["several"]) if divisible else runs
    low = F.greatest(F.array_max(whole["size"]), F.ceil(total / shards))
    bounds = F.struct(low.cast("long").alias("low"), total.alias("high"))

    def halve(at: Column, _: Column) -> Column:
        middle = F.floor((at["low"] + at["high"]) / 2).cast("long")
        return F.when(at["low"] >= at["high"], at).when(
            _fill(runs, middle, divisible)["shard"] < shards,
            F.struct(at["low"].alias("low"), middle.alias("high")),
        ).otherwise(F.struct((middle + 1).alias("low"), at["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve)["high"]


def _start(bits: int) -> Column:
    """The lowest hash that agrees with ``hash`` in its first ``bits`` bits."""
    return F.shiftleft(F.shiftright("hash", 64 - bits), 64 - bits)


def _runs(groups: DataFrame, bits: int) -> DataFrame:
    """Groups (``hash``, ``size``) as runs that agree in their first ``bits`` bits, named by their ``atom``."""
    return groups.groupBy(_start(bits).alias("atom")).agg(
        F.lit(bits).alias("bits"), F.sum("size").alias("size"), (F.min("hash") < F.max("hash")).alias("several"))


def _undecided(runs: DataFrame, shards: int) -> DataFrame:
    """The runs to be split before the smallest capacity is known; none if it is."""
    one = runs.agg(F.array_sort(F.collect_list(F.struct("atom", "bits", "size", "several"))).alias("runs")).where(
        F.size("runs") > 0)
    one = one.select("runs", smallest_capacity(F.col("runs"), shards).alias("enough"),
                     smallest_capacity(F.col("runs"), shards, divisible=True).alias("needed")).where("needed < enough")
    # With any capacity between the two, each cut falls between these places.
    cuts = F.arrays_zip(_fill(F.col("runs"), F.col("needed"))["cuts"].alias("first"),
                        _fill(F.col("runs"), F.col("enough"), divisible=True)["cuts"].alias("last"))
    placed = one.withColumn("cuts", cuts).select(F.inline("runs"), "needed", "cuts").withColumn(
        "end", F.sum("size").over(Window.orderBy("atom")))
    inside = F.exists("cuts", lambda c: (F.col("end") >= c["first"]) & (
        F.col("end") - F.col("size") <= F.coalesce(c["last"], F.col("end"))))
    return placed.where(F.col("several") & (inside | (F.col("size") > F.col("needed")))).select("atom", "bits")


def exact_runs(groups: DataFrame, shards: int) -> DataFrame:
    """Runs of groups (``hash``, ``size``) that are as good to cut as the groups themselves."""
    spark, root, bits = groups.sparkSession, new_work_dir(groups.sparkSession, "runs"), FIRST_BITS
    lengths = [bits]
    _runs(groups, bits).write.parquet(f"{root}/{bits}")
    while bits < 64:
        runs = spark.read.parquet(f"{root}/{bits}")
        _undecided(runs, shards).write.parquet(f"{root}/split-{bits}")
        split = spark.read.parquet(f"{root}/split-{bits}")
        if split.isEmpty():
            break
        bits = min(64, bits + MORE_BITS)
        names = F.array(*(F.struct(_start(b).alias("atom"), F.lit(b).alias("bits")) for b in lengths))
        members = groups.select("hash", "size", F.inline(names)).join(F.broadcast(split), ["atom", "bits"], "left_semi")
        kept = runs.join(F.broadcast(split), ["atom", "bits"], "left_anti")
        kept.unionByName(_runs(members.select("hash", "size"), bits)).write.parquet(f"{root}/{bits}")
        lengths.append(bits)
    return spark.read.parquet(f"{root}/{bits}")


def contiguous_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of every row of ``groups`` (``atom`` whole number in order, ``size`` long).

    Cuts go as near to even shares as the smallest capacity allows.  An empty
    table has no shards.  A group larger than an even share sets the capacity.
    """
    atom = F.struct(F.col("atom").cast("long").alias("atom"), F.col("size"), F.lit(False).alias("several"))
    one = groups.agg(F.array_sort(F.collect_list(atom)).alias("atoms")).where(F.size("atoms") > 0)
    one = one.withColumns({"total": F.aggregate("atoms.size", F.lit(0).cast("long"), lambda a, b: a + b),
                           "capacity": smallest_capacity(F.col("atoms"), shards)})
    zero = F.lit(0).cast("long")

    def from_end(at: Column, size: Column) -> Column:
        """The same greedy pass from the end: before these places the rest would not fit."""
        fits = at["load"] + size <= F.col("capacity")
        return F.struct(F.when(fits, at["load"] + size).otherwise(size).alias("load"),
                        (at["left"] - size).alias("left"),
                        F.when(fits, at["cuts"]).otherwise(F.concat(at["cuts"], F.array(at["left"]))).alias("cuts"))

    one = one.withColumn("earliest", F.aggregate(
        F.reverse("atoms.size"), F.struct(zero.alias("load"), F.col("total").alias("left"),
                                          F.array().cast("array<bigint>").alias("cuts")), from_end)["cuts"])

    def cut(at: Column, atom: Column) -> Column:
        even = (at["shard"] + 1) * F.col("total") / shards
        may = at["done"] >= F.coalesce(F.get("earliest", F.lit(shards - 2) - at["shard"]), zero)
        nearer = even - at["done"] <= at["done"] + atom["size"] - even
        full = (at["load"] + atom["size"] > F.col("capacity")) | (may & nearer & (at["shard"] < shards - 1))
        return F.struct((at["shard"] + full.cast("int")).alias("shard"),
                        (F.when(full, zero).otherwise(at["load"]) + atom["size"]).alias("load"),
                        (at["done"] + atom["size"]).alias("done"),
                        F.when(full, F.concat(at["cuts"], F.array(atom["atom"]))).otherwise(at["cuts"]).alias("cuts"))

    start = F.struct(F.lit(0).alias("shard"), zero.alias("load"), zero.alias("done"),
                     F.array().cast("array<bigint>").alias("cuts"))
    cuts = one.select("atoms", F.aggregate("atoms", start, cut)["cuts"].alias("cuts"))
    return cuts.select(F.explode("atoms.atom").alias("atom"), "cuts").select(
        "atom", F.size(F.filter("cuts", lambda c: c <= F.col("atom"))).alias("shard"))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` in it.

    Slots count from 0 without gaps.  A null text is treated as an empty one.
    Repeated rows each get a slot.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "sized-texts")
    content = F.coalesce(F.col(text), F.lit(""))
    docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("hash")).write.parquet(path)
    rows = spark.read.parquet(path)
    placed = contiguous_shards(exact_runs(rows.select("hash", "size"), shards), shards)
    starts = sorted(r[0] for r in placed.groupBy("shard").agg(F.min("atom")).select("min(atom)").collect())
    shard = sum((F.when(F.col("hash") >= start, 1).otherwise(0) for start in starts[1:]), F.lit(0))
    rows = rows.withColumns({"shard": shard.cast("int"), "part": F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERED_PARTS))})
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return rows.withColumn("inside", inside).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
