"""Per-device sequence computations split over time.

A device's whole history can hold a large share of all rows, so windows
partitioned by device alone put it in one task.  These operators partition
by ``(device_id, bucket)``, where a bucket is a run of rows of bounded number
(see :func:`in_chunks`) or, for sums over days, a calendar day, and carry what
crosses bucket boundaries through small summaries (one row per device and
bucket), windowed per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.session import new_work_dir
from sensorflow.settings import BROADCAST_MAX_ROWS

CHUNK_ROWS = 100_000
_EPOCH = "1970-01-01 00:00:00"


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def day_bucket(ts) -> Column:
    """Whole days since 1970-01-01 (a bucket number; earlier times are negative)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_diff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def in_chunks(rows: DataFrame, size: int | None = None, group: str = "device_id", order: str = "event_ts",
              out: str = "_b") -> DataFrame:
    """Add the number ``out`` of each row's chunk: up to ``size`` rows of its group that follow each other.

    The rows are sorted by group and order over all tasks and saved, so a large
    group lies in many tasks; a row's place then follows from the row counts of
    the tasks before its own.  ``group`` must not be null.
    """
    size = size or CHUNK_ROWS
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "in-order")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, group, order).sortWithinPartitions(group, order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    saved = spark.read.schema(T.StructType([*rows.schema, T.StructField("_id", T.LongType())])).parquet(path).withColumn("_task", F.shiftright("_id", 33))
    # One row per task.
    before = saved.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    placed = saved.join(F.broadcast(before), "_task").withColumn(
        "_place", F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    first = sized_for_broadcast(placed.groupBy(group).agg(F.min("_place").alias("_first")), BROADCAST_MAX_ROWS)
    return placed.join(first, group).select(
        *rows.columns, F.floor((F.col("_place") - F.col("_first")) / F.lit(size)).cast("long").alias(out))


def silence_gaps(times: DataFrame, gap_micros: int) -> DataFrame:
    """Gaps longer than ``gap_micros`` between consecutive distinct times per device.

    ``times`` holds distinct non-null ``(device_id, event_ts)``.  Inside a
    chunk the previous time comes from a window over the chunk; the first
    time of a chunk takes the last time of the device's previous chunk from
    the summary.
    """
    t = in_chunks(times)
    days = t.groupBy("device_id", "_b").agg(F.max("event_ts").alias("_last"))
    prev_day = days.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy("device_id").orderBy("_b"))
    ).select("device_id", "_b", "_prev_last")
    w = Window.partitionBy("device_id", "_b").orderBy("event_ts")
    paired = (t.withColumn("_prev", F.lag("event_ts").over(w))
              .join(prev_day, ["device_id", "_b"])
              .withColumn("gap_start", F.coalesce("_prev", "_prev_last")))
    span = micros("event_ts") - micros("gap_start")
    return (paired.where(span > F.lit(gap_micros))
            .select("device_id", "gap_start", F.col("event_ts").alias("gap_end"),
                    (span.cast("double") / F.lit(3_600_000_000.0)).alias("gap_hours")))


def flagged_runs(rows: DataFrame, flag: str = "anomaly_flag") -> DataFrame:
    """Tag each row with its run id: the count of unflagged rows before it per device.

    Rows must have one row per ``(device_id, event_ts)``.  The count is the
    device's unflagged rows in earlier chunks (a running sum over the chunk
    summary) plus those earlier in the same chunk.
    """
    unflagged = F.when(F.col(flag), 0).otherwise(1)
    r = in_chunks(rows).withColumn("_u", unflagged)
    days = r.groupBy("device_id", "_b").agg(F.sum("_u").alias("_day_u"))
    offsets = days.withColumn("_offset", F.coalesce(F.sum("_day_u").over(
        Window.partitionBy("device_id").orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_day_u")
    w = (Window.partitionBy("device_id", "_b").orderBy("event_ts")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (r.withColumn("_local", F.sum("_u").over(w)).join(offsets, ["device_id", "_b"])
            .withColumn("_run", F.col("_offset") + F.col("_local"))
            .drop("_b", "_u", "_local", "_offset"))


def _decimal(c: str) -> Column:
    return F.col(c).cast("decimal(38,18)")


def seven_day_means(rows: DataFrame, values: dict, days: int = 7) -> DataFrame:
    """Per device, means of ``values`` over ``[t - days, t]`` (ties included).

    For a row at time t of day d the window is: the device's rows of day d
    up to t, every row of days d-days+1 .. d-1, and the rows of day d-days
    at or after t - days.  The middle comes from per-day sums windowed over
    days; the last part is the whole day d-days minus its rows before
    t - days, found by shifting that day's rows forward by ``days`` into
    day d and running a sum there.  Sums are exact decimals, so the
    subtraction loses nothing.  ``values`` maps output column -> input
    column.  Rows need non-null ``device_id`` and ``event_ts``.
    """
    span = days * 86_400_000_000
    base = rows.withColumns({"_b": day_bucket("event_ts"), "_t": micros("event_ts"),
                             "_real": F.lit(True)})
    sums = {}
    for out, src in values.items():
        sums[f"_s_{out}"] = F.when(F.col(src).isNotNull(), _decimal(src))
        sums[f"_n_{out}"] = F.when(F.col(src).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    base = base.withColumns(sums)
    sum_cols = list(sums)
    day_tot = base.groupBy("device_id", "_b").agg(
        *[F.sum(c).alias(c) for c in sum_cols])
    wd = Window.partitionBy("device_id").orderBy("_b")
    middle = day_tot.withColumns({
        f"_mid{c}": F.sum(c).over(wd.rangeBetween(-(days - 1), -1)) for c in sum_cols})
    old = day_tot.select("device_id", (F.col("_b") + days).alias("_b"),
                         *[F.col(c).alias(f"_old{c}") for c in sum_cols])
    ctx = middle.select("device_id", "_b", *[f"_mid{c}" for c in sum_cols]).join(
        old, ["device_id", "_b"], "full_outer")
    shifted = base.select("device_id", (F.col("_b") + days).alias("_b"),
                          (F.col("_t") + span).alias("_t"), F.lit(False).alias("_real"),
                          *sum_cols)
    real = base.select("device_id", "_b", "_t", "_real", *sum_cols,
                       F.struct(*rows.columns).alias("_row"))
    both = real.unionByName(shifted, allowMissingColumns=True)
    w_upto = Window.partitionBy("device_id", "_b").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_before = Window.partitionBy("device_id", "_b").orderBy(
        "_t", F.col("_real").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = both.withColumns({
        **{f"_a{c}": F.sum(F.when(F.col("_real"), F.col(c))).over(w_upto) for c in sum_cols},
        **{f"_x{c}": F.sum(F.when(~F.col("_real"), F.col(c))).over(w_before)
           for c in sum_cols}}).where("_real")
    joined = stats.join(ctx, ["device_id", "_b"], "left")

    def part(prefix, c):
        return F.coalesce(F.col(f"{prefix}{c}"), F.lit(0).cast("decimal(38,18)"))
    outs = {}
    for out in values:
        s, n = f"_s_{out}", f"_n_{out}"
        total_s = part("_a", s) + part("_mid", s) + part("_old", s) - part("_x", s)
        total_n = part("_a", n) + part("_mid", n) + part("_old", n) - part("_x", n)
        outs[out] = F.when(total_n > 0, total_s.cast("double") / total_n.cast("double"))
    return joined.select("_row.*", *[v.alias(k) for k, v in outs.items()])
