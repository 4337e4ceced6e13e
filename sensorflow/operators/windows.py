"""Per-device means kept on every row, and per-device orderings.

Every window is scoped: ``scope`` columns (``batch_hour`` by default) are
added to the partition keys, so a backfill over many batches gives the
same values as running each batch alone.  Partitioning once on
``(*scope, device_id)`` lets all three means share one shuffle: the hour
and day windows partition on supersets of those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow import settings
from sensorflow.operators.sequences import seven_day_means

TEMP, HUMID = "calibrated_temperature", "calibrated_humidity"


def _mean_over(df: DataFrame, keys, outputs: dict, guard: Column) -> DataFrame:
    w = Window.partitionBy(*keys)
    return df.withColumns({out: F.when(guard, F.avg(src).over(w))
                           for out, src in outputs.items()})


def hour_average(df: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """Mean calibrated values per device and hour of day; dates are pooled."""
    guard = F.col("device_id").isNotNull() & F.col("event_hour").isNotNull()
    return _mean_over(df, [*scope, "device_id", "event_hour"],
                      {"hour_avg_temp": TEMP, "hour_avg_humid": HUMID}, guard)


def day_average(df: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """Mean calibrated values per device and calendar date."""
    guard = F.col("device_id").isNotNull() & F.col("event_date").isNotNull()
    return _mean_over(df, [*scope, "device_id", "event_date"],
                      {"day_avg_temp": TEMP, "day_avg_humid": HUMID}, guard)


def reading_order(tiebreak=(settings.ROW_COLUMN,)) -> list[Column]:
    """Time order of a device's rows: time (nulls last), file position, coefficients."""
    return [F.col("event_ts").asc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in tiebreak],
            F.col("scale").asc_nulls_last(), F.col("offset").asc_nulls_last()]


def rolling_average(df: DataFrame, scope=(settings.BATCH_COLUMN,),
                    preceding: int = settings.ROLLING_PRECEDING_ROWS,
                    tiebreak=(settings.ROW_COLUMN,)) -> DataFrame:
    """Mean of the current and ``preceding`` previous rows per device.

    The frame counts rows, not time; a null value still takes its slot.
    """
    w = (Window.partitionBy(*scope, "device_id").orderBy(*reading_order(tiebreak))
         .rowsBetween(-preceding, Window.currentRow))
    guard = F.col("device_id").isNotNull()
    return df.withColumns({
        "rolling_7d_temp": F.when(guard, F.avg(TEMP).over(w)),
        "rolling_7d_humid": F.when(guard, F.avg(HUMID).over(w))})


def device_scoped(df: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """Partition on ``(*scope, device_id)`` so all device windows share one shuffle.

    Range partitioning keeps each task's batches contiguous, so writing
    the result one folder per batch gives about one file per batch rather
    than one per task and batch; it satisfies every window partitioned on
    a superset of these keys.  The partition count is the session's shuffle
    partition count, so writes of many batches stay spread over all tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *scope, "device_id")


def device_time_order(df: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """1-based position of each reading among its device's rows in time order."""
    w = Window.partitionBy(*scope, "device_id").orderBy(
        F.col("event_ts").asc_nulls_last(), F.col(settings.ROW_COLUMN).asc())
    return df.withColumn("device_pos", F.row_number().over(w))


def time_range_mean(df: DataFrame, days: int = 7) -> DataFrame:
    """Mean calibrated values over the ``days`` days up to each reading, per device.

    Every row of the device whose time lies in ``[t - days, t]`` counts,
    ties included.  Computed per device-day with per-day sums carried
    across days (:func:`sensorflow.operators.sequences.seven_day_means`),
    so a busy device is not one task; rows with a null device or time get
    null means.
    """
    keyed = F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
    means = seven_day_means(df.where(keyed), {"mean_7d_temp": TEMP, "mean_7d_humid": HUMID},
                            days)
    rest = df.where(~keyed).withColumns({"mean_7d_temp": F.lit(None).cast("double"),
                                         "mean_7d_humid": F.lit(None).cast("double")})
    return means.unionByName(rest)


def hot_groups(df: DataFrame, keys, max_rows: int) -> list[tuple]:
    """Groups of ``keys`` holding more than ``max_rows`` rows (a partial aggregate).

    The answer is bounded: at most ``rows / max_rows`` groups qualify.  They lie
    within the few large values of the first key, so only these are counted in full.
    """
    first = keys[0]
    large = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_rows)
    large = [r[0] for r in large.select(first).collect()]
    if not large:
        return []
    df = df.where(F.col(first).isin(large))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_rows)
    return [tuple(r[k] for k in keys) for r in sizes.select(*keys).collect()]


def _keys_frame(df: DataFrame, keys, values: list[tuple]) -> DataFrame:
    by_name = {f.name: f for f in df.schema.fields}
    return df.sparkSession.createDataFrame(values, StructType([by_name[k] for k in keys]))


def split_hot(df: DataFrame, keys, max_rows: int | None):
    """Split ``df`` into (normal rows, hot rows or None) by group size of ``keys``."""
    if not max_rows:
        return df, None
    hot = hot_groups(df, keys, max_rows)
    if not hot:
        return df, None
    marks = F.broadcast(_keys_frame(df, keys, hot))
    return (df.join(marks, list(keys), "left_anti"), df.join(marks, list(keys), "left_semi"))


def hot_means(df: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """Hour and day means for very large device groups, by aggregate and join.

    The per-(batch, device, hour) and per-(batch, device, date) means are
    reduced map-side and are few (at most 24 hours and the dates present
    per hot group), so they are broadcast back to the rows.
    """
    out = df
    for keys, cols, guard_col in (
            ([*scope, "device_id", "event_hour"], {"hour_avg_temp": TEMP, "hour_avg_humid": HUMID},
             "event_hour"),
            ([*scope, "device_id", "event_date"], {"day_avg_temp": TEMP, "day_avg_humid": HUMID},
             "event_date")):
        means = df.groupBy(*keys).agg(*[F.avg(src).alias(o) for o, src in cols.items()])
        means = means.where(F.col(guard_col).isNotNull())
        out = out.join(F.broadcast(means), keys, "left")
    return out


def chunked_rolling(df: DataFrame, scope=(settings.BATCH_COLUMN,),
                    preceding: int = settings.ROLLING_PRECEDING_ROWS,
                    tiebreak=(settings.ROW_COLUMN,), chunk: int = 1_000_000) -> DataFrame:
    """Rolling means for very large device groups, split into row chunks.

    Rows get their position in the group's order in two levels - a row
    number within each minute of event time (null times last, by file
    position) plus the counts of earlier minutes - then positions are cut
    into chunks of ``chunk`` rows, each carrying a halo of the previous
    chunk's last ``preceding`` rows, so every window frame lies inside one
    chunk and no task holds a whole group.
    """
    chunk = max(chunk, preceding)
    group = [*scope, "device_id"]
    minute = F.when(F.col("event_ts").isNotNull(),
                    F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                     F.col("event_ts")))
    bucket = F.struct(F.col("event_ts").isNull().alias("_late"), minute.alias("_m"),
                      F.when(F.col("event_ts").isNull(),
                             F.floor(F.col(tiebreak[0]) / F.lit(chunk))).alias("_f"))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_k"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_k").over(
        Window.partitionBy(*group).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_k")
    local = F.row_number().over(Window.partitionBy(*group, "_bucket")
                                .orderBy(*reading_order(tiebreak)))
    keys = [*group, "_bucket"]
    offsets = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_offset")
    on = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    pos = (b.withColumn("_local", local).join(offsets, cond)
           .withColumn("_pos", F.col("_offset") + F.col("_local"))
           .drop("_bucket", "_local", "_offset", *[f"_o{i}" for i in range(len(keys))]))
    c = F.floor((F.col("_pos") - 1) / F.lit(chunk)).cast("long")
    own = pos.withColumns({"_chunk": c, "_halo": F.lit(False)})
    tail = ((F.col("_pos") - 1) % F.lit(chunk)) >= F.lit(chunk - preceding)
    halo = own.where(tail).withColumns({"_chunk": F.col("_chunk") + 1, "_halo": F.lit(True)})
    w = (Window.partitionBy(*group, "_chunk").orderBy("_pos")
         .rowsBetween(-preceding, Window.currentRow))
    guard = F.col("device_id").isNotNull()
    return (own.unionByName(halo)
            .withColumns({"rolling_7d_temp": F.when(guard, F.avg(TEMP).over(w)),
                          "rolling_7d_humid": F.when(guard, F.avg(HUMID).over(w))})
            .where(~F.col("_halo")).drop("_chunk", "_halo", "_pos"))
