"""Analyses over readings, enriched rows, configuration and the stored table.

Grouped reports use plain grouped aggregates (partial aggregation before
the shuffle).  Per-device sequence questions (gaps, episodes, moving
averages) use windows partitioned by device, after first reducing the rows
to what the question needs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.functions.scalar import (anomaly_condition, batch_hour_start,
                                         decimal_text_to_double, raw_file_path)
from sensorflow.operators import sequences as seq
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.sources.config import with_export_date

def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Per device: readings that came in a later (or earlier) file than their hour."""
    lateness = F.timestamp_diff("HOUR", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"),
                                batch_hour_start("batch_hour"))
    return (readings.where(F.col("event_ts").isNotNull())
            .withColumn("_late", lateness)
            .groupBy("device_id").agg(
                F.count(F.lit(1)).alias("readings"),
                F.count_if(F.col("_late") >= 1).alias("late"),
                F.count_if(F.col("_late") >= 24).alias("very_late"),
                F.count_if(F.col("_late") < 0).alias("early"),
                F.max("_late").cast("long").alias("max_lateness_hours")))


def dedupe_latest(readings: DataFrame) -> DataFrame:
    """One reading per non-null (device, time): the last to arrive.

    A grouped ``max_by`` over (batch_hour, file_row) keeps the whole row,
    reduced map-side; rows with a null key pass through untouched.
    """
    cols = readings.columns
    order = F.struct("batch_hour", "file_row")
    kept = (_keyed(readings).groupBy("device_id", "event_ts")
            .agg(F.max_by(F.struct(*cols), order).alias("_r")).select("_r.*"))
    unkeyed = readings.where(F.col("device_id").isNull() | F.col("event_ts").isNull())
    return kept.select(*cols).unionByName(unkeyed.select(*cols))


def latest_reading_per_device(readings: DataFrame) -> DataFrame:
    """The newest measurement of every device (ties: later file, later row)."""
    order = F.struct("event_ts", "batch_hour", "file_row")
    row = F.struct("event_ts", "temperature", "humidity", "batch_hour", "file_row")
    return (_keyed(readings).groupBy("device_id").agg(F.max_by(row, order).alias("_r"))
            .select("device_id", "_r.*"))


def typed_exports(configs: DataFrame) -> DataFrame:
    """Every export row with its export date and numbers read as doubles."""
    return with_export_date(configs).withColumns({
        "scale": decimal_text_to_double("scale"),
        "offset": decimal_text_to_double("offset")})


def config_as_of(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Calibrate each reading with the export in force on its own date.

    The export in force for a (device, date) is the newest export on or
    before that date listing the device.  It is resolved on distinct
    (device, date) pairs against distinct (device, export date) pairs -
    both small and bounded by devices x days - then equi-joined back, so
    no range join touches the readings.
    """
    exports = typed_exports(configs).where(F.col("device_id").isNotNull())
    listed = exports.select("device_id", "export_date").distinct()
    days = (readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
            .select("device_id", F.to_date("event_ts").alias("_day")).distinct())
    in_force = (days.join(listed, "device_id")
                .where(F.col("export_date") <= F.date_format("_day", "yyyy-MM-dd"))
                .groupBy("device_id", "_day").agg(F.max("export_date").alias("export_date")))
    rows = exports.select("device_id", "export_date", "device_type", "scale", "offset")
    resolved = in_force.join(rows, ["device_id", "export_date"])
    joined = (readings.withColumn("_day", F.to_date("event_ts"))
              .join(resolved, ["device_id", "_day"], "left"))
    return joined.select(
        "batch_hour", "file_row", "device_id", "event_ts", "export_date", "device_type",
        "scale", "offset",
        (F.col("temperature") * F.col("scale") + F.col("offset")).alias("calibrated_temperature"),
        (F.col("humidity") * F.col("scale") + F.col("offset")).alias("calibrated_humidity"))


def config_changes(configs: DataFrame) -> DataFrame:
    """Per device, each export where its configuration differs from the previous.

    Exports listing a device with several different tuples give it no
    value there and are skipped.  The window runs over one row per device
    and export, not over readings.
    """
    value = F.struct("device_type", "scale", "offset", "calibration_date")
    per_export = (typed_exports(configs).where(F.col("device_id").isNotNull())
                  .groupBy("device_id", "export_date")
                  .agg(F.count_distinct(value).alias("_variants"), F.any_value(value).alias("_v"))
                  .where(F.col("_variants") == 1))
    w = Window.partitionBy("device_id").orderBy("export_date")
    prev = per_export.withColumns({"_prev": F.lag("_v").over(w),
                                   "previous_export_date": F.lag("export_date").over(w)})
    changed = prev.where(F.col("_prev").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev")))
    return changed.select("device_id", "export_date", "_v.device_type", "_v.scale",
                          "_v.offset", "_v.calibration_date", "previous_export_date")


def silence_gaps(readings: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Consecutive distinct measurement times of a device more than ``gap_hours`` apart.

    Split by device-day (see :mod:`sensorflow.operators.sequences`), so a
    busy device's history is spread over many tasks.
    """
    times = _keyed(readings).select("device_id", "event_ts").distinct()
    return seq.silence_gaps(times, int(gap_hours * 3600 * 1_000_000))


def missing_hours(readings: DataFrame) -> DataFrame:
    """Hours between the first and last file that have no file.

    Only the two bounds reach the Spark driver; the hour grid is generated
    in parallel with ``range`` (one row per hour of the span) and
    anti-joined with the distinct hours present.
    """
    spark = readings.sparkSession
    present = readings.select("batch_hour").distinct()
    lo, hi = present.agg(F.min("batch_hour"), F.max("batch_hour")).collect()[0]
    schema = "batch_hour string, hour_start timestamp_ntz"
    if lo is None:
        return spark.createDataFrame([], schema)
    bounds = spark.createDataFrame([(lo, hi)], "lo string, hi string").select(
        batch_hour_start("lo").alias("lo"), batch_hour_start("hi").alias("hi")).collect()[0]
    hours = int((bounds["hi"] - bounds["lo"]).total_seconds() // 3600) + 1
    start = F.lit(bounds["lo"].isoformat(sep=" ")).cast("timestamp_ntz")
    grid = spark.range(hours).select(
        F.timestamp_add("HOUR", F.col("id"), start).alias("hour_start"))
    grid = grid.withColumn("batch_hour", F.date_format("hour_start", "yyyy-MM-dd/HH"))
    return grid.join(present, "batch_hour", "left_anti").select("batch_hour", "hour_start")


def hourly_device_stats(enriched: DataFrame) -> DataFrame:
    """Per device and clock hour of measurement: counts and calibrated summaries."""
    t = F.col("calibrated_temperature")
    return (_keyed(enriched)
            .groupBy("device_id",
                     F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(t).alias("temp_min"),
                 F.max(t).alias("temp_max"), F.avg(t).alias("temp_mean"),
                 F.avg("calibrated_humidity").alias("humid_mean"),
                 F.count_if("anomaly_flag").alias("anomalies")))


def daily_type_summary(enriched: DataFrame) -> DataFrame:
    """Per event date and device type: readings, devices, anomalies and means."""
    return enriched.groupBy("event_date", "device_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if("anomaly_flag").alias("anomalies"),
        F.avg("calibrated_temperature").alias("temp_mean"),
        F.avg("calibrated_humidity").alias("humid_mean"))


def anomaly_cube(enriched: DataFrame) -> DataFrame:
    """Readings and anomalies for every subset of (date, type, sensor), with totals."""
    dims = ("event_date", "device_type", "sensor_type")
    flags = ("all_dates", "all_types", "all_sensors")
    return enriched.cube(*dims).agg(
        *[F.grouping(d).cast("boolean").alias(f) for d, f in zip(dims, flags)],
        F.count(F.lit(1)).alias("readings"),
        F.count_if("anomaly_flag").alias("anomalies")).select(*dims, *flags, "readings",
                                                               "anomalies")


def top_anomalous_devices(enriched: DataFrame, k: int = 5, salts: int = 64) -> DataFrame:
    """Per date, the ``k`` devices with most anomalous rows (ties by device id).

    Two-stage top-k: devices are hashed into ``salts`` groups per date and
    each group keeps its own top ``k``; the final ranking sorts at most
    ``k * salts`` rows per date, however many devices report.
    """
    per_device = (enriched.where(F.col("device_id").isNotNull() & F.col("event_date").isNotNull())
                  .groupBy("event_date", "device_id")
                  .agg(F.count_if("anomaly_flag").alias("anomalies"))
                  .where(F.col("anomalies") > 0))
    order = (F.desc("anomalies"), F.asc("device_id"))
    salted = per_device.withColumn("_salt", F.pmod(F.xxhash64("device_id"), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("event_date", "_salt").orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("event_date").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("event_date", "rank", "device_id", "anomalies")


def anomaly_episodes(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged rows per device, with span and peak.

    Each row's run id is the number of unflagged rows before it (counted
    per device-day plus earlier days); flagged rows sharing a run id form
    one episode, reduced by a grouped aggregate.
    """
    # The rows are saved in order, so only what an episode tells goes along.
    marked = seq.flagged_runs(rows.select("device_id", "event_ts", "calibrated_temperature", "anomaly_flag"))
    return (marked.where("anomaly_flag").groupBy("device_id", "_run")
            .agg(F.min("event_ts").alias("episode_start"), F.max("event_ts").alias("episode_end"),
                 F.count(F.lit(1)).alias("readings"),
                 F.max("calibrated_temperature").alias("peak_temp"))
            .drop("_run"))


def ewma(rows: DataFrame, alpha: float = 0.3, value: str = "calibrated_temperature",
         out: str = "ewma_temp") -> DataFrame:
    """Exponentially weighted moving average per device in time order.

    ``s = alpha * x + (1 - alpha) * s`` over non-null values, starting at the
    first value; null values leave ``s`` unchanged.  Each device's rows are cut
    into chunks.  Inside a chunk the average is a running sum of weighted
    values; what enters it from earlier chunks is their last averages, each
    weighted by the number of values since, so every value counts that a
    double can still hold.  Rows are identified by ``(device_id, event_ts)``,
    one row per key.
    """
    keep = max(1.0 - alpha, 1e-300)
    fall = -math.log(keep)
    # Inverse weights inside a chunk stay below e**600; weights under e**-740 are zero.
    size = int(max(1, min(seq.CHUNK_ROWS, 600 / fall)))
    reach = int(740 / fall) + size + 1
    weight = lambda n: F.pow(F.lit(keep), n)
    inside = Window.partitionBy("device_id", "_b").orderBy("event_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    chunked = (seq.in_chunks(rows, size).withColumn("_k", F.count(value).over(inside))
               .withColumn("_s", F.coalesce(F.sum(F.lit(alpha) * F.col(value) * weight(-F.col("_k"))).over(inside),
                                            F.lit(0.0)) * weight(F.col("_k"))))
    by_time = Window.partitionBy("device_id").orderBy("_b")
    ends = (chunked.groupBy("device_id", "_b").agg(
        F.max("_k").alias("_n"), F.max_by("_s", "event_ts").alias("_last"),
        F.min_by(value, F.when(F.col(value).isNotNull(), F.col("event_ts"))).alias("_x"))
        .withColumn("_end", F.sum("_n").over(by_time))
        .withColumn("_start", F.col("_end") - F.col("_n"))
        .withColumn("_x", F.first("_x", ignorenulls=True).over(by_time)))
    recent = Window.partitionBy("device_id").orderBy("_end").rangeBetween(-reach, Window.currentRow)
    earlier = F.collect_list(F.when(F.col("_n") > 0, F.struct("_end", "_last"))).over(recent)
    entering = ends.withColumn("_recent", earlier).select(
        "device_id", "_b", "_start",
        (F.aggregate(F.filter("_recent", lambda e: e["_end"] <= F.col("_start")), F.lit(0.0),
                     lambda total, e: total + e["_last"] * weight(F.col("_start") - e["_end"]))
         + F.col("_x") * weight(F.col("_start"))).alias("_in"))
    average = F.when(F.col("_start") + F.col("_k") > 0, F.col("_s") + F.col("_in") * weight(F.col("_k")))
    return chunked.join(entering, ["device_id", "_b"]).select(*rows.columns, average.alias(out))


def stale_type_rows(table: DataFrame) -> DataFrame:
    """Devices whose rows hold two or more distinct non-null device types."""
    return (table.where(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(F.array_sort(F.collect_set("device_type")).alias("types"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("types") >= 2))


def zscore_outliers(rows: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population standard deviations from their device mean."""
    v = F.col("calibrated_temperature")
    stats = rows.groupBy("device_id").agg(F.avg(v).alias("device_mean"),
                                          F.stddev_pop(v).alias("device_std"))
    joined = rows.where(v.isNotNull()).join(stats, "device_id")
    dev = v - F.col("device_mean")
    return (joined.where((F.col("device_std") > 0) & (F.abs(dev) > F.lit(z) * F.col("device_std")))
            .select("device_id", "event_ts", "calibrated_temperature", "device_mean",
                    "device_std", (dev / F.col("device_std")).alias("zscore")))


def drift_trend(rows: DataFrame, origin: str = "2026-03-02 00:00:00") -> DataFrame:
    """Least-squares line of calibrated temperature over days, per device."""
    y = F.col("calibrated_temperature")
    t = (F.timestamp_diff("MICROSECOND", F.lit(origin).cast("timestamp_ntz"), F.col("event_ts"))
         .cast("double") / F.lit(86_400_000_000.0))
    data = rows.where(y.isNotNull()).withColumn("_t", t)
    fit = data.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi"),
        F.regr_slope(y, F.col("_t")).alias("slope_per_day"),
        F.regr_intercept(y, F.col("_t")).alias("intercept"),
        F.regr_r2(y, F.col("_t")).alias("r2"))
    return fit.where(F.col("_lo") < F.col("_hi")).select(
        "device_id", "n", "slope_per_day", "intercept", "r2")


def approx_distinct_devices(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact rows and a mergeable HLL sketch estimate of distinct devices.

    Sketches are built per task and merged, so the shuffle carries one
    sketch per day and task; for small counts the sketch keeps exact
    coupons.  ``lg_k`` = 14 gives a relative standard error near 0.8%.
    """
    return (_keyed(readings).groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.hll_sketch_agg("device_id", lg_k).alias("_sketch"))
            .select("event_date", "readings",
                    F.round(F.hll_sketch_estimate("_sketch")).cast("long").alias("devices_estimate")))


def approx_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device type: median, 95th and 99th percentile of calibrated temperature."""
    t = F.col("calibrated_temperature")
    q = F.percentile_approx(t, [0.5, 0.95, 0.99], accuracy)
    return (enriched.where(t.isNotNull()).groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("device_type", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def config_coverage(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Devices sending readings versus devices listed in the configuration."""
    sent = (readings.where(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings")))
    listed = (config.where(F.col("device_id").isNotNull()).groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("config_rows")))
    both = sent.join(listed, "device_id", "full_outer").fillna(0, ["readings", "config_rows"])
    return both.select("device_id", "readings", "config_rows",
                       (F.col("readings") > 0).alias("in_readings"),
                       (F.col("config_rows") > 0).alias("in_config"))


def config_key_conflicts(configs: DataFrame) -> DataFrame:
    """Devices listed more than once in one export, and whether listings disagree."""
    variant = F.struct("device_type", "scale", "offset", "calibration_date")
    return (configs.where(F.col("device_id").isNotNull())
            .groupBy("source_path", "device_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct(variant).alias("variants"))
            .where(F.col("listings") >= 2)
            .withColumn("conflicting", F.col("variants") > 1))


def file_paths(readings: DataFrame) -> DataFrame:
    """Distinct logical hours with their zone-less start and raw file path."""
    return (readings.select("batch_hour").distinct()
            .select("batch_hour", batch_hour_start("batch_hour").alias("hour_start"),
                    raw_file_path("batch_hour").alias("path")))


def ledger_lookup(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whether the ledger holds each hourly file's exact path."""
    files = file_paths(readings).select("batch_hour", "path")
    marked = ledger.select("path").distinct().withColumn("processed", F.lit(True))
    return (files.join(marked, "path", "left")
            .select("batch_hour", "path", F.coalesce("processed", F.lit(False)).alias("processed")))


def ledger_reconcile(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every file path and ledger text: processed, pending or unknown."""
    files = file_paths(readings).select("path").withColumn("_file", F.lit(True))
    lines = ledger.groupBy("path").agg(F.count(F.lit(1)).alias("ledger_lines"))
    both = files.join(lines, "path", "full_outer")
    status = (F.when(F.col("_file").isNull(), "unknown")
              .when(F.coalesce("ledger_lines", F.lit(0)) > 0, "processed")
              .otherwise("pending"))
    return both.select("path", status.alias("status"),
                       F.coalesce("ledger_lines", F.lit(0)).cast("long").alias("ledger_lines"))


def stored_flag_audit(stored: DataFrame) -> DataFrame:
    """Per event date: rows, stored flags, and flags that disagree with the thresholds."""
    expected = anomaly_condition("calibrated_temperature", "calibrated_humidity")
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("anomaly_flag").alias("flagged"),
        F.count_if(F.col("anomaly_flag") != expected).alias("mismatches"))


def recalibrate_stored(stored: DataFrame, config: DataFrame) -> DataFrame:
    """Recompute stored calibrations with the configuration, where raw values exist.

    A device is recalibrated only when exactly one of its configuration
    rows has both coefficients; the per-device coefficients are a small
    side shipped to every task when its size allows.
    """
    valid = F.col("scale").isNotNull() & F.col("offset").isNotNull()
    coeffs = (config.where(F.col("device_id").isNotNull()).groupBy("device_id")
              .agg(F.count_if(valid).alias("_n"),
                   F.max_by(F.struct("scale", "offset"), valid.cast("int")).alias("_c"))
              .where(F.col("_n") == 1)
              .select("device_id", F.col("_c.scale").alias("_scale"),
                      F.col("_c.offset").alias("_offset")))
    coeffs = sized_for_broadcast(coeffs, settings.BROADCAST_MAX_ROWS)
    joined = stored.join(coeffs, "device_id", "left")
    ok = (F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
          & F.col("_scale").isNotNull())
    t = F.col("temperature") * F.col("_scale") + F.col("_offset")
    h = F.col("humidity") * F.col("_scale") + F.col("_offset")
    return joined.select(
        "device_id", "event_ts", "calibrated_temperature",
        F.when(ok, t).otherwise(F.col("calibrated_temperature")).alias("new_calibrated_temperature"),
        F.when(ok, h).otherwise(F.col("calibrated_humidity")).alias("new_calibrated_humidity"),
        F.when(ok, anomaly_condition(t, h)).otherwise(F.col("anomaly_flag")).alias("new_anomaly_flag"),
        ok.alias("recalibrated"))


def batch_schema_drift(readings: DataFrame) -> DataFrame:
    """Per hourly file: which optional columns it fills, and how many are new.

    The previous file comes from a window over the files of the same day;
    the first file of a day takes the last file of the previous day that
    has files, from a window over one row per day.
    """
    per_file = readings.groupBy("batch_hour").agg(
        F.bool_or(F.col("battery_pct").isNotNull()).alias("has_battery_pct"),
        F.bool_or(F.col("firmware").isNotNull()).alias("has_firmware"))
    per_file = per_file.withColumn("_day", F.substring("batch_hour", 1, 10))
    last_of_day = per_file.groupBy("_day").agg(
        F.max_by(F.struct("has_battery_pct", "has_firmware"), "batch_hour").alias("_last"))
    prev_day = last_of_day.withColumn(
        "_prev_day", F.lag("_last").over(Window.orderBy("_day"))).drop("_last")
    w = Window.partitionBy("_day").orderBy("batch_hour")
    prev = F.coalesce(F.lag(F.struct("has_battery_pct", "has_firmware")).over(w),
                      F.col("_prev_day"))
    marked = per_file.join(prev_day, "_day").withColumn("_prev", prev)
    new = (F.when(F.col("has_battery_pct") & ~F.coalesce("_prev.has_battery_pct", F.lit(True)), 1)
           .otherwise(0)
           + F.when(F.col("has_firmware") & ~F.coalesce("_prev.has_firmware", F.lit(True)), 1)
           .otherwise(0))
    return marked.select("batch_hour", "has_battery_pct", "has_firmware",
                         new.cast("int").alias("new_columns"))


def lost_batches(readings: DataFrame, ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """How much of every hourly file that the ledger lists is in the stored table.

    Counts the different non-null (device, time) keys of each such batch and
    those of them that are stored, whichever batch brought them: ``complete``,
    ``partial`` or ``lost``.
    """
    processed = ledger_lookup(readings, ledger).where("processed").select("batch_hour")
    keys = _keyed(readings.select("batch_hour", "device_id", "event_ts")).join(
        sized_for_broadcast(processed, settings.BROADCAST_MAX_ROWS), "batch_hour", "left_semi").distinct()
    there = _keyed(stored.select("device_id", "event_ts")).distinct().withColumn("_stored", F.lit(True))
    counts = keys.join(there, ["device_id", "event_ts"], "left").groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("keys"), F.count("_stored").alias("stored_keys"))
    status = (F.when(F.col("stored_keys") == F.col("keys"), "complete")
              .when(F.col("stored_keys") == 0, "lost").otherwise("partial"))
    return processed.join(counts, "batch_hour", "left").na.fill(0, ["keys", "stored_keys"]).withColumn("status", status)


def one_listing(config: DataFrame) -> DataFrame:
    """One row per non-null device of an export: the smallest scale, then the smallest offset, nulls last."""
    c = F.struct(F.col("scale").isNull(), "scale", F.col("offset").isNull(), "offset")
    return config.where("device_id is not null").groupBy("device_id").agg(F.min(c).alias("of")).select(
        "device_id", "of.scale", "of.offset")


def config_switch(readings: DataFrame, previous: DataFrame, newest: DataFrame) -> DataFrame:
    """Per device, how calibration and anomaly flags change from one configuration export to the next.

    ``readings`` have one row per non-null key.  A device that an export lists
    several times has the one listing of :func:`one_listing`.
    """
    rows = _keyed(readings)
    for name, config in (("previous", previous), ("newest", newest)):
        listed = one_listing(config).select("device_id", F.lit(True).alias(f"in_{name}"), F.col("scale").alias(f"_s_{name}"),
                                            F.col("offset").alias(f"_o_{name}"))
        value = lambda sensor: F.col(sensor) * F.col(f"_s_{name}") + F.col(f"_o_{name}")
        rows = rows.join(sized_for_broadcast(listed, settings.BROADCAST_MAX_ROWS), "device_id", "left").withColumns({
            f"_t_{name}": value("temperature"), f"_h_{name}": value("humidity")}).withColumn(
            f"_flag_{name}", anomaly_condition(f"_t_{name}", f"_h_{name}"))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.bool_or("in_previous"), F.lit(False)).alias("in_previous"),
        F.coalesce(F.bool_or("in_newest"), F.lit(False)).alias("in_newest"),
        F.count_if("_flag_previous").alias("anomalies_previous"), F.count_if("_flag_newest").alias("anomalies_newest"),
        F.count_if(F.col("_flag_previous") != F.col("_flag_newest")).alias("changed_flags"),
        F.avg(F.col("_t_newest") - F.col("_t_previous")).alias("mean_temp_shift"))


def hot_hours(rows: DataFrame) -> DataFrame:
    """Per device and hour of day, the share of anomalous readings, over all dates.

    Dates are counted first, so no distinct count is needed; ``other_share`` is
    the share in the device's other hours, null if it has none.
    """
    hours = rows.groupBy("device_id", "event_hour", "event_date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("anomaly_flag").alias("anomalies")).groupBy("device_id", "event_hour").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies"),
        F.count_if(F.col("anomalies") > 0).alias("anomalous_dates"))
    device = Window.partitionBy("device_id")
    others = F.sum("readings").over(device) - F.col("readings")
    other_anomalies = F.sum("anomalies").over(device) - F.col("anomalies")
    return hours.select(
        "device_id", "event_hour", "readings", "anomalies", (F.col("anomalies") / F.col("readings")).alias("anomaly_share"),
        "anomalous_dates", F.when(others > 0, other_anomalies / others).alias("other_share"))
