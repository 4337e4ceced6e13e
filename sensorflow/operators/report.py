"""Run reporting: counts, stage durations and one summary row per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.functions.scalar import (elapsed_seconds, iso_timestamp, scheduled_run_id,
                                         timestamp_literal)
from sensorflow.operators.enrich import sized_for_broadcast, utc_now
from sensorflow.operators.quality import batch_check_counts

DURATION_COLUMNS = tuple(f"{t}_duration_sec" for t in settings.STAGE_TASKS)
REPORT_COLUMNS = ("run_ts", "records_processed", "anomalies_detected", "validation_issues",
                  *DURATION_COLUMNS)


def stage_attempt_seconds(stage_log: DataFrame) -> DataFrame:
    """Elapsed seconds of every logged attempt; null when a time is missing."""
    return stage_log.select(
        "run_id", "task_id", "try_number",
        elapsed_seconds(iso_timestamp("start_time"), iso_timestamp("end_time"))
        .alias("elapsed_sec"))


def stage_durations(stage_log: DataFrame, tasks=settings.STAGE_TASKS) -> DataFrame:
    """One row per run: seconds of each stage's last started attempt.

    A single grouped aggregate with one ``max_by`` per stage (ordered by
    try number over attempts that started) - no pivot pass, and partial
    aggregation before the shuffle.
    """
    started = F.col("start_time").isNotNull()
    secs = elapsed_seconds(iso_timestamp("start_time"), iso_timestamp("end_time"))
    aggs = [F.max_by(F.when(F.col("task_id") == t, secs),
                     F.when((F.col("task_id") == t) & started, F.col("try_number")))
            .alias(f"{t}_duration_sec") for t in tasks]
    return stage_log.groupBy("run_id").agg(*aggs)


def anomaly_count(stored: DataFrame) -> DataFrame:
    """Per event date: stored rows and those whose stored flag is true."""
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("anomaly_flag")).alias("anomalies"))


def record_counts(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Per batch: raw rows, configuration rows and rows after the config join.

    Enriched rows are counted without running the enrichment: each reading
    yields as many rows as its device has configuration listings (at least
    one), so one pass over the readings joined to per-device listing counts
    (a small, broadcast side) suffices.
    """
    config_rows = config.count()
    listings = (config.where(F.col("device_id").isNotNull())
                .groupBy("device_id").agg(F.count(F.lit(1)).alias("_listings")))
    listings = sized_for_broadcast(listings, settings.BROADCAST_MAX_ROWS)
    fanned = readings.select("batch_hour", "device_id").join(listings, "device_id", "left")
    return fanned.groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("telemetry_rows"),
        F.lit(config_rows).cast("long").alias("config_rows"),
        F.sum(F.coalesce(F.col("_listings"), F.lit(1))).cast("long").alias("enriched_rows"))


def run_reports(enriched: DataFrame, stage_log: DataFrame | None = None, run_ts=None,
                scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """One report per batch: rows, trusted anomaly flags, issue rows, durations.

    Rows, anomalies and issues all come from the counts that the quality
    checks use; stage durations are joined on the batch's scheduler run id.
    """
    counts, structs = batch_check_counts(
        enriched, scope, extra={"_anomalies": F.count_if(F.col("anomaly_flag"))})
    fired = [F.when(s.getField("fires"), 1).otherwise(0) for s in structs]
    issues = sum(fired[1:], fired[0]) if fired else F.lit(0)
    report = counts.select(
        *scope, timestamp_literal(run_ts or utc_now()).alias("run_ts"),
        F.col("_rows").alias("records_processed"),
        F.col("_anomalies").cast("long").alias("anomalies_detected"),
        issues.cast("long").alias("validation_issues"))
    if stage_log is not None:
        durations = stage_durations(stage_log)
        report = report.withColumn("_run_id", scheduled_run_id(scope[0])).join(
            durations.withColumnRenamed("run_id", "_run_id"), "_run_id", "left").drop("_run_id")
    else:
        report = report.withColumns({c: F.lit(None).cast("double") for c in DURATION_COLUMNS})
    return report.select(*scope, *REPORT_COLUMNS)


def stage_retry_report(stage_log: DataFrame) -> DataFrame:
    """Per stage: runs, attempts, failures, retried, succeeded and blocked runs."""
    run = F.col("run_id")
    return stage_log.groupBy("task_id").agg(
        F.count_distinct(run).alias("runs"),
        F.count_if(F.col("try_number") >= 1).alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failed_attempts"),
        F.count_distinct(F.when(F.col("try_number") >= 2, run)).alias("retried_runs"),
        F.count_distinct(F.when(F.col("state") == "success", run)).alias("succeeded_runs"),
        F.count_distinct(F.when(F.col("state") == "upstream_failed", run))
        .alias("upstream_failed_runs"))


def run_duration_trends(history: DataFrame) -> DataFrame:
    """Per run date of the history (exact repeats once): volumes and mean durations."""
    timed = F.col(DURATION_COLUMNS[0]).isNotNull()
    for c in DURATION_COLUMNS[1:4]:
        timed = timed & F.col(c).isNotNull()
    return (history.distinct()
            .groupBy(F.substring("run_ts", 1, 10).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum("records_processed").cast("long").alias("records"),
                 F.sum("anomalies_detected").cast("long").alias("anomalies"),
                 F.avg("transform_data_duration_sec").alias("mean_transform_sec"),
                 F.avg("load_to_iceberg_duration_sec").alias("mean_load_sec"),
                 F.count_if(timed).alias("timed_runs")))


def history_rows(reports: DataFrame) -> DataFrame:
    """Run reports in the run history's form: the run time as ISO text."""
    return reports.withColumn("run_ts", F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
