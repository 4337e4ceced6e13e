"""Jobs over a lake folder: quality checks, run reports and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.operators import analytics as A
from sensorflow.operators.quality import (first_of_repeated, issue_counts, outlier_rows, quality_issues,
                                          quality_report, quarantine_reasons)
from sensorflow.operators.report import (anomaly_count, history_rows, record_counts,
                                         run_duration_trends,
                                         run_reports, stage_attempt_seconds, stage_durations,
                                         stage_retry_report)
from sensorflow.operators.tables import keyed, merge_source
from sensorflow.plans.lake import Lake
from sensorflow.plans.loading import Warehouse
from sensorflow.session import new_work_dir
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.operators.modeling import behaviour_clusters, hourly_series, seasonal_forecast
from sensorflow.operators.series import hourly_gap_filled
from sensorflow.settings import FAILED_READING
from sensorflow.sources.config import config_csv_scan, previous_config_path
from sensorflow.sources.files import (append_history, csv_export, init_history, init_ledger,
                                      mark_processed, parquet_roundtrip)
from sensorflow.sources.target_table import staged


def _batch_issues(spark, root, check):
    """Issues of one check that does not look at the per-device means."""
    return quality_issues(Lake(spark, root).flagged(), checks=(check,))


def null_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, each column with missing values and how many."""
    return quality_issues(Lake(spark, root).enriched(), checks=("null_check",))


def duplicate_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, rows repeating a (device, time) key beyond the first."""
    return _batch_issues(spark, root, "duplicate_check")


def calibration_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of typed readings (no calibrated columns): the missing-columns issue."""
    return quality_issues(Lake(spark, root).typed_readings(), checks=("calibration_check",))


def outlier_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the temperature and humidity outlier counts."""
    return _batch_issues(spark, root, "outlier_check")


def type_mismatch_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, sensor columns holding non-numeric or missing values."""
    return _batch_issues(spark, root, "type_mismatch")


def quality_report_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """All checks of every batch, written as the issues table and read back."""
    lake = Lake(spark, root, run_ts)
    issues = quality_report(lake.enriched(), lake.run_ts)
    return parquet_roundtrip(issues, new_work_dir(spark, "issues"))


def temperature_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows with calibrated temperature outside the allowed range."""
    rows = outlier_rows(Lake(spark, root).flagged(), "calibrated_temperature",
                        settings.COLD_THRESHOLD, settings.HOT_THRESHOLD)
    return rows.select("batch_hour", "file_row", "device_id", "event_ts", "scale", "offset",
                       "calibrated_temperature")


def humidity_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows with calibrated humidity below the dryness bound."""
    rows = outlier_rows(Lake(spark, root).flagged(), "calibrated_humidity",
                        settings.DRY_THRESHOLD, None)
    return rows.select("batch_hour", "file_row", "device_id", "event_ts", "scale", "offset",
                       "calibrated_humidity")


def record_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: raw, configuration and enriched row counts."""
    lake = Lake(spark, root)
    return record_counts(lake.readings(), lake.typed_config())


def anomaly_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per event date of the stored table: rows and stored anomaly flags."""
    return anomaly_count(Lake(spark, root).table("stored_telemetry"))


def issue_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: the number of quality issue rows."""
    return issue_counts(Lake(spark, root).enriched())


def stage_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduler run: seconds of each of the five stages."""
    return stage_durations(Lake(spark, root).table("stage_log"))


def elapsed_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed seconds of every logged stage attempt."""
    return stage_attempt_seconds(Lake(spark, root).table("stage_log"))


def run_report_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """One report per batch, appended to a working copy of the run history."""
    lake = Lake(spark, root, run_ts)
    reports = run_reports(lake.enriched(), lake.table("stage_log"), lake.run_ts)
    path = new_work_dir(spark, "history")
    init_history(spark, path, lake.table("run_history"))
    history = append_history(spark, path, history_rows(reports))
    return (history.where(F.col("batch_hour").isNotNull())
            .withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))
            .select(*reports.columns))



def run_history_append_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The run history after appending every batch's report (once per batch)."""
    lake = Lake(spark, root, run_ts)
    reports = history_rows(run_reports(lake.enriched(), lake.table("stage_log"), lake.run_ts))
    # One row per batch, which both deliveries below read.
    reports = parquet_roundtrip(reports, new_work_dir(spark, "reports"))
    path = new_work_dir(spark, "history")
    init_history(spark, path, lake.table("run_history"))
    append_history(spark, path, reports)
    return append_history(spark, path, reports)


def stage_retry_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: failures, retries and blocked runs."""
    return stage_retry_report(Lake(spark, root).table("stage_log"))


def run_duration_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily volumes and stage durations of past runs."""
    return run_duration_trends(Lake(spark, root).table("run_history"))


def quarantine_and_load(lake: Lake, path: str) -> Warehouse:
    """Write readings that fail a check to ``path/quarantined``, the others to ``path/clean``, and load these."""
    spark = lake.spark
    readings = lake.typed_readings()
    tagged = quarantine_reasons(readings, repeated=staged(first_of_repeated(readings), f"{path}/repeated"))
    staged(tagged.where("quarantined"), f"{path}/quarantined")
    clean = staged(tagged.where("not quarantined"), f"{path}/clean").drop("quarantined", "reason")
    batches = sorted(r[0] for r in clean.select(settings.BATCH_COLUMN).distinct().collect())
    warehouse = Warehouse.start(spark, lake)
    warehouse.apply_once(lake.enriched(clean), batches, clean)
    return warehouse


def quarantine_bad_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged loadable or quarantined; quarantined rows are saved apart, clean ones loaded."""
    path = new_work_dir(spark, "quarantine")
    quarantine_and_load(Lake(spark, root), path)
    saved = spark.read.parquet(f"{path}/quarantined").unionByName(spark.read.parquet(f"{path}/clean"))
    return saved.select("batch_hour", "file_row", "device_id", "event_ts", "quarantined",
                        "reason")


def parquet_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows written to a Parquet folder (overwritten) and read back."""
    rows = Lake(spark, root).enriched()
    path = new_work_dir(spark, "roundtrip")
    parquet_roundtrip(rows, path)
    return parquet_roundtrip(rows, path).select(
        "batch_hour", "file_row", "device_id", "event_ts", "calibrated_temperature",
        "calibrated_humidity", "anomaly_flag")


def csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality issues exported as one CSV with a header and read back."""
    lake = Lake(spark, root)
    issues = quality_report(lake.enriched(), lake.run_ts)
    back = csv_export(issues, new_work_dir(spark, "issues-csv"))
    return back.select("batch_hour", "issue_type", "column", "count", "description")


# Analyses -----------------------------------------------------------------

def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings that arrived in a later (or earlier) file than their hour."""
    return A.late_arrival_report(Lake(spark, root).typed_readings())


def dedupe_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """One reading per device and time, the last to arrive; null keys kept."""
    return A.dedupe_latest(Lake(spark, root).typed_readings())


def latest_reading_per_device_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest measurement of every device."""
    return A.latest_reading_per_device(Lake(spark, root).typed_readings())


def config_as_of_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings calibrated with the export in force on their own date."""
    lake = Lake(spark, root)
    return A.config_as_of(lake.typed_readings(), lake.table("device_configs"))


def config_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first configuration and every later change, export by export."""
    return A.config_changes(Lake(spark, root).table("device_configs"))


def device_silence_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than six hours between a device's consecutive measurements."""
    return A.silence_gaps(Lake(spark, root).typed_readings())


def missing_batch_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours between the first and last file that have no file."""
    return A.missing_hours(Lake(spark, root).readings())


def hourly_device_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device and clock hour of measurement: counts and calibrated summaries."""
    return A.hourly_device_stats(Lake(spark, root).flagged())


def daily_type_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per date and device type: readings, devices, anomalies and means."""
    return A.daily_type_summary(Lake(spark, root).flagged())


def batch_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly file: which optional columns it fills and how many are new."""
    return A.batch_schema_drift(Lake(spark, root).readings())


def recalibrate_stored_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows recalibrated with the newest configuration where possible."""
    lake = Lake(spark, root)
    return A.recalibrate_stored(lake.table("stored_telemetry"), lake.typed_config())


def anomaly_rollup_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings and anomalies for every subset of date, type and sensor."""
    return A.anomaly_cube(Lake(spark, root).flagged())


def top_anomalous_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the five devices with the most anomalous readings."""
    return A.top_anomalous_devices(Lake(spark, root).flagged())


def _kept_source(spark, root) -> DataFrame:
    """Enriched rows reduced to one per non-null key, as the merge keeps them."""
    return keyed(merge_source(Lake(spark, root).flagged()))


def anomaly_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive anomalous readings per device, with span and peak."""
    return A.anomaly_episodes(_kept_source(spark, root))


def ewma_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the exponentially weighted moving average of temperature."""
    rows = _kept_source(spark, root).select("device_id", "event_ts", "calibrated_temperature")
    return A.ewma(rows)


def gap_filled_hourly_series_job(spark: SparkSession, root: str, start: str = "2026-03-02 00:00:00",
                                 end: str = "2026-04-27 00:00:00") -> DataFrame:
    """Each device's hourly means without missing hours in ``[start, end)``, short gaps filled."""
    ts = F.col("event_ts")
    rows = _kept_source(spark, root).where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    measured = F.when(F.coalesce(F.col("temperature") != FAILED_READING, F.lit(True)), F.col("calibrated_temperature"))
    return hourly_gap_filled(rows, {"temp": measured, "humid": "calibrated_humidity"})


def device_hot_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device and hour of day, the share of anomalous readings, to spot devices that fail at fixed times."""
    return A.hot_hours(_kept_source(spark, root))


def lost_batch_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly files marked as processed, and how much of each is in the stored table."""
    lake = Lake(spark, root)
    return A.lost_batches(lake.typed_readings(), lake.table("ingest_ledger"), lake.table("stored_telemetry"))


def config_switch_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device, what the newest configuration export changes against the one before."""
    lake = Lake(spark, root)
    configs, before = lake.table("device_configs"), previous_config_path(lake.table("config_files"))
    return A.config_switch(A.dedupe_latest(lake.typed_readings()), config_csv_scan(configs, before), lake.typed_config())


def device_zscore_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their device's mean."""
    return A.zscore_outliers(_kept_source(spark, root))


def sensor_drift_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the least-squares trend of calibrated temperature per day."""
    return A.drift_trend(_kept_source(spark, root))


def approx_distinct_devices_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the exact row count and a sketch estimate of devices."""
    return A.approx_distinct_devices(Lake(spark, root).typed_readings())


def approx_temperature_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device type, approximate median, 95th and 99th percentile."""
    return A.approx_quantiles(Lake(spark, root).flagged())


def config_coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices in readings versus devices in the newest configuration."""
    lake = Lake(spark, root)
    return A.config_coverage(lake.readings(), lake.typed_config())


def config_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices listed more than once in one export, and whether they disagree."""
    return A.config_key_conflicts(Lake(spark, root).table("device_configs"))


def ledger_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ledger holds each hourly file's exact path."""
    lake = Lake(spark, root)
    return A.ledger_lookup(lake.readings(), lake.table("ingest_ledger"))


def ledger_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Every file path and ledger line as processed, pending or unknown."""
    lake = Lake(spark, root)
    return A.ledger_reconcile(lake.readings(), lake.table("ingest_ledger"))


def batch_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly file's object path and hour start."""
    return A.file_paths(Lake(spark, root).readings())


def stored_flag_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per date: stored flags that disagree with the thresholds."""
    return A.stored_flag_audit(Lake(spark, root).table("stored_telemetry"))


def incremental_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the hourly files not yet in the ledger, then mark them.

    Pending hours come from an anti-match of file paths with the ledger;
    their readings are landed (one folder per hour) and only then are the
    paths appended to the ledger.  A second run finds nothing pending.
    """
    lake = Lake(spark, root)
    work = new_work_dir(spark, "ingest")
    init_ledger(spark, f"{work}/ledger", lake.table("ingest_ledger"))
    return ingest_pending(spark, lake, work)


def ingest_pending(spark: SparkSession, lake: Lake, work: str) -> DataFrame:
    """Land pending hours under ``work`` and mark them in ``work``/ledger."""
    ledger = spark.read.parquet(f"{work}/ledger")
    pending = (A.ledger_lookup(lake.readings(), ledger).where(~F.col("processed"))
               .select("batch_hour", "path"))
    pending = sized_for_broadcast(pending, 1_000_000)
    rows = lake.readings().join(pending.select("batch_hour"), "batch_hour", "left_semi")
    landing = f"{work}/landed"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_hour").parquet(landing))
    landed = (spark.read.schema(rows.schema).parquet(landing)
              .join(pending, "batch_hour", "inner")
              .groupBy("batch_hour", "path").agg(F.count(F.lit(1)).alias("rows")))
    counts = landed.collect()
    mark_processed(spark, f"{work}/ledger", pending.select("path"))
    return spark.createDataFrame(counts, "batch_hour string, path string, rows bigint")


def device_behaviour_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices clustered by calibrated behaviour, with odd ones marked."""
    return behaviour_clusters(Lake(spark, root).flagged())


def temperature_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each device's calibrated temperature forecast for its next six hours."""
    return seasonal_forecast(hourly_series(Lake(spark, root).flagged()))
