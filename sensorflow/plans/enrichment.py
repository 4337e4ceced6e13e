"""Jobs over a lake folder: scans, configuration and the enrichment steps.

Each ``*_job(spark, root)`` reads the landed tables under ``root`` and
returns a DataFrame; jobs whose output is a dataset also write it under the
session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.enrich import anomaly_flag, enrich_with_config, with_event_date_hour
from sensorflow.operators.windows import device_time_order, time_range_mean
from sensorflow.plans.lake import Lake
from sensorflow.plans.transform import write_enriched
from sensorflow.session import new_work_dir
from sensorflow.sources.config import (coerce_config_numbers, config_csv_scan,
                                       latest_config)
from sensorflow.sources.readings import (backfill_scan, hourly_scan, latest_batch_hour,
                                         type_readings)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written dataset with the schema it was written with."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def transform_telemetry_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Enrich every batch, save it one folder per batch, and return the saved rows."""
    lake = Lake(spark, root, run_ts)
    enriched = lake.enriched()
    path = new_work_dir(spark, "enriched")
    write_enriched(enriched, path)
    return read_back(spark, path, enriched)


def enrich_with_config_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reading joined to the newest configuration; unknown devices kept."""
    lake = Lake(spark, root)
    return enrich_with_config(lake.typed_readings(), lake.typed_config())


def _calibrated(spark, root) -> DataFrame:
    return Lake(spark, root).calibrated()


def calibrate_job(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated temperature and humidity of every enriched reading."""
    return _calibrated(spark, root).select(
        "batch_hour", "file_row", "device_id", "scale", "offset",
        "calibrated_temperature", "calibrated_humidity")


def anomaly_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly flag of every calibrated reading."""
    return anomaly_flag(_calibrated(spark, root)).select(
        "batch_hour", "file_row", "device_id", "scale", "offset",
        "calibrated_temperature", "calibrated_humidity", "anomaly_flag")


def parse_event_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw measurement-time text next to its parsed zone-less timestamp."""
    raw = Lake(spark, root).readings()
    return type_readings(raw.withColumn("event_ts_text", F.col("event_ts"))).select(
        "batch_hour", "file_row", "event_ts_text", "event_ts")


def event_date_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date and hour of day of every reading."""
    return with_event_date_hour(Lake(spark, root).typed_readings()).select(
        "batch_hour", "file_row", "event_ts", "event_date", "event_hour")


def coerce_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Configuration number text of every export row, read as doubles."""
    return coerce_config_numbers(Lake(spark, root).table("device_configs"))


def hour_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, device and hour of day: mean calibrated values on every row."""
    return Lake(spark, root).enriched().select(
        "batch_hour", "file_row", "device_id", "scale", "offset", "event_hour",
        "hour_avg_temp", "hour_avg_humid")


def day_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, device and date: mean calibrated values on every row."""
    return Lake(spark, root).enriched().select(
        "batch_hour", "file_row", "device_id", "scale", "offset", "event_date",
        "day_avg_temp", "day_avg_humid")


def rolling_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and device: mean of the current and six previous readings."""
    return Lake(spark, root).enriched().select(
        "batch_hour", "file_row", "device_id", "scale", "offset", "event_ts",
        "rolling_7d_temp", "rolling_7d_humid")


def device_time_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Each batch laid out by device and time, with the reading's device position."""
    ordered = device_time_order(Lake(spark, root).typed_readings())
    return (ordered.select("batch_hour", "file_row", "device_id", "event_ts", "device_pos")
            .orderBy("batch_hour", F.col("device_id").asc_nulls_last(), "device_pos"))


def rolling_7day_time_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device, mean calibrated values over the seven days up to each reading."""
    return time_range_mean(_calibrated(spark, root)).select(
        "batch_hour", "file_row", "device_id", "scale", "offset", "event_ts",
        "mean_7d_temp", "mean_7d_humid")


def audit_stamp_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Per batch: rows, distinct run stamps (always one) and the stamp."""
    stamped = Lake(spark, root, run_ts).flagged()
    return stamped.groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingestion_ts").alias("stamps"),
        F.max("ingestion_ts").alias("stamp"))


def hourly_scan_job(spark: SparkSession, root: str, batch_hour: str | None = None
                    ) -> DataFrame:
    """Typed readings of one hour (default: the newest hour present)."""
    readings = Lake(spark, root).readings()
    return hourly_scan(readings, batch_hour or latest_batch_hour(readings))


def backfill_scan_job(spark: SparkSession, root: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Typed readings of every hour in a range (default: all hours present)."""
    return backfill_scan(Lake(spark, root).readings(), start, end)


def latest_config_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest configuration export path."""
    return latest_config(Lake(spark, root).table("config_files"))


def config_csv_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the newest configuration export."""
    lake = Lake(spark, root)
    return config_csv_scan(lake.table("device_configs"), lake.config_path)

