"""One handle on a telemetry lake folder and the derived inputs jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.operators.enrich import utc_now
from sensorflow.operators.enrich import anomaly_flag, audit_stamp
from sensorflow.plans.transform import calibrated_readings, transform_telemetry
from sensorflow.sources.config import (config_csv_scan, latest_config_path, list_config_objects,
                                       read_config_csv)
from sensorflow.sources.readings import (backfill_scan, hourly_scan, list_raw_hours, read_raw_files,
                                         type_readings)
from sensorflow.sources.tables import read_table


class Lake:
    """Landed tables under ``root`` plus the typed and enriched views of them.

    ``run_ts`` is the one run time stamped on everything a run writes; it
    defaults to the time the handle is made.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts=None):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts or utc_now()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def readings(self) -> DataFrame:
        return self.table("readings")

    def typed_readings(self) -> DataFrame:
        return type_readings(self.readings())

    def batch_hours(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """``batch_hour`` of every hourly file in ``[start, end]``."""
        return backfill_scan(self.readings(), start, end).select(settings.BATCH_COLUMN).distinct()

    def hour(self, batch_hour: str) -> DataFrame:
        """Typed readings of one hour; an hour without a file is an error."""
        return hourly_scan(self.readings(), batch_hour)

    def hours(self, batches: list[str]) -> DataFrame:
        """Typed readings of the given hours."""
        return type_readings(self.readings().where(F.col(settings.BATCH_COLUMN).isin(batches)))

    @cached_property
    def config_path(self) -> str:
        return latest_config_path(self.table("config_files"))

    def typed_config(self) -> DataFrame:
        return config_csv_scan(self.table("device_configs"), self.config_path)

    def calibrated(self) -> DataFrame:
        return calibrated_readings(self.typed_readings(), self.typed_config())

    def flagged(self) -> DataFrame:
        """Calibrated readings with their anomaly flag, without per-device means and their shuffle."""
        return anomaly_flag(audit_stamp(self.calibrated(), self.run_ts))

    def enriched(self, readings: DataFrame | None = None) -> DataFrame:
        typed = readings if readings is not None else self.typed_readings()
        return transform_telemetry(typed, self.typed_config(), self.run_ts)


class RawLake(Lake):
    """A lake whose readings and configuration are still the files as they arrived.

    ``files`` is the folder that the object paths of hourly files and
    configuration exports start from.  Hours are found by listing; only the
    files of hours that are asked for are read.  Tables other than readings and
    configuration come from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, files: str, run_ts=None):
        super().__init__(spark, root, run_ts)
        self.telemetry = f"{files.rstrip('/')}/{settings.RAW_TELEMETRY_PREFIX}".rstrip("/")
        self.config_files = f"{files.rstrip('/')}/{settings.RAW_CONFIG_PREFIX}".rstrip("/")

    def readings(self) -> DataFrame:
        return read_raw_files(self.spark, self.telemetry)

    def batch_hours(self, start: str | None = None, end: str | None = None) -> DataFrame:
        hours = list_raw_hours(self.spark, self.telemetry)
        return hours.where(F.col(settings.BATCH_COLUMN).between(
            start or "", end or "9")).distinct()

    def hour(self, batch_hour: str) -> DataFrame:
        return self.hours([batch_hour])

    def hours(self, batches: list[str]) -> DataFrame:
        return type_readings(read_raw_files(
            self.spark, [f"{self.telemetry}/{hour}/{settings.RAW_FILE_NAME}" for hour in batches]))

    @cached_property
    def config_path(self) -> str:
        return latest_config_path(list_config_objects(self.spark, self.config_files))

    def typed_config(self) -> DataFrame:
        return read_config_csv(self.spark, self.config_path)
