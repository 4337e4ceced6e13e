"""Row-level enrichment: config join, calibration, anomaly flag, audit stamp."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.functions.scalar import (anomaly_condition, event_date, event_hour,
                                         timestamp_literal)
from sensorflow.sources.config import CONFIG_COLUMNS


def sized_for_broadcast(small: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``small`` for broadcast only when its row count is within ``max_rows``.

    The count is taken on the (small, filtered) side before the join; when
    it exceeds the bound the join stays a shuffle join and AQE may still
    pick a broadcast from runtime sizes.
    """
    if max_rows is None:
        return small
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def enrich_with_config(readings: DataFrame, config: DataFrame,
                       broadcast_max_rows: int | None = settings.BROADCAST_MAX_ROWS
                       ) -> DataFrame:
    """Left-join every reading to its device's configuration rows.

    Exact text equality on ``device_id``; a null id matches nothing.  A
    device listed twice yields two rows per reading; unknown devices keep
    one row with null configuration.
    """
    cfg = sized_for_broadcast(config.select(*CONFIG_COLUMNS), broadcast_max_rows)
    joined = readings.join(cfg, on="device_id", how="left")
    reading_cols = [c for c in readings.columns]
    cfg_cols = [c for c in CONFIG_COLUMNS if c != "device_id"]
    return joined.select(*reading_cols, *cfg_cols)


def calibrate(df: DataFrame, sensors=("temperature", "humidity")) -> DataFrame:
    """``calibrated_x = x * scale + offset`` for each sensor; null in, null out."""
    return df.withColumns({
        f"calibrated_{s}": F.col(s) * F.col("scale") + F.col("offset") for s in sensors})


def anomaly_flag(df: DataFrame, hot: float = settings.HOT_THRESHOLD,
                 cold: float = settings.COLD_THRESHOLD,
                 dry: float = settings.DRY_THRESHOLD) -> DataFrame:
    """Flag too hot, too cold or too dry calibrated readings; never null."""
    return df.withColumn("anomaly_flag", anomaly_condition(
        "calibrated_temperature", "calibrated_humidity", hot, cold, dry))


def utc_now() -> _dt.datetime:
    """The current UTC wall-clock time, zone-less, to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def audit_stamp(df: DataFrame, run_ts=None, column: str = "ingestion_ts") -> DataFrame:
    """Stamp every row with one run time (a literal, identical on every task)."""
    return df.withColumn(column, timestamp_literal(run_ts or utc_now()))


def with_event_date_hour(df: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``event_hour`` of ``event_ts`` (null when it is null)."""
    return df.withColumns({"event_date": event_date("event_ts"),
                           "event_hour": event_hour("event_ts")})
