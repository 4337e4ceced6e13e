"""The enrichment job: typed readings + configuration -> enriched rows.

One lazy plan: one range exchange on ``(batch_hour, device_id)``, broadcast
join to the configuration (a large one is joined by a shuffle before the
exchange), calibration, audit stamp, date and hour, then the hour, day and
rolling means, which share the exchange, and the anomaly flag.  Every mean is scoped to the row's own batch, so the
result over many batches equals the union of per-batch runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.operators.enrich import (anomaly_flag, audit_stamp, calibrate,
                                         enrich_with_config, with_event_date_hour)
from sensorflow.operators.windows import (chunked_rolling, day_average, device_scoped,
                                          hot_means, hour_average, rolling_average, split_hot)

ENRICHED_COLUMNS = (
    "batch_hour", "file_row", "device_id", "event_ts", "temperature", "humidity",
    "sensor_type", "battery_pct", "firmware", "device_type", "scale", "offset",
    "calibration_date", "calibrated_temperature", "calibrated_humidity", "ingestion_ts",
    "event_date", "event_hour", "hour_avg_temp", "hour_avg_humid", "day_avg_temp",
    "day_avg_humid", "rolling_7d_temp", "rolling_7d_humid", "anomaly_flag")


def calibrated_readings(readings: DataFrame, config: DataFrame,
                        broadcast_max_rows: int | None = settings.BROADCAST_MAX_ROWS
                        ) -> DataFrame:
    """Readings joined to their configuration and calibrated, with date and hour."""
    return with_event_date_hour(calibrate(
        enrich_with_config(readings, config, broadcast_max_rows)))


def transform_telemetry(readings: DataFrame, config: DataFrame, run_ts=None,
                        scope=(settings.BATCH_COLUMN,),
                        broadcast_max_rows: int | None = settings.BROADCAST_MAX_ROWS,
                        hot_group_rows: int | None = settings.HOT_GROUP_ROWS) -> DataFrame:
    """Enrich typed readings: calibration, per-batch device means, anomaly flag.

    ``readings`` are typed readings of any number of batches and ``config``
    the typed configuration.  Columns beyond the enriched ones that the
    readings carry pass through at the end.  A device whose rows in one
    batch exceed ``hot_group_rows`` is not windowed in one task: its hour
    and day means come from broadcast aggregates and its rolling means from
    row chunks (None turns the split off).  A configuration that is broadcast is
    joined after the shuffle for the windows, which then moves only the readings.
    """
    group = [*scope, "device_id"]
    small = broadcast_max_rows is not None and config.count() <= broadcast_max_rows

    def calibrated(rows: DataFrame) -> DataFrame:
        return audit_stamp(calibrated_readings(rows, F.broadcast(config) if small else config, None), run_ts)
    if small:
        normal, hot = split_hot(readings, group, hot_group_rows)
        scoped = calibrated(device_scoped(normal, scope))
        hot = None if hot is None else calibrated(hot)
    else:
        normal, hot = split_hot(calibrated(readings), group, hot_group_rows)
        scoped = device_scoped(normal, scope)
    out = rolling_average(day_average(hour_average(scoped, scope), scope), scope)
    if hot is not None:
        out = out.unionByName(chunked_rolling(hot_means(hot, scope), scope))
    out = anomaly_flag(out)
    extra = [c for c in out.columns if c not in ENRICHED_COLUMNS]
    return out.select(*ENRICHED_COLUMNS, *extra)


def write_enriched(enriched: DataFrame, path: str, replace_batches_only: bool = False
                   ) -> None:
    """Save enriched rows, one folder per batch, sorted by device and time.

    Into a new folder the write is a plain overwrite.  With
    ``replace_batches_only`` an existing store keeps the batches that
    ``enriched`` does not hold and has the others replaced.
    """
    mode = "dynamic" if replace_batches_only else "static"
    (enriched.sortWithinPartitions(settings.BATCH_COLUMN, "device_id", "event_ts")
     .write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", settings.COMPRESSION)
     .partitionBy(settings.BATCH_COLUMN).parquet(path))
