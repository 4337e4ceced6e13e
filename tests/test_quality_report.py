"""Quality checks and run reports on small built batches."""

from __future__ import annotations

import datetime as dt

from sensorflow.operators.quality import quality_issues
from sensorflow.operators.report import run_reports, stage_durations


def test_dirty_batch_gives_five_issues(spark):
    rows = [(1, dt.datetime(2025, 8, 1, 1), 100.0, 5),
            (1, dt.datetime(2025, 8, 1, 1), float("nan"), 10),
            (1, dt.datetime(2025, 8, 1, 2), 20.0, 20)]
    df = spark.createDataFrame(rows, "device_id long, event_ts timestamp, "
                               "calibrated_temperature double, calibrated_humidity long")
    df = df.withColumn("batch_hour", df.device_id.cast("string"))
    got = {(r.issue_type, r.column, r["count"], r.description)
           for r in quality_issues(df).collect()}
    assert got == {
        ("null_check", "calibrated_temperature", 1, "Column 'calibrated_temperature' has 1 nulls"),
        ("duplicate_check", "device_id + event_ts", 1, "1 duplicate records found"),
        ("outlier_check", "calibrated_temperature", 1, "1 temperature outliers"),
        ("outlier_check", "calibrated_humidity", 1, "1 humidity outliers"),
        ("type_mismatch", "calibrated_temperature", 3,
         "Non-numeric values found in 'calibrated_temperature'"),
    }


def test_missing_calibrated_columns_reported_not_raised(spark):
    df = spark.createDataFrame([("h", "D1", 1.0)], "batch_hour string, device_id string, "
                               "temperature double")
    got = [(r.issue_type, r["count"]) for r in quality_issues(df).collect()]
    assert got == [("calibration_check", 0)]


def test_report_trusts_stored_flag(spark):
    rows = [("h1", 1, dt.datetime(2025, 8, 5, 1), 20.5, 55.0, False),
            ("h1", 2, dt.datetime(2025, 8, 5, 2), 22.0, 60.0, True),
            ("h1", 3, dt.datetime(2025, 8, 5, 3), 19.0, 50.0, False)]
    df = spark.createDataFrame(rows, "batch_hour string, device_id long, event_ts timestamp, "
                               "calibrated_temperature double, calibrated_humidity double, "
                               "anomaly_flag boolean")
    r = run_reports(df, run_ts=dt.datetime(2026, 1, 1)).first()
    assert (r.records_processed, r.anomalies_detected, r.validation_issues) == (3, 1, 0)
    assert r.ingest_raw_data_duration_sec is None


def test_stage_durations_use_last_started_attempt(spark):
    log = spark.createDataFrame([
        ("r1", "ingest_raw_data", 1, "2026-03-02T01:00:00.000000", "2026-03-02T01:00:01.500000",
         "failed"),
        ("r1", "ingest_raw_data", 2, "2026-03-02T01:05:00.000000", "2026-03-02T01:05:02.250001",
         "success"),
        ("r1", "transform_data", 1, "2026-03-02T01:06:00.000000", None, "failed"),
        ("r1", "validate_data", 0, None, None, "upstream_failed"),
    ], "run_id string, task_id string, try_number int, start_time string, end_time string, "
       "state string")
    r = stage_durations(log).first()
    assert r.ingest_raw_data_duration_sec == 2.250001
    assert r.transform_data_duration_sec is None
    assert r.validate_data_duration_sec is None
