"""Report and analysis jobs against their reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from sensorflow.plans import report_jobs as R
from sensorflow.plans import report_sql as S
from sensorflow.plans import table_jobs as T

CASES = [
    (R.null_check_job, S.NULL_ISSUES_SQL),
    (R.duplicate_check_job, S.DUPLICATE_ISSUES_SQL),
    (R.calibration_check_job, S.CALIBRATION_ISSUES_SQL),
    (R.outlier_check_job, S.OUTLIER_ISSUES_SQL),
    (R.type_mismatch_check_job, S.TYPE_MISMATCH_ISSUES_SQL),
    (R.temperature_outliers_job, S.TEMPERATURE_OUTLIER_ROWS_SQL),
    (R.humidity_outliers_job, S.HUMIDITY_OUTLIER_ROWS_SQL),
    (R.record_counts_job, S.BATCH_RECORD_COUNTS_SQL),
    (R.anomaly_count_job, S.STORED_ANOMALIES_PER_DATE_SQL),
    (R.elapsed_seconds_job, S.STAGE_SECONDS_SQL),
    (R.stage_durations_job, S.STAGE_DURATIONS_PER_RUN_SQL),
    (R.stage_retry_report_job, S.STAGE_RETRIES_SQL),
    (R.run_duration_trends_job, S.DAILY_RUN_TRENDS_SQL),
    (R.late_arrival_report_job, S.LATE_ARRIVALS_SQL),
    (R.dedupe_readings_job, S.LATEST_ARRIVAL_PER_KEY_SQL),
    (R.latest_reading_per_device_job, S.NEWEST_READING_PER_DEVICE_SQL),
    (R.device_silence_gaps_job, S.SILENCE_GAPS_SQL),
    (R.missing_batch_hours_job, S.MISSING_HOURS_SQL),
    (R.hourly_device_stats_job, S.HOURLY_DEVICE_STATS_SQL),
    (R.daily_type_summary_job, S.DAILY_TYPE_SUMMARY_SQL),
    (R.anomaly_rollup_cube_job, S.ANOMALY_CUBE_SQL),
    (R.top_anomalous_devices_job, S.TOP_ANOMALOUS_DEVICES_SQL),
    (R.stored_flag_audit_job, S.STORED_FLAG_AUDIT_SQL),
    (R.config_key_conflicts_job, S.CONFIG_KEY_CONFLICTS_SQL),
    (R.config_coverage_report_job, S.CONFIG_COVERAGE_SQL),
    (R.batch_path_job, S.FILE_PATHS_SQL),
    (R.ledger_lookup_job, S.LEDGER_LOOKUP_SQL),
    (R.ledger_reconcile_job, S.LEDGER_RECONCILE_SQL),
    (R.quarantine_bad_readings_job, S.QUARANTINE_REASONS_SQL),
    (R.batch_schema_drift_job, S.SCHEMA_DRIFT_SQL),
    (R.config_as_of_join_job, S.CONFIG_AS_OF_SQL),
    (R.config_changes_job, S.CONFIG_CHANGES_SQL),
    (R.device_zscore_anomaly_job, S.ZSCORE_OUTLIERS_SQL),
    (R.sensor_drift_trend_job, S.DRIFT_TRENDS_SQL),
    (R.anomaly_episodes_job, S.ANOMALY_EPISODES_SQL),
    (T.delete_matching_keys_job, S.KEPT_STORED_ROWS_SQL),
    (R.recalibrate_stored_rows_job, S.RECALIBRATED_STORED_SQL),
]


@pytest.mark.parametrize("lake", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, lake, job, sql):
    root = request.getfixturevalue(lake)
    assert_matches_sql(job(spark, root), root, sql, tol=1e-7)


def test_ewma_matches_sequential_fold(spark, small):
    rows = R.ewma_temperature_job(spark, small).collect()
    by_device = {}
    for r in sorted(rows, key=lambda r: (r.device_id, r.event_ts)):
        by_device.setdefault(r.device_id, []).append(r)
    for device_rows in by_device.values():
        s = None
        for r in device_rows:
            x = r.calibrated_temperature
            if x is not None:
                s = x if s is None else 0.3 * x + 0.7 * s
            if s is None:
                assert r.ewma_temp is None
            else:
                assert abs(r.ewma_temp - s) <= 1e-9 * max(1.0, abs(s)), (r, s)
