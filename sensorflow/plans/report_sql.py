"""Reference SQL (DuckDB dialect) for the quality, report and analysis jobs.

Statements run over the landed tables registered as views under their own
names; tests compare them with the Spark jobs.  Jobs whose output carries
the run time, or is approximate, have no statement here.
"""

from sensorflow.plans.enrichment_sql import ENRICHED_READINGS_CTE, TYPED_CONFIG_CTE, TYPED_READINGS_CTE
from sensorflow.plans.transform import ENRICHED_COLUMNS

_ENRICHED = "WITH" + ENRICHED_READINGS_CTE
_CHECKED = [c for c in ENRICHED_COLUMNS if c not in ("batch_hour", "file_row", "ingestion_ts")]
# The run-time stamp is never null, so its null check never fires and is left out here.

NULL_ISSUES_SQL = _ENRICHED + ",\ncounts AS (SELECT batch_hour, " + ", ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in _CHECKED) + """
  FROM enriched GROUP BY batch_hour),
long AS (UNPIVOT counts ON """ + ", ".join(f'"{c}"' for c in _CHECKED) + """
  INTO NAME "column" VALUE n)
SELECT batch_hour, 'null_check' AS issue_type, "column", CAST(n AS BIGINT) AS "count",
       'Column ''' || "column" || ''' has ' || n || ' nulls' AS description
FROM long WHERE n > 0"""

DUPLICATE_ISSUES_SQL = _ENRICHED + """
, per AS (SELECT batch_hour, count(*) - count(DISTINCT (device_id, event_ts)) AS n
          FROM enriched GROUP BY batch_hour)
SELECT batch_hour, 'duplicate_check' AS issue_type, 'device_id + event_ts' AS "column",
       CAST(n AS BIGINT) AS "count", n || ' duplicate records found' AS description
FROM per WHERE n > 0"""

CALIBRATION_ISSUES_SQL = """
SELECT DISTINCT batch_hour, 'calibration_check' AS issue_type,
       'calibrated_temperature/humidity' AS "column", CAST(0 AS BIGINT) AS "count",
       'Missing calibrated columns' AS description
FROM readings"""

OUTLIER_ISSUES_SQL = _ENRICHED + """
, per AS (
  SELECT batch_hour,
         count(*) FILTER (WHERE calibrated_temperature > 45 OR calibrated_temperature < -5) AS t,
         count(*) FILTER (WHERE calibrated_humidity < 10) AS h
  FROM enriched GROUP BY batch_hour)
SELECT batch_hour, 'outlier_check' AS issue_type, 'calibrated_temperature' AS "column",
       CAST(t AS BIGINT) AS "count", t || ' temperature outliers' AS description
FROM per WHERE t > 0
UNION ALL
SELECT batch_hour, 'outlier_check', 'calibrated_humidity', CAST(h AS BIGINT),
       h || ' humidity outliers'
FROM per WHERE h > 0"""

TYPE_MISMATCH_ISSUES_SQL = _ENRICHED + """
, per AS (
  SELECT batch_hour, count(*) AS n,
         count(*) FILTER (WHERE temperature IS NULL) AS a,
         count(*) FILTER (WHERE humidity IS NULL) AS b,
         count(*) FILTER (WHERE calibrated_temperature IS NULL) AS c,
         count(*) FILTER (WHERE calibrated_humidity IS NULL) AS d
  FROM enriched GROUP BY batch_hour)
SELECT batch_hour, 'type_mismatch' AS issue_type, 'temperature' AS "column",
       CAST(n AS BIGINT) AS "count", 'Non-numeric values found in ''temperature''' AS description
FROM per WHERE a > 0
UNION ALL SELECT batch_hour, 'type_mismatch', 'humidity', CAST(n AS BIGINT),
       'Non-numeric values found in ''humidity''' FROM per WHERE b > 0
UNION ALL SELECT batch_hour, 'type_mismatch', 'calibrated_temperature', CAST(n AS BIGINT),
       'Non-numeric values found in ''calibrated_temperature''' FROM per WHERE c > 0
UNION ALL SELECT batch_hour, 'type_mismatch', 'calibrated_humidity', CAST(n AS BIGINT),
       'Non-numeric values found in ''calibrated_humidity''' FROM per WHERE d > 0"""

TEMPERATURE_OUTLIER_ROWS_SQL = _ENRICHED + """
SELECT batch_hour, file_row, device_id, event_ts, scale, "offset", calibrated_temperature
FROM enriched WHERE calibrated_temperature > 45 OR calibrated_temperature < -5"""

HUMIDITY_OUTLIER_ROWS_SQL = _ENRICHED + """
SELECT batch_hour, file_row, device_id, event_ts, scale, "offset", calibrated_humidity
FROM enriched WHERE calibrated_humidity < 10"""

BATCH_RECORD_COUNTS_SQL = "WITH" + TYPED_CONFIG_CTE + """,
listings AS (SELECT device_id, count(*) AS k FROM typed_config
             WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT r.batch_hour, count(*) AS telemetry_rows,
       (SELECT count(*) FROM typed_config) AS config_rows,
       CAST(sum(coalesce(l.k, 1)) AS BIGINT) AS enriched_rows
FROM readings r LEFT JOIN listings l ON r.device_id = l.device_id
GROUP BY r.batch_hour"""

STORED_ANOMALIES_PER_DATE_SQL = """
SELECT event_date, count(*) AS "rows", count(*) FILTER (WHERE anomaly_flag) AS anomalies
FROM stored_telemetry GROUP BY event_date"""

_DURATION = ("(epoch_us(CAST(end_time AS TIMESTAMP)) - epoch_us(CAST(start_time AS TIMESTAMP)))"
             " / 1000000.0")

STAGE_SECONDS_SQL = f"""
SELECT run_id, task_id, try_number, {_DURATION} AS elapsed_sec FROM stage_log"""

# The duration is wrapped in a list so that an attempt without an end still wins.
STAGE_DURATIONS_PER_RUN_SQL = "SELECT run_id, " + ", ".join(
    f"max_by([{_DURATION}], try_number) FILTER (WHERE task_id = '{t}' AND start_time IS NOT NULL)"
    f"[1] AS {t}_duration_sec"
    for t in ("ingest_raw_data", "transform_data", "validate_data", "load_to_iceberg",
              "generate_report")) + "\nFROM stage_log GROUP BY run_id"

STAGE_RETRIES_SQL = """
SELECT task_id, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE try_number >= 1) AS attempts,
       count(*) FILTER (WHERE state = 'failed') AS failed_attempts,
       count(DISTINCT run_id) FILTER (WHERE try_number >= 2) AS retried_runs,
       count(DISTINCT run_id) FILTER (WHERE state = 'success') AS succeeded_runs,
       count(DISTINCT run_id) FILTER (WHERE state = 'upstream_failed') AS upstream_failed_runs
FROM stage_log GROUP BY task_id"""

DAILY_RUN_TRENDS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_history)
SELECT substr(run_ts, 1, 10) AS run_date, count(*) AS runs,
       CAST(sum(records_processed) AS BIGINT) AS records,
       CAST(sum(anomalies_detected) AS BIGINT) AS anomalies,
       avg(transform_data_duration_sec) AS mean_transform_sec,
       avg(load_to_iceberg_duration_sec) AS mean_load_sec,
       count(*) FILTER (WHERE ingest_raw_data_duration_sec IS NOT NULL
                          AND transform_data_duration_sec IS NOT NULL
                          AND validate_data_duration_sec IS NOT NULL
                          AND load_to_iceberg_duration_sec IS NOT NULL) AS timed_runs
FROM runs GROUP BY 1"""

LATE_ARRIVALS_SQL = "WITH" + TYPED_READINGS_CTE + """,
l AS (SELECT device_id,
             date_diff('hour', date_trunc('hour', event_ts),
                       CAST(substr(batch_hour, 1, 10) || ' ' || substr(batch_hour, 12, 2)
                            || ':00:00' AS TIMESTAMP)) AS late
      FROM typed_readings WHERE event_ts IS NOT NULL)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE late >= 1) AS late,
       count(*) FILTER (WHERE late >= 24) AS very_late, count(*) FILTER (WHERE late < 0) AS early,
       CAST(max(late) AS BIGINT) AS max_lateness_hours
FROM l GROUP BY device_id"""

LATEST_ARRIVAL_PER_KEY_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT * FROM typed_readings WHERE device_id IS NULL OR event_ts IS NULL
UNION ALL
SELECT * FROM typed_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, event_ts
                           ORDER BY batch_hour DESC, file_row DESC) = 1"""

NEWEST_READING_PER_DEVICE_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT device_id, event_ts, temperature, humidity, batch_hour, file_row
FROM typed_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id
                           ORDER BY event_ts DESC, batch_hour DESC, file_row DESC) = 1"""

SILENCE_GAPS_SQL = "WITH" + TYPED_READINGS_CTE + """,
t AS (SELECT DISTINCT device_id, event_ts FROM typed_readings
      WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
p AS (SELECT device_id, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap_start,
             event_ts AS gap_end FROM t)
SELECT device_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000"""

MISSING_HOURS_SQL = """
WITH b AS (SELECT DISTINCT batch_hour,
             CAST(substr(batch_hour, 1, 10) || ' ' || substr(batch_hour, 12, 2) || ':00:00'
                  AS TIMESTAMP) AS h FROM readings),
g AS (SELECT unnest(generate_series((SELECT min(h) FROM b), (SELECT max(h) FROM b),
                                    INTERVAL 1 HOUR)) AS hour_start)
SELECT strftime(hour_start, '%Y-%m-%d/%H') AS batch_hour, hour_start
FROM g WHERE hour_start NOT IN (SELECT h FROM b)"""

HOURLY_DEVICE_STATS_SQL = _ENRICHED + """
SELECT device_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
       min(calibrated_temperature) AS temp_min, max(calibrated_temperature) AS temp_max,
       avg(calibrated_temperature) AS temp_mean, avg(calibrated_humidity) AS humid_mean,
       count(*) FILTER (WHERE anomaly_flag) AS anomalies
FROM enriched WHERE device_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2"""

DAILY_TYPE_SUMMARY_SQL = _ENRICHED + """
SELECT event_date, device_type, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE anomaly_flag) AS anomalies, avg(calibrated_temperature) AS temp_mean,
       avg(calibrated_humidity) AS humid_mean
FROM enriched GROUP BY 1, 2"""

ANOMALY_CUBE_SQL = _ENRICHED + """
SELECT event_date, device_type, sensor_type,
       grouping(event_date) = 1 AS all_dates, grouping(device_type) = 1 AS all_types,
       grouping(sensor_type) = 1 AS all_sensors, count(*) AS readings,
       count(*) FILTER (WHERE anomaly_flag) AS anomalies
FROM enriched GROUP BY CUBE (event_date, device_type, sensor_type)"""

TOP_ANOMALOUS_DEVICES_SQL = _ENRICHED + """
, per AS (SELECT event_date, device_id, count(*) FILTER (WHERE anomaly_flag) AS anomalies
          FROM enriched WHERE device_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date
                        ORDER BY anomalies DESC, device_id) AS INTEGER) AS rank,
       device_id, anomalies
FROM per WHERE anomalies > 0
QUALIFY rank <= 5"""

STORED_FLAG_AUDIT_SQL = """
SELECT event_date, count(*) AS "rows", count(*) FILTER (WHERE anomaly_flag) AS flagged,
       count(*) FILTER (WHERE anomaly_flag <> (coalesce(calibrated_temperature > 45, false)
                                               OR coalesce(calibrated_temperature < -5, false)
                                               OR coalesce(calibrated_humidity < 10, false)))
         AS mismatches
FROM stored_telemetry GROUP BY event_date"""

CONFIG_KEY_CONFLICTS_SQL = """
SELECT source_path, device_id, count(*) AS listings,
       count(DISTINCT (device_type, scale, "offset", calibration_date)) AS variants,
       count(DISTINCT (device_type, scale, "offset", calibration_date)) > 1 AS conflicting
FROM device_configs WHERE device_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

CONFIG_COVERAGE_SQL = "WITH" + TYPED_CONFIG_CTE + """,
s AS (SELECT device_id, count(*) AS n FROM readings WHERE device_id IS NOT NULL GROUP BY 1),
c AS (SELECT device_id, count(*) AS n FROM typed_config WHERE device_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.device_id, c.device_id) AS device_id, coalesce(s.n, 0) AS readings,
       coalesce(c.n, 0) AS config_rows, coalesce(s.n, 0) > 0 AS in_readings,
       coalesce(c.n, 0) > 0 AS in_config
FROM s FULL OUTER JOIN c ON s.device_id = c.device_id"""

_FILE_PATHS = """
files AS (SELECT DISTINCT batch_hour,
            CAST(substr(batch_hour, 1, 10) || ' ' || substr(batch_hour, 12, 2) || ':00:00'
                 AS TIMESTAMP) AS hour_start,
            'fieldnet-sensor-lake/raw/telemetry/' || substr(batch_hour, 1, 10) || '/'
              || substr(batch_hour, 12, 2) || '/telemetry.parquet' AS path
          FROM readings)"""

FILE_PATHS_SQL = "WITH" + _FILE_PATHS + "\nSELECT batch_hour, hour_start, path FROM files"

LEDGER_LOOKUP_SQL = "WITH" + _FILE_PATHS + """
SELECT batch_hour, path, path IN (SELECT path FROM ingest_ledger) AS processed FROM files"""

LEDGER_RECONCILE_SQL = "WITH" + _FILE_PATHS + """,
lines AS (SELECT path, count(*) AS n FROM ingest_ledger GROUP BY path)
SELECT coalesce(f.path, l.path) AS path,
       CASE WHEN f.path IS NULL THEN 'unknown' WHEN coalesce(l.n, 0) > 0 THEN 'processed'
            ELSE 'pending' END AS status,
       CAST(coalesce(l.n, 0) AS BIGINT) AS ledger_lines
FROM files f FULL OUTER JOIN lines l ON f.path = l.path"""

QUARANTINE_REASONS_SQL = "WITH" + TYPED_READINGS_CTE + """,
f AS (SELECT *, min(file_row) OVER (PARTITION BY batch_hour, device_id, event_ts) AS first_row
      FROM typed_readings)
SELECT batch_hour, file_row, device_id, event_ts,
       CASE WHEN device_id IS NULL OR event_ts IS NULL OR temperature IS NULL
                 OR humidity IS NULL OR file_row > first_row THEN true ELSE false END
         AS quarantined,
       CASE WHEN device_id IS NULL THEN 'null_device_id'
            WHEN event_ts IS NULL THEN 'null_event_ts'
            WHEN temperature IS NULL THEN 'null_temperature'
            WHEN humidity IS NULL THEN 'null_humidity'
            WHEN file_row > first_row THEN 'duplicate' END AS reason
FROM f"""

SCHEMA_DRIFT_SQL = """
WITH per AS (SELECT batch_hour, bool_or(battery_pct IS NOT NULL) AS has_battery_pct,
                    bool_or(firmware IS NOT NULL) AS has_firmware
             FROM readings GROUP BY batch_hour),
w AS (SELECT *, lag(has_battery_pct) OVER (ORDER BY batch_hour) AS pb,
             lag(has_firmware) OVER (ORDER BY batch_hour) AS pf FROM per)
SELECT batch_hour, has_battery_pct, has_firmware,
       CAST((CASE WHEN has_battery_pct AND NOT coalesce(pb, true) THEN 1 ELSE 0 END)
          + (CASE WHEN has_firmware AND NOT coalesce(pf, true) THEN 1 ELSE 0 END) AS INTEGER)
         AS new_columns
FROM w"""

_EXPORTS = r"""
exports AS (
  SELECT device_id, device_type, calibration_date,
         regexp_extract(source_path, '/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS export_date,
         CASE WHEN regexp_full_match(regexp_replace(scale, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(scale, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS scale,
         CASE WHEN regexp_full_match(regexp_replace("offset", '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace("offset", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "offset"
  FROM device_configs WHERE device_id IS NOT NULL)"""

CONFIG_AS_OF_SQL = "WITH" + TYPED_READINGS_CTE + "," + _EXPORTS + """,
in_force AS (
  SELECT r.batch_hour, r.file_row, max(e.export_date) AS export_date
  FROM typed_readings r JOIN (SELECT DISTINCT device_id, export_date FROM exports) e
    ON r.device_id = e.device_id AND e.export_date <= strftime(r.event_ts, '%Y-%m-%d')
  GROUP BY 1, 2)
SELECT r.batch_hour, r.file_row, r.device_id, r.event_ts, e.export_date, e.device_type,
       e.scale, e."offset", r.temperature * e.scale + e."offset" AS calibrated_temperature,
       r.humidity * e.scale + e."offset" AS calibrated_humidity
FROM typed_readings r
LEFT JOIN in_force f ON r.batch_hour = f.batch_hour AND r.file_row = f.file_row
LEFT JOIN exports e ON e.device_id = r.device_id AND e.export_date = f.export_date"""

CONFIG_CHANGES_SQL = "WITH" + _EXPORTS + """,
per AS (SELECT device_id, export_date, any_value((device_type, scale, "offset", calibration_date)) AS v
        FROM exports GROUP BY 1, 2
        HAVING count(DISTINCT (device_type, scale, "offset", calibration_date)) = 1),
w AS (SELECT *, lag(v) OVER (PARTITION BY device_id ORDER BY export_date) AS pv,
             lag(export_date) OVER (PARTITION BY device_id ORDER BY export_date) AS previous_export_date
      FROM per)
SELECT device_id, export_date, v[1] AS device_type, v[2] AS scale, v[3] AS "offset",
       v[4] AS calibration_date, previous_export_date
FROM w WHERE pv IS NULL OR v IS DISTINCT FROM pv"""

# Enriched rows reduced to one per non-null key, as the merge keeps them.
_KEPT_SOURCE = _ENRICHED + """,
kept AS (SELECT * FROM enriched WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY device_id, event_ts
                 ORDER BY batch_hour DESC, file_row DESC, scale ASC NULLS LAST,
                          "offset" ASC NULLS LAST) = 1)"""

ZSCORE_OUTLIERS_SQL = _KEPT_SOURCE + """,
s AS (SELECT device_id, avg(calibrated_temperature) AS device_mean,
             stddev_pop(calibrated_temperature) AS device_std FROM kept GROUP BY 1)
SELECT k.device_id, k.event_ts, k.calibrated_temperature, s.device_mean, s.device_std,
       (k.calibrated_temperature - s.device_mean) / s.device_std AS zscore
FROM kept k JOIN s ON k.device_id = s.device_id
WHERE k.calibrated_temperature IS NOT NULL AND s.device_std > 0
  AND abs(k.calibrated_temperature - s.device_mean) > 3 * s.device_std"""

DRIFT_TRENDS_SQL = _KEPT_SOURCE + """,
d AS (SELECT device_id, calibrated_temperature AS y,
             (epoch_us(event_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 86400000000.0 AS t
      FROM kept WHERE calibrated_temperature IS NOT NULL)
SELECT device_id, count(*) AS n, regr_slope(y, t) AS slope_per_day,
       regr_intercept(y, t) AS intercept, regr_r2(y, t) AS r2
FROM d GROUP BY device_id HAVING min(t) < max(t)"""

ANOMALY_EPISODES_SQL = _KEPT_SOURCE + """,
m AS (SELECT *, sum(CASE WHEN anomaly_flag THEN 0 ELSE 1 END)
               OVER (PARTITION BY device_id ORDER BY event_ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM kept)
SELECT device_id, min(event_ts) AS episode_start, max(event_ts) AS episode_end,
       count(*) AS readings, max(calibrated_temperature) AS peak_temp
FROM m WHERE anomaly_flag GROUP BY device_id, run"""

KEPT_STORED_ROWS_SQL = _ENRICHED + """
SELECT s.* FROM stored_telemetry s
WHERE NOT EXISTS (SELECT 1 FROM enriched e
                  WHERE e.device_id = s.device_id AND e.event_ts = s.event_ts)"""

RECALIBRATED_STORED_SQL = "WITH" + TYPED_CONFIG_CTE + """,
c AS (SELECT device_id, max_by(scale, scale IS NOT NULL AND "offset" IS NOT NULL) AS sc,
             max_by("offset", scale IS NOT NULL AND "offset" IS NOT NULL) AS oc
      FROM typed_config WHERE device_id IS NOT NULL GROUP BY device_id
      HAVING count(*) FILTER (WHERE scale IS NOT NULL AND "offset" IS NOT NULL) = 1),
j AS (SELECT s.*, c.sc, c.oc,
             s.temperature IS NOT NULL AND s.humidity IS NOT NULL AND c.sc IS NOT NULL AS ok
      FROM stored_telemetry s LEFT JOIN c ON s.device_id = c.device_id)
SELECT device_id, event_ts, calibrated_temperature,
       CASE WHEN ok THEN temperature * sc + oc ELSE calibrated_temperature END
         AS new_calibrated_temperature,
       CASE WHEN ok THEN humidity * sc + oc ELSE calibrated_humidity END
         AS new_calibrated_humidity,
       CASE WHEN ok THEN coalesce(temperature * sc + oc > 45, false)
                      OR coalesce(temperature * sc + oc < -5, false)
                      OR coalesce(humidity * sc + oc < 10, false)
            ELSE anomaly_flag END AS new_anomaly_flag,
       ok AS recalibrated
FROM j"""
