"""Reference SQL (DuckDB dialect) stating what the enrichment jobs return.

Each statement runs over the landed tables registered as views under their
own names.  Tests run them next to the Spark jobs and compare results.
Columns stamped with the run time (``ingestion_ts``) are left out.
"""

# Typed readings: NaN sensors become null, time text becomes a timestamp.
TYPED_READINGS_CTE = r"""
typed_readings AS (
  SELECT batch_hour, file_row, device_id, CAST(event_ts AS TIMESTAMP) AS event_ts,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         sensor_type, battery_pct, firmware
  FROM readings
)"""

# Typed rows of the newest configuration export.
TYPED_CONFIG_CTE = r"""
latest_export AS (
  SELECT max(path) AS path FROM config_files WHERE NOT is_dir AND suffix(path, '.csv')
),
typed_config AS (
  SELECT device_id, device_type,
         CASE WHEN regexp_full_match(regexp_replace(scale, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(scale, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS scale,
         CASE WHEN regexp_full_match(regexp_replace("offset", '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace("offset", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "offset",
         calibration_date
  FROM device_configs WHERE source_path = (SELECT path FROM latest_export)
)"""

# Readings joined to the newest configuration and calibrated.
CALIBRATED_READINGS_CTE = TYPED_READINGS_CTE + "," + TYPED_CONFIG_CTE + r""",
calibrated AS (
  SELECT r.*, c.device_type, c.scale, c."offset", c.calibration_date,
         r.temperature * c.scale + c."offset" AS calibrated_temperature,
         r.humidity * c.scale + c."offset" AS calibrated_humidity,
         CAST(r.event_ts AS DATE) AS event_date,
         CAST(hour(r.event_ts) AS INTEGER) AS event_hour
  FROM typed_readings r LEFT JOIN typed_config c ON r.device_id = c.device_id
)"""

# Per-batch device means and the anomaly flag on every calibrated row.
ENRICHED_READINGS_CTE = CALIBRATED_READINGS_CTE + r""",
enriched AS (
  SELECT batch_hour, file_row, device_id, event_ts, temperature, humidity, sensor_type,
         battery_pct, firmware, device_type, scale, "offset", calibration_date,
         calibrated_temperature, calibrated_humidity, event_date, event_hour,
         CASE WHEN device_id IS NOT NULL AND event_hour IS NOT NULL THEN
           avg(calibrated_temperature) OVER (PARTITION BY batch_hour, device_id, event_hour) END
           AS hour_avg_temp,
         CASE WHEN device_id IS NOT NULL AND event_hour IS NOT NULL THEN
           avg(calibrated_humidity) OVER (PARTITION BY batch_hour, device_id, event_hour) END
           AS hour_avg_humid,
         CASE WHEN device_id IS NOT NULL AND event_date IS NOT NULL THEN
           avg(calibrated_temperature) OVER (PARTITION BY batch_hour, device_id, event_date) END
           AS day_avg_temp,
         CASE WHEN device_id IS NOT NULL AND event_date IS NOT NULL THEN
           avg(calibrated_humidity) OVER (PARTITION BY batch_hour, device_id, event_date) END
           AS day_avg_humid,
         CASE WHEN device_id IS NOT NULL THEN
           avg(calibrated_temperature) OVER (PARTITION BY batch_hour, device_id
             ORDER BY event_ts ASC NULLS LAST, file_row, scale ASC NULLS LAST,
                      "offset" ASC NULLS LAST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_7d_temp,
         CASE WHEN device_id IS NOT NULL THEN
           avg(calibrated_humidity) OVER (PARTITION BY batch_hour, device_id
             ORDER BY event_ts ASC NULLS LAST, file_row, scale ASC NULLS LAST,
                      "offset" ASC NULLS LAST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_7d_humid,
         coalesce(calibrated_temperature > 45, false) OR coalesce(calibrated_temperature < -5, false)
           OR coalesce(calibrated_humidity < 10, false) AS anomaly_flag
  FROM calibrated
)"""

ENRICHED_READINGS_SQL = "WITH" + ENRICHED_READINGS_CTE + """
SELECT * FROM enriched"""

READINGS_WITH_CONFIG_SQL = "WITH" + CALIBRATED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, event_ts, temperature, humidity, sensor_type,
       battery_pct, firmware, device_type, scale, "offset", calibration_date
FROM calibrated"""

CALIBRATED_VALUES_SQL = "WITH" + CALIBRATED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", calibrated_temperature,
       calibrated_humidity
FROM calibrated"""

ANOMALY_FLAGS_SQL = "WITH" + ENRICHED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", calibrated_temperature,
       calibrated_humidity, anomaly_flag
FROM enriched"""

PARSED_EVENT_TIMES_SQL = """
SELECT batch_hour, file_row, event_ts AS event_ts_text,
       CAST(event_ts AS TIMESTAMP) AS event_ts
FROM readings"""

EVENT_DATES_AND_HOURS_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT batch_hour, file_row, event_ts, CAST(event_ts AS DATE) AS event_date,
       CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM typed_readings"""

CONFIG_NUMBERS_SQL = r"""
SELECT source_path, device_id, scale AS scale_text, "offset" AS offset_text,
       CASE WHEN regexp_full_match(regexp_replace(scale, '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(scale, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS scale,
       CASE WHEN regexp_full_match(regexp_replace("offset", '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace("offset", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "offset"
FROM device_configs"""

HOUR_AVERAGES_SQL = "WITH" + ENRICHED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", event_hour, hour_avg_temp,
       hour_avg_humid
FROM enriched"""

DAY_AVERAGES_SQL = "WITH" + ENRICHED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", event_date, day_avg_temp,
       day_avg_humid
FROM enriched"""

ROLLING_AVERAGES_SQL = "WITH" + ENRICHED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", event_ts, rolling_7d_temp,
       rolling_7d_humid
FROM enriched"""

DEVICE_POSITIONS_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, event_ts,
       CAST(row_number() OVER (PARTITION BY batch_hour, device_id
                               ORDER BY event_ts ASC NULLS LAST, file_row) AS INTEGER)
         AS device_pos
FROM typed_readings"""

SEVEN_DAY_TIME_MEANS_SQL = "WITH" + CALIBRATED_READINGS_CTE + """
SELECT batch_hour, file_row, device_id, scale, "offset", event_ts,
       CASE WHEN device_id IS NOT NULL AND event_ts IS NOT NULL THEN
         avg(calibrated_temperature) OVER (PARTITION BY device_id ORDER BY event_ts
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) END AS mean_7d_temp,
       CASE WHEN device_id IS NOT NULL AND event_ts IS NOT NULL THEN
         avg(calibrated_humidity) OVER (PARTITION BY device_id ORDER BY event_ts
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) END AS mean_7d_humid
FROM calibrated"""

LATEST_EXPORT_SQL = """
SELECT max(path) AS path FROM config_files WHERE NOT is_dir AND suffix(path, '.csv')"""

LATEST_CONFIG_ROWS_SQL = "WITH" + TYPED_CONFIG_CTE + """
SELECT * FROM typed_config"""

ALL_TYPED_READINGS_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT * FROM typed_readings"""

NEWEST_HOUR_READINGS_SQL = "WITH" + TYPED_READINGS_CTE + """
SELECT * FROM typed_readings WHERE batch_hour = (SELECT max(batch_hour) FROM readings)"""
