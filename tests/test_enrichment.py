"""Enrichment: exact values on a hand-traced batch, and parity with reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from sensorflow.plans import enrichment as E
from sensorflow.plans import enrichment_sql as S
from sensorflow.plans.transform import transform_telemetry
from sensorflow.sources.readings import type_readings

RUN_TS = dt.datetime(2026, 5, 1, 12, 0, 0)


def _edge_batch(spark):
    # Ten readings of one batch: device A has scale 2 / offset 1, B is identity, C unknown.
    rows = [
        (1, "B", "2025-08-01 00:00:00", 10.0, 50.0),
        (2, "B", "2025-08-01 00:30:00", 20.0, 50.0),
        (3, "B", "2025-08-01 01:00:00", None, 50.0),
        (4, "B", "2025-08-01 02:00:00", 45.0, 10.0),
        (5, "B", "2025-08-01 03:00:00", -5.0, 50.0),
        (6, "B", "2025-08-01 04:00:00", 50.0, 50.0),
        (7, "B", "2025-08-02 00:00:00", 30.0, 9.0),
        (8, "B", "2025-08-20 05:00:00", -20.0, 50.0),
        (9, "A", "2025-08-01 00:00:00", 23.0, 20.0),
        (10, "C", "2025-08-01 00:00:00", 99.0, 1.0),
    ]
    readings = spark.createDataFrame(
        [("2025-08-01/00", r, d, ts, t, h, "multi", None, None) for r, d, ts, t, h in rows],
        "batch_hour string, file_row bigint, device_id string, event_ts string, "
        "temperature double, humidity double, sensor_type string, battery_pct double, "
        "firmware string")
    config = spark.createDataFrame(
        [("A", "soil", 2.0, 1.0, "2025-07-29"), ("B", "weather", 1.0, 0.0, "2025-07-29")],
        "device_id string, device_type string, scale double, offset double, "
        "calibration_date string")
    return type_readings(readings), config


EXPECTED = {  # file_row: (calibrated, hour avg, day avg, rolling, flag)
    1: (10.0, 20.0, 24.0, 10.0, False),
    2: (20.0, 20.0, 24.0, 15.0, False),
    3: (None, None, 24.0, 15.0, False),
    4: (45.0, 45.0, 24.0, 25.0, False),
    5: (-5.0, -5.0, 24.0, 17.5, False),
    6: (50.0, 50.0, 24.0, 24.0, True),
    7: (30.0, 20.0, 30.0, 25.0, True),
    8: (-20.0, -20.0, -20.0, 20.0, True),
    9: (47.0, 47.0, 47.0, 47.0, True),
    10: (None, None, None, None, False),
}


def test_edge_batch_values(spark):
    readings, config = _edge_batch(spark)
    out = transform_telemetry(readings, config, RUN_TS).select(
        "file_row", "calibrated_temperature", "hour_avg_temp", "day_avg_temp",
        "rolling_7d_temp", "anomaly_flag", "ingestion_ts").collect()
    assert len(out) == 10
    for r in out:
        exp = EXPECTED[r["file_row"]]
        got = (r["calibrated_temperature"], r["hour_avg_temp"], r["day_avg_temp"],
               r["rolling_7d_temp"], r["anomaly_flag"])
        for g, e in zip(got, exp):
            assert (g is None and e is None) or g == pytest.approx(e), (r, exp)
        assert r["ingestion_ts"] == RUN_TS


def test_nan_reads_as_missing(spark):
    readings, config = _edge_batch(spark)
    nan = readings.withColumn("temperature", F.when(F.col("file_row") == 3, F.lit(float("nan")))
                              .otherwise(F.col("temperature")))
    raw = nan.withColumn("event_ts", F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss"))
    out = transform_telemetry(type_readings(raw), config, RUN_TS)
    row = out.where("file_row = 3").select("calibrated_temperature", "rolling_7d_temp").first()
    assert row[0] is None and row[1] == pytest.approx(15.0)


def test_bad_time_text_fails(spark):
    bad = spark.createDataFrame([("2025-08-01/00", 1, "B", "01/08/2025 00:00")],
                                "batch_hour string, file_row bigint, device_id string, "
                                "event_ts string").withColumns(
        {"temperature": F.lit(1.0), "humidity": F.lit(1.0), "sensor_type": F.lit("t")})
    with pytest.raises(Exception):
        type_readings(bad).collect()


def test_repeated_config_key_fans_out(spark):
    readings, config = _edge_batch(spark)
    twice = config.unionByName(config.where("device_id = 'A'").withColumn("scale", F.lit(3.0)))
    out = transform_telemetry(readings, twice, RUN_TS)
    assert out.where("device_id = 'A'").count() == 2
    assert out.count() == 11


@pytest.mark.parametrize("lake", ["small", "odd"])
@pytest.mark.parametrize("job,sql,drop", [
    (E.transform_telemetry_job, S.ENRICHED_READINGS_SQL, ("ingestion_ts",)),
    (E.enrich_with_config_job, S.READINGS_WITH_CONFIG_SQL, ()),
    (E.calibrate_job, S.CALIBRATED_VALUES_SQL, ()),
    (E.anomaly_flag_job, S.ANOMALY_FLAGS_SQL, ()),
    (E.parse_event_time_job, S.PARSED_EVENT_TIMES_SQL, ()),
    (E.event_date_hour_job, S.EVENT_DATES_AND_HOURS_SQL, ()),
    (E.coerce_numeric_job, S.CONFIG_NUMBERS_SQL, ()),
    (E.hour_average_job, S.HOUR_AVERAGES_SQL, ()),
    (E.day_average_job, S.DAY_AVERAGES_SQL, ()),
    (E.rolling_average_job, S.ROLLING_AVERAGES_SQL, ()),
    (E.device_time_order_job, S.DEVICE_POSITIONS_SQL, ()),
    (E.rolling_7day_time_average_job, S.SEVEN_DAY_TIME_MEANS_SQL, ()),
    (E.latest_config_job, S.LATEST_EXPORT_SQL, ()),
    (E.config_csv_scan_job, S.LATEST_CONFIG_ROWS_SQL, ()),
    (E.backfill_scan_job, S.ALL_TYPED_READINGS_SQL, ()),
    (E.hourly_scan_job, S.NEWEST_HOUR_READINGS_SQL, ()),
])
def test_matches_reference_sql(spark, request, lake, job, sql, drop):
    root = request.getfixturevalue(lake)
    assert_matches_sql(job(spark, root), root, sql, drop=drop)


def test_missing_hour_is_an_error(spark, small):
    with pytest.raises(FileNotFoundError):
        E.hourly_scan_job(spark, small, "1999-01-01/00")


def test_partition_count_does_not_change_results(spark, small):
    base = E.rolling_average_job(spark, small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = E.rolling_average_job(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: (r["batch_hour"], r["file_row"], str(r["scale"]), str(r["offset"]))
    assert sorted(base, key=key) == sorted(other, key=key)


def test_hot_group_split_gives_same_values(spark):
    readings, config = _edge_batch(spark)
    plain = transform_telemetry(readings, config, RUN_TS, hot_group_rows=None)
    split = transform_telemetry(readings, config, RUN_TS, hot_group_rows=2)
    key = lambda r: (r["file_row"], str(r["scale"]))
    assert sorted(plain.collect(), key=key) == sorted(split.collect(), key=key)


@pytest.mark.parametrize("lake", ["small", "odd"])
def test_hot_group_split_matches_reference_sql(spark, request, lake):
    from sensorflow.operators.windows import chunked_rolling, hot_means
    from sensorflow.plans.lake import Lake
    root = request.getfixturevalue(lake)
    lk = Lake(spark, root, RUN_TS)
    out = transform_telemetry(lk.typed_readings(), lk.typed_config(), RUN_TS, hot_group_rows=3)
    assert_matches_sql(out, root, S.ENRICHED_READINGS_SQL, drop=("ingestion_ts",))
    # chunks just longer than the frame force frames across chunk boundaries
    base = lk.calibrated().withColumn("ingestion_ts", F.lit(None).cast("timestamp_ntz"))
    tiny = chunked_rolling(hot_means(base), chunk=7)
    cols = ["batch_hour", "file_row", "device_id", "scale", "offset", "event_ts",
            "rolling_7d_temp", "rolling_7d_humid"]
    assert_matches_sql(tiny.select(*cols), root, S.ROLLING_AVERAGES_SQL)
