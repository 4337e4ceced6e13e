"""Raw-file and CSV sources, and the bounds of the approximate reports."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from sensorflow.plans import report_jobs as R
from sensorflow.plans.lake import Lake
from sensorflow.session import new_work_dir
from sensorflow.sources.config import latest_config_path, list_config_objects, read_config_csv
from sensorflow.sources.readings import read_raw_files


def test_raw_hourly_files_get_their_hour_and_row(spark):
    root = new_work_dir(spark, "raw-test")
    rows = spark.createDataFrame(
        [("D1", "2026-03-02 05:10:00", 1.0, 2.0, "temp"),
         ("D2", "2026-03-02 05:20:00.500", 3.0, 4.0, "humid")],
        "device_id string, event_ts string, temperature double, humidity double, "
        "sensor_type string")
    rows.coalesce(1).write.parquet(f"{root}/2026-03-02/05")
    rows.limit(1).coalesce(1).write.parquet(f"{root}/2026-03-02/06")
    got = read_raw_files(spark, root).select("batch_hour", "file_row", "device_id").collect()
    assert sorted(tuple(r) for r in got) == [("2026-03-02/05", 0, "D1"), ("2026-03-02/05", 1, "D2"),
                                            ("2026-03-02/06", 0, "D1")]


def test_config_csv_numbers_and_latest_export(spark):
    root = new_work_dir(spark, "config-test")
    local = root[len("file:"):] if root.startswith("file:") else root
    for day, body in (("2026-03-02", "device_id,device_type,scale,offset,calibration_date\n"
                                      "D1,soil, 1.05,-0.4,2026-03-01\n"
                                      "D2,weather,NA,,2026-03-01\n"
                                      "D3,soil,abc,0.5,2026-03-01\n"),
                      ("2026-03-09", "device_id,device_type,scale,offset,calibration_date\n")):
        os.makedirs(f"{local}/{day}", exist_ok=True)
        with open(f"{local}/{day}/devices.csv", "w") as fh:
            fh.write(body)
    with open(f"{local}/2026-03-09/devices.csv.tmp", "w") as fh:
        fh.write("ignored")
    listing = list_config_objects(spark, root)
    newest = latest_config_path(listing)
    assert newest.endswith("2026-03-09/devices.csv")
    assert read_config_csv(spark, newest).count() == 0
    typed = {r.device_id: (r.scale, r.offset)
             for r in read_config_csv(spark, newest.replace("2026-03-09", "2026-03-02")).collect()}
    assert typed == {"D1": (1.05, -0.4), "D2": (None, None), "D3": (None, 0.5)}


def test_distinct_device_estimates_within_bounds(spark, small):
    est = {r.event_date: r.devices_estimate
           for r in R.approx_distinct_devices_job(spark, small).collect()}
    typed = Lake(spark, small).typed_readings().where("device_id is not null and event_ts is not null")
    exact = {r[0]: r[1] for r in typed.groupBy(F.to_date("event_ts"))
             .agg(F.count_distinct("device_id")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, small):
    got = {r.device_type: r for r in R.approx_temperature_quantiles_job(spark, small).collect()}
    enriched = Lake(spark, small).enriched().where("calibrated_temperature is not null")
    values = {}
    for r in enriched.select("device_type", "calibrated_temperature").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.95, got[t].p95), (0.99, got[t].p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, q, v)
            assert not math.isnan(v)
