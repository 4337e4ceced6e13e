"""Withdrawn hours, repaired tables and hour-by-hour loads against plain recomputation."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from conftest import rows_of
from sensorflow.operators.tables import evolved_schema, upsert_rows
from sensorflow.plans import table_jobs
from sensorflow.plans.lake import Lake
from sensorflow.plans.loading import Warehouse, repair
from sensorflow.session import new_work_dir
from sensorflow.sources.target_table import TelemetryTable

RUN = dt.datetime(2026, 5, 1)


def upserted(lake, batches):
    """The stored rows after the given batches, as one DataFrame plan without a table."""
    from pyspark.sql import types as T
    stored, enriched = lake.table("stored_telemetry"), lake.enriched()
    schema = T.StructType([f for f, _ in evolved_schema(stored.schema, enriched.schema)])
    return upsert_rows(stored, enriched.where(batches), schema)


def assert_equal_tables(found, want):
    want = want.select(*found.columns)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_withdrawn_hours_were_never_loaded(spark, odd):
    found = table_jobs.withdraw_hours_job(spark, odd, run_ts=RUN)
    assert_equal_tables(found, upserted(Lake(spark, odd, RUN), ~F.col("batch_hour").startswith("2026-04-10/")))


def test_hours_loaded_one_by_one_equal_one_upsert(spark, odd):
    lake = Lake(spark, odd, RUN)
    wh = Warehouse.start(spark, lake)
    hours = ["2026-04-12/20", "2026-04-12/21", "2026-04-13/02"]
    for hour in hours:
        wh.run_hour(lake, hour)
    assert_equal_tables(wh.table.read(), upserted(lake, F.col("batch_hour").isin(hours)))


def test_withdrawal_restores_earlier_batches_and_first_rows(spark):
    day = dt.date(2025, 8, 1)
    at = lambda hour: dt.datetime(2025, 8, 1, hour)
    stored = spark.createDataFrame(
        [("A", at(1), "soil", 1.0, None), ("A", at(1), "soil", 1.5, day), ("B", at(1), "soil", 2.0, day)],
        "device_id string, event_ts timestamp_ntz, device_type string, value double, event_date date")
    batches = spark.createDataFrame(
        [("h1", "A", at(1), "weather", 10.0, day), ("h1", "C", at(2), "soil", 11.0, day), ("h1", None, at(2), "soil", 12.0, day),
         ("h2", "A", at(1), "soil", 20.0, day), ("h2", "C", at(2), "soil", 21.0, day), ("h2", None, at(2), "soil", 22.0, day),
         ("h3", "C", at(2), "irrigation", 31.0, day)],
        "batch_hour string, device_id string, event_ts timestamp_ntz, device_type string, value double, event_date date")
    tables = {"stored_telemetry": stored, "run_history": spark.createDataFrame([], "records_processed long"),
              "ingest_ledger": spark.createDataFrame([(1, "other"), (2, "fieldnet-sensor-lake/raw/telemetry/h2/telemetry.parquet")],
                                                     "line_no long, path string")}
    wh = Warehouse.start(spark, SimpleNamespace(table=tables.__getitem__))
    wh.save_batches(batches.withColumn("event_hour", F.hour("event_ts")), ["h1", "h2", "h3"])
    for hour in ("h1", "h2", "h3"):
        wh.apply_once(batches.where(F.col("batch_hour") == hour), [hour])

    def values():
        return sorted(r.value for r in wh.table.read().collect())
    assert values() == [2.0, 12.0, 20.0, 22.0, 31.0]
    wh.withdraw(["h2", "h9"])
    assert values() == [2.0, 10.0, 12.0, 31.0]
    assert [r.path for r in spark.read.parquet(wh.ledger_path).collect()] == ["other"]
    wh.withdraw(["h2"])
    assert values() == [2.0, 10.0, 12.0, 31.0]
    wh.withdraw(["h1", "h3"])
    assert values() == [1.0, 1.5, 2.0]
    wh.apply_once(batches.where("batch_hour = 'h2'"), ["h2"])
    assert values() == [2.0, 20.0, 21.0, 22.0]
    wh.withdraw(["h2"])
    assert values() == [1.0, 1.5, 2.0]


def _greater(a, b):
    """Whether a row is the one to keep: null below all values, NaN above all numbers."""
    rank = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)
    return [rank(v) for v in a] > [rank(v) for v in b]


def test_repair_leaves_one_whole_row_per_key(spark, odd):
    stored = Lake(spark, odd).table("stored_telemetry")
    location = new_work_dir(spark, "test-repair")
    first = stored.where("device_id is not null").limit(3).withColumn("calibrated_humidity", F.lit(float("nan")))
    table = TelemetryTable.create(spark, f"{location}/t", stored.unionByName(first).unionByName(
        first.withColumn("device_type", F.lit("weather"))))
    want, columns = {}, stored.columns
    at = columns.index("ingestion_ts")
    for row in rows_of(table.read()):
        keyed = row[0] is not None and row[1] is not None
        key = row[:2] if keyed else tuple(str(v) for i, v in enumerate(row) if i != at)
        if key not in want or _greater((row[at], *row), (want[key][at], *want[key])):
            want[key] = row
    for number in range(2):
        repair(table, f"{location}/staging-{number}")
        assert sorted(map(str, rows_of(table.read()))) == sorted(map(str, want.values()))
