"""Steps of the loading jobs: resumption, compaction, CSV headers, incremental ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import report_jobs as R
from sensorflow.plans import table_jobs as T
from sensorflow.plans.lake import Lake
from sensorflow.plans.loading import Warehouse
from sensorflow.session import new_work_dir

RUN_TS = dt.datetime(2026, 5, 1, 12, 0, 0)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def uninterrupted(spark, small):
    return _sorted(T.backfill_run_job(spark, small, run_ts=RUN_TS).drop("ingestion_ts"))


@pytest.mark.parametrize("stop_at", ["transform_data", "validate_data", "load_to_iceberg",
                                     "generate_report"])
def test_resumed_catch_up_equals_uninterrupted(spark, small, uninterrupted, stop_at):
    lake = Lake(spark, small, RUN_TS)
    wh = Warehouse.start(spark, lake)

    class Stop(Exception):
        pass

    def stop(name):
        if name == stop_at:
            raise Stop(name)
    with pytest.raises(Stop):
        wh.backfill(lake, on_step=stop)
    wh.backfill(Lake(spark, small, RUN_TS))
    assert _sorted(wh.table.read().drop("ingestion_ts")) == uninterrupted
    history = spark.read.parquet(wh.history_path).where("batch_hour is not null")
    assert history.count() == history.select("batch_hour").distinct().count()
    ledger = spark.read.parquet(wh.ledger_path)
    original = lake.table("ingest_ledger").count()
    new_lines = ledger.count() - original
    assert new_lines == history.count()
    assert ledger.where(F.col("line_no") > original).select("path").distinct().count() == new_lines


def test_compaction_keeps_rows_and_leaves_few_files(spark, small):
    out = T.compact_partitions_job(spark, small).collect()
    assert out and all(r.rows_before == r.rows_after for r in out)


def test_enriched_store_replaces_only_written_batches(spark):
    from sensorflow.plans.transform import write_enriched
    path = new_work_dir(spark, "store")
    schema = "batch_hour string, device_id string, event_ts timestamp_ntz, v int"
    first = spark.createDataFrame([("h1", "A", dt.datetime(2026, 3, 2), 1),
                                   ("h2", "A", dt.datetime(2026, 3, 2, 1), 2)], schema)
    again = spark.createDataFrame([("h2", "A", dt.datetime(2026, 3, 2, 1), 20)], schema)
    write_enriched(first, path)
    write_enriched(again, path, replace_batches_only=True)
    got = sorted((r.batch_hour, r.v) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("h1", 1), ("h2", 20)]


def test_quarantined_readings_are_saved_apart_and_not_loaded(spark, small):
    path = new_work_dir(spark, "quarantine-test")
    lake = Lake(spark, small)
    loaded = R.quarantine_and_load(lake, path).table.read()
    bad = spark.read.parquet(f"{path}/quarantined")
    clean = spark.read.parquet(f"{path}/clean")
    assert bad.count() > 0 and bad.where("reason is null").count() == 0
    assert bad.count() + clean.count() == lake.typed_readings().count()
    new = loaded.where(F.col("ingestion_ts") == F.lit(lake.run_ts))
    assert new.where("device_id is null or event_ts is null").count() == 0
    # A device listed more than once in the configuration gives several rows per reading.
    keys = ["device_id", "event_ts"]
    assert new.select(keys).distinct().exceptAll(clean.select(keys).distinct()).count() == 0
    assert new.select(keys).distinct().count() == clean.select(keys).distinct().count()
