"""How often, and how wide, rows are shuffled and written."""

from __future__ import annotations

import datetime as dt

from sensorflow.operators import analytics
from sensorflow.operators import sequences
from sensorflow.operators.quality import first_of_repeated, quarantine_reasons
from sensorflow.plans import report_jobs, table_jobs
from sensorflow.plans.lake import Lake
from sensorflow.plans.loading import upsert
from sensorflow.plans.transform import write_enriched
from sensorflow.session import new_work_dir
from sensorflow.sources.target_table import TelemetryTable

DAY, ONE, TWO = dt.date(2025, 8, 1), dt.datetime(2025, 8, 1, 1), dt.datetime(2025, 8, 1, 2)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_reads_incoming_rows_where_they_were_first_written(spark):
    columns = "device_id string, event_ts timestamp_ntz, device_type string, value double, event_date date"
    stored = spark.createDataFrame([("A", ONE, "soil", 1.0, DAY), ("B", ONE, "air: 5%/+", 2.0, DAY)], columns)
    location = new_work_dir(spark, "test-moved")
    table = TelemetryTable.create(spark, f"{location}/t", stored)
    batch = spark.createDataFrame([("h1", "B", ONE, "soil", 3.0, DAY), ("h1", "C", ONE, None, 4.0, DAY)], f"batch_hour string, {columns}")
    upsert(table, batch, f"{location}/s")
    files = {r.value: r.file_path for r in spark.table(table.name).select("value", "_metadata.file_path").collect()}
    assert sorted(files) == [1.0, 3.0, 4.0]
    assert all("/s-incoming/" in files[value] for value in (3.0, 4.0)), files
    # The partition that B left is empty, and what is appended to it later doesn't meet its old rows.
    table.append(spark.createDataFrame([("D", TWO, "air: 5%/+", 5.0, DAY)], columns))
    assert sorted(r.value for r in table.read().collect()) == [1.0, 3.0, 4.0, 5.0]
    spark.sql(f"DROP TABLE {table.name}")
    again = TelemetryTable.open(spark, f"{location}/t")
    assert sorted(r.value for r in again.read().where("device_type is null or device_type = 'soil'").collect()) == [1.0, 3.0, 4.0]


def test_append_enriches_the_readings_once(spark, small):
    assert plan_of(table_jobs.append_by_name_job(spark, small)).count("rangepartitioning") == 1


def test_episodes_save_only_what_they_tell(spark, small, monkeypatch):
    saved, in_chunks = [], sequences.in_chunks
    monkeypatch.setattr(sequences, "in_chunks", lambda rows, *a: saved.append(rows.columns) or in_chunks(rows, *a))
    analytics.anomaly_episodes(Lake(spark, small).flagged().where("device_id is not null and event_ts is not null"))
    assert saved == [["device_id", "event_ts", "calibrated_temperature", "anomaly_flag"]]


def test_enriched_store_is_compressed_well(spark, small):
    path = new_work_dir(spark, "test-store")
    write_enriched(Lake(spark, small).enriched().where("batch_hour like '2026-04-1%'"), path)
    files = [r[0] for r in spark.read.parquet(path).select("_metadata.file_name").distinct().collect()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_readings_stay_where_they_are_in_quarantine(spark, small):
    readings = Lake(spark, small).typed_readings()
    assert "hashpartitioning" not in plan_of(quarantine_reasons(
        readings, repeated=first_of_repeated(readings).localCheckpoint()))


def test_run_reports_are_made_once_for_both_deliveries(spark, small, monkeypatch):
    plans, append = [], report_jobs.append_history
    monkeypatch.setattr(report_jobs, "append_history",
                        lambda s, path, reports: plans.append(plan_of(reports)) or append(s, path, reports))
    report_jobs.run_history_append_job(spark, small)
    assert len(plans) == 2 and not any("Aggregate" in p for p in plans)
