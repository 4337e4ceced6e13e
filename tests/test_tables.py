"""Keyed table operators against brute-force Python, and the stored table."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from sensorflow.operators.tables import merge_rows, upsert_rows
from sensorflow.plans.loading import Warehouse, upsert
from sensorflow.session import new_work_dir
from sensorflow.sources.target_table import TelemetryTable, compact

D = dt.date(2025, 8, 1)
T0 = dt.datetime(2025, 8, 1, 1)
T1 = dt.datetime(2025, 8, 1, 2)

TARGET = "device_id string, event_ts timestamp_ntz, device_type string, value double, " \
         "event_date date"
BATCH = "batch_hour string, file_row bigint, device_id string, event_ts timestamp_ntz, " \
        "device_type string, value double, event_date date, scale double, offset double, " \
        "extra string"


def _frames(spark):
    target = spark.createDataFrame([
        ("A", T0, "soil", 1.0, D), ("A", T0, "soil", 1.5, D), ("B", T1, "soil", 2.0, D),
        (None, T1, "soil", 3.0, D), ("C", T1, "weather", 4.0, D)], TARGET)
    batch = spark.createDataFrame([
        ("h1", 1, "A", T0, "soil", 10.0, D, 1.0, 0.0, "x"),
        ("h2", 1, "A", T0, "weather", 11.0, D, 1.0, 0.0, "y"),
        ("h2", 2, "A", T0, "weather", 12.0, D, 2.0, 0.0, "z"),
        ("h1", 2, None, T0, "soil", 13.0, D, 1.0, 0.0, None),
        ("h1", 3, "B", T1, "irrigation", 14.0, D, 1.0, 0.0, None)], BATCH)
    return target, batch


def _brute_upsert(target, batch):
    rows = [r for r in target]
    for hour in sorted({b[0] for b in batch}):
        incoming = [b for b in batch if b[0] == hour]
        keys = {(b[2], b[3]) for b in incoming if b[2] is not None and b[3] is not None}
        rows = [r for r in rows if r[0] is None or r[1] is None or (r[0], r[1]) not in keys]
        rows += [(b[2], b[3], b[4], b[5], b[6], b[9]) for b in incoming]
    return sorted(rows, key=str)


def test_upsert_equals_batches_applied_in_order(spark):
    target, batch = _frames(spark)
    from pyspark.sql import types as T
    schema = T.StructType(target.schema.fields + [T.StructField("extra", T.StringType())])
    got = sorted((tuple(r) for r in upsert_rows(target, batch, schema).collect()), key=str)
    want = _brute_upsert([tuple(r) + (None,) for r in target.collect()],
                         [tuple(r) for r in batch.collect()])
    assert got == want


def test_merge_copies_source_row_per_matching_target_row(spark):
    target, batch = _frames(spark)
    got = merge_rows(target, batch, target.schema).collect()
    a_rows = [r for r in got if r.device_id == "A"]
    assert [r.value for r in a_rows] == [12.0, 12.0]
    assert sum(1 for r in got if r.device_id is None) == 2
    assert len(got) == 6


def test_table_upsert_replay_and_type_change(spark):
    target, batch = _frames(spark)
    location = new_work_dir(spark, "test-table")
    table = TelemetryTable.create(spark, f"{location}/t", target)
    fields = upsert(table, batch, f"{location}/s1")
    assert [f.name for f, added in fields if added] == ["scale", "offset", "extra"]
    first = sorted((tuple(r) for r in table.read().collect()), key=str)
    upsert(table, batch.where("device_id is not null"), f"{location}/s2")
    again = sorted((tuple(r) for r in table.read().collect()), key=str)
    assert first == again
    # device B moved from soil to irrigation: no soil row of B survives
    b_types = {r.device_type for r in table.read().where("device_id = 'B'").collect()}
    assert b_types == {"irrigation"}
    parts = {(r.event_date, r.device_type) for r in table.read().collect()}
    assert (D, "irrigation") in parts


def test_upsert_stages_incoming_rows_once(spark):
    target, batch = _frames(spark)
    location = new_work_dir(spark, "test-once")
    table = TelemetryTable.create(spark, f"{location}/t", target)
    upsert(table, batch, f"{location}/s")
    # The content beside the incoming rows is what the table keeps: C and the row without a device.
    kept = spark.read.parquet(f"{location}/s").collect()
    assert sorted(r.value for r in kept) == [3.0, 4.0]
    assert spark.read.parquet(f"{location}/s-incoming").count() == batch.count()


def test_upsert_leaves_untouched_dates_alone(spark):
    target, batch = _frames(spark)
    other_day = spark.createDataFrame([("Z", dt.datetime(2025, 7, 1, 1), "soil", 9.0,
                                        dt.date(2025, 7, 1))], TARGET)
    location = new_work_dir(spark, "test-dates")
    table = TelemetryTable.create(spark, f"{location}/t", target.unionByName(other_day))
    upsert(table, batch, f"{location}/s1")
    later = batch.where("device_id = 'B'").withColumn("batch_hour", batch.batch_hour.substr(1, 1))
    upsert(table, later, f"{location}/s2")
    assert table.read().where("device_id = 'Z'").count() == 1
    assert table.read().where("device_id = 'C'").count() == 1


@pytest.mark.parametrize("lake", ["small", "odd"])
def test_table_upsert_equals_dataframe_upsert(spark, request, lake):
    from pyspark.sql import types as T
    from sensorflow.operators.tables import evolved_schema
    from sensorflow.plans import table_jobs
    from sensorflow.plans.lake import Lake
    root = request.getfixturevalue(lake)
    run = dt.datetime(2026, 5, 1)
    table = table_jobs.upsert_replace_job(spark, root, run_ts=run)
    lk = Lake(spark, root, run)
    stored, enriched = lk.table("stored_telemetry"), lk.enriched()
    schema = T.StructType([f for f, _ in evolved_schema(stored.schema, enriched.schema)])
    want = upsert_rows(stored, enriched, schema).select(*table.columns)
    assert table.exceptAll(want).count() == 0
    assert want.exceptAll(table).count() == 0


def _warehouse(spark, target):
    tables = {"stored_telemetry": target,
              "ingest_ledger": spark.createDataFrame([], "line_no long, path string"),
              "run_history": spark.createDataFrame([], "records_processed long")}
    return Warehouse.start(spark, SimpleNamespace(table=tables.__getitem__))


def _rows(table):
    return sorted((tuple(r) for r in table.read().select("device_id", "event_ts", "device_type", "value",
                                                         "event_date", "extra").collect()), key=str)


@pytest.mark.parametrize("written", [False, True])
def test_load_stopped_in_the_table_write_is_finished_before_the_next(spark, monkeypatch, written):
    target, batch = _frames(spark)
    hour = {h: batch.where(batch.batch_hour == h) for h in ("h1", "h2")}
    wh = _warehouse(spark, target)
    replace = TelemetryTable.replace_partitions

    def stop(table, rows):
        if written:
            replace(table, rows)
        raise InterruptedError

    monkeypatch.setattr(TelemetryTable, "replace_partitions", stop)
    with pytest.raises(InterruptedError):
        wh.apply_once(hour["h1"], ["h1"])
    monkeypatch.setattr(TelemetryTable, "replace_partitions", replace)
    wh.apply_once(hour["h2"], ["h2"])
    wh.apply_once(hour["h1"], ["h1"])
    wh.apply_once(batch, ["h1", "h2"])
    assert _rows(wh.table) == _brute_upsert([tuple(r) + (None,) for r in target.collect()],
                                            [tuple(r) for r in batch.collect()])


def test_warehouse_opens_where_the_catalog_does_not_know_its_table(spark):
    target, batch = _frames(spark)
    wh = _warehouse(spark, target)
    wh.apply_once(batch, ["h1", "h2"])
    before, columns = _rows(wh.table), wh.table.columns()
    spark.sql(f"DROP TABLE {wh.table.name}")
    again = Warehouse.open(spark, wh.root)
    assert (_rows(again.table), again.table.columns()) == (before, columns)
    again.apply_once(batch, ["h1", "h2"])
    assert _rows(again.table) == before
    new = batch.where("batch_hour = 'h2'").selectExpr("'h3' batch_hour", "* except (batch_hour)")
    again.apply_once(new, ["h3"])
    assert _rows(again.table) == before


def test_compaction_leaves_no_small_files_in_split_partitions(spark):
    rows = spark.range(60_000).selectExpr(
        "cast(id % 900 as string) device_id", "timestamp_ntz'2025-08-01 01:00:00' event_ts",
        "case when id % 3 > 0 then 'soil' when id % 30 = 0 then 'weather' end device_type",
        "rand(5) value", "if(id % 2 = 0, date'2025-08-01', null) event_date")
    location = new_work_dir(spark, "test-compact")
    table = TelemetryTable.create(spark, f"{location}/t", rows.limit(0))
    for part in range(3):
        table.append(rows.where(f"device_id % 3 = {part}").repartition(4))
    before = sorted((tuple(r) for r in table.read().collect()), key=str)
    target = 40_000
    compact(table, f"{location}/staging", target_bytes=target)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == before
    sizes = {}
    for f in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{location}/t").select(
            "path", "length").collect():
        sizes.setdefault(f.path.rsplit("/", 1)[0], []).append(f.length)
    assert max(map(len, sizes.values())) > 1
    assert all(len(files) == 1 or sum(n < target for n in files) <= 1 for files in sizes.values()), sizes
