"""Hourly series, audits and chunked sequences against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from sensorflow.functions.scalar import raw_file_path
from sensorflow.operators import analytics, sequences
from sensorflow.operators.tables import keyed, merge_source
from sensorflow.plans import report_jobs
from sensorflow.plans.lake import Lake

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def source(spark, odd):
    """The odd lake's readings, one per key."""
    return keyed(merge_source(Lake(spark, odd).flagged())).collect()


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_gap_filled_series(spark, odd, source):
    found = rows_of(report_jobs.gap_filled_hourly_series_job(spark, odd))
    devices = defaultdict(lambda: defaultdict(list))
    for r in source:
        if dt.datetime(2026, 3, 2) <= r.event_ts < dt.datetime(2026, 4, 27):
            devices[r.device_id][hour_of(r.event_ts)].append(
                (None if r.temperature == -999 else r.calibrated_temperature, r.calibrated_humidity))
    want = []
    for device, hours in devices.items():
        at, last = min(hours), max(hours)
        means = [{h: sum(v) / len(v) for h, rows in hours.items() if (v := [r[i] for r in rows if r[i] is not None])} for i in (0, 1)]
        while at <= last:
            row = [device, at, len(hours.get(at, []))]
            for mean in means:
                before, after = max((h for h in mean if h < at), default=None), min((h for h in mean if h > at), default=None)
                filled = at not in mean and None not in (before, after) and after - before <= 6 * HOUR
                value = mean.get(at)
                if filled:
                    value = mean[before] + (mean[after] - mean[before]) * ((at - before) / (after - before))
                row += [value, filled]
            want.append(tuple(row))
            at += HOUR
    assert any(r[4] for r in want) and any(r[3] is None for r in want)
    assert_same_rows(found, want)


def test_hot_hours(spark, odd, source):
    rows, bad, dates = Counter(), Counter(), defaultdict(set)
    for r in source:
        for key in ((r.device_id, r.event_ts.hour), r.device_id):
            rows[key] += 1
            bad[key] += r.anomaly_flag
        if r.anomaly_flag:
            dates[r.device_id, r.event_ts.hour].add(r.event_ts.date())
    want = []
    for key in (k for k in rows if isinstance(k, tuple)):
        others = rows[key[0]] - rows[key]
        want.append((*key, rows[key], bad[key], bad[key] / rows[key], len(dates[key]),
                     (bad[key[0]] - bad[key]) / others if others else None))
    assert_same_rows(rows_of(report_jobs.device_hot_hours_job(spark, odd)), want)


def test_lost_batches(spark, odd):
    lake = Lake(spark, odd)
    marked = {r.path for r in lake.table("ingest_ledger").collect()}
    stored = {(r.device_id, r.event_ts) for r in lake.table("stored_telemetry").select("device_id", "event_ts").collect()}
    keys = defaultdict(set)
    for r in lake.typed_readings().withColumn("path", raw_file_path("batch_hour")).collect():
        if r.path in marked:
            keys[r.batch_hour] |= {(r.device_id, r.event_ts)} if r.device_id is not None and r.event_ts is not None else set()
    want = [(h, len(k), len(k & stored), "complete" if k <= stored else "partial" if k & stored else "lost")
            for h, k in keys.items()]
    assert_same_rows(rows_of(report_jobs.lost_batch_audit_job(spark, odd)), want)


def test_config_switch(spark):
    at = dt.datetime(2025, 8, 1)
    readings = spark.createDataFrame(
        [("A", at, 20.0, 50.0), ("A", at + HOUR, 30.0, 9.0), ("A", at + 2 * HOUR, None, None), ("B", at, 10.0, 50.0), ("C", at, 99.0, 1.0), (None, at, 1.0, 1.0)],
        "device_id string, event_ts timestamp_ntz, temperature double, humidity double")
    config = "device_id string, scale double, offset double"
    previous = spark.createDataFrame([("A", 1.0, 0.0), ("A", None, 5.0), (None, 1.0, 1.0)], config)
    newest = spark.createDataFrame([("A", 2.0, None), ("A", 2.0, 1.0), ("B", None, None)], config)
    assert_same_rows(rows_of(analytics.config_switch(readings, previous, newest)), [
        ("A", 3, True, True, 1, 1, 0, 26.0), ("B", 1, False, True, 0, 0, 0, None), ("C", 1, False, False, 0, 0, 0, None)])


@pytest.mark.parametrize("alpha", [0.3, 0.001, 1e-6, 1.0])
def test_every_value_counts_in_the_moving_average(spark, monkeypatch, alpha):
    monkeypatch.setattr(sequences, "CHUNK_ROWS", 7)
    rng, start = random.Random(3), dt.datetime(2025, 8, 1)
    rows = [(d, start + i * HOUR, None if rng.random() < 0.4 or 40 < i < 80 or i < 9 else rng.uniform(-5, 40))
            for d, n in (("hot", 400), ("few", 12), ("one", 10), ("none", 3)) for i in range(n)]
    want, state = [], {}
    for device, ts, x in rows:
        if x is not None:
            state[device] = x if device not in state else alpha * x + (1 - alpha) * state[device]
        want.append((device, ts, x, state.get(device)))
    frame = spark.createDataFrame(rows, "device_id string, event_ts timestamp_ntz, calibrated_temperature double")
    assert_same_rows(rows_of(analytics.ewma(frame, alpha)), want)


def test_chunks_hold_rows_that_follow_each_other(spark):
    frame = spark.range(1000).selectExpr("if(id % 10 < 7, 'hot', cast(id % 10 as string)) device_id", "id event_ts")
    chunks = defaultdict(list)
    for device, ts, chunk in rows_of(sequences.in_chunks(frame, 50)):
        chunks[device, chunk].append(ts)
    for device in {d for d, _ in chunks}:
        mine = [sorted(chunks[device, i]) for i in range(sum(d == device for d, _ in chunks))]
        assert all(len(c) == 50 for c in mine[:-1]) and sum(mine, []) == sorted(sum(mine, []))
