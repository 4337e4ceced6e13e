"""Whole outputs of the quality, stamp and table jobs over a lake with nulls and repeated rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from sensorflow import settings
from sensorflow.operators.quality import issue_counts, quality_issues
from sensorflow.plans import enrichment, report_jobs, table_jobs
from sensorflow.plans.lake import Lake
from sensorflow.session import new_work_dir

RUN_TS = dt.datetime(2026, 5, 1, 12)
NUMBERS = ("temperature", "humidity", "calibrated_temperature", "calibrated_humidity")


def _bag(rows):
    """Rows as a multiset in which NaN equals itself."""
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def _missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


@pytest.fixture(scope="module")
def enriched(spark, odd):
    return spark.read.parquet(_saved(Lake(spark, odd, RUN_TS).enriched(), "enriched-odd"))


def _saved(df, name):
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


@pytest.fixture(scope="module")
def issues(enriched):
    """(batch, check, column): count of every issue, worked out row by row."""
    batches = defaultdict(list)
    for row in enriched.collect():
        batches[row.batch_hour].append(row.asDict())
    found = {}
    for batch, rows in batches.items():
        for column in enriched.columns:
            if column not in ("batch_hour", "file_row"):
                found[batch, "null_check", column] = sum(_missing(r[column]) for r in rows)
        keys = {(r["device_id"], r["event_ts"]) for r in rows}
        found[batch, "duplicate_check", "device_id + event_ts"] = len(rows) - len(keys)
        number = lambda r, c: math.nan if r[c] is None else r[c]
        found[batch, "outlier_check", NUMBERS[2]] = sum(
            number(r, NUMBERS[2]) > settings.HOT_THRESHOLD or number(r, NUMBERS[2]) < settings.COLD_THRESHOLD
            for r in rows)
        found[batch, "outlier_check", NUMBERS[3]] = sum(number(r, NUMBERS[3]) < settings.DRY_THRESHOLD for r in rows)
        for column in NUMBERS:
            found[batch, "type_mismatch", column] = len(rows) * any(_missing(r[column]) for r in rows)
    return {k: n for k, n in found.items() if n}


def test_issues_equal_a_count_row_by_row(enriched, issues):
    got = {(r.batch_hour, r.issue_type, r.column): r["count"] for r in quality_issues(enriched).collect()}
    assert got == issues


def test_issue_count_job_counts_every_issue(spark, odd, issues):
    per_batch = Counter(batch for batch, _, _ in issues)
    got = {r.batch_hour: r.issues for r in report_jobs.issue_count_job(spark, odd).collect()}
    assert {b: n for b, n in got.items() if n} == dict(per_batch)


def test_single_checks_equal_their_part_of_the_report(spark, odd, issues):
    for job, check in ((report_jobs.duplicate_check_job, "duplicate_check"),
                       (report_jobs.outlier_check_job, "outlier_check"),
                       (report_jobs.type_mismatch_check_job, "type_mismatch")):
        got = {(r.batch_hour, r.issue_type, r.column): r["count"] for r in job(spark, odd).collect()}
        assert got == {k: n for k, n in issues.items() if k[1] == check}


def test_rows_without_a_batch_are_checked_too(spark):
    rows = spark.createDataFrame([(None, "A", 1), (None, "A", 1), ("h", None, None), ("h", None, None)],
                                 "batch_hour string, device_id string, event_ts int")
    got = {(r.batch_hour, r.issue_type, r.column): r["count"]
           for r in quality_issues(rows, checks=("null_check", "duplicate_check")).collect()}
    both = "device_id + event_ts"
    assert got == {(None, "duplicate_check", both): 1, ("h", "duplicate_check", both): 1,
                   ("h", "null_check", "device_id"): 2, ("h", "null_check", "event_ts"): 2}
    assert issue_counts(rows.limit(0)).count() == 0


def test_one_stamp_for_all_rows_of_a_run(spark, odd, enriched):
    got = enrichment.audit_stamp_job(spark, odd, run_ts=RUN_TS).collect()
    assert {r.batch_hour: r.rows for r in got} == Counter(r.batch_hour for r in enriched.select("batch_hour").collect())
    assert {(r.stamps, r.stamp) for r in got} == {(1, RUN_TS)}


def test_evolved_columns_follow_the_stored_ones(spark, odd, enriched):
    stored = Lake(spark, odd).table("stored_telemetry").columns
    new = [c for c in enriched.columns if c not in (*stored, "batch_hour", "file_row")]
    got = table_jobs.schema_evolve_job(spark, odd).orderBy("position").collect()
    assert [(r.column_name, r.added) for r in got] == [(c, False) for c in stored] + [(c, True) for c in new]


def test_conformed_and_appended_rows_are_matched_by_name(spark, odd, enriched):
    columns = [r.column_name for r in table_jobs.schema_evolve_job(spark, odd).orderBy("position").collect()]
    same = [c for c in columns if c != "ingestion_ts"]
    conformed = table_jobs.conform_to_schema_job(spark, odd)
    assert conformed.columns == columns
    incoming = _bag(enriched.select(same).collect())
    assert _bag(conformed.select(same).collect()) == incoming
    replaced = {(r.device_id, r.event_ts) for r in enriched.collect() if r.device_id is not None and r.event_ts is not None}
    kept = [r.asDict() for r in Lake(spark, odd).table("stored_telemetry").collect()
            if (r.device_id, r.event_ts) not in replaced]
    appended = table_jobs.append_by_name_job(spark, odd)
    assert appended.columns == columns
    assert _bag(appended.select(same).collect()) == incoming + _bag([tuple(r.get(c) for c in same) for r in kept])


def test_partition_rows_add_up_to_the_loaded_table(spark, odd):
    loaded = table_jobs.upsert_replace_job(spark, odd).select("event_date", "device_type").collect()
    got = {(r.event_date, r.device_type): r.rows for r in table_jobs.partitioned_write_job(spark, odd).collect()}
    assert got == Counter(map(tuple, loaded))
