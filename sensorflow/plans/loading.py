"""Loading jobs: the keyed upsert, the hourly run, catch-up and its resumption.

A :class:`Warehouse` is the job's durable state under one folder of shared
storage: the partitioned target table, the enriched batch store, the issues
table, the run history, the processed-file ledger and upsert staging.
Batch runs keep the hourly semantics - every mean, check and report is
scoped to its own batch, and batches apply to the table in hour order -
while doing the work of many hours in one set of Spark jobs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow import settings
from sensorflow.functions.scalar import raw_file_path
from sensorflow.operators.analytics import ledger_lookup
from sensorflow.operators.quality import quality_report
from sensorflow.operators.report import REPORT_COLUMNS, history_rows, run_reports
from sensorflow.operators.tables import (conform, delete_matching_keys, keyed,
                                         latest_batch_rows, newest_rows, unkeyed)
from sensorflow.plans.lake import Lake
from sensorflow.plans.transform import write_enriched
from sensorflow.session import new_work_dir
from sensorflow.sources.files import (append_history, init_history, init_ledger,
                                      mark_processed, read_ledger, unmark_processed)
from sensorflow.sources.target_table import (ORIGIN_COLUMN, TelemetryTable, partitions_of,
                                             rows_in_partitions, stage_incoming, staged)


def upsert(table: TelemetryTable, enriched: DataFrame, staging_path: str, readings: DataFrame | None = None) -> list:
    """Apply enriched batches to the table in batch order (delete by key, insert all).

    Adds the columns the batches bring, then rewrites only the
    (event_date, device_type) partitions the batches touch.  ``readings`` are
    the typed readings that were enriched, so that comparing keys between
    batches does not enrich them twice.  Returns the evolved fields.
    """
    fields = table.evolve(enriched.schema)
    stage_upsert(table, enriched, staging_path, readings)
    table.replace_partitions(staging_path)
    return fields


def stage_upsert(table: TelemetryTable, enriched: DataFrame, staging_path: str,
                 readings: DataFrame | None = None) -> DataFrame:
    """Stage the new content of every partition the batches touch; returns the rows they replace.

    Incoming are, per key, the rows of its latest batch, and every null-key
    row.  They are written once, to where the table will have them, and what
    they touch is found from there.
    """
    origin = F.col(settings.BATCH_COLUMN)
    rows = conform(enriched.withColumn(ORIGIN_COLUMN, origin), table.stored_schema())
    arrivals = None if readings is None else readings.withColumn(ORIGIN_COLUMN, origin)
    return stage_replacement(table, stage_incoming(rows, staging_path, arrivals), staging_path)


def stage_replacement(table: TelemetryTable, incoming: DataFrame, staging_path: str) -> DataFrame:
    """Stage what the table's partitions hold once the staged ``incoming`` rows have replaced all rows with their keys.

    Touched are the partitions that receive rows and those that hold a
    replaced row, whatever date that is filed under.  Returns the replaced
    rows, to be read before the table is changed.
    """
    held = staged(table.held_keys(incoming), f"{staging_path}-held")
    holding = partitions_of(held)
    partitions = partitions_of(incoming) | holding
    kept = delete_matching_keys(rows_in_partitions(table.stored(), partitions), held)
    table.note_misfiled(incoming)
    table.stage_partitions(kept, partitions, staging_path, incoming=True)
    return rows_in_partitions(table.stored(), holding).join(
        held.select(*settings.KEY_COLUMNS), list(settings.KEY_COLUMNS), "left_semi")


def repair(table: TelemetryTable, staging_path: str) -> None:
    """Leave one row per key in the table (see :func:`newest_rows`), rewriting only partitions that hold repeats."""
    keys = list(settings.KEY_COLUMNS)
    repeated = staged(keyed(table.stored().select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select(*keys), f"{staging_path}-repeated")
    members = table.stored().join(repeated, keys, "left_semi").unionByName(unkeyed(table.stored()))
    partitions = partitions_of(members)
    others = delete_matching_keys(keyed(rows_in_partitions(table.stored(), partitions)), repeated)
    kept = newest_rows(members, ignore=(ORIGIN_COLUMN,)).select(*others.columns)
    table.stage_partitions(others.unionByName(kept), partitions, staging_path)
    table.replace_partitions(staging_path)


class Warehouse:
    """Durable job state under ``root``, started from the lake's landed tables."""

    def __init__(self, spark: SparkSession, root: str, table: TelemetryTable):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def history_path(self) -> str:
        return f"{self.root}/run_history"

    @property
    def enriched_path(self) -> str:
        return f"{self.root}/enriched"

    @property
    def issues_path(self) -> str:
        return f"{self.root}/issues"

    @property
    def loads_path(self) -> str:
        return f"{self.root}/loads"

    @classmethod
    def start(cls, spark: SparkSession, lake: Lake, root: str | None = None) -> "Warehouse":
        """Set up state from the lake: the stored table, ledger and history."""
        root = root or new_work_dir(spark, "warehouse")
        table = TelemetryTable.create(spark, f"{root.rstrip('/')}/telemetry",
                                      lake.table("stored_telemetry"))
        wh = cls(spark, root, table)
        init_ledger(spark, wh.ledger_path, lake.table("ingest_ledger"))
        init_history(spark, wh.history_path, lake.table("run_history"))
        wh._log([], "", applied=False)
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Continue with the state that an earlier process started under ``root``."""
        return cls(spark, root, TelemetryTable.open(spark, f"{root.rstrip('/')}/telemetry"))

    @property
    def displaced_path(self) -> str:
        return f"{self.root}/displaced"

    def pending_hours(self, hours: DataFrame) -> list[str]:
        """Hours of ``hours`` (a ``batch_hour`` column) whose file is not in the ledger."""
        lookup = ledger_lookup(hours, read_ledger(self.spark, self.ledger_path))
        return sorted(r[0] for r in lookup.where(~F.col("processed")).select("batch_hour").collect())

    def load(self, lake: Lake, readings: DataFrame, batches: list[str],
             on_step=None, mark_ledger: bool = True) -> DataFrame:
        """Transform, check, upsert, report and mark the given batches.

        ``readings`` are typed readings of exactly those batches.  Order of
        effects per run: enriched rows and issues written, table upserted,
        history appended, ledger marked - so the ledger never claims a file
        whose load did not finish.  ``on_step(name)`` is called after each
        step (for progress reporting or fault drills).
        """
        step = on_step or (lambda name: None)
        enriched = lake.enriched(readings)
        saved = self.save_batches(enriched, batches)
        step("transform_data")
        issues = quality_report(saved, lake.run_ts)
        (issues.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(settings.BATCH_COLUMN).parquet(self.issues_path))
        step("validate_data")
        self.apply_once(enriched, batches, readings)
        step("load_to_iceberg")
        reports = run_reports(saved, lake.table("stage_log"), lake.run_ts)
        append_history(self.spark, self.history_path, history_rows(reports))
        step("generate_report")
        if mark_ledger:
            paths = self.spark.createDataFrame([(b,) for b in batches], "batch_hour string")
            mark_processed(self.spark, self.ledger_path,
                           paths.select(raw_file_path("batch_hour").alias("path")))
            step("mark_ledger")
        return (self.spark.read.parquet(self.history_path)
                .where(F.col(settings.BATCH_COLUMN).isin(batches))
                .withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))
                .select(settings.BATCH_COLUMN, *REPORT_COLUMNS))

    def save_batches(self, enriched: DataFrame, batches: list[str]) -> DataFrame:
        """Keep the enriched rows of the batches in the store, and read them from there."""
        write_enriched(enriched, self.enriched_path, replace_batches_only=True)
        return (self.spark.read.schema(enriched.schema).parquet(self.enriched_path)
                .where(F.col(settings.BATCH_COLUMN).isin(batches)).select(*enriched.columns))

    def apply_once(self, enriched: DataFrame, batches: list[str], readings: DataFrame | None = None) -> None:
        """Upsert the batches, except those that an earlier, stopped run has applied.

        A log names the staged rows of a load before they are written over
        the table, and again afterwards.  A load that stopped in between is
        finished first, whichever batches come next, so later loads never
        build on a half-written table.  Rows that no batch had brought are
        kept aside when they are replaced, so that a withdrawal can restore them.

        Best are rows as the enrichment gives them, not those of the store:
        these lie in a folder per batch, and dealing whole rows out again by date
        moves more than enriching once more.  ``readings`` are as in :func:`upsert`.
        """
        self.finish_stopped_load()
        applied = self.loaded_batches()
        new = [b for b in batches if b not in applied]
        if not new:
            return
        self.table.evolve(enriched.schema)
        path = f"{self.root}/staging/{uuid.uuid4().hex}"
        chosen = F.col(settings.BATCH_COLUMN).isin(new)
        replaced = stage_upsert(self.table, enriched.where(chosen), path,
                                None if readings is None else readings.where(chosen))
        replaced.where(F.col(ORIGIN_COLUMN).isNull()).write.parquet(f"{self.displaced_path}/load={time.time_ns()}")
        self._change(new, path)

    def withdraw(self, hours: list[str]) -> None:
        """Take loaded batches back out of the table and restore what they had replaced.

        Afterwards the table is as if the batches had never been loaded: a key
        has the rows of its latest other batch, or else those it had before any
        batch.  Added columns stay.  The files leave the ledger, so that they
        can be loaded again.  Hours that are not loaded change nothing.
        """
        self.finish_stopped_load()
        loaded = self.loaded_batches()
        gone = sorted(set(hours) & loaded)
        if gone:
            path = f"{self.root}/staging/{uuid.uuid4().hex}"
            self._stage_withdrawal(gone, sorted(loaded - set(gone)), path)
            self._change(gone, path, withdrawn=True)
        paths = self.spark.createDataFrame([(h,) for h in hours], "batch_hour string").select(
            raw_file_path("batch_hour").alias("path"))
        unmark_processed(self.spark, self.ledger_path, paths)

    def _stage_withdrawal(self, gone: list[str], others: list[str], path: str) -> None:
        keys, batch = list(settings.KEY_COLUMNS), F.col(settings.BATCH_COLUMN)
        saved = self.spark.read.option("mergeSchema", "true").parquet(self.enriched_path)
        partitions = partitions_of(saved.where(batch.isin(gone)))
        leaving = rows_in_partitions(self.table.stored(), partitions).where(F.col(ORIGIN_COLUMN).isin(gone))
        freed = staged(keyed(leaving.select(*keys)).distinct(), f"{path}-freed")
        still = self.spark.createDataFrame([(b,) for b in others], f"{settings.BATCH_COLUMN} string")
        earlier = latest_batch_rows(saved.join(F.broadcast(still), settings.BATCH_COLUMN, "left_semi")
                                    .join(freed, keys, "left_semi")).withColumn(ORIGIN_COLUMN, batch)
        schema = self.table.stored_schema()
        earlier = staged(conform(earlier, schema), f"{path}-earlier")
        # Rows restored by one withdrawal can be replaced again, so the last time counts.
        displaced = (self.spark.read.schema(self.table.stored_schema().add("load", "long")).parquet(self.displaced_path)
                     .join(delete_matching_keys(freed, earlier), keys, "left_semi")
                     .withColumn("last", F.max("load").over(Window.partitionBy(*keys))).where("load = last"))
        restored = staged(earlier.unionByName(conform(displaced, schema)), f"{path}-restored")
        partitions |= partitions_of(restored)
        origin = F.col(ORIGIN_COLUMN)
        kept = rows_in_partitions(self.table.stored(), partitions).where(origin.isNull() | ~origin.isin(gone))
        self.table.note_misfiled(restored)
        self.table.stage_partitions(kept.unionByName(restored), partitions, path)

    def _change(self, batches: list[str], path: str, withdrawn: bool = False) -> None:
        """Write the staged partitions over the table, logged before and after."""
        self._log(batches, path, applied=False, withdrawn=withdrawn)
        self.table.replace_partitions(path)
        self._log(batches, path, applied=True, withdrawn=withdrawn)

    def finish_stopped_load(self) -> None:
        """Write the staged rows of a load or withdrawal that stopped while it changed the table."""
        stopped = (self._logged().groupBy("path", "withdrawn").agg(
            F.max("applied").alias("applied"), F.collect_set("batch_hour").alias("batches"))
            .where("not applied").collect())
        for load in stopped:
            self.table.replace_partitions(load["path"])
            self._log(load["batches"], load["path"], applied=True, withdrawn=load["withdrawn"])

    def loaded_batches(self) -> set[str]:
        """Batches that were applied to the table and not withdrawn since."""
        last = self._logged().where("applied").groupBy("batch_hour").agg(
            F.max_by("withdrawn", "logged_ns").alias("withdrawn"))
        return {r[0] for r in last.where("not withdrawn").collect()}

    def _logged(self) -> DataFrame:
        return self.spark.read.parquet(self.loads_path)

    def _log(self, batches: list[str], path: str, applied: bool, withdrawn: bool = False) -> None:
        now = time.time_ns()
        self.spark.createDataFrame(
            [(b, path, applied, withdrawn, now) for b in batches],
            "batch_hour string, path string, applied boolean, withdrawn boolean, logged_ns long"
        ).coalesce(1).write.mode("append").parquet(self.loads_path)

    def run_hour(self, lake: Lake, batch_hour: str, on_step=None) -> DataFrame:
        """The scheduled hourly job for one hour; no row when already processed."""
        hours = self.spark.createDataFrame([(batch_hour,)], "batch_hour string")
        if not self.pending_hours(hours):
            return self.spark.createDataFrame([], run_report_schema())
        return self.load(lake, lake.hour(batch_hour), [batch_hour], on_step)

    def backfill(self, lake: Lake, start: str | None = None, end: str | None = None,
                 on_step=None) -> DataFrame:
        """Run every pending hour in ``[start, end]`` in hour order, as one job."""
        batches = self.pending_hours(lake.batch_hours(start, end))
        if not batches:
            return self.spark.createDataFrame([], run_report_schema())
        return self.load(lake, lake.hours(batches), batches, on_step)


def run_report_schema() -> str:
    doubles = ", ".join(f"{c} double" for c in REPORT_COLUMNS[4:])
    return ("batch_hour string, run_ts timestamp_ntz, records_processed bigint, "
            f"anomalies_detected bigint, validation_issues bigint, {doubles}")

