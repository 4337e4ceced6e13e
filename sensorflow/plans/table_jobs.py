"""Jobs over a lake folder for the target table, the hourly run and catch-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import settings
from sensorflow.operators.analytics import stale_type_rows
from sensorflow.operators.tables import (append_by_name, conform, delete_matching_keys,
                                         evolved_schema, latest_batch_rows, merge_copies,
                                         repeated_keys, schema_rows)
from sensorflow.plans.lake import Lake, RawLake
from sensorflow.plans.loading import Warehouse, repair, stage_replacement, upsert
from sensorflow.session import new_work_dir
from sensorflow.sources.readings import latest_batch_hour
from sensorflow.sources.target_table import TelemetryTable, compact, stage_marked, staged, with_origin


def _evolved(lake: Lake, enriched: DataFrame):
    stored = lake.table("stored_telemetry")
    fields = evolved_schema(stored.schema, enriched.schema)
    return stored, fields, T.StructType([f for f, _ in fields])


def schema_evolve_job(spark: SparkSession, root: str) -> DataFrame:
    """The target's columns after evolving it with the enriched batches' columns.

    Alters a working copy of the stored table, then lists its columns.
    """
    lake = Lake(spark, root)
    location = new_work_dir(spark, "evolve")
    table = TelemetryTable.create(spark, f"{location}/telemetry", lake.table("stored_telemetry"))
    fields = table.evolve(lake.enriched().schema)
    return schema_rows(spark, fields)


def conform_to_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows shaped to the evolved table: by name, in order, cast."""
    lake = Lake(spark, root)
    enriched = lake.enriched()
    _, _, schema = _evolved(lake, enriched)
    return conform(enriched, schema)


def delete_matching_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose key matches no enriched row."""
    lake = Lake(spark, root)
    return delete_matching_keys(lake.table("stored_telemetry"), lake.flagged())


def append_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept stored rows and conformed enriched rows as one bag, matched by name."""
    lake = Lake(spark, root)
    enriched = lake.enriched()
    stored, _, schema = _evolved(lake, enriched)
    return append_by_name(delete_matching_keys(stored, lake.typed_readings()), conform(enriched, schema))


def _upserted(spark: SparkSession, root: str, run_ts=None) -> tuple[Lake, TelemetryTable]:
    lake = Lake(spark, root, run_ts)
    location = new_work_dir(spark, "upsert")
    table = TelemetryTable.create(spark, f"{location}/telemetry", lake.table("stored_telemetry"))
    upsert(table, lake.enriched(), f"{location}/staging", lake.typed_readings())
    return lake, table


def upsert_replace_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Load every enriched batch into the partitioned target, in hour order."""
    return _upserted(spark, root, run_ts)[1].read()


def merge_upsert_job(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Merge all enriched rows as one keyed source into the target and save it."""
    lake = Lake(spark, root, run_ts)
    location = new_work_dir(spark, "merge")
    table = TelemetryTable.create(spark, f"{location}/telemetry", lake.table("stored_telemetry"))
    enriched = lake.enriched()
    table.evolve(enriched.schema)
    source = staged(enriched, f"{location}/source")
    repeated = staged(repeated_keys(source), f"{location}/repeated")
    present = staged(table.read().select(*settings.KEY_COLUMNS), f"{location}/present")
    copies = with_origin(merge_copies(present, source, table.schema(), repeated=repeated))
    incoming = stage_marked(copies.withColumn("_outdated", F.lit(False)), f"{location}/staging")
    stage_replacement(table, incoming, f"{location}/staging")
    table.replace_partitions(f"{location}/staging")
    return table.read()


def partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (event_date, device_type) partition of the loaded table."""
    table = _upserted(spark, root)[1]
    return (table.read().groupBy(*settings.PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows")))


def upsert_change_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """What the upsert did: rows kept, removed and inserted, columns added."""
    lake, table = _upserted(spark, root)
    stored = lake.table("stored_telemetry")
    before = stored.count()
    after = table.read().count()
    kept = delete_matching_keys(stored, lake.flagged()).count()
    added = len(table.columns()) - len(stored.columns)
    return spark.createDataFrame(
        [(before, after, kept, before - kept, after - kept, added)],
        "rows_before bigint, rows_after bigint, rows_kept bigint, rows_removed bigint, "
        "rows_inserted bigint, columns_added bigint")


def stale_type_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose loaded rows sit under more than one device type."""
    return stale_type_rows(_upserted(spark, root)[1].read())


def device_history_lookup_job(spark: SparkSession, root: str, device: str = "D0000000",
                              start: str = "2026-04-01 00:00:00",
                              end: str = "2026-04-08 00:00:00") -> DataFrame:
    """One device's loaded rows in ``[start, end)``, in time order."""
    rows = _upserted(spark, root)[1].read()
    ts = F.col("event_ts")
    return (rows.where((F.col("device_id") == device)
                       & (ts >= F.lit(start).cast("timestamp_ntz"))
                       & (ts < F.lit(end).cast("timestamp_ntz")))
            .select("device_id", "event_ts", "device_type", "calibrated_temperature",
                    "calibrated_humidity", "anomaly_flag")
            .orderBy("event_ts"))


def hourly_batch_run_job(spark: SparkSession, root: str, batch_hour: str | None = None,
                         run_ts=None, warehouse: str | None = None) -> DataFrame:
    """The scheduled job for one hour (default: the newest hour present).

    ``warehouse`` is the folder of a warehouse started earlier, which a
    schedule passes on from run to run; without it the job starts a new one.
    """
    lake = Lake(spark, root, run_ts)
    wh = Warehouse.open(spark, warehouse) if warehouse else Warehouse.start(spark, lake)
    return wh.run_hour(lake, batch_hour or latest_batch_hour(lake.readings()))


def backfill_run_job(spark: SparkSession, root: str, start: str | None = None,
                     end: str | None = None, run_ts=None) -> DataFrame:
    """Catch up on every pending hour in a range; returns the table afterwards."""
    lake = Lake(spark, root, run_ts)
    wh = Warehouse.start(spark, lake)
    wh.backfill(lake, start, end)
    return wh.table.read()


def raw_lake_backfill(lake: RawLake, warehouse: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Catch up on raw hourly files in a range, in the warehouse that an earlier session left.

    Files in the warehouse's ledger are skipped.  Returns the table afterwards.
    """
    wh = Warehouse.open(lake.spark, warehouse)
    wh.backfill(lake, start, end)
    return wh.table.read()


def withdraw_hours_job(spark: SparkSession, root: str, hours: list[str] | None = None, run_ts=None) -> DataFrame:
    """Load every batch, then take the faulty ``hours`` (default: all of 2026-04-10) back out of the table."""
    lake = Lake(spark, root, run_ts)
    wh = Warehouse.start(spark, lake)
    batches = sorted(r[0] for r in lake.batch_hours().collect())
    enriched = lake.enriched()
    wh.save_batches(enriched, batches)
    wh.apply_once(enriched, batches, lake.typed_readings())
    wh.withdraw(hours if hours is not None else [f"2026-04-10/{h:02d}" for h in range(24)])
    return wh.table.read()


def repair_stored_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the stored table of repeated and outdated rows, in place."""
    location = new_work_dir(spark, "repair")
    table = TelemetryTable.create(spark, f"{location}/telemetry", Lake(spark, root).table("stored_telemetry"))
    repair(table, f"{location}/staging")
    return table.read()


class _Stop(Exception):
    pass


def resume_after_failure_job(spark: SparkSession, root: str, stop_at: str = "load_to_iceberg",
                             run_ts=None) -> DataFrame:
    """Catch-up stopped after the ``stop_at`` step, then run again to the end.

    The table, history and ledger end as after an uninterrupted run.
    """
    lake = Lake(spark, root, run_ts)
    wh = Warehouse.start(spark, lake)

    def stop(name):
        if name == stop_at:
            raise _Stop(name)
    try:
        wh.backfill(lake, on_step=stop)
    except _Stop:
        pass
    Warehouse(spark, wh.root, wh.table).backfill(Lake(spark, root, run_ts))
    return wh.table.read().drop("ingestion_ts")


def compact_partitions_job(spark: SparkSession, root: str, partitions=None,
                           target_bytes: int = settings.COMPACT_TARGET_BYTES) -> DataFrame:
    """Compact a table that received every batch as its own small write.

    Every batch's rows are appended by a task of their own, which leaves a
    small file per batch in every partition that it touches; then the table is
    compacted.  Returns rows per partition before and after, which are equal.
    """
    lake = Lake(spark, root)
    location = new_work_dir(spark, "compact")
    enriched = lake.enriched()
    stored = lake.table("stored_telemetry")
    table = TelemetryTable.create(spark, f"{location}/telemetry",
                                  delete_matching_keys(stored, enriched))
    table.evolve(enriched.schema)
    batches = max(1, lake.batch_hours().count())
    incoming = conform(latest_batch_rows(enriched).repartitionByRange(batches, "batch_hour"), table.schema())
    table.append(incoming)
    before = table.read().groupBy(*settings.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_before"))
    before = spark.createDataFrame(before.collect(), before.schema)
    compact(table, f"{location}/staging", partitions, target_bytes)
    after = table.read().groupBy(*settings.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_after"))
    keys = [before[c].eqNullSafe(after[c]) for c in settings.PARTITION_COLUMNS]
    return before.join(after, keys[0] & keys[1], "full_outer").select(
        F.coalesce(before["event_date"], after["event_date"]).alias("event_date"),
        F.coalesce(before["device_type"], after["device_type"]).alias("device_type"),
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
