"""The keyed target table: a catalog Parquet table partitioned by date and type.

Plain Parquet has no row-level ``MERGE`` or ``DELETE``, so a change replaces
whole partitions: what is left of every touched partition is written to a new
folder, the rows that come in to another, and then the catalog is pointed at
these folders.  No row is written twice, and a change that was cut short is
finished by pointing at the same folders again.  Folders that no partition
points at any more stay where they are.

For this a partition has two layers in the catalog, ``LAYER_COLUMN``: 0 for rows
that the last change left and those appended since, 1 for rows that it brought.
Where the layers lie is also noted beside the table.

The table's logical column order (which the catalog does not keep, as it
moves partition columns last) is stored as a table property.  Name and
schema are also kept beside the table's folder, so that a later process
whose catalog does not know the table can open it.

One more column, ``ORIGIN_COLUMN``, is stored but not part of the logical
table: the batch that a row came with, null for rows that no batch brought.

Rows normally lie under the date of their time.  The keys of those that don't
are noted beside the table, so that a keyed change finds them too.
"""

from __future__ import annotations

import json
import time
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import settings
from sensorflow.operators.enrich import sized_for_broadcast
from sensorflow.operators.tables import evolved_schema, repeated_keys, resent_keys

ORDER_PROPERTY = "sensorflow.column_order"
LAYOUT_PROPERTY = "sensorflow.layout_ns"
ORIGIN_COLUMN = "_origin_batch"
LAYER_COLUMN = "_layer"
LAYOUT_SCHEMA = "event_date date, device_type string, layer int, folder string"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run table inserts with ``partitionOverwriteMode`` set, then restore it.

    ``insertInto`` takes the mode from the session, not from write options.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


class TelemetryTable:
    """A partitioned target table registered in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    @classmethod
    def create(cls, spark: SparkSession, location: str, rows: DataFrame,
               name: str | None = None) -> "TelemetryTable":
        """Create the table at ``location`` from ``rows`` (their schema and content)."""
        name = name or f"telemetry_{uuid.uuid4().hex[:10]}"
        (with_origin(rows).withColumn(LAYER_COLUMN, F.lit(0)).hint("rebalance", *settings.PARTITION_COLUMNS)
         .write.mode("errorifexists").partitionBy(*settings.PARTITION_COLUMNS, LAYER_COLUMN)
         .option("path", location).option("compression", settings.COMPRESSION).saveAsTable(name))
        table = cls(spark, name, location)
        table._set_order([f.name for f in rows.schema.fields if f.name != ORIGIN_COLUMN])
        table._save_definition()
        misfiled_keys(rows).write.parquet(table.misfiled_path)
        table._note_layout(spark.createDataFrame([], LAYOUT_SCHEMA))
        return table

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "TelemetryTable":
        """The table created at ``location`` earlier, put into the catalog if it is missing there.

        Changes that other processes have made since are taken over.
        """
        saved = spark.read.parquet(f"{location}-definition").orderBy(F.desc("saved_ns")).first()
        table = cls(spark, saved["name"], location)
        if not spark.catalog.tableExists(table.name):
            fields = T.StructType.fromJson(json.loads(saved["fields"])).fields
            stored = [*fields, T.StructField(ORIGIN_COLUMN, T.StringType()),
                      T.StructField(LAYER_COLUMN, T.IntegerType())]
            spec = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in stored)
            folder = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {_quote(table.name)} ({spec}) USING parquet OPTIONS (compression '{settings.COMPRESSION}') "
                      f"PARTITIONED BY ({', '.join(settings.PARTITION_COLUMNS)}, {LAYER_COLUMN}) LOCATION '{folder}'")
            spark.sql(f"MSCK REPAIR TABLE {_quote(table.name)}")
            table._set_order([f.name for f in fields])
        table._follow_layout()
        return table

    def _save_definition(self) -> None:
        self.spark.createDataFrame(
            [(time.time_ns(), self.name, self.schema().json())],
            "saved_ns long, name string, fields string").write.mode("append").parquet(
                f"{self.location}-definition")

    def _set_order(self, columns: list[str]) -> None:
        self.spark.sql(f"ALTER TABLE {_quote(self.name)} SET TBLPROPERTIES "
                       f"('{ORDER_PROPERTY}' = '{','.join(columns)}')")

    def _properties(self) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.name)}").collect()}

    def columns(self) -> list[str]:
        return self._properties()[ORDER_PROPERTY].split(",")

    def schema(self) -> T.StructType:
        physical = {f.name: f for f in self.spark.table(self.name).schema.fields}
        return T.StructType([physical[c] for c in self.columns()])

    def stored_schema(self) -> T.StructType:
        """The logical columns and the origin of each row."""
        return self.schema().add(ORIGIN_COLUMN, T.StringType())

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns())

    def stored(self) -> DataFrame:
        """All rows with their origin."""
        return self.spark.table(self.name).select(*self.columns(), ORIGIN_COLUMN)

    @property
    def misfiled_path(self) -> str:
        return f"{self.location}-misfiled"

    def evolve(self, batch: T.StructType) -> list[tuple[T.StructField, bool]]:
        """Add every batch column the table lacks; nothing is dropped or retyped."""
        fields = evolved_schema(self.schema(), batch)
        added = [f for f, is_new in fields if is_new]
        if added:
            spec = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} ADD COLUMNS ({spec})")
            self.spark.catalog.refreshTable(self.name)
            self._set_order([f.name for f, _ in fields])
            self._save_definition()
        return fields

    def append(self, rows: DataFrame) -> None:
        physical = self.spark.table(self.name).columns
        (with_origin(rows).withColumn(LAYER_COLUMN, F.lit(0)).select(*physical)
         .write.insertInto(self.name, overwrite=False))
        self.note_misfiled(rows)

    def note_misfiled(self, rows: DataFrame) -> None:
        """Note the rows, about to be written, that don't lie under the date of their time."""
        found = misfiled_keys(rows)
        if not found.isEmpty():
            found.write.mode("append").parquet(self.misfiled_path)

    def held_keys(self, keys: DataFrame) -> DataFrame:
        """Those of the given (``device_id``, ``event_ts``) keys that the table has, with their partitions.

        Key columns are read only of the dates of these keys; rows filed under
        another date are found in the notes beside the table.
        """
        keys = keys.select(*settings.KEY_COLUMNS).where("device_id is not null and event_ts is not null")
        dates = [r[0] for r in keys.select(F.to_date("event_ts")).distinct().collect()]
        here = self.spark.table(self.name).where(F.col("event_date").isin(dates)).select(
            *settings.KEY_COLUMNS, *settings.PARTITION_COLUMNS)
        noted = self.spark.read.schema(here.schema).parquet(self.misfiled_path)
        return here.unionByName(noted).join(keys, list(settings.KEY_COLUMNS), "left_semi")

    def stage_partitions(self, content: DataFrame, partitions: set[tuple], path: str,
                         incoming: bool = False) -> None:
        """Write the new ``content`` of the given partitions to the new folder ``path``.

        With ``incoming``, the rows that :func:`stage_incoming` has written for
        ``path`` belong to it too.  Where the layers of each partition will lie
        is listed beside the content.
        """
        _write_partitions(content, path)
        kept = _folders(self.spark, path)
        new = _folders(self.spark, f"{path}-incoming", "not _outdated") if incoming else {}
        layout = []
        for number, key in enumerate(sorted(partitions | set(new), key=str)):
            # A partition that keeps nothing gets an empty folder, so that rows appended later don't meet its old ones.
            layout.append((*key, 0, kept.get(key, f"{path}-empty/{number}")))
            layout.append((*key, 1, new.get(key)))
        self.spark.createDataFrame(layout, LAYOUT_SCHEMA).coalesce(1).write.parquet(f"{path}-layout")

    def replace_partitions(self, path: str) -> None:
        """Put the partitions staged for ``path`` in place of the table's; others stay as they are."""
        layout = self.spark.read.schema(LAYOUT_SCHEMA).parquet(f"{path}-layout")
        self._note_layout(layout)
        self._follow_layout()

    def drop_layer(self, partitions: set[tuple]) -> None:
        """Leave the given partitions with only the rows of their first layer."""
        self._note_layout(self.spark.createDataFrame([(*key, 1, None) for key in partitions], LAYOUT_SCHEMA))
        self._follow_layout()

    @property
    def layout_path(self) -> str:
        return f"{self.location}-layout"

    def _note_layout(self, layout: DataFrame) -> None:
        layout.withColumn("noted_ns", F.lit(time.time_ns())).coalesce(1).write.mode("append").parquet(self.layout_path)

    def _follow_layout(self) -> None:
        """Point the catalog's partitions at the folders noted since it last did so."""
        seen = int(self._properties().get(LAYOUT_PROPERTY, 0))
        notes = self.spark.read.schema(f"{LAYOUT_SCHEMA}, noted_ns long").parquet(self.layout_path)
        layers = (notes.where(F.col("noted_ns") > seen).groupBy(*settings.PARTITION_COLUMNS, "layer")
                  .agg(F.max(F.struct("noted_ns", "folder")).alias("last")).collect())
        if not layers:
            return
        table = f"ALTER TABLE {_quote(self.name)}"
        specs = [(f"PARTITION (event_date = {_literal(r['event_date'])}, device_type = {_literal(r['device_type'])}, "
                  f"{LAYER_COLUMN} = {r['layer']})", r["last"]["folder"]) for r in layers]
        self.spark.sql(f"{table} DROP IF EXISTS {', '.join(spec for spec, _ in specs)}")
        placed = [f"{spec} LOCATION {_literal(folder)}" for spec, folder in specs if folder is not None]
        if placed:
            self.spark.sql(f"{table} ADD {' '.join(placed)}")
        latest = max(r["last"]["noted_ns"] for r in layers)
        self.spark.sql(f"{table} SET TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{latest}')")
        self.spark.catalog.refreshTable(self.name)


def _literal(value) -> str:
    """A date or text as SQL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    return f"DATE'{value.isoformat()}'"


def with_origin(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ORIGIN_COLUMN``, null if they lack it."""
    return rows if ORIGIN_COLUMN in rows.columns else rows.withColumn(ORIGIN_COLUMN, F.lit(None).cast("string"))


def misfiled_keys(rows: DataFrame) -> DataFrame:
    """Key and partition of keyed rows whose ``event_date`` is not the date of their time."""
    return rows.where("device_id is not null and event_ts is not null").where(
        ~F.col("event_date").eqNullSafe(F.to_date("event_ts"))).select(*settings.KEY_COLUMNS, *settings.PARTITION_COLUMNS)


def partitions_of(rows: DataFrame) -> set[tuple]:
    """The (event_date, device_type) partitions that rows belong to."""
    return {tuple(r) for r in rows.select(*settings.PARTITION_COLUMNS).distinct().collect()}


def staged(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to the new folder ``path`` and read from there."""
    rows.write.mode("errorifexists").option("compression", settings.COMPRESSION).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_partitions(rows: DataFrame, path: str, *first: str) -> None:
    """Write rows to the new folder ``path``, with a folder for each of the table's partitions."""
    (rows.write.mode("errorifexists").option("compression", settings.COMPRESSION)
     .partitionBy(*first, *settings.PARTITION_COLUMNS).parquet(path))


def _folders(spark: SparkSession, path: str, where: str = "true") -> dict[tuple, str]:
    """The folder of each partition that has rows below ``path``."""
    rows = spark.read.schema("event_date date, device_type string, _outdated boolean").parquet(path).where(where)
    files = rows.select(*settings.PARTITION_COLUMNS, "_metadata.file_path").distinct().collect()
    return {(date, kind): unquote(file).rsplit("/", 1)[0] for date, kind, file in files}


def stage_incoming(rows: DataFrame, path: str, arrivals: DataFrame | None = None) -> DataFrame:
    """Write the rows that the load at ``path`` brings, of any number of batches; returns those of each key's latest.

    Older rows of a key lie in a folder of their own, which never becomes part
    of the table.  ``arrivals`` has the key and origin of all rows, where that
    is had for less than from the rows themselves.
    """
    keys = list(settings.KEY_COLUMNS)
    arrivals = (rows if arrivals is None else arrivals).select(*keys, ORIGIN_COLUMN)
    repeated = staged(repeated_keys(arrivals), f"{path}-repeated")
    resent = staged(resent_keys(arrivals, batch=ORIGIN_COLUMN, repeated=repeated), f"{path}-resent")
    marked = rows.join(sized_for_broadcast(resent, settings.BROADCAST_MAX_KEYS), keys, "left").select(
        *rows.columns, F.coalesce(F.col(ORIGIN_COLUMN) < F.col("_latest"), F.lit(False)).alias("_outdated"))
    return stage_marked(marked, path)


def stage_marked(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows that the load at ``path`` brings; returns those not marked ``_outdated``."""
    _write_partitions(rows, f"{path}-incoming", "_outdated")
    return (rows.sparkSession.read.schema(rows.schema).parquet(f"{path}-incoming").where("not _outdated")
            .select(*[c for c in rows.columns if c != "_outdated"]))


def rows_in_partitions(rows: DataFrame, partitions) -> DataFrame:
    """Rows of the given (event_date, device_type) partitions, of which there may be thousands.

    A flat list of dates prunes the scan; the pairs themselves are joined.
    """
    partitions = sorted(set(partitions), key=str)
    dates = sorted({d for d, _ in partitions if d is not None})
    on_dates = F.col("event_date").isin(dates)
    if any(d is None for d, _ in partitions):
        on_dates = on_dates | F.col("event_date").isNull()
    chosen = F.broadcast(rows.sparkSession.createDataFrame(partitions, "_date date, _type string"))
    same = (rows["event_date"].eqNullSafe(chosen["_date"])
            & rows["device_type"].eqNullSafe(chosen["_type"]))
    return rows.where(on_dates).join(chosen, same, "left_semi")


def compact(table: TelemetryTable, staging_path: str, partitions=None,
            target_bytes: int = settings.COMPACT_TARGET_BYTES) -> None:
    """Rewrite chosen partitions (default all) into files of at least ``target_bytes``.

    The rows are staged, which also tells their size on disk.  A partition
    is then dealt by hash over as many files as it can fill one and a half
    times, so that none falls below the target; a smaller partition becomes
    one file.  Other partitions are not touched.
    """
    spark = table.spark
    rows = table.stored()
    if partitions is not None:
        rows = rows_in_partitions(rows, partitions)
    content = staged(rows, staging_path)
    total_bytes = (spark.read.format("binaryFile").load(staging_path)
                   .agg(F.sum("length")).first()[0] or 0)
    sizes = content.groupBy(*settings.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    row_bytes = max(total_bytes / max(content.count(), 1), 1.0)
    file_rows = max(int(1.5 * target_bytes / row_bytes), 1)
    sizes = sized_for_broadcast(sizes.select(
        F.col("event_date").alias("_date"), F.col("device_type").alias("_type"),
        F.greatest(F.lit(1), F.floor(F.col("_rows") / file_rows)).cast("long").alias("_files")),
        1_000_000)
    same = (content["event_date"].eqNullSafe(sizes["_date"])
            & content["device_type"].eqNullSafe(sizes["_type"]))
    dealt = content.join(sizes, same).withColumn(
        "_file", F.pmod(F.xxhash64(*content.columns), F.col("_files")))
    files = sizes.agg(F.sum("_files")).first()[0] or 1
    with overwrite_mode(spark, "dynamic"):
        (dealt.withColumn(LAYER_COLUMN, F.lit(0)).repartition(files, *settings.PARTITION_COLUMNS, "_file")
         .select(*spark.table(table.name).columns).write.insertInto(table.name, overwrite=True))
    spark.catalog.refreshTable(table.name)
    table.drop_layer(partitions_of(content))
