"""Keyed-table operators as DataFrame functions: evolve, conform, delete, upsert.

The target's logical key is ``(device_id, event_ts)``.  Keys compare with
plain equality, so a null on either side never matches: null-key target
rows are always kept and null-key incoming rows are always inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import settings
from sensorflow.operators.enrich import sized_for_broadcast

# Batch bookkeeping columns that are never loaded into the table.
BOOKKEEPING = (settings.BATCH_COLUMN, settings.ROW_COLUMN)


def added_type(dtype: T.DataType) -> T.DataType:
    """Type a new table column gets from the batch column that brings it."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return T.DoubleType()
    if isinstance(dtype, T.BooleanType):
        return T.BooleanType()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.TimestampNTZType()
    if isinstance(dtype, T.DateType):
        return T.DateType()
    return T.StringType()


def evolved_schema(table: T.StructType, batch: T.StructType, ignore=BOOKKEEPING
                   ) -> list[tuple[T.StructField, bool]]:
    """The table's fields after adding every batch column it lacks.

    Existing fields keep their order and type; new ones follow in batch
    order with the type :func:`added_type` gives.  Names compare exactly.
    Returns ``(field, added)`` pairs.
    """
    have = {f.name for f in table.fields}
    out = [(f, False) for f in table.fields]
    for f in batch.fields:
        if f.name not in have and f.name not in ignore:
            out.append((T.StructField(f.name, added_type(f.dataType), True), True))
            have.add(f.name)
    return out


def schema_rows(spark, fields: list[tuple[T.StructField, bool]]) -> DataFrame:
    """The evolved schema as rows ``position, column_name, data_type, added``."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), added)
            for i, (f, added) in enumerate(fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, added boolean")


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Batch columns by name in table order, cast to table types; absent ones null."""
    have = set(batch.columns)
    return batch.select(*[
        (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def keyed(df: DataFrame, keys=settings.KEY_COLUMNS) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def unkeyed(df: DataFrame, keys=settings.KEY_COLUMNS) -> DataFrame:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def delete_matching_keys(target: DataFrame, incoming: DataFrame,
                         keys=settings.KEY_COLUMNS) -> DataFrame:
    """Target rows whose key equals no incoming key (null keys never match)."""
    incoming_keys = keyed(incoming.select(*keys), keys)
    return target.join(incoming_keys, list(keys), "left_anti")


def append_by_name(kept: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bag union matched by column name; a column missing on one side is null there."""
    return incoming.unionByName(kept, allowMissingColumns=True).select(
        *incoming.columns, *[c for c in kept.columns if c not in incoming.columns])


def resent_keys(incoming: DataFrame, keys=settings.KEY_COLUMNS,
                batch: str = settings.BATCH_COLUMN, repeated: DataFrame | None = None) -> DataFrame:
    """Keys that came in several batches, with the latest of these (``_latest``).

    With the saved :func:`repeated_keys` of the rows, only their batches are compared.
    """
    rows = keyed(incoming.select(*keys, batch), keys)
    if repeated is not None:
        rows = rows.join(sized_for_broadcast(repeated.select(*keys), settings.BROADCAST_MAX_ROWS),
                         list(keys), "left_semi")
    return (rows.groupBy(*keys)
            .agg(F.min(batch).alias("_first"), F.max(batch).alias("_latest"))
            .where("_first < _latest").drop("_first"))


def latest_batch_rows(incoming: DataFrame, keys=settings.KEY_COLUMNS,
                      batch: str = settings.BATCH_COLUMN, resent: DataFrame | None = None) -> DataFrame:
    """Applying batches in order keeps, per key, the rows of its latest batch.

    Null-key rows are all kept.  Only the keys are compared between batches;
    the whole rows then meet just the :func:`resent_keys` (``resent``, if the
    caller has saved them), and stay where they are while those can be broadcast.
    """
    if resent is None:
        resent = resent_keys(incoming, keys, batch)
    else:
        resent = sized_for_broadcast(resent, settings.BROADCAST_MAX_ROWS)
    return (incoming.join(resent, list(keys), "left")
            .where(F.col("_latest").isNull() | (F.col(batch) == F.col("_latest"))).select(*incoming.columns))


def upsert_rows(target: DataFrame, incoming: DataFrame, schema: T.StructType,
                keys=settings.KEY_COLUMNS) -> DataFrame:
    """Table content after applying every incoming batch in batch order.

    Kept target rows (key matching no incoming row) plus, per key, the
    incoming rows of its latest batch, plus every null-key incoming row.
    """
    kept = conform(delete_matching_keys(target, incoming, keys), schema)
    new = conform(latest_batch_rows(incoming, keys), schema)
    return kept.unionByName(new)


def newest_rows(rows: DataFrame, keys=settings.KEY_COLUMNS, newest: str = "ingestion_ts",
                ignore=()) -> DataFrame:
    """One whole row per non-null key: the one with the greatest ``newest``.

    Ties go to the row that is greater in the first column where they differ,
    in column order, with null below every value and NaN above every number.
    Rows with a null key are one if they are equal in all columns but
    ``newest`` and those of ``ignore``, nulls being equal to each other.
    """
    best = F.max(F.struct(F.col(newest).alias("at"), F.struct(*rows.columns).alias("row"))).alias("best")
    same = [c for c in rows.columns if c != newest and c not in ignore]

    def one_of_each(part: DataFrame, by: list[str]) -> DataFrame:
        return part.groupBy(*(F.col(c).alias(f"_{i}") for i, c in enumerate(by))).agg(best).select("best.row.*")
    return one_of_each(keyed(rows, keys), list(keys)).unionByName(one_of_each(unkeyed(rows, keys), same))


def repeated_keys(rows: DataFrame, keys=settings.KEY_COLUMNS) -> DataFrame:
    """Non-null keys that several rows have, and how many (``_copies``)."""
    return keyed(rows.select(*keys), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copies")).where("_copies > 1")


def merge_source(incoming: DataFrame, keys=settings.KEY_COLUMNS, repeated: DataFrame | None = None) -> DataFrame:
    """One source row per non-null key; null-key rows all stay.

    Preference: greatest batch, then greatest file row, then smallest
    scale and offset (nulls last).  With the saved :func:`repeated_keys` of the
    rows, only rows of those keys are compared; the others stay where they are.
    """
    if repeated is not None:
        repeated = sized_for_broadcast(repeated.select(*keys), settings.BROADCAST_MAX_ROWS)
        several = incoming.join(repeated, list(keys), "left_semi")
        return incoming.join(repeated, list(keys), "left_anti").unionByName(merge_source(several, keys))
    w = Window.partitionBy(*keys).orderBy(
        F.col(settings.BATCH_COLUMN).desc(), F.col(settings.ROW_COLUMN).desc(),
        F.col("scale").asc_nulls_last(), F.col("offset").asc_nulls_last())
    one = (keyed(incoming, keys).withColumn("_rank", F.row_number().over(w))
           .where(F.col("_rank") == 1).drop("_rank"))
    return one.unionByName(unkeyed(incoming, keys))


def merge_copies(target: DataFrame, incoming: DataFrame, schema: T.StructType,
                 keys=settings.KEY_COLUMNS, repeated: DataFrame | None = None) -> DataFrame:
    """The rows that a ``MERGE`` writes: one source row per key, once for each target row it matches.

    A source row that matches none is inserted once.  Only keys that several
    target rows have are joined to the source, with their number.
    ``repeated`` is as in :func:`merge_source`.
    """
    matches = sized_for_broadcast(repeated_keys(target, keys), settings.BROADCAST_MAX_ROWS)
    copies = (merge_source(incoming, keys, repeated).join(matches, list(keys), "left")
              .withColumn("_copy", F.explode(F.array_repeat(
                  F.lit(True), F.coalesce("_copies", F.lit(1)).cast("int"))))
              .drop("_copies", "_copy"))
    return conform(copies, schema)


def merge_rows(target: DataFrame, source: DataFrame, schema: T.StructType,
               keys=settings.KEY_COLUMNS) -> DataFrame:
    """``MERGE``: matched target rows become copies of the source row, the rest insert."""
    kept = conform(delete_matching_keys(target, source, keys), schema)
    return kept.unionByName(merge_copies(target, source, schema, keys))
