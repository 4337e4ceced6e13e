"""Data-quality checks over enriched batches, reported and never blocking.

The null counts per column, outlier counts and row counts of all batches come
from one aggregate grouped by batch: map-side partial aggregation keeps its
shuffle at one small row per batch and task, whatever the skew.  Distinct keys
are counted in a pass of their own that carries only the keys.  Each batch's
row of counts is then unfolded into issue rows (``issue_type, column, count,
description``), one per failing check, or counted directly for reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import settings
from sensorflow.functions.scalar import nan_to_null, timestamp_literal
from sensorflow.operators.enrich import sized_for_broadcast, utc_now

ISSUE_COLUMNS = ("issue_type", "column", "count", "description")
CALIBRATED = ("calibrated_temperature", "calibrated_humidity")
NUMERIC_CHECKED = ("temperature", "humidity", "calibrated_temperature", "calibrated_humidity")
ALL_CHECKS = ("null_check", "duplicate_check", "calibration_check", "outlier_check",
              "type_mismatch")


def _missing(c: str, dtype) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _non_numeric(c: str, dtype) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dtype, T.NumericType):
        return col.isNull()
    as_number = col.cast("string").try_cast("double")
    return as_number.isNull() | F.isnan(as_number)


def key_counts(df: DataFrame, scope, keys) -> DataFrame:
    """Per batch: ``_rows`` and ``_distinct_keys``; null keys are equal to each other."""
    per_key = df.groupBy(*scope, *keys).agg(F.count(F.lit(1)).alias("_copies"))
    return per_key.groupBy(*scope).agg(F.sum("_copies").alias("_rows"),
                                       F.count(F.lit(1)).alias("_distinct_keys"))


def batch_check_counts(df: DataFrame, scope=(settings.BATCH_COLUMN,),
                       checks=ALL_CHECKS,
                       keys=settings.KEY_COLUMNS,
                       ignore=(settings.ROW_COLUMN,),
                       extra: dict | None = None) -> tuple[DataFrame, list]:
    """One row per batch with every count the checks need.

    Returns the counts and the list of issue structs (as column
    expressions over the counts) with a ``fires`` flag each.  ``extra``
    adds further named aggregates to the same pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    checked = [c for c in df.columns if c not in scope and c not in ignore]
    has_calibrated = all(c in types for c in CALIBRATED)
    aggs = {"_rows": F.count(F.lit(1))}
    issues: list[tuple[str, str, Column, Column, Column]] = []

    if "null_check" in checks:
        for i, c in enumerate(checked):
            aggs[f"_null_{i}"] = F.count_if(_missing(c, types[c]))
            n = F.col(f"_null_{i}")
            issues.append(("null_check", c, n,
                           F.format_string(f"Column '{c.replace('%', '%%')}' has %d nulls", n),
                           n > 0))
    counts_keys = "duplicate_check" in checks and all(k in types for k in keys)
    if counts_keys:
        n = F.col("_rows") - F.col("_distinct_keys")
        issues.append(("duplicate_check", " + ".join(keys), n,
                       F.format_string("%d duplicate records found", n), n > 0))
    if "calibration_check" in checks and not has_calibrated:
        issues.append(("calibration_check", "calibrated_temperature/humidity", F.lit(0).cast("long"),
                       F.lit("Missing calibrated columns"), F.lit(True)))
    if "outlier_check" in checks and has_calibrated:
        t, h = nan_to_null(CALIBRATED[0]), nan_to_null(CALIBRATED[1])
        aggs["_hot_cold"] = F.count_if((t > settings.HOT_THRESHOLD) | (t < settings.COLD_THRESHOLD))
        aggs["_dry"] = F.count_if(h < settings.DRY_THRESHOLD)
        for name, c, word in (("_hot_cold", CALIBRATED[0], "temperature"),
                              ("_dry", CALIBRATED[1], "humidity")):
            n = F.col(name)
            issues.append(("outlier_check", c, n,
                           F.format_string(f"%d {word} outliers", n), n > 0))
    if "type_mismatch" in checks:
        for i, c in enumerate(c for c in NUMERIC_CHECKED if c in types):
            aggs[f"_nonnum_{i}"] = F.count_if(_non_numeric(c, types[c]))
            issues.append(("type_mismatch", c, F.col("_rows"),
                           F.lit(f"Non-numeric values found in '{c}'"),
                           F.col(f"_nonnum_{i}") > 0))
    aggs.update(extra or {})
    if counts_keys and len(aggs) == 1:
        counts = key_counts(df, scope, keys)
    else:
        counts = df.groupBy(*scope).agg(*[v.alias(k) for k, v in aggs.items()])
        if counts_keys:
            distinct = key_counts(df, scope, keys).select(
                *[F.col(c).alias(f"_of_{c}") for c in scope], "_distinct_keys")
            same_batch = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in scope]
            counts = counts.join(distinct, same_batch).drop(*[f"_of_{c}" for c in scope])
    structs = [F.struct(F.lit(kind).alias("issue_type"), F.lit(col).alias("column"),
                        n.cast("long").alias("count"), d.alias("description"),
                        fires.alias("fires"))
               for kind, col, n, d, fires in issues]
    return counts, structs


def quality_issues(df: DataFrame, scope=(settings.BATCH_COLUMN,), checks=ALL_CHECKS
                   ) -> DataFrame:
    """One issue row per failing check and batch; passing checks give none."""
    counts, structs = batch_check_counts(df, scope, checks)
    if not structs:
        schema = ", ".join(f"`{c}` string" for c in scope)
        empty = df.sparkSession.createDataFrame(
            [], f"{schema}, issue_type string, column string, count bigint, description string")
        return empty
    return (counts.select(*scope, F.inline(F.array(*structs)))
            .where("fires").select(*scope, *ISSUE_COLUMNS))


def issue_counts(df: DataFrame, scope=(settings.BATCH_COLUMN,), checks=ALL_CHECKS
                 ) -> DataFrame:
    """Per batch: the number of issue rows it gets (0 when all checks pass)."""
    counts, structs = batch_check_counts(df, scope, checks)
    fired = [F.when(s.getField("fires"), 1).otherwise(0) for s in structs]
    total = sum(fired[1:], fired[0]) if fired else F.lit(0)
    return counts.select(*scope, total.cast("long").alias("issues"))


def quality_report(df: DataFrame, validation_ts=None, scope=(settings.BATCH_COLUMN,)
                   ) -> DataFrame:
    """Every check of every batch, with one validation time on every issue."""
    return quality_issues(df, scope).withColumn(
        "validation_ts", timestamp_literal(validation_ts or utc_now()))


def outlier_rows(df: DataFrame, column: str, low: float | None, high: float | None
                 ) -> DataFrame:
    """Rows whose ``column`` lies strictly below ``low`` or above ``high``."""
    c = nan_to_null(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return df.where(cond)


def first_of_repeated(readings: DataFrame, scope=(settings.BATCH_COLUMN,)) -> DataFrame:
    """Non-null keys that several rows of a batch have, with the smallest file position (``_first_row``)."""
    key = ["device_id", "event_ts"]
    return (readings.where(F.col("device_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy(*scope, *key).agg(F.min(settings.ROW_COLUMN).alias("_first_row"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))


def quarantine_reasons(readings: DataFrame, scope=(settings.BATCH_COLUMN,), repeated: DataFrame | None = None) -> DataFrame:
    """Tag each typed reading with the first failing null or duplicate rule.

    A duplicate repeats the key of a row of its batch with a smaller file
    position; the earliest row of each key is the one that loads.  Only keys
    are compared (:func:`first_of_repeated`, ``repeated`` if the caller has
    saved it); the readings meet just the repeated ones and stay where they
    are while those can be broadcast.
    """
    key = ["device_id", "event_ts"]
    first = sized_for_broadcast(first_of_repeated(readings, scope) if repeated is None else repeated,
                                settings.BROADCAST_MAX_KEYS)
    tagged = readings.join(first, on=[*scope, *key], how="left")
    reason = (F.when(F.col("device_id").isNull(), "null_device_id")
              .when(F.col("event_ts").isNull(), "null_event_ts")
              .when(F.col("temperature").isNull() | F.isnan("temperature"), "null_temperature")
              .when(F.col("humidity").isNull() | F.isnan("humidity"), "null_humidity")
              .when(F.col(settings.ROW_COLUMN) > F.col("_first_row"), "duplicate"))
    return tagged.withColumn("reason", reason).withColumn(
        "quarantined", F.col("reason").isNotNull()).drop("_first_row")
