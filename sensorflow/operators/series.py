"""Regular hourly series from irregular readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST_DATE = "1970-01-01"
HOURS_BRIDGED = 6


def hour_number(ts: str) -> Column:
    """Whole hours from the start of 1970 to a zone-less timestamp."""
    return F.date_diff(F.to_date(ts), F.lit(_FIRST_DATE).cast("date")).cast("long") * 24 + F.hour(ts)


def hour_start(number: str) -> Column:
    """The zone-less start of an hour given by its number."""
    day = F.date_add(F.lit(_FIRST_DATE).cast("date"), F.floor(F.col(number) / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.pmod(F.col(number), F.lit(24)).cast("int"))


def hourly_gap_filled(rows: DataFrame, values: dict[str, str | Column], bridged: int = HOURS_BRIDGED) -> DataFrame:
    """Every hour of each device from its first to its last reading, with the mean of each value.

    ``values`` maps an output column to the value it averages.  An hour without
    a mean lies on the straight line between the device's nearest hours that
    have one, if these are at most ``bridged`` hours apart, and
    ``<name>_filled`` says so; otherwise it is null.  Readings are first reduced to
    one row per device and hour, so the windows that look for the nearest means
    hold hours, however many readings a device sends.  Rows need non-null
    ``device_id`` and ``event_ts``.
    """
    hours = rows.withColumn("hour", hour_number("event_ts")).groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), *(F.avg(value).alias(name) for name, value in values.items()))
    forward = Window.partitionBy("device_id").orderBy("hour")
    backward = Window.partitionBy("device_id").orderBy(F.desc("hour"))
    up_to = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = lambda name: F.when(F.col(name).isNotNull(), F.struct(F.col("hour").alias("at"), F.col(name).alias("mean")))
    near = hours.withColumns({f"_next_{n}": F.last(mean(n), ignorenulls=True).over(up_to(backward)) for n in values})
    near = near.withColumns({f"_last_{n}": F.last(mean(n), ignorenulls=True).over(up_to(forward)) for n in values}
                            | {f"_next_{n}": F.lead(f"_next_{n}").over(forward) for n in values}
                            | {"_until": F.coalesce(F.lead("hour").over(forward) - 1, "hour")})
    every = near.withColumn("_own", F.col("hour")).withColumn("hour", F.explode(F.sequence("hour", "_until")))
    out = ["device_id", hour_start("hour").alias("hour_start"),
           F.when(F.col("hour") == F.col("_own"), F.col("readings")).otherwise(F.lit(0)).alias("readings")]
    for name in values:
        own = F.when(F.col("hour") == F.col("_own"), F.col(name))
        before, after = F.col(f"_last_{name}"), F.col(f"_next_{name}")
        apart = after["at"] - before["at"]
        filled = own.isNull() & F.coalesce(apart <= bridged, F.lit(False))
        line = before["mean"] + (after["mean"] - before["mean"]) * (F.col("hour") - before["at"]) / apart
        out += [F.when(filled, line).otherwise(own).alias(name), filled.alias(f"{name}_filled")]
    return every.select(*out)
