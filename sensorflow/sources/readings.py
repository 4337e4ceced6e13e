"""Raw telemetry: typing, one-hour scans, range scans and raw-file reads.

Raw readings land as one Parquet file per logical hour under
``<root>/<yyyy-MM-dd>/<HH>/``.  Landed readings carry that hour as
``batch_hour`` and the row's position in its file as ``file_row``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.scalar import nan_to_null, parse_event_time

# Typed readings columns, in order.
TYPED_COLUMNS = ("batch_hour", "file_row", "device_id", "event_ts", "temperature",
                 "humidity", "sensor_type", "battery_pct", "firmware")

# Optional columns some raw files lack, with the type they are read as.
OPTIONAL_COLUMNS = {"battery_pct": T.DoubleType(), "firmware": T.StringType()}

# Folder part of a raw file path holding its logical hour; also accepts
# Hive-style ``name=value`` folder names.
RAW_HOUR_FOLDER = r"(?:[^/=]+=)?(\d{4}-\d{2}-\d{2})/(?:[^/=]+=)?(\d{2})/[^/]+$"


def with_optional_columns(df: DataFrame) -> DataFrame:
    """Add the optional columns a file lacks as nulls of their type."""
    missing = {name: F.lit(None).cast(dtype)
               for name, dtype in OPTIONAL_COLUMNS.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def type_readings(raw: DataFrame) -> DataFrame:
    """Raw readings -> typed readings.

    Ids and sensor types keep their exact text; the measurement time is
    parsed (bad text fails the job); NaN sensor values become null; -999
    and humidity above 100 are kept as they are.  Columns beyond the typed
    ones pass through unchanged.
    """
    raw = with_optional_columns(raw)
    typed = raw.withColumns({
        "event_ts": parse_event_time("event_ts"),
        "temperature": nan_to_null(F.col("temperature").cast("double")),
        "humidity": nan_to_null(F.col("humidity").cast("double")),
        "battery_pct": F.col("battery_pct").cast("double"),
    })
    extra = [c for c in typed.columns if c not in TYPED_COLUMNS]
    return typed.select(*TYPED_COLUMNS, *extra)


def hourly_scan(readings: DataFrame, batch_hour: str) -> DataFrame:
    """Typed readings of one logical hour; an hour without a file is an error.

    The hour filter is pushed into the Parquet scan, so only that hour's
    row groups are read.
    """
    hour = readings.where(F.col("batch_hour") == F.lit(batch_hour))
    if not hour.select(F.lit(1)).limit(1).collect():
        raise FileNotFoundError(f"no raw telemetry file for hour {batch_hour}")
    return type_readings(hour)


def backfill_scan(readings: DataFrame, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Typed readings of every hour in ``[start, end]``; absent hours are skipped.

    ``batch_hour`` text sorts in time order, so the range is a plain string
    range that Parquet statistics can prune.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("batch_hour") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("batch_hour") <= F.lit(end))
    return type_readings(readings.where(cond))


def batch_hours(readings: DataFrame) -> list[str]:
    """Distinct logical hours present, ascending (one small value per hour)."""
    rows = readings.select("batch_hour").distinct().orderBy("batch_hour").collect()
    return [r[0] for r in rows]


def latest_batch_hour(readings: DataFrame) -> str:
    """The newest logical hour present."""
    value = readings.agg(F.max("batch_hour")).collect()[0][0]
    if value is None:
        raise FileNotFoundError("no raw telemetry files")
    return value


def _hour_of(path: Column) -> Column:
    """The logical hour in the folder names of a raw file's path."""
    return F.concat_ws("/", F.regexp_extract(path, RAW_HOUR_FOLDER, 1), F.regexp_extract(path, RAW_HOUR_FOLDER, 2))


def list_raw_hours(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_hour`` of every raw hourly file below a folder, by listing them; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder))
    return files.where(F.col("path").rlike(RAW_HOUR_FOLDER)).select(_hour_of(F.col("path")).alias("batch_hour"))


def read_raw_files(spark: SparkSession, paths) -> DataFrame:
    """Read raw hourly files (or folders of them) and tag each row with its hour.

    ``batch_hour`` comes from the file's folder names and ``file_row`` from
    its position in the file, so the result has the landed readings shape.
    Columns that only some files carry are null for the others.  A listed path
    that does not exist is an error.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(*paths)
    return tag_raw_rows(df)


def tag_raw_rows(df: DataFrame) -> DataFrame:
    """Add ``batch_hour`` and ``file_row`` from the file metadata of each row."""
    rest = [c for c in df.columns if c not in ("batch_hour", "file_row")]
    return df.select(_hour_of(F.col("_metadata.file_path")).alias("batch_hour"),
                     F.col("_metadata.row_index").alias("file_row"), *rest)
