"""Device configuration exports: picking the newest one and typing its rows.

Exports land as ``<prefix>/<yyyy-MM-dd>/devices.csv``.  The newest export
is the greatest ``.csv`` object path; it wins whole, so a device it omits
has no configuration and a header-only export yields none at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.scalar import decimal_text_to_double

CONFIG_COLUMNS = ("device_id", "device_type", "scale", "offset", "calibration_date")

# The yyyy-MM-dd folder of an export path.
EXPORT_DATE_PATTERN = r"/(\d{4}-\d{2}-\d{2})/[^/]*$"


def config_candidates(listing: DataFrame) -> DataFrame:
    """Listed objects that are configuration exports: files ending in ``.csv``."""
    return listing.where(~F.col("is_dir") & F.col("path").endswith(".csv"))


def latest_config(listing: DataFrame) -> DataFrame:
    """One row: the greatest export path in plain string order.

    ``listing`` has ``path`` and ``is_dir``; modification times play no
    part.  No candidate is an error when the row is computed.
    """
    best = config_candidates(listing).agg(F.max("path").alias("path"))
    return best.select(
        F.when(F.col("path").isNotNull(), F.col("path"))
        .otherwise(F.raise_error(F.lit("no configuration export found")).cast("string"))
        .alias("path"))


def latest_config_path(listing: DataFrame) -> str:
    """The newest export path as a value (one small row to the Spark driver)."""
    return latest_config(listing).collect()[0][0]


def previous_config_path(listing: DataFrame) -> str | None:
    """The export path before the newest, or None if there is only one."""
    paths = config_candidates(listing).select("path").distinct().orderBy(F.desc("path")).limit(2).collect()
    return paths[1][0] if len(paths) > 1 else None


def list_config_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """List every file under a configuration prefix as ``path, is_dir``.

    Uses the binary-file source for the listing only; file contents are
    never loaded.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(prefix)
             .select(F.col("path"), F.lit(False).alias("is_dir"),
                     F.col("modificationTime").alias("modified_ts")))
    return files


def read_config_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one export with its header; every column is kept as text.

    Columns are bound by name from the header, then typed by
    :func:`type_config`.  Quotes are doubled inside quoted text, which may hold
    line breaks; nothing between commas is null, but quoted empty text is not.
    """
    raw = spark.read.options(header="true", inferSchema="false", escape='"', multiLine="true", nullValue="\x01").csv(path)
    missing = [c for c in CONFIG_COLUMNS if c not in raw.columns]
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else raw
    return type_config(raw)


def coerce_config_numbers(configs: DataFrame) -> DataFrame:
    """Add typed ``scale``/``offset`` next to their raw text for every row."""
    return configs.select(
        "source_path", "device_id",
        F.col("scale").alias("scale_text"), F.col("offset").alias("offset_text"),
        decimal_text_to_double("scale").alias("scale"),
        decimal_text_to_double("offset").alias("offset"))


def type_config(rows: DataFrame) -> DataFrame:
    """Export rows -> typed configuration; ids and types keep exact text."""
    return rows.select(
        "device_id", "device_type",
        decimal_text_to_double("scale").alias("scale"),
        decimal_text_to_double("offset").alias("offset"),
        "calibration_date")


def config_csv_scan(configs: DataFrame, path: str) -> DataFrame:
    """Typed rows of one landed export; repeated listings are kept."""
    return type_config(configs.where(F.col("source_path") == F.lit(path)))


def latest_typed_config(configs: DataFrame, listing: DataFrame) -> DataFrame:
    """Typed rows of the newest export."""
    return config_csv_scan(configs, latest_config_path(listing))


def with_export_date(configs: DataFrame) -> DataFrame:
    """Add ``export_date``, the yyyy-MM-dd folder of each row's export."""
    return configs.withColumn(
        "export_date", F.regexp_extract("source_path", EXPORT_DATE_PATTERN, 1))
