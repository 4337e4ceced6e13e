"""Access to the landed tables of a telemetry lake folder.

A lake folder holds one Parquet dataset per table (``readings``,
``device_configs``, ``config_files``, ``ingest_ledger``, ``stage_log``,
``run_history``, ``stored_telemetry``), each named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Parquet pushes filters and prunes columns."""
    return spark.read.parquet(table_path(root, name))
