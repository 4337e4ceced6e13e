"""Names, thresholds and defaults shared by every job."""

from __future__ import annotations

# Anomaly thresholds on calibrated values; all bounds are strict.
HOT_THRESHOLD = 45.0
COLD_THRESHOLD = -5.0
DRY_THRESHOLD = 10.0

# What a sensor sends as temperature when its measurement fails.
FAILED_READING = -999.0

# The rolling mean covers the current row and this many rows before it.
ROLLING_PRECEDING_ROWS = 6

# Key of the target table.
KEY_COLUMNS = ("device_id", "event_ts")

# Columns identifying a reading inside the batch (hourly file) it came in.
BATCH_COLUMN = "batch_hour"
ROW_COLUMN = "file_row"

# Object layout of raw files and configuration exports.
RAW_TELEMETRY_PREFIX = "fieldnet-sensor-lake/raw/telemetry/"
RAW_CONFIG_PREFIX = "fieldnet-sensor-lake/raw/config/"
RAW_FILE_NAME = "telemetry.parquet"

# Stages of the scheduled hourly run, in run order; each has a
# `<task>_duration_sec` column in run reports.
STAGE_TASKS = (
    "ingest_raw_data",
    "transform_data",
    "validate_data",
    "load_to_iceberg",
    "generate_report",
)

# Target table partition columns.
PARTITION_COLUMNS = ("event_date", "device_type")

# Largest configuration (in rows) that is shipped to every task for the
# device join; larger configurations are joined by a shuffle.
BROADCAST_MAX_ROWS = 500_000

# Most keys (about 130 bytes each) that are shipped to every task where whole rows
# would otherwise have to be shuffled to meet them.
BROADCAST_MAX_KEYS = 3_000_000

# A device with more rows than this in one batch is split across tasks
# instead of being windowed as one group.
HOT_GROUP_ROWS = 2_000_000

# Codec of written rows.  They have many equal or similar values, which this one
# stores in about two thirds of the default's space.
COMPRESSION = "zstd"

# Target file size for compaction.
COMPACT_TARGET_BYTES = 512 * 1024 * 1024
