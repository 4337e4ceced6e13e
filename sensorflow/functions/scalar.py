"""Column expressions used across jobs.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow import settings

# Measurement times: seconds, optionally with three digits of milliseconds.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?$"
# Plain decimal number text: optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Logical hour of a raw file, as in its folder names.
BATCH_HOUR_PATTERN = r"^\d{4}-\d{2}-\d{2}/\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN read from a file means a missing reading: turn it into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_event_time(text) -> Column:
    """Text measurement time -> zone-less timestamp, failing on bad text.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with optional ``.SSS`` and reads it
    literally, with no zone shift.  Null stays null; any other text, or a
    well-formed text that is no valid time, stops the job with an error
    instead of becoming null.
    """
    text = _col(text)
    parsed = text.try_cast("timestamp_ntz")
    bad = F.raise_error(F.concat(F.lit("unparseable event time: "), text))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(text.rlike(EVENT_TIME_PATTERN) & parsed.isNotNull(), parsed)
            .otherwise(bad.cast("timestamp_ntz")))


def iso_timestamp(text) -> Column:
    """ISO-8601 text (``T`` or space separated, microseconds) -> timestamp_ntz."""
    return _col(text).try_cast("timestamp_ntz")


def decimal_text_to_double(text) -> Column:
    """CSV number text -> double; anything that is not a plain decimal -> null.

    Surrounding white space is removed first; ``NA``, ``NaN``, empty text
    and every other non-numeric token become null.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.cast("double"))


def event_date(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def event_hour(ts) -> Column:
    """Hour of day (0-23) of a zone-less timestamp."""
    return F.hour(_col(ts)).cast("int")


def elapsed_seconds(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return (F.timestamp_diff("MICROSECOND", _col(start), _col(end))
            .cast("double") / F.lit(1_000_000.0))


def batch_hour_start(batch_hour) -> Column:
    """``yyyy-MM-dd/HH`` -> the start of that hour as a zone-less timestamp."""
    b = _col(batch_hour)
    return F.concat(F.substring(b, 1, 10), F.lit(" "), F.substring(b, 12, 2),
                    F.lit(":00:00")).cast("timestamp_ntz")


def format_batch_hour(ts) -> Column:
    """Zone-less timestamp -> its logical hour ``yyyy-MM-dd/HH``, in any session zone."""
    text = _col(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("/"), F.substring(text, 12, 2))


def raw_file_path(batch_hour, prefix: str = settings.RAW_TELEMETRY_PREFIX,
                  file_name: str = settings.RAW_FILE_NAME) -> Column:
    """Object path of the raw file of a logical hour ``yyyy-MM-dd/HH``."""
    return F.concat(F.lit(prefix), _col(batch_hour), F.lit("/" + file_name))


def scheduled_run_id(batch_hour) -> Column:
    """Scheduler run id of the hourly run for a logical hour."""
    return F.concat(F.lit("scheduled__"), F.translate(_col(batch_hour), "/", "T"), F.lit(":00:00+00:00"))


def anomaly_condition(temp, humid,
                      hot: float = settings.HOT_THRESHOLD,
                      cold: float = settings.COLD_THRESHOLD,
                      dry: float = settings.DRY_THRESHOLD) -> Column:
    """Too hot, too cold or too dry; a missing (null or NaN) value never qualifies."""
    t, h = nan_to_null(temp), nan_to_null(humid)
    return F.coalesce(t > F.lit(hot), F.lit(False)) | \
        F.coalesce(t < F.lit(cold), F.lit(False)) | \
        F.coalesce(h < F.lit(dry), F.lit(False))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
