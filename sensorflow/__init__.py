"""sensorflow: hourly IoT sensor telemetry processing on Apache Spark.

Readings arrive as one raw file per hour and device configuration as
periodic CSV exports.  The library enriches readings with their device's
calibration, derives per-device means and anomaly flags, checks data
quality, upserts the results into a partitioned table whose schema can
grow, and reports on every run - as batch jobs or as a Structured
Streaming query.  Every operator is a DataFrame -> DataFrame function,
with I/O only at the edges.
"""

__version__ = "0.1.0"
