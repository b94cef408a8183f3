"""Wearable health measurements on Spark.

Landed API responses are flattened into an append-only raw log, the latest version
of each measurement is staged per UTC day, and daily, weekly and sleep-stage
reports, checks, audits and dashboard tables are derived from it with the
DataFrame API. Time-range refreshes replace whole day partitions so late and
corrected measurements can be swept in by batch jobs or a Structured Streaming
query.
"""

__version__ = "0.1.0"
