"""Small made-up inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from wearlake.sources import schemas

UTC = dt.timezone.utc


def ts(s: str | None) -> dt.datetime | None:
    if s is None:
        return None
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    """rows: (subject_id, data_type, value, start, end, extracted_at) with ISO strings."""
    data = [(s, d, None if v is None else float(v), ts(a), ts(b), ts(e)) for s, d, v, a, b, e in rows]
    return spark.createDataFrame(data, schemas.RAW)


def write_raw_folder(spark: SparkSession, rows, folder: str | None = None) -> str:
    """A data folder holding fitness_raw.parquet with the given rows."""
    folder = folder or tempfile.mkdtemp(prefix="wearlake-data-")
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "fitness_raw.parquet"))
    return folder


# Edge rows for one made-up person over [2026-03-01, 2026-03-04); March 1 is a Sunday.
EDGE_ROWS = [
    (1, "steps", 100, "2026-03-01 00:00:00", "2026-03-01 00:10:00", "2026-03-04 06:00:00"),
    (1, "steps", 120, "2026-03-01 00:00:00", "2026-03-01 00:12:00", "2026-03-06 06:00:00"),
    (1, "steps", 6000, "2026-03-02 08:00:00", "2026-03-02 09:00:00", "2026-03-04 06:00:00"),
    (1, "steps", 4000, "2026-03-02 08:30:00", "2026-03-02 09:30:00", "2026-03-04 06:00:00"),
    (1, "steps", 500, "2026-03-04 00:00:00", "2026-03-04 00:05:00", "2026-03-06 06:00:00"),
    (1, "heart_rate", 60, "2026-03-02 08:00:00", "2026-03-02 08:00:00", "2026-03-04 06:00:00"),
    (1, "heart_rate", 90, "2026-03-02 12:00:00", "2026-03-02 12:00:00", "2026-03-04 06:00:00"),
    (1, "heart_rate", 0, "2026-03-03 03:01:00", "2026-03-03 03:01:00", "2026-03-06 06:00:00"),
    (1, "sleep", 4, "2026-03-02 23:30:00", "2026-03-03 01:00:59", "2026-03-04 06:00:00"),
    (1, "sleep", 5, "2026-03-03 01:01:00", "2026-03-03 03:01:00", "2026-03-04 06:00:00"),
    (1, "sleep", 6, "2026-03-03 03:01:00", "2026-03-03 04:01:00", "2026-03-04 06:00:00"),
    (1, "sleep", 1, "2026-03-03 04:01:00", "2026-03-03 04:16:00", "2026-03-04 06:00:00"),
    (1, "sleep", 3, "2026-03-03 04:16:59", "2026-03-03 04:17:01", "2026-03-04 06:00:00"),
    (1, "sleep", 2, "2026-03-03 05:00:00", "2026-03-03 05:30:00", "2026-03-04 06:00:00"),
    (1, "sleep", 0, "2026-03-03 06:00:00", "2026-03-03 06:15:00", "2026-03-04 06:00:00"),
]
