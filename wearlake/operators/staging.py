"""Staging: the latest version of each measurement, with derived columns.

The raw log is append-only, so a measurement (subject, metric, start time) can
appear many times: re-extractions, corrections and repeated loads. Staging keeps
one row per measurement, the one with the greatest extracted_at; rows extracted
in the same run tie, and the tie goes to the greater end_time, then the greater
value, with NULLs losing. Intervals that overlap but start at different times
are all kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wearlake.functions.measures import DEFAULT_METRICS, duration_hours, sleep_stage
from wearlake.functions.time import Window as TimeWindow
from wearlake.functions.time import as_utc
from wearlake.sources import schemas

KEY = ("subject_id", "data_type", "start_time")
STAGED_COLUMNS = tuple(schemas.columns(schemas.STAGED))
RAW_COLUMNS = tuple(schemas.columns(schemas.RAW))
PARTITION_ROWS = 250_000


def in_window(df: DataFrame, window: TimeWindow, column: str = "start_time") -> DataFrame:
    """Rows whose `column` lies in the half-open window; end_time is ignored."""
    return df.where(window.contains(column))


def only_metrics(df: DataFrame, data_types: Sequence[str] | None) -> DataFrame:
    """Rows of the listed metrics, matched exactly; None keeps every metric."""
    if data_types is None:
        return df
    return df.where(F.col("data_type").isin(list(data_types)))


def run_metrics(data_types: Sequence[str] | None) -> list[str]:
    """Metrics a refresh request covers: a NULL list means the default three."""
    return list(DEFAULT_METRICS if data_types is None else data_types)


def known_by(df: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Rows extracted at or before `as_of` (all rows when None)."""
    if as_of is None:
        return df
    return df.where(F.col("extracted_at") <= F.lit(as_utc(as_of)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys together, in partitions of about PARTITION_ROWS rows.

    A longer table gives more partitions, not larger ones, so a task that sorts or
    counts its rows needs no more memory. Spark deals out small tables by itself."""
    partitions = df.count() // PARTITION_ROWS
    if partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(partitions, *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key: greatest extracted_at, then end_time, then value; NULLs lose.

    A top-1 row_number per key: Spark plans a partial WindowGroupLimit before the
    shuffle (map-side pruning of superseded versions) and a final one after it.
    The key includes start_time, so a person with a continuous monitor spreads
    over many keys and no single task holds them all."""
    order = Window.partitionBy(*keys).orderBy(
        F.col("extracted_at").desc(), F.col("end_time").desc_nulls_last(),
        F.col("value").desc_nulls_last())
    return (df.withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") == 1).drop("_rank"))


def derive(latest: DataFrame) -> DataFrame:
    """Staged columns of kept rows: value as a double, duration and sleep stage."""
    return latest.select(
        F.col("subject_id").cast("long").alias("subject_id"),
        "data_type", "start_time", "end_time",
        duration_hours("start_time", "end_time").alias("duration_hours"),
        F.col("value").cast("double").alias("value"),
        "extracted_at",
        sleep_stage("data_type", "value").alias("sleep_stage"),
    )


def stage(raw: DataFrame, window: TimeWindow | None = None,
          data_types: Sequence[str] | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Staged rows for a window (all start times when None).

    `data_types` restricts the metrics, matched exactly (None keeps all);
    `as_of` stages the table as it stood with only rows extracted by then."""
    rows = raw.select(*RAW_COLUMNS)
    if window is not None:
        rows = in_window(rows, window)
    rows = known_by(only_metrics(rows, data_types), as_of)
    return derive(latest_per_key(rows))
