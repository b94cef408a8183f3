"""Runnable streaming jobs over a data folder.

The folder's tables, each a file or a folder of files, are read as file streams
(only the named table is picked up), processed with an available-now trigger and the result read
back. Progress lives in a checkpoint in the shared checkpoint folder, so
running the same query again with that checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearlake.functions.time import Window
from wearlake.plans.jobs import warehouse
from wearlake.plans.layout import Warehouse
from wearlake.session import configure, scratch_dir
from wearlake.sources.tables import table_pattern
from wearlake.streaming import ingest_stream as ing
from wearlake.streaming.refresh_stream import raw_stream, start_refresh_stream

STREAM_WINDOW = Window.of("2026-01-05", "2026-04-13")


def stream_refresh(spark: SparkSession, data_dir: str,
                   limit: Window = STREAM_WINDOW) -> DataFrame:
    """Keep a staged table current from the raw log read as a stream."""
    wh = warehouse(spark, data_dir, "stream-refresh")
    q = start_refresh_stream(spark, wh, raw_stream(spark, table_pattern(data_dir, "fitness_raw")),
                             f"{wh.root}/_checkpoint", limit)
    q.awaitTermination()
    return wh.read_staged(spark)


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily report current from the raw log read as a stream."""
    wh = warehouse(spark, data_dir, "stream-daily")
    q = start_refresh_stream(spark, wh, raw_stream(spark, table_pattern(data_dir, "fitness_raw")),
                             f"{wh.root}/_checkpoint", None, report_tables=("daily",))
    q.awaitTermination()
    return wh.read_daily(spark)


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed responses continuously into a raw table, exactly once."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "stream-ingest"))
    responses = ing.response_stream(spark, table_pattern(data_dir, "dataset_responses"))
    ing.start_ingest_stream(wh, responses, f"{wh.root}/_checkpoint").awaitTermination()
    return wh.read_raw(spark)


def stream_late_arrivals(spark: SparkSession, data_dir: str, sweep_days: int = 3) -> DataFrame:
    """Flag raw rows extracted beyond a late-data sweep's reach as they arrive."""
    configure(spark)
    root = scratch_dir(spark, "stream-late")
    rows = ing.late_rows(raw_stream(spark, table_pattern(data_dir, "fitness_raw")), sweep_days)
    q = ing.start_file_sink(rows, f"{root}/late", f"{root}/_checkpoint")
    q.awaitTermination()
    return ing.read_sink(spark, f"{root}/late", ing.lag_schema())
