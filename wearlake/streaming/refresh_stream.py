"""Keeping the staged table and reports current from a stream of raw rows.

Latest-wins cannot run as streaming state: the greatest extracted_at per key
may arrive in any batch, and a watermark would drop the late rows a backfill
accepts. Each micro-batch is therefore staged together with the staged rows of
its people and UTC days, which gives what staging every raw row would, without
reading the raw log; the other people's staged rows of those days are kept, and
the days and weeks of the reports are recomputed. Replaying a batch after a
failure gives the same result, and the checkpoint records which files were
processed. Raw rows loaded outside the stream need a refresh of their days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearlake.functions.time import Window, utc_date
from wearlake.plans import refresh as rf
from wearlake.plans.layout import STAGED_PART, Warehouse
from wearlake.sources import schemas


def raw_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows as they land as Parquet files in a folder."""
    reader = spark.readStream.schema(schemas.RAW)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def touched_days(batch: DataFrame, limit: Window | None = None) -> list[dt.date]:
    """UTC start days present in a micro-batch (a short list, one per day)."""
    days = [r[0] for r in batch.select(utc_date("start_time").alias("d")).distinct().collect()]
    if limit is not None:
        allowed = set(limit.days())
        days = [d for d in days if d in allowed]
    return sorted(d for d in days if d is not None)


def refresh_batch(wh: Warehouse, limit: Window | None = None,
                  report_tables=rf.REPORTS):
    """foreachBatch handler: restage the people and days the batch touches and
    refresh the reports of those days."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        days = touched_days(batch, limit)
        if not days:
            return
        touched = (batch.select("subject_id", utc_date("start_time").alias(STAGED_PART))
                   .where(F.col(STAGED_PART).isin(days)))
        rf.restage_groups(spark, wh, days, touched, batch)
        rf.refresh_report_days(spark, wh, days, report_tables)
    return handle


def start_refresh_stream(spark: SparkSession, wh: Warehouse, source: DataFrame, checkpoint: str,
                         limit: Window | None = None, available_now: bool = True,
                         report_tables=rf.REPORTS) -> StreamingQuery:
    """Start the stream; with `available_now` it processes what has landed and stops."""
    writer = (source.writeStream.foreachBatch(refresh_batch(wh, limit, report_tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
