"""Continuous ingestion of landed responses and flagging of late raw rows.

Ingested batches go to folders of their own in the warehouse, which a replayed
batch overwrites, so batch loads and streams can fill the same raw log. Late rows
go to a Parquet file sink, whose commit log leaves out partial files. With the
source's checkpointed file list, both give exactly-once output across restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearlake.functions.time import utc_date, utc_midnight
from wearlake.operators.ingest import ingest
from wearlake.plans.layout import RAW_PART, Warehouse
from wearlake.sources import schemas, sinks
from wearlake.sources.tables import read_parquet

SWEEP_DAYS = 3


def response_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed dataset responses as Parquet files arrive in a folder."""
    reader = spark.readStream.schema(schemas.DATASET_RESPONSES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_stream(responses: DataFrame) -> DataFrame:
    """Flattened raw rows; extracted_at is the micro-batch's processing time,
    the same for every row of a batch."""
    rows = ingest(responses, F.current_timestamp())
    return rows.withColumn(RAW_PART, utc_date("start_time"))


def start_ingest_stream(wh: Warehouse, responses: DataFrame, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Ingest a stream of responses into the warehouse's raw log, each once.

    Batches are numbered per checkpoint, so each checkpoint has its own folder."""
    folder = f"{wh.streamed}/stream={hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"

    def write(batch: DataFrame, number: int) -> None:
        sinks.write_folder(batch, f"{folder}/batch={number}", RAW_PART, ("data_type", "subject_id"))

    writer = (ingest_stream(responses).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _triggered(writer, available_now).start()


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def late_rows(raw: DataFrame, sweep_days: int = SWEEP_DAYS) -> DataFrame:
    """Raw rows extracted at or after midnight of start day + sweep_days + 1, which
    a daily run plus a `sweep_days` sweep never sees, with their lag in days."""
    day = utc_date("start_time")
    deadline = utc_midnight(F.date_add(day, sweep_days + 1))
    return (raw.where(F.col("extracted_at") >= deadline)
            .withColumn("lag_days", F.datediff(utc_date("extracted_at"), day).cast("int")))


def start_file_sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _triggered(writer, available_now).start()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file sink (its metadata log filters out partial files); none if nothing has landed yet."""
    return read_parquet(spark, path, schema)


def lag_schema():
    return schemas.with_field(schemas.RAW, "lag_days", schemas.T.IntegerType())


