"""Scans of landed API documents in JSON.

Responses are landed as `<root>/subject_id=<id>/data_type=<metric>/*.json`, one
document per file, and source listings as `<root>/subject_id=<id>/*.json`. The
subject and metric come from the folder names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlake.sources import schemas


def read_datasets(spark: SparkSession, root: str,
                  data_types: Sequence[str] | None = None) -> DataFrame:
    """Landed dataset responses with the declared nested schema.

    Returns subject_id, data_type, fetched_at (file modification time) and point;
    listing fewer metrics prunes their folders."""
    schema = schemas.with_field(
        schemas.with_field(schemas.DATASET_DOCUMENT, "subject_id", T.LongType()),
        "data_type", T.StringType())
    df = spark.read.schema(schema).option("multiLine", True).json(root)
    if data_types is not None:
        df = df.where(F.col("data_type").isin(list(data_types)))
    return df.select(
        "subject_id", "data_type",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "point")


def read_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed source listings, one row per listed stream."""
    schema = T.StructType([
        T.StructField("dataSource", T.ArrayType(schemas.DATA_SOURCE)),
        T.StructField("subject_id", T.LongType()),
    ])
    df = spark.read.schema(schema).option("multiLine", True).json(root)
    return df.select(
        "subject_id",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.inline("dataSource"))
