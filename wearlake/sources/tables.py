"""Readers for the stored tables.

Each table is one Parquet dataset (a file or a folder). A data folder holds
them as `<folder>/<table>.parquet`. Reads always apply the declared schema, so
column types never depend on the files' own footers or on partition-value
inference.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wearlake.sources import schemas

TABLES = {
    "fitness_raw": schemas.RAW,
    "dataset_responses": schemas.DATASET_RESPONSES,
    "source_catalogs": schemas.SOURCE_CATALOGS,
    "subjects": schemas.SUBJECTS,
    "refresh_runs": schemas.REFRESH_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern for one landed table, for file streams: they take a folder or a
    pattern, but not the path of a single file."""
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the landed tables of a data folder, with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fitness_raw")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_responses")


def read_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_catalogs")


def read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refresh_runs")


def read_union(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Bag union of several Parquet locations with one schema; paths that do not
    exist yet contribute nothing."""
    cols = schemas.columns(schema)
    frames = [read_parquet(spark, p, schema).select(*cols) for p in paths if path_exists(spark, p)]
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV seed table with a header row, read with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_months(spark: SparkSession, root: str, kinds, months, schema: T.StructType) -> DataFrame:
    """Parquet files laid out as `<root>/<kind>/<YYYY-MM>/`, for the listed kinds
    and months only; locations that do not exist are skipped."""
    paths = [f"{root.rstrip('/')}/{k}/{m}" for k in kinds for m in months]
    return read_union(spark, paths, schema)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a temporary view without storing data."""
    df.createOrReplaceTempView(name)
    return df
