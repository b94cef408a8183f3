"""Where a warehouse keeps its tables.

A warehouse is one root folder with a table per layer. The raw log may also
have read-only locations outside the root (for example the landed log a team
already has); they are read together with the root's own raw table, to which
new loads are appended, and with the batches that streams have ingested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wearlake.functions.time import utc_date
from wearlake.sources import schemas
from wearlake.sources.sinks import read_current, read_layer
from wearlake.sources.tables import read_parquet, path_exists

RAW_PART = "start_date"
STAGED_PART = "start_date"


@dataclass(frozen=True)
class Warehouse:
    root: str
    raw_sources: tuple[str, ...] = field(default_factory=tuple)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def streamed(self) -> str:
        """Raw rows ingested by streams: a folder for each stream and batch."""
        return self.path("raw_streamed")

    @property
    def staged(self) -> str:
        return self.path("staged")

    @property
    def daily(self) -> str:
        return self.path("daily")

    @property
    def weekly(self) -> str:
        return self.path("weekly")

    @property
    def sleep_stages(self) -> str:
        return self.path("sleep_stages")

    @property
    def day_sums(self) -> str:
        """Sums per person, day and metric, from which longer periods are reported."""
        return self.path("day_sums")

    @property
    def long_term(self) -> str:
        """Monthly and yearly report."""
        return self.path("long_term")

    @property
    def backed_out(self) -> str:
        """Daily figures that backing out extractions has touched, run by run."""
        return self.path("backed_out")

    @property
    def maintenance(self) -> str:
        return self.path("maintenance_log")

    @property
    def checks(self) -> str:
        return self.path("checks")

    @property
    def runs(self) -> str:
        return self.path("applied_runs")

    @property
    def ingested(self) -> str:
        return self.path("ingested_response_keys")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    def read_raw(self, spark: SparkSession, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The raw log: the read-only sources, the appended table and streamed batches.

        `days` prunes start_date partitions of the root's own tables and of any
        source laid out the same way; an unpartitioned source is filtered by the
        caller's start_time predicate, which reaches the Parquet row-group
        statistics."""
        cols = schemas.columns(schemas.RAW)
        frames = []
        for p in self.raw_sources:
            if _is_partitioned(spark, p, RAW_PART):
                frames.append(read_layer(spark, p, schemas.RAW, RAW_PART, days).select(*cols))
            else:
                frames.append(read_parquet(spark, p, schemas.RAW).select(*cols))
        if path_exists(spark, self.raw):
            frames.append(read_current(spark, self.raw, schemas.RAW, RAW_PART, days).select(*cols))
        if path_exists(spark, self.streamed):
            frames.append(read_layer(spark, self.streamed, schemas.RAW, RAW_PART, days).select(*cols))
        if not frames:
            return spark.createDataFrame([], schemas.RAW)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_staged(self, spark: SparkSession, days: Iterable[dt.date] | None = None) -> DataFrame:
        return read_current(spark, self.staged, schemas.STAGED, STAGED_PART, days) \
            .select(*schemas.columns(schemas.STAGED))

    def read_daily(self, spark: SparkSession) -> DataFrame:
        return read_current(spark, self.daily, schemas.DAILY, "date") \
            .select(*schemas.columns(schemas.DAILY))

    def read_weekly(self, spark: SparkSession) -> DataFrame:
        return read_current(spark, self.weekly, schemas.WEEKLY, "week_start") \
            .select(*schemas.columns(schemas.WEEKLY))

    def read_sleep_stages(self, spark: SparkSession) -> DataFrame:
        return read_current(spark, self.sleep_stages, schemas.SLEEP_STAGES, "date") \
            .select(*schemas.columns(schemas.SLEEP_STAGES))

    def read_long_term(self, spark: SparkSession) -> DataFrame:
        return read_current(spark, self.long_term, schemas.LONG_TERM, "period_start") \
            .select(*schemas.columns(schemas.LONG_TERM))

    def read_checks(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.checks):
            return spark.createDataFrame([], CHECK_LOG)
        return spark.read.schema(CHECK_LOG).parquet(self.checks)


def _is_partitioned(spark: SparkSession, path: str, part_col: str) -> bool:
    """Whether a Parquet location is a folder of `part_col=` partitions."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.getPath().getName().startswith(part_col + "=") for st in fs.listStatus(hpath))


CHECK_LOG = schemas.with_field(
    schemas.with_field(schemas.CHECK_RESULTS, "run_label", schemas.T.StringType()),
    "checked_at", schemas.T.TimestampType())


def staged_partition(df: DataFrame) -> DataFrame:
    """Staged rows with their start_date partition value (UTC day of start_time)."""
    return df.withColumn(STAGED_PART, utc_date("start_time"))
