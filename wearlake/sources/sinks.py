"""Writers for day-partitioned Parquet tables.

Tables are partitioned by one date column (`start_date` for the raw and staged tables, `date` or
`week_start` for reports); small ones may have none. Range replacement rewrites only the partitions
a window touches:

1. the window's partitions are computed from the window, not from the new rows;
2. the new rows are unioned with the existing rows of those partitions that the
   window does not cover;
3. the result goes to a free slot of the table, and the partitions that receive rows are observed
   during that write;
4. one commit makes the new partitions current and drops those left without rows.

A run that fails part way leaves every table as it was and is simply run again
(`wearlake.sources.versions`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlake.sources import schemas
from wearlake.sources.tables import path_exists
from wearlake.sources.versions import (SLOT, UNDATED, Write, commit, current, free_slot,
                                       stored_slots)


def layer_schema(schema: T.StructType, part_col: str) -> T.StructType:
    """Stored schema: the table's columns plus its date partition column."""
    if part_col in schemas.columns(schema):
        return schema
    return schemas.with_field(schema, part_col, T.DateType())


def read_layer(spark: SparkSession, path: str, schema: T.StructType, part_col: str,
               days: Iterable[dt.date] | None = None) -> DataFrame:
    """A stored table with its partition column; `days` prunes partitions.

    A table not written yet reads as empty."""
    full = layer_schema(schema, part_col)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if days is not None:
        df = df.where(F.col(part_col).isin(list(days)))
    return df


def read_current(spark: SparkSession, path: str, schema: T.StructType, part_col: str | None,
                 days: Iterable[dt.date] | None = None) -> DataFrame:
    """The committed rows of a warehouse table, with its partition column; `days` prunes partitions."""
    full = schema if part_col is None else layer_schema(schema, part_col)
    used = current(spark, path)
    if days is not None:
        wanted = {d.isoformat() for d in days}
        used = {date: slots for date, slots in used.items() if date in wanted}
    dates: dict[int, list[str]] = {}
    for date, slots in sorted(used.items()):
        for slot in slots:
            dates.setdefault(slot, []).append(date)
    if not dates:
        return spark.createDataFrame([], full)
    stored = spark.read.schema(schemas.with_field(full, SLOT, T.IntegerType())).parquet(path)
    return stored.where(reduce(Column.__or__, (_held(part_col, held) & (F.col(SLOT) == slot)
                                               for slot, held in dates.items()))).drop(SLOT)


def _held(part_col: str | None, dates: Sequence[str]) -> Column:
    if part_col is None:
        return F.lit(True)
    dated = F.col(part_col).isin([dt.date.fromisoformat(d) for d in dates if d != UNDATED])
    return dated | F.col(part_col).isNull() if UNDATED in dates else dated


def _clustered(df: DataFrame, part_col: str, cluster_by: Sequence[str]) -> DataFrame:
    # Rebalance lets adaptive execution split a heavy day into several files and
    # merge light days; sorting clusters each file by metric for data skipping.
    return (df.hint("rebalance", part_col)
              .sortWithinPartitions(part_col, *cluster_by))


def write_folder(df: DataFrame, path: str, part_col: str, cluster_by: Sequence[str] = ()) -> None:
    """A plain folder that holds exactly these rows, for writers that name their own folders."""
    (_clustered(df, part_col, cluster_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(part_col).parquet(path))


def _fill(df: DataFrame, path: str, part_col: str | None, cluster_by: Sequence[str], slot: int,
          replaced: frozenset[str] | None) -> Write:
    """Write rows to a slot, observing which dates receive any."""
    date = F.lit(UNDATED) if part_col is None else F.coalesce(F.col(part_col).cast("string"), F.lit(UNDATED))
    written = Observation(f"written_{uuid.uuid4().hex}")
    rows = df.observe(written, F.collect_set(date).alias("dates"))
    rows = rows if part_col is None else _clustered(rows, part_col, cluster_by)
    (rows.withColumn(SLOT, F.lit(slot)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*[c for c in (SLOT, part_col) if c]).parquet(path))
    return Write(path, slot, frozenset(_observed(written, df)), replaced)


def _observed(written: Observation, rows: DataFrame) -> set[str]:
    try:
        return set(written.get.get("dates") or [])
    except Exception:
        # No metrics row exists when the plan ran no task at all, i.e. wrote nothing.
        if rows.isEmpty():
            return set()
        raise


def write_more(df: DataFrame, path: str, part_col: str | None, cluster_by: Sequence[str] = ()) -> Write:
    """Rows to be added to a table by a commit."""
    return _fill(df, path, part_col, cluster_by, free_slot(current(df.sparkSession, path)), frozenset())


def write_all(df: DataFrame, path: str, part_col: str | None, cluster_by: Sequence[str] = ()) -> Write:
    """Rows to take the place of a whole table by a commit."""
    return _fill(df, path, part_col, cluster_by, free_slot(current(df.sparkSession, path)), None)


def append(df: DataFrame, path: str, part_col: str, cluster_by: Sequence[str] = ()) -> None:
    """Append rows; a rerun adds its rows again (the raw log keeps every load)."""
    commit(df.sparkSession, write_more(df, path, part_col, cluster_by))


def replace_all(df: DataFrame, path: str, part_col: str, cluster_by: Sequence[str] = ()) -> None:
    """Full refresh: the table afterwards holds exactly these rows."""
    commit(df.sparkSession, write_all(df, path, part_col, cluster_by))


def write_partitions(spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType,
                     part_col: str, days: Iterable[dt.date], keep: Column | None,
                     cluster_by: Sequence[str] = (),
                     existing: Callable[[DataFrame], DataFrame] | None = None) -> Write:
    """The partitions `days` as `rows` plus the existing rows that satisfy `keep`, or that
    `existing` returns from the partitions' current rows (a key anti-join, say), to be put in
    place by a commit. With neither, no existing row is kept. `rows` must carry `part_col` and lie in `days`."""
    days = sorted(set(days))
    cols = schemas.columns(layer_schema(schema, part_col))
    merged = rows.select(*cols)
    if keep is not None or existing is not None:
        survivors = read_current(spark, path, schema, part_col, days)
        if keep is not None:
            survivors = survivors.where(keep)
        if existing is not None:
            survivors = existing(survivors)
        merged = merged.unionByName(survivors.select(*cols))
    dates = frozenset(d.isoformat() for d in days)
    return _fill(merged, path, part_col, cluster_by, free_slot(current(spark, path), dates), dates)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, schema: T.StructType,
                       part_col: str, days: Iterable[dt.date], keep: Column | None,
                       cluster_by: Sequence[str] = (),
                       existing: Callable[[DataFrame], DataFrame] | None = None) -> list[dt.date]:
    """Write partitions and put them in place; returns those that ended up empty."""
    days = sorted(set(days))
    if not days:
        return []
    write = write_partitions(spark, path, rows, schema, part_col, days, keep, cluster_by, existing)
    commit(spark, write)
    return [d for d in days if d.isoformat() not in write.dates]


def read_written(spark: SparkSession, write: Write, schema: T.StructType, part_col: str) -> DataFrame:
    """The rows of a write that has not been committed yet."""
    stored = schemas.with_field(layer_schema(schema, part_col), SLOT, T.IntegerType())
    if not write.dates:
        return spark.createDataFrame([], layer_schema(schema, part_col))
    rows = spark.read.schema(stored).parquet(write.path)
    return rows.where(_held(part_col, sorted(write.dates)) & (F.col(SLOT) == write.slot)).drop(SLOT)


def clear_unused(spark: SparkSession, path: str, schema: T.StructType, part_col: str | None) -> None:
    """Overwrite the slots that no date uses with nothing, so that replaced rows leave the disk.

    Readers that began before the last commit must have ended."""
    used = {slot for slots in current(spark, path).values() for slot in slots}
    for slot in sorted(stored_slots(spark, path) - used):
        empty = spark.createDataFrame([], schema if part_col is None else layer_schema(schema, part_col))
        writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer if part_col is None else writer.partitionBy(part_col)).parquet(f"{path.rstrip('/')}/{SLOT}={slot}")
