"""Upkeep of a warehouse: keeping the raw log in bounds, erasing people and backing out faulty loads.

All write their tables anew beside the old ones and then switch over in one step, so a run that
stops halfway has changed nothing and can be repeated. What they replace is then cleared from disk."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearlake.functions.time import Window, as_utc
from wearlake.operators.reports import day_partials, day_value
from wearlake.operators.staging import KEY, derive, latest_per_key
from wearlake.plans.layout import RAW_PART, STAGED_PART, Warehouse, staged_partition
from wearlake.plans.refresh import STAGED_CLUSTER, refresh_report_days
from wearlake.sources import schemas, sinks, versions

COUNTS = "table_name string, rows_removed long, rows_left long"


class Table(NamedTuple):
    """A stored table that holds rows of people."""

    name: str
    path: str
    schema: schemas.T.StructType
    part_col: str | None = None
    cluster_by: Sequence[str] = ()


def people_tables(wh: Warehouse) -> list[Table]:
    """Every table of the warehouse that names people: landed ones, the raw log, staging and reports."""
    return [
        Table("fitness_raw", wh.raw, schemas.RAW, RAW_PART, ("data_type", "subject_id")),
        Table("dataset_responses", wh.path("dataset_responses"), schemas.DATASET_RESPONSES),
        Table("source_catalogs", wh.path("source_catalogs"), schemas.SOURCE_CATALOGS),
        Table("subjects", wh.path("subjects"), schemas.SUBJECTS),
        Table("staged", wh.staged, schemas.STAGED, STAGED_PART, ("data_type", "subject_id", "start_time")),
        Table("daily", wh.daily, schemas.DAILY, "date", ("data_type", "subject_id")),
        Table("weekly", wh.weekly, schemas.WEEKLY, "week_start", ("data_type", "subject_id")),
        Table("sleep_stages", wh.sleep_stages, schemas.SLEEP_STAGES, "date", ("subject_id",)),
    ]


def further_people_tables(wh: Warehouse) -> list[Table]:
    """Tables that name people too, but that only some warehouses have."""
    keys = schemas.T.StructType([f for f in schemas.DATASET_RESPONSES if f.name != "point"])
    return [
        Table("day_sums", wh.day_sums, schemas.DAY_SUMS, "date", ("data_type", "subject_id")),
        Table("long_term", wh.long_term, schemas.LONG_TERM, "period_start", ("data_type", "subject_id")),
        Table("ingested_response_keys", wh.ingested, keys),
        Table("quarantine", wh.quarantine, schemas.with_field(schemas.RAW, "quarantine_reason", schemas.T.StringType()), RAW_PART),
        Table("backed_out", wh.backed_out, schemas.BACKED_OUT),
    ]


def compacted(raw: DataFrame, settled) -> DataFrame:
    """The raw log without exact repeats and without versions superseded by the moment `settled`.

    Staging as of that moment or any later one stays the same: of the rows extracted by then, only
    the latest version of a measurement can still win. Later rows are all kept, once each."""
    later = F.when(F.col("extracted_at") > F.lit(as_utc(settled)), F.struct("extracted_at", "end_time", "value"))
    return latest_per_key(raw.withColumn("_later", later), (*KEY, "_later")).drop("_later")


def compact_raw_log(spark: SparkSession, wh: Warehouse, settled) -> DataFrame:
    """Replace the warehouse's own raw table by its compacted rows; returns and logs the row counts.

    Read-only sources and batches ingested by streams stay as they are."""
    return _rewrite(spark, wh, "compact", people_tables(wh)[:1], lambda raw: compacted(raw, settled))


def erase_people(spark: SparkSession, wh: Warehouse, people: Sequence[int]) -> DataFrame:
    """Remove all rows of the given people from every table; returns and logs the counts per table.

    All tables switch over together. Everybody else's rows, and rows without a person, stay."""
    def others(rows: DataFrame) -> DataFrame:
        return rows.where(~F.coalesce(F.col("subject_id").isin(list(people)), F.lit(False)))

    further = [table for table in further_people_tables(wh) if versions.current(spark, table.path)]
    return _rewrite(spark, wh, "erase", [*people_tables(wh), *further], others)


def _dates(rows: DataFrame, part_col: str) -> list:
    """The days that rows lie in: a list bounded by the calendar."""
    return [r[0] for r in rows.select(part_col).distinct().collect()]


def back_out_load(spark: SparkSession, wh: Warehouse, extracted: Window) -> DataFrame:
    """Withdraw all raw rows extracted in the window, and correct staging and the three reports.

    Where a withdrawn row was the staged version of a measurement, its latest earlier version returns,
    if there is one; all other staged rows stay. Everything takes effect in one step, so a run that
    stops changes nothing and can be repeated. Returns, and stores, every daily figure touched:
    measurements removed and restored, and the figure before and after.

    Only the warehouse's own raw table can be changed: faulty rows in read-only sources or streamed
    batches are refused, since the next refresh would bring them back."""
    faulty = F.coalesce(extracted.contains("extracted_at"), F.lit(False))
    own = sinks.read_current(spark, wh.raw, schemas.RAW, RAW_PART)
    if wh.read_raw(spark).where(faulty).count() != own.where(faulty).count():
        raise ValueError("faulty rows lie outside the warehouse's own raw table")
    raw_days = _dates(own.where(faulty), RAW_PART)
    days = _dates(staged_partition(wh.read_staged(spark).where(faulty)), STAGED_PART)

    before = wh.read_staged(spark, days)
    lost = before.where(faulty).select(*KEY)
    raw = sinks.read_current(spark, wh.raw, schemas.RAW, RAW_PART, days).drop(RAW_PART).where(~faulty)
    earlier = raw.join(lost, [raw[c].eqNullSafe(lost[c]) for c in KEY], "left_semi")
    after = staged_partition(before.where(~faulty).unionByName(derive(latest_per_key(earlier))))
    staged = sinks.write_partitions(spark, wh.staged, after, schemas.STAGED, STAGED_PART, days, None, STAGED_CLUSTER)
    kept = sinks.read_current(spark, wh.raw, schemas.RAW, RAW_PART, raw_days).where(~faulty)
    log = sinks.write_partitions(spark, wh.raw, kept, schemas.RAW, RAW_PART, raw_days, None, ("data_type", "subject_id"))

    corrected = sinks.read_written(spark, staged, schemas.STAGED, STAGED_PART).select(*before.columns)
    run = uuid.uuid4().hex
    touched = sinks.write_more(_figures_touched(before, corrected, faulty).withColumn("run", F.lit(run)), wh.backed_out, None)

    def as_corrected(some):
        return wh.read_staged(spark, set(some) - set(days)).unionByName(
            staged_partition(corrected).where(F.col(STAGED_PART).isin(list(some))).drop(STAGED_PART))

    refresh_report_days(spark, wh, days, written=(log, staged, touched), staged=as_corrected)
    return sinks.read_current(spark, wh.backed_out, schemas.BACKED_OUT, None).where(F.col("run") == run).drop("run")


def _figures_touched(before: DataFrame, after: DataFrame, faulty) -> DataFrame:
    """Daily figures with a faulty staged row, before and after; one aggregate over both states."""
    states = {"before": before, "after": after, "faulty": before.where(faulty)}
    rows = reduce(DataFrame.unionByName, [df.withColumn("state", F.lit(name)) for name, df in states.items()])

    def of(state: str, value):
        return F.max(F.when(F.col("state") == state, value))

    count = {name: F.coalesce(of(name, F.col("rows")), F.lit(0)) for name in states}
    removed = count["before"] - count["after"]
    return (day_partials(rows, by=("state",)).groupBy("subject_id", "date", "data_type")
            .agg(removed.alias("removed"), (count["faulty"] - removed).alias("restored"),
                 of("before", day_value()).alias("old_value"), of("after", day_value()).alias("new_value"), count["faulty"].alias("faulty"))
            .where("faulty > 0").drop("faulty"))


def _rewrite(spark: SparkSession, wh: Warehouse, action: str, tables: Sequence[Table], change) -> DataFrame:
    writes, counts = [], []
    for table in tables:
        before = sinks.read_current(spark, table.path, table.schema, table.part_col)
        kept = Observation(f"kept_{uuid.uuid4().hex}")
        rows = change(before).observe(kept, F.count(F.lit(1)).alias("rows"))
        writes.append(sinks.write_all(rows, table.path, table.part_col, table.cluster_by))
        left = kept.get["rows"] if writes[-1].dates else 0
        counts.append((table.name, before.count() - left, left))
    sinks.commit(spark, *writes)
    for table in tables:
        sinks.clear_unused(spark, table.path, table.schema, table.part_col)
    found = spark.createDataFrame(counts, COUNTS)
    (found.withColumn("action", F.lit(action)).withColumn("ran_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(wh.maintenance))
    return found
