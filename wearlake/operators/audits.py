"""Audits of the raw log: arrival lag, sweep reach, corrections, repeats, gaps.

A measurement is a distinct (subject_id, data_type, start_time). Audits first
reduce the log to one row per measurement with a partial aggregate, so the
shuffle carries one small row per measurement rather than every version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wearlake.functions.measures import HEART_RATE, SLEEP, STEPS, duration_hours, metric_value
from wearlake.functions.time import Window, utc_date, utc_midnight
from wearlake.operators.reports import day_partials, day_value
from wearlake.operators.staging import KEY, latest_per_key, spread

SWEEP_LENGTHS = (1, 2, 3, 7, 14)

def _lag(ts: str, day: str = "day"):
    return F.datediff(utc_date(ts), F.col(day))

def measurement_arrivals(raw: DataFrame) -> DataFrame:
    """Per measurement: UTC day of start, first and last extraction lag in days."""
    return (raw.groupBy(*KEY)
            .agg(F.min("extracted_at").alias("first_extracted"),
                 F.max("extracted_at").alias("last_extracted"))
            .select("subject_id", "data_type", utc_date("start_time").alias("day"),
                    "first_extracted", "last_extracted")
            .select("subject_id", "data_type", "day",
                    _lag("first_extracted").alias("first_lag"),
                    _lag("last_extracted").alias("last_lag")))

def sync_lag_profile(raw: DataFrame) -> DataFrame:
    """Per metric and lag in days: measurements first arriving that late, their
    share and cumulative share."""
    counts = (measurement_arrivals(raw)
              .groupBy("data_type", F.col("first_lag").cast("int").alias("lag_days"))
              .agg(F.count(F.lit(1)).alias("measurements")))
    per_metric = W.partitionBy("data_type")
    running = per_metric.orderBy("lag_days").rowsBetween(W.unboundedPreceding, W.currentRow)
    total = F.sum("measurements").over(per_metric)
    return counts.select(
        "data_type", "lag_days", "measurements",
        (F.col("measurements") / total).alias("share"),
        (F.sum("measurements").over(running) / total).alias("cumulative_share"))

def sweep_coverage(raw: DataFrame, lengths: Sequence[int] = SWEEP_LENGTHS) -> DataFrame:
    """Per metric and sweep length N: measurements a daily run plus an N-day
    sweep would miss (no version in reach) or leave stale (latest not in reach).

    A version is in reach when extracted before midnight of start day + N + 1."""
    lags = (measurement_arrivals(raw)
            .groupBy("data_type", "first_lag", "last_lag").agg(F.count(F.lit(1)).alias("n")))
    n = F.explode(F.array(*[F.lit(int(x)) for x in lengths])).alias("sweep_days")
    return (lags.select("*", n)
            .groupBy("data_type", "sweep_days")
            .agg(F.sum("n").alias("measurements"),
                 F.sum(F.when(F.col("first_lag") > F.col("sweep_days"), F.col("n"))
                       .otherwise(0)).alias("missed"),
                 F.sum(F.when((F.col("first_lag") <= F.col("sweep_days"))
                              & (F.col("last_lag") > F.col("sweep_days")), F.col("n"))
                       .otherwise(0)).alias("stale"))
            .select("data_type", F.col("sweep_days").cast("int"),
                    *[F.col(c).cast("long") for c in ("measurements", "missed", "stale")]))

def correction_audit(raw: DataFrame) -> DataFrame:
    """Per subject and metric: measurements, re-extracted ones, changed values and
    ambiguous ties at the latest extraction time.

    Rows are clustered by measurement once, in partitions of bounded size; removing
    repeated copies and both aggregations run on that partitioning."""
    versions = spread(raw.select(*KEY, "extracted_at", "end_time", "value"), *KEY).distinct()
    per_version = (versions.groupBy(*KEY, "extracted_at")
                   .agg(F.count(F.lit(1)).alias("variants"),
                        F.min("value").alias("lo"), F.max("value").alias("hi"),
                        F.count("value").alias("non_null"),
                        F.count_if(F.col("value").isNull()).alias("nulls")))
    per_key = (per_version.groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.max(F.struct("extracted_at", "variants")).getField("variants")
                    .alias("latest_variants"),
                    F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                    F.sum("non_null").alias("non_null"), F.sum("nulls").alias("nulls")))
    changed = (((F.col("non_null") > 0) & ~F.col("lo").eqNullSafe(F.col("hi")))
               | ((F.col("non_null") > 0) & (F.col("nulls") > 0)))
    return (per_key.groupBy("subject_id", "data_type")
            .agg(F.count(F.lit(1)).alias("measurements"),
                 F.count_if(F.col("versions") >= 2).alias("versioned"),
                 F.count_if(changed).alias("changed"),
                 F.count_if(F.col("latest_variants") > 1).alias("tied")))

def raw_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per metric: rows, distinct rows, repeated rows and rows occurring more than once."""
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (groups.groupBy("data_type")
            .agg(F.sum("n").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows"),
                 F.count_if(F.col("n") > 1).alias("repeated_groups")))

def missing_metric_days(raw: DataFrame) -> DataFrame:
    """Person-days inside each person's active span missing steps, heart rate or sleep."""
    days = (raw.groupBy("subject_id", utc_date("start_time").alias("date"))
            .agg(*[F.max(F.col("data_type") == F.lit(m)).alias(f"has_{m}")
                   for m in (STEPS, HEART_RATE, SLEEP)]))
    spans = (days.groupBy("subject_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .select("subject_id", F.explode(F.sequence("first", "last")).alias("date")))
    flags = [F.coalesce(F.col(f"has_{m}"), F.lit(False)).alias(f"has_{m}")
             for m in (STEPS, HEART_RATE, SLEEP)]
    return (spans.join(days, ["subject_id", "date"], "left")
            .select("subject_id", "date", *flags)
            .where(~(F.col("has_steps") & F.col("has_heart_rate") & F.col("has_sleep"))))

def late_data_impact(raw: DataFrame) -> DataFrame:
    """Per daily row: the value known the day after (rows extracted before
    midnight of day + 2) against the final value.

    Both versions of every measurement come from one aggregation over the
    measurement key (the newest version overall, and the newest among the rows
    known early), and both daily values from one aggregation per day, instead of
    two separate stagings joined at the end."""
    version = F.struct("extracted_at", "end_time", "value")
    known_early = F.col("extracted_at") < utc_midnight(F.date_add(utc_date("start_time"), 2))
    per_key = (raw.groupBy(*KEY)
               .agg(F.max(version).alias("final"),
                    F.max(F.when(known_early, version)).alias("early")))

    def parts(v):
        return (F.col(f"{v}.value"), duration_hours("start_time", f"{v}.end_time"))

    fv, fd = parts("final")
    ev, ed = parts("early")
    days = (per_key.groupBy("subject_id", utc_date("start_time").alias("date"), "data_type")
            .agg(F.sum(fv).alias("f_sum"), F.count(fv).alias("f_n"), F.sum(fd).alias("f_hours"),
                 F.sum(ev).alias("e_sum"), F.count(ev).alias("e_n"), F.sum(ed).alias("e_hours"),
                 F.count("early").alias("e_rows")))
    final = metric_value("data_type", F.try_divide("f_sum", F.col("f_n").cast("double")),
                         F.col("f_sum"), F.col("f_hours"))
    early = F.when(F.col("e_rows") > 0, metric_value(
        "data_type", F.try_divide("e_sum", F.col("e_n").cast("double")),
        F.col("e_sum"), F.col("e_hours")))
    out = days.select("subject_id", "date", "data_type", early.alias("early_value"),
                      final.alias("final_value"))
    a, b = F.col("early_value"), F.col("final_value")
    same = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull()
        & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))))
    return out.withColumn("changed", ~same)


def daily_active_subjects(raw: DataFrame) -> DataFrame:
    """Distinct people per UTC day and metric.

    Counted exactly: a sketch can miss one person in a small group, which is a
    large error there, and one row per person, day and metric is little to shuffle."""
    return (raw.groupBy(utc_date("start_time").alias("date"), "data_type")
            .agg(F.count_distinct("subject_id").alias("subjects")))

def heart_rate_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each person-day's heart-rate samples."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (staged.where((F.col("data_type") == F.lit(HEART_RATE)) & F.col("value").isNotNull())
            .groupBy("subject_id", utc_date("start_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("subject_id", "date", "samples",
                    F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")))

def month_slice(raw: DataFrame, data_types: Sequence[str], months: Sequence[str]) -> DataFrame:
    """Raw rows of the listed metrics whose start_time falls in the listed
    calendar months ("YYYY-MM", UTC); expressed as time ranges so the bounds
    reach the Parquet scan."""
    cond = None
    for m in months:
        y, mo = (int(x) for x in m.split("-"))
        nxt = (y + (mo == 12), 1 if mo == 12 else mo + 1)
        w = Window.of(f"{y:04d}-{mo:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01").contains("start_time")
        cond = w if cond is None else (cond | w)
    return raw.where(F.col("data_type").isin(list(data_types)) & cond)


def reconcile_landed(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per subject, metric and UTC day: distinct landed start times, distinct raw
    start times and landed ones with no raw row of the same measurement.

    Both sides are clustered by person, metric and day once, in partitions of bounded
    size, and both aggregations run on that partitioning. A NULL person or metric equals none."""
    day = ("subject_id", "data_type", "date")
    def starts(df, is_landed):
        return (df.where(F.col("start_time").isNotNull())
                .select(*KEY, utc_date("start_time").alias("date"), F.lit(is_landed).alias("landed")))
    both = spread(starts(landed, True).unionByName(starts(raw, False)), *day)
    per_start = both.groupBy(*day, "start_time").agg(F.max("landed").alias("in_landed"), (~F.min("landed")).alias("in_raw"))
    matched = F.col("in_raw") & F.col("subject_id").isNotNull() & F.col("data_type").isNotNull()
    return (per_start.groupBy(*day)
            .agg(F.count_if("in_landed").alias("landed_starts"),
                 F.count_if("in_raw").alias("raw_starts"),
                 F.count_if(F.col("in_landed") & ~matched).alias("missing_in_raw")))


def sync_freshness(raw: DataFrame) -> DataFrame:
    """Per person and metric: latest measurement start, latest extraction and
    the hours from that start to the latest extraction in the whole log.

    A source that stopped syncing brings no rows, so its own latest extraction
    stands still; measured against the log's, its gap grows."""
    newest = raw.agg(F.max("extracted_at").alias("newest"))
    gap = (F.unix_micros("newest") - F.unix_micros("last_start_time")) / F.lit(3_600_000_000.0)
    latest = (raw.groupBy("subject_id", "data_type")
              .agg(F.max("start_time").alias("last_start_time"),
                   F.max("extracted_at").alias("last_extracted_at"),
                   F.count(F.lit(1)).alias("rows")))
    return latest.join(F.broadcast(newest)).select(
        "subject_id", "data_type", "last_start_time", "last_extracted_at",
        gap.alias("hours_behind"), "rows")


def daily_report_history(raw: DataFrame) -> DataFrame:
    """Every figure the daily report ever had, with the time from which and until which it was known.

    A person's day and metric gets a figure with each extraction that brought rows of it. Versions
    of measurements are first added up by the two extractions that brought and replaced them, so
    only these few sums per day, not the measurements, are repeated for the figures they are part of."""
    cell = ("subject_id", "date", "data_type")
    versions = latest_per_key(spread(raw, *KEY), (*KEY, "extracted_at"))
    replaced = F.lead("extracted_at").over(W.partitionBy(*KEY).orderBy("extracted_at"))
    sums = day_partials(versions.withColumn("replaced_at", replaced)
                        .withColumn("duration_hours", duration_hours("start_time", "end_time")), by=("extracted_at", "replaced_at"))
    moments = F.collect_set("extracted_at").over(W.partitionBy(*cell))
    valid = F.filter("moments", lambda m: (m >= F.col("extracted_at")) & (F.col("replaced_at").isNull() | (m < F.col("replaced_at"))))
    figures = (sums.withColumn("moments", moments).withColumn("known_from", F.explode(valid)).groupBy(*cell, "known_from")
               .agg(*[F.sum(c).alias(c) for c in ("value_sum", "value_count", "hours_sum", "rows")]))
    until = F.lead("known_from").over(W.partitionBy(*cell).orderBy("known_from"))
    return figures.select(*cell, "known_from", until.alias("known_until"), F.col("rows").alias("measurements"), day_value().alias("metric_value"))
