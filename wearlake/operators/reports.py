"""Daily, weekly and sleep-stage reports over the staged table.

A row belongs wholly to the UTC day its interval starts on. Heart rate is a
mean of samples, sleep is hours of segments, any other metric is a total. The
weekly report uses Monday weeks: heart rate is the mean over all the week's
samples (not a mean of daily means) and sleep is hours per day with sleep data.

Both reports come from one per-day partial aggregate, so the weekly rollup is a
second, tiny aggregation over day rows rather than a distinct count over the
staged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlake.functions.measures import SLEEP, metric_value
from wearlake.functions.time import local_date, utc_date, week_start, zone_names


def day_partials(staged: DataFrame, date: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per subject, day (UTC unless `date` says otherwise) and metric: value sum and count, hour sum and row count.

    `by` names further columns to keep apart."""
    return (staged
            .groupBy("subject_id", (utc_date("start_time") if date is None else date).alias("date"), "data_type", *by)
            .agg(F.sum("value").alias("value_sum"),
                 F.count("value").alias("value_count"),
                 F.sum("duration_hours").alias("hours_sum"),
                 F.count(F.lit(1)).alias("rows")))


def day_value() -> Column:
    """The daily report's figure from the sums of day_partials."""
    mean = F.try_divide(F.col("value_sum"), F.col("value_count").cast("double"))
    return metric_value("data_type", mean, F.col("value_sum"), F.col("hours_sum"))


def daily_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select("subject_id", "date", "data_type", day_value().alias("metric_value"))


def weekly_from_partials(partials: DataFrame) -> DataFrame:
    weeks = (partials
             .groupBy("subject_id", week_start("date").alias("week_start"), "data_type")
             .agg(F.sum("value_sum").alias("value_sum"),
                  F.sum("value_count").alias("value_count"),
                  F.sum("hours_sum").alias("hours_sum"),
                  F.count(F.lit(1)).alias("days")))
    mean = F.try_divide(F.col("value_sum"), F.col("value_count").cast("double"))
    per_day = F.try_divide(F.col("hours_sum"), F.col("days").cast("double"))
    return weeks.select(
        "subject_id", "week_start", "data_type",
        metric_value("data_type", mean, F.col("value_sum"), per_day).alias("metric_value"))


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Daily report: subject_id, date, data_type, metric_value."""
    return daily_from_partials(day_partials(staged))


def local_daily_metrics(staged: DataFrame, subjects: DataFrame) -> DataFrame:
    """Daily report by each person's own calendar day.

    The zone is the person's `time_zone` if the time zone database has exactly that name, with a
    slash in it; all others count as UTC: missing and misspelt ones, abbreviations, offsets and
    people who are not listed."""
    known = F.col("time_zone").isin(zone_names(staged.sparkSession))
    zones = subjects.where(known).select("subject_id", "time_zone")
    rows = staged.join(zones, "subject_id", "left")
    return daily_from_partials(day_partials(rows, local_date("start_time", F.coalesce("time_zone", F.lit("UTC")))))


def period_metrics(day_sums: DataFrame) -> DataFrame:
    """Monthly and yearly report from the sums per person, day and metric.

    Per period: days with data, the metric over all of them (heart rate the mean of all samples,
    sleep hours a day, else the total), and its least and greatest value of a single day."""
    rows = day_sums.withColumn("day_value", day_value())
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("month", "year")]))
    sums = (rows.withColumn("p", starts).groupBy("subject_id", "data_type", "p.period", "p.period_start")
            .agg(F.count(F.lit(1)).alias("days"), F.min("day_value").alias("lowest_day"), F.max("day_value").alias("highest_day"),
                 *[F.sum(c).alias(c) for c in ("value_sum", "value_count", "hours_sum")]))
    mean = F.try_divide(F.col("value_sum"), F.col("value_count").cast("double"))
    value = metric_value("data_type", mean, F.col("value_sum"), F.col("hours_sum") / F.col("days"))
    return sums.select("subject_id", "data_type", "period", "period_start", "days", value.alias("metric_value"),
                       "lowest_day", "highest_day")


def weekly_metrics(staged: DataFrame) -> DataFrame:
    """Weekly report: subject_id, week_start, data_type, metric_value."""
    return weekly_from_partials(day_partials(staged))


def sleep_stage_hours(staged: DataFrame) -> DataFrame:
    """Hours per subject, UTC day and sleep stage; unknown codes form the NULL stage."""
    return (staged.where(F.col("data_type") == F.lit(SLEEP))
            .groupBy("subject_id", utc_date("start_time").alias("date"), "sleep_stage")
            .agg(F.sum("duration_hours").alias("duration_hours")))


def combined_reports(daily: DataFrame, weekly: DataFrame, stages: DataFrame) -> DataFrame:
    """The three reports in one long table: report, subject_id, period, label, value."""
    return (daily.select(F.lit("daily").alias("report"), "subject_id",
                         F.col("date").alias("period"), F.col("data_type").alias("label"),
                         F.col("metric_value").alias("value"))
            .unionByName(weekly.select(F.lit("weekly").alias("report"), "subject_id",
                                       F.col("week_start").alias("period"),
                                       F.col("data_type").alias("label"),
                                       F.col("metric_value").alias("value")))
            .unionByName(stages.select(F.lit("sleep_stages").alias("report"), "subject_id",
                                       F.col("date").alias("period"),
                                       F.col("sleep_stage").alias("label"),
                                       F.col("duration_hours").alias("value"))))
