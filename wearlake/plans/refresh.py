"""Refresh jobs: backfill, late-data sweep, full refresh and the daily run.

A refresh restages the raw rows that start in a window and replaces exactly the
staged rows in that window. The reports are then recomputed from the stored
staged table: whole UTC days for the daily and sleep-stage reports and whole
Monday weeks for the weekly report, so a midweek or sub-day refresh never leaves
a partial period beside an old one. Repeating a refresh changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlake.functions.time import Window, as_utc, utc_date
from wearlake.operators import checks, reports
from wearlake.operators.ingest import ingest
from wearlake.operators.staging import stage
from wearlake.plans.layout import RAW_PART, STAGED_PART, Warehouse, staged_partition
from wearlake.sources import schemas, sinks

STAGED_CLUSTER = ("data_type", "subject_id", "start_time")
#: Columns that tell responses apart, also those without an id.
RESPONSE_KEY = ("response_id", "subject_id", "data_type", "data_source_id", "dataset_id", "fetched_at")


def restage(spark: SparkSession, wh: Warehouse, window: Window,
            data_types: Sequence[str] | None = None, as_of: dt.datetime | None = None) -> None:
    """Replace the staged rows of `window` (and of the listed metrics only, when
    given) with a fresh staging of the raw rows known by `as_of`."""
    days = window.days()
    fresh = staged_partition(stage(wh.read_raw(spark, days), window, data_types, as_of))
    if data_types is None and window.whole_days() == window:
        # The window covers its partitions entirely: nothing old survives, so the
        # old partitions are not read at all.
        keep = None
    else:
        keep = ~window.contains("start_time")
        if data_types is not None:
            keep = keep | ~F.col("data_type").isin(list(data_types))
    sinks.replace_partitions(spark, wh.staged, fresh, schemas.STAGED, STAGED_PART, days, keep,
                             STAGED_CLUSTER)


REPORTS = ("daily", "weekly", "sleep_stages")


def refresh_reports(spark: SparkSession, wh: Warehouse, window: Window,
                    tables: Sequence[str] = REPORTS) -> None:
    """Recompute the report periods a window touches from the stored staged table."""
    refresh_report_days(spark, wh, window.days(), tables)


def _write_together(spark: SparkSession, tasks, written: Sequence[sinks.Write] = ()) -> None:
    """Write independent tables from concurrent threads so their stages share the executors, then
    make all of them current in one step, with what is `written` already; the first failure is
    raised and changes nothing."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        sinks.commit(spark, *written, *[future.result() for future in [pool.submit(t) for t in tasks]])


def refresh_report_days(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date],
                        tables: Sequence[str] = REPORTS, written: Sequence[sinks.Write] = (),
                        staged: Callable[[Sequence[dt.date]], DataFrame] | None = None) -> None:
    """Recompute the given days, and the whole weeks holding them, from staging.

    The three reports read the same staged partitions and write different
    tables, so they are written as concurrent jobs. Writes that are to take effect together with
    them are `written`; `staged` then reads the staged rows of some days as they will be."""
    days = sorted(set(days))
    if not days:
        sinks.commit(spark, *written)
        return
    staged = staged or (lambda some: wh.read_staged(spark, some))
    staged_days = staged(days)
    tasks = []
    if "daily" in tables:
        tasks.append(lambda: sinks.write_partitions(
            spark, wh.daily, reports.daily_metrics(staged_days), schemas.DAILY, "date", days,
            None, ("data_type", "subject_id")))
    if "sleep_stages" in tables:
        tasks.append(lambda: sinks.write_partitions(
            spark, wh.sleep_stages, reports.sleep_stage_hours(staged_days), schemas.SLEEP_STAGES,
            "date", days, None, ("subject_id",)))
    if "weekly" in tables:
        weeks = sorted({d - dt.timedelta(days=d.weekday()) for d in days})
        week_days = [w + dt.timedelta(days=i) for w in weeks for i in range(7)]
        weekly = reports.weekly_metrics(staged(week_days))
        tasks.append(lambda: sinks.write_partitions(
            spark, wh.weekly, weekly, schemas.WEEKLY, "week_start", weeks, None,
            ("data_type", "subject_id")))
    _write_together(spark, tasks, written)


def refresh_long_term(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date]) -> None:
    """Bring the monthly and yearly report up to date with the given days of staging.

    Only those days' measurements are read. Their sums are stored, and the months and years
    touched are added up from stored sums."""
    days = sorted(set(days))
    if not days:
        return
    fresh = reports.day_partials(wh.read_staged(spark, days))
    sinks.replace_partitions(spark, wh.day_sums, fresh, schemas.DAY_SUMS, "date", days, None, ("data_type", "subject_id"))
    starts = sorted({d.replace(day=1) for d in days} | {d.replace(month=1, day=1) for d in days})
    in_year = reduce(Column.__or__, [F.col("date").between(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in sorted({d.year for d in days})])
    sums = sinks.read_current(spark, wh.day_sums, schemas.DAY_SUMS, "date").where(in_year)
    touched = reports.period_metrics(sums).where(F.col("period_start").isin(starts))
    sinks.replace_partitions(spark, wh.long_term, touched, schemas.LONG_TERM, "period_start", starts, None, ("data_type", "subject_id"))


def rebuild_reports(spark: SparkSession, wh: Warehouse) -> None:
    """Rewrite every report from the whole staged table."""
    staged = wh.read_staged(spark)
    _write_together(spark, [
        lambda: sinks.write_all(reports.daily_metrics(staged), wh.daily, "date",
                                  ("data_type", "subject_id")),
        lambda: sinks.write_all(reports.sleep_stage_hours(staged), wh.sleep_stages, "date",
                                  ("subject_id",)),
        lambda: sinks.write_all(reports.weekly_metrics(staged), wh.weekly, "week_start",
                                  ("data_type", "subject_id")),
    ])


def record_checks(spark: SparkSession, wh: Warehouse, run_label: str,
                  days: Sequence[dt.date] | None, weeks: Sequence[dt.date] | None,
                  tables: Sequence[str] = ("staged", "daily", "weekly")) -> None:
    """Run the staged and report checks over the refreshed partitions (all when
    None) and append the results to the warehouse's check log.

    Keys include start_time, so duplicates can only meet inside one day
    partition: checking the rewritten partitions covers the whole table."""
    parts = []
    if "staged" in tables:
        staged = wh.read_staged(spark, days)
        parts.append(checks.staging_checks(staged).select(F.lit("staged").alias("table_name"), "*"))
    if "daily" in tables:
        daily = wh.read_daily(spark)
        if days is not None:
            daily = daily.where(F.col("date").isin(list(days)))
        parts.append(checks.report_checks(daily, ("subject_id", "date", "data_type"))
                     .select(F.lit("daily").alias("table_name"), "*",
                             F.lit(None).cast("string").alias("column_name")))
    if "weekly" in tables:
        weekly = wh.read_weekly(spark)
        if weeks is not None:
            weekly = weekly.where(F.col("week_start").isin(list(weeks)))
        parts.append(checks.report_checks(weekly, ("subject_id", "week_start", "data_type"))
                     .select(F.lit("weekly").alias("table_name"), "*",
                             F.lit(None).cast("string").alias("column_name")))
    if not parts:
        return
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    store_check_results(results.select(*schemas.columns(schemas.CHECK_RESULTS)), wh, run_label)


def day_windows(days: Sequence[dt.date]) -> list[Window]:
    """Runs of consecutive days as half-open windows."""
    out: list[Window] = []
    for d in sorted(set(days)):
        if out and out[-1].end.date() == d:
            out[-1] = Window.of(out[-1].start, d + dt.timedelta(days=1))
        else:
            out.append(Window.of(d, d + dt.timedelta(days=1)))
    return out


def restage_days(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date]) -> None:
    """Restage whole UTC days from every raw row; the days need not be contiguous."""
    days = sorted(set(days))
    if not days:
        return
    cond = None
    for w in day_windows(days):
        cond = w.contains("start_time") if cond is None else (cond | w.contains("start_time"))
    fresh = staged_partition(stage(wh.read_raw(spark, days).where(cond)))
    sinks.replace_partitions(spark, wh.staged, fresh, schemas.STAGED, STAGED_PART, days, None,
                             STAGED_CLUSTER)


def _same_group(left: DataFrame, right: DataFrame):
    """Null-safe match on person and UTC start day."""
    return (left["subject_id"].eqNullSafe(right["subject_id"])
            & (left[STAGED_PART] == right[STAGED_PART]))


def restage_groups(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date],
                   touched: DataFrame, arrived: DataFrame | None = None) -> None:
    """Restage only the (subject_id, start_date) groups in `touched`, all within
    `days`, from every raw row; other people's staged rows of those days stay.

    A person's staged rows of a day depend only on that person's raw rows of
    that day, so on a current staged table this equals restage_days while
    shuffling only the touched groups. The day partitions are still rewritten.

    With `arrived`, the raw log is not read: a staged row still holds its value,
    end and extraction time, so the staged rows staged again together with the
    newly arrived raw rows give the same table."""
    days = sorted(set(days))
    if not days:
        return
    keys = touched.select("subject_id", STAGED_PART).distinct()
    cond = None
    for w in day_windows(days):
        cond = w.contains("start_time") if cond is None else (cond | w.contains("start_time"))
    if arrived is None:
        source = wh.read_raw(spark, days)
    else:
        names = schemas.columns(schemas.RAW)
        source = wh.read_staged(spark, days).select(*names).unionByName(arrived.select(*names))
    raw = staged_partition(source.where(cond))
    picked = raw.join(keys, _same_group(raw, keys), "left_semi").drop(STAGED_PART)
    fresh = staged_partition(stage(picked))
    sinks.replace_partitions(
        spark, wh.staged, fresh, schemas.STAGED, STAGED_PART, days, None, STAGED_CLUSTER,
        existing=lambda old: old.join(keys, _same_group(old, keys), "left_anti"))


def refresh(spark: SparkSession, wh: Warehouse, window: Window,
            data_types: Sequence[str] | None = None, as_of: dt.datetime | None = None,
            run_label: str = "refresh", run_checks: bool = True,
            report_tables: Sequence[str] = REPORTS) -> None:
    """Backfill a window: restage it, refresh the periods it touches, record checks.

    Repeating it with the same window leaves every table unchanged."""
    restage(spark, wh, window, data_types, as_of)
    refresh_reports(spark, wh, window, report_tables)
    if run_checks:
        checked = ("staged",) + tuple(t for t in report_tables if t in ("daily", "weekly"))
        record_checks(spark, wh, run_label, window.days(), window.weeks(), checked)


def sweep(spark: SparkSession, wh: Warehouse, as_of, days: int = 3,
          run_label: str = "sweep", data_types: Sequence[str] | None = None) -> Window:
    """Late-data sweep: refresh the trailing `days` days before `as_of`, so late
    and corrected measurements replace what earlier runs staged; only those of
    the listed metrics when given."""
    window = Window.trailing(as_of, days)
    refresh(spark, wh, window, data_types, run_label=run_label)
    return window


def full_refresh(spark: SparkSession, wh: Warehouse, window: Window | None,
                 data_types: Sequence[str] | None = None, as_of: dt.datetime | None = None,
                 run_label: str = "full_refresh") -> None:
    """Discard the staged table and reports and rebuild them from one window
    (None: from every raw row). The raw log is never touched."""
    raw = wh.read_raw(spark, None if window is None else window.days())
    fresh = staged_partition(stage(raw, window, data_types, as_of))
    sinks.replace_all(fresh, wh.staged, STAGED_PART, STAGED_CLUSTER)
    rebuild_reports(spark, wh)
    record_checks(spark, wh, run_label, None, None)


def _write_ingested(wh: Warehouse, responses: DataFrame, run_time) -> sinks.Write:
    rows = ingest(responses, as_utc(run_time))
    return sinks.write_more(rows.withColumn(RAW_PART, utc_date("start_time")), wh.raw, RAW_PART, ("data_type", "subject_id"))


def ingest_responses(spark: SparkSession, wh: Warehouse, responses: DataFrame, run_time) -> None:
    """Append the points of the responses to the raw log, tagged with the run time."""
    sinks.commit(spark, _write_ingested(wh, responses, run_time))


def ingest_new(spark: SparkSession, wh: Warehouse, responses: DataFrame, run_time,
               data_types: Sequence[str] | None = None, since=None) -> None:
    """Ingest the responses fetched before the run time, of the listed metrics only when given.

    Unless `since` says otherwise, responses that earlier runs ingested are left out: the warehouse
    keeps the identity of each, so one that lands late is still taken. Rows and identities take
    effect in one step, so a run that stops and is repeated loads nothing twice."""
    responses = responses.where(F.col("fetched_at") < F.lit(as_utc(run_time)))
    if data_types is not None:
        responses = responses.where(F.col("data_type").isin(list(data_types)))
    identity = schemas.T.StructType([responses.schema[c] for c in RESPONSE_KEY])
    if since is not None:
        responses = responses.where(F.col("fetched_at") >= F.lit(as_utc(since)))
    else:
        taken = sinks.read_current(spark, wh.ingested, identity, None)
        same = [responses[c].eqNullSafe(taken[c]) for c in RESPONSE_KEY]
        responses = responses.join(taken, same, "left_anti")
    sinks.commit(spark, _write_ingested(wh, responses, run_time),
                 sinks.write_more(responses.select(*RESPONSE_KEY), wh.ingested, None))


def daily_run(spark: SparkSession, wh: Warehouse, responses: DataFrame, day,
              run_time, since=None, data_types: Sequence[str] | None = None) -> Window:
    """Scheduled run: ingest newly landed responses, then refresh the given day,
    both for the listed metrics only when given."""
    ingest_new(spark, wh, responses, run_time, data_types, since)
    d = as_utc(day)
    window = Window.of(d, d + dt.timedelta(days=1))
    refresh(spark, wh, window, data_types, run_label=f"daily {window.start.date().isoformat()}")
    return window


def sweeping_run(spark: SparkSession, wh: Warehouse, responses: DataFrame, run_time,
                 data_types: Sequence[str] | None = None, days: int = 14) -> Window:
    """Scheduled run for metrics that arrive late: ingest newly landed responses, then refresh
    the `days` days before the day of the run. Metrics that are not listed stay as they are."""
    ingest_new(spark, wh, responses, run_time, data_types)
    return sweep(spark, wh, as_utc(run_time).date(), days, f"run {as_utc(run_time).isoformat()}", data_types)


def quarantine(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Set aside raw rows that break the staged table's checks.

    Rows with a reason are appended to the warehouse's quarantine table (by UTC
    start day); returns this run's count of quarantined rows per reason. Staging then
    reads `valid_rows` of the raw log."""
    flagged = checks.with_quarantine_reason(raw)
    bad = flagged.where(F.col("quarantine_reason").isNotNull())
    sinks.append(bad.withColumn(RAW_PART, utc_date("start_time")), wh.quarantine, RAW_PART,
                 ("quarantine_reason", "data_type"))
    return bad.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rows"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with no quarantine reason."""
    return raw.where(checks.quarantine_reason().isNull())


def store_check_results(results: DataFrame, wh: Warehouse, run_label: str) -> None:
    """Append check results to the warehouse's check log with the run's label."""
    (results.withColumn("run_label", F.lit(run_label))
     .withColumn("checked_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(wh.checks))


def import_raw(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> None:
    """Append an existing raw log to the warehouse's raw table, laid out by UTC
    start day, so later refreshes read only the days they cover.

    A log written in load order spans all start times in every row group, so
    without this layout each refresh would scan all of it."""
    rows = schemas.conform(raw, schemas.RAW).withColumn(RAW_PART, utc_date("start_time"))
    sinks.append(rows, wh.raw, RAW_PART, ("data_type", "subject_id"))
