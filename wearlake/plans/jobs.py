"""Runnable jobs over a data folder, one per named query.

Each job takes a SparkSession and a folder holding the landed tables as
`<table>.parquet` (fitness_raw, dataset_responses, source_catalogs, subjects,
refresh_runs) and returns a DataFrame. Keyword arguments carry the job's
parameters; their defaults are example settings inside the measurement period.

Jobs that maintain tables build a new warehouse in the shared checkpoint folder
(spark.checkpoint.dir), run the refreshes there and return the stored result
read back; the landed tables are only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlake.functions.measures import HEART_RATE, SLEEP, STEPS
from wearlake.functions.time import Window, as_utc
from wearlake.operators import audits, checks, diagnostics, insights, reports
from wearlake.operators.ingest import ingest, without_deleted
from wearlake.operators.staging import KEY, in_window, spread, stage
from wearlake.plans import maintenance, replay
from wearlake.plans import refresh as rf
from wearlake.plans.layout import STAGED_PART, Warehouse, staged_partition
from wearlake.session import configure, scratch_dir
from wearlake.sources import schemas, sinks
from wearlake.sources.tables import (read_catalogs, read_raw, read_responses, read_runs,
                                     read_subjects, read_table, table_path)
from wearlake.sources.versions import current

US = dt.timedelta(microseconds=1)


def _before(ts) -> dt.datetime:
    """Inclusive bound equal to `extracted_at < ts` at microsecond precision."""
    return as_utc(ts) - US


def warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new, empty warehouse whose raw log starts as the folder's fitness_raw."""
    configure(spark)
    return Warehouse(scratch_dir(spark, name), (table_path(data_dir, "fitness_raw"),))


def _staged_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of every raw row of the folder."""
    configure(spark)
    return stage(spread(read_raw(spark, data_dir), *KEY))


def _daily_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report over every raw row of the folder."""
    return reports.daily_metrics(_staged_all(spark, data_dir))


# --- staging and reports ------------------------------------------------------------------

def stage_window(spark: SparkSession, data_dir: str,
                 window: Window = Window.of("2026-02-02", "2026-03-02")) -> DataFrame:
    """Refresh the staged table for one window into an empty table, with checks."""
    wh = warehouse(spark, data_dir, "stage-window")
    rf.restage(spark, wh, window)
    rf.record_checks(spark, wh, "stage_window", window.days(), [], tables=("staged",))
    return wh.read_staged(spark)


def daily_report(spark: SparkSession, data_dir: str,
                 window: Window = Window.of("2026-02-04", "2026-03-04")) -> DataFrame:
    """Daily report after refreshing a window on empty tables."""
    wh = warehouse(spark, data_dir, "daily-report")
    rf.refresh(spark, wh, window, run_label="daily_report", report_tables=("daily",))
    return wh.read_daily(spark)


def weekly_report(spark: SparkSession, data_dir: str,
                  window: Window = Window.of("2026-02-04", "2026-03-04")) -> DataFrame:
    """Weekly report after refreshing a window on empty tables."""
    wh = warehouse(spark, data_dir, "weekly-report")
    rf.refresh(spark, wh, window, run_label="weekly_report", report_tables=("weekly",))
    return wh.read_weekly(spark)


def sleep_stage_report(spark: SparkSession, data_dir: str,
                       window: Window = Window.of("2026-02-04", "2026-03-04")) -> DataFrame:
    """Sleep-stage hours after refreshing a window on empty tables."""
    wh = warehouse(spark, data_dir, "sleep-stage-report")
    rf.refresh(spark, wh, window, run_label="sleep_stage_report",
               report_tables=("sleep_stages",), run_checks=False)
    return wh.read_sleep_stages(spark)


def backfill_refresh(spark: SparkSession, data_dir: str,
                     window: Window = Window.of("2026-01-28", "2026-02-25")) -> DataFrame:
    """Backfill a range on empty tables; all three reports in one long table."""
    wh = warehouse(spark, data_dir, "backfill")
    rf.refresh(spark, wh, window, run_label="backfill")
    return reports.combined_reports(wh.read_daily(spark), wh.read_weekly(spark),
                                    wh.read_sleep_stages(spark))


def late_data_sweep(spark: SparkSession, data_dir: str,
                    prior: Window = Window.of("2026-03-01", "2026-03-18"),
                    prior_known_before=as_utc("2026-03-17T12:00:00"),
                    as_of=as_utc("2026-03-18"), days: int = 3) -> DataFrame:
    """Stage a range as known earlier, then sweep the last `days` days."""
    wh = warehouse(spark, data_dir, "late-sweep")
    rf.refresh(spark, wh, prior, as_of=_before(prior_known_before), run_label="prior")
    rf.sweep(spark, wh, as_of, days)
    return wh.read_staged(spark)


def full_refresh_rebuild(spark: SparkSession, data_dir: str,
                         window: Window = Window.of("2026-03-01", "2026-03-29")) -> DataFrame:
    """Build everything over all data, then fully refresh from one window."""
    wh = warehouse(spark, data_dir, "full-refresh")
    rf.full_refresh(spark, wh, None, run_label="initial")
    rf.full_refresh(spark, wh, window, run_label="full_refresh")
    return wh.read_weekly(spark)


def daily_run(spark: SparkSession, data_dir: str, day=as_utc("2026-03-10"),
              run_time=as_utc("2026-03-11T06:00:00")) -> DataFrame:
    """Ingest responses landed before the run time, then restage the day."""
    wh = warehouse(spark, data_dir, "daily-run")
    window = rf.daily_run(spark, wh, read_responses(spark, data_dir), day, run_time)
    return wh.read_staged(spark, window.days())


def midweek_refresh(spark: SparkSession, data_dir: str,
                    prior: Window = Window.of("2026-02-02", "2026-02-09"),
                    prior_known_before=as_utc("2026-02-06"),
                    window: Window = Window.of("2026-02-05", "2026-02-06")) -> DataFrame:
    """Refresh one midweek day; the whole week's report row is recomputed."""
    wh = warehouse(spark, data_dir, "midweek")
    rf.refresh(spark, wh, prior, as_of=_before(prior_known_before), run_label="prior")
    rf.refresh(spark, wh, window, run_label="midweek")
    weeks = window.weeks()
    return wh.read_weekly(spark).where(F.col("week_start").isin(weeks))


def day_by_day_backfill(spark: SparkSession, data_dir: str, first=as_utc("2026-02-04"),
                        days: int = 7) -> DataFrame:
    """Refresh consecutive days one at a time; returns the final weekly report.

    The days' raw rows are laid out by day first, so that each refresh reads only its own."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "day-by-day"))
    start = as_utc(first)
    rf.import_raw(spark, wh, in_window(read_raw(spark, data_dir), Window(start, start + dt.timedelta(days=days))))
    for i in range(days):
        day = Window.of(start + dt.timedelta(days=i), start + dt.timedelta(days=i + 1))
        rf.refresh(spark, wh, day, run_label=f"day {day.start.date().isoformat()}")
    return wh.read_weekly(spark)


def partial_day_refresh(spark: SparkSession, data_dir: str,
                        day: Window = Window.of("2026-02-10", "2026-02-11"),
                        prior_known_before=as_utc("2026-02-12"),
                        window: Window = Window.of("2026-02-10T08:15:00", "2026-02-10T10:00:00")
                        ) -> DataFrame:
    """Refresh a sub-day window inside an existing day partition."""
    wh = warehouse(spark, data_dir, "partial-day")
    rf.restage(spark, wh, day, as_of=_before(prior_known_before))
    rf.restage(spark, wh, window)
    return wh.read_staged(spark, day.days())


def metric_subset_refresh(spark: SparkSession, data_dir: str,
                          window: Window = Window.of("2026-02-02", "2026-02-09"),
                          prior_known_before=as_utc("2026-02-05"),
                          data_types: Sequence[str] = (HEART_RATE, SLEEP)) -> DataFrame:
    """Refresh a window for chosen metrics only."""
    wh = warehouse(spark, data_dir, "metric-subset")
    rf.restage(spark, wh, window, as_of=_before(prior_known_before))
    rf.restage(spark, wh, window, data_types=list(data_types))
    return wh.read_staged(spark, window.days()).where(window.contains("start_time"))


def replay_refresh_runs(spark: SparkSession, data_dir: str, batch_size: int = 40) -> DataFrame:
    """Apply the logged refresh runs in order to an empty staged table."""
    wh = warehouse(spark, data_dir, "replay")
    replay.replay_runs(spark, wh, read_runs(spark, data_dir), batch_size)
    return wh.read_staged(spark)


def staged_as_of(spark: SparkSession, data_dir: str, as_of=as_utc("2026-02-20")) -> DataFrame:
    """The staged table as it stood at a past moment."""
    configure(spark)
    return stage(read_raw(spark, data_dir), as_of=as_of)


def _stage_before(spark: SparkSession, wh: Warehouse, split) -> tuple[DataFrame, list[dt.date]]:
    """Stage the rows extracted before `split`; returns the later raw rows and the days they start on."""
    raw = wh.read_raw(spark)
    split = F.lit(as_utc(split))
    sinks.replace_all(staged_partition(stage(raw.where(F.col("extracted_at") < split))), wh.staged, STAGED_PART, rf.STAGED_CLUSTER)
    later = staged_partition(raw.where(F.col("extracted_at") >= split))
    return later, [r[0] for r in later.select(STAGED_PART).distinct().collect()]


def _merge(spark: SparkSession, wh: Warehouse, later: DataFrame, days: Sequence[dt.date], keys: Sequence[str]) -> DataFrame:
    """Stage later rows in place of the staged rows that share their keys."""
    sinks.replace_partitions(
        spark, wh.staged, staged_partition(stage(later)), schemas.STAGED, STAGED_PART, days, keep=None,
        cluster_by=rf.STAGED_CLUSTER, existing=lambda old: old.join(later.select(*keys), list(keys), "left_anti"))
    return wh.read_staged(spark)


def upsert_staged(spark: SparkSession, data_dir: str, split=as_utc("2026-03-01")) -> DataFrame:
    """Stage rows extracted before `split`, then merge later rows in by key,
    rewriting only the day partitions that hold updated keys."""
    wh = warehouse(spark, data_dir, "upsert")
    return _merge(spark, wh, *_stage_before(spark, wh, split), KEY)


def delete_insert_days(spark: SparkSession, data_dir: str, split=as_utc("2026-03-01")) -> DataFrame:
    """Replace whole person-days of the staged table with the updates' rows."""
    wh = warehouse(spark, data_dir, "delete-insert")
    return _merge(spark, wh, *_stage_before(spark, wh, split), ("subject_id", STAGED_PART))


def backfill_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and metrics that the logged refresh runs left missing or outdated in the staged table."""
    configure(spark)
    return replay.backfill_worklist(spark, read_raw(spark, data_dir), read_runs(spark, data_dir))


# --- upkeep -------------------------------------------------------------------------------

def compact_raw_log(spark: SparkSession, data_dir: str, settled=as_utc("2026-03-15")) -> DataFrame:
    """The raw log after dropping repeats and the versions superseded by the moment `settled`."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "compact"))
    rf.import_raw(spark, wh, read_raw(spark, data_dir))
    maintenance.compact_raw_log(spark, wh, settled)
    return wh.read_raw(spark)


def erase_people(spark: SparkSession, data_dir: str,
                 people: Sequence[int] = (4100000000007, 4100000001003)) -> DataFrame:
    """Erase people from the landed tables, the raw log, staging and reports; rows removed and left per table."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "erase"))
    rf.import_raw(spark, wh, read_raw(spark, data_dir))
    for name in ("dataset_responses", "source_catalogs", "subjects"):
        sinks.replace_all(read_table(spark, data_dir, name), wh.path(name), None)
    rf.full_refresh(spark, wh, None)
    return maintenance.erase_people(spark, wh, people)


def back_out_load(spark: SparkSession, data_dir: str, extracted=Window.of("2026-03-10", "2026-03-11")) -> DataFrame:
    """Withdraw one day's faulty extractions and correct staging and reports; the daily figures touched."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "back-out"))
    rf.import_raw(spark, wh, read_raw(spark, data_dir))
    rf.full_refresh(spark, wh, None)
    return maintenance.back_out_load(spark, wh, extracted)


# --- checks -------------------------------------------------------------------------------

def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the staged table over all raw rows, stored in a check log with
    the run and read back."""
    wh = warehouse(spark, data_dir, "staging-checks")
    results = checks.staging_checks(_staged_all(spark, data_dir))
    rf.store_check_results(results.select(F.lit("staged").alias("table_name"), "*"), wh,
                           "staging_checks")
    return (wh.read_checks(spark).where(F.col("run_label") == "staging_checks")
            .select("check_name", "column_name", "observed", "expected", "passed"))


def report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the daily and weekly reports over all raw rows."""
    partials = reports.day_partials(_staged_all(spark, data_dir))
    daily = reports.daily_from_partials(partials)
    weekly = reports.weekly_from_partials(partials)
    return (checks.report_checks(daily, ("subject_id", "date", "data_type"))
            .select(F.lit("daily").alias("table_name"), "*")
            .unionByName(checks.report_checks(weekly, ("subject_id", "week_start", "data_type"))
                         .select(F.lit("weekly").alias("table_name"), "*")))


def raw_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic checks on landed data: unique ids, positive values, accepted names."""
    configure(spark)
    resp = checks.run_checks(read_responses(spark, data_dir), [checks.unique("response_id")])
    raw = checks.run_checks(read_raw(spark, data_dir), [
        checks.positive("value"), checks.accepted_values("data_type", ["steps", "heart_rate", SLEEP])])
    return (resp.select(F.lit("dataset_responses").alias("table_name"), "*")
            .unionByName(raw.select(F.lit("fitness_raw").alias("table_name"), "*")))


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the first reason it breaks the staged checks, or NULL.

    The flagged rows are also written to a quarantine table and counted per
    reason (`wearlake.plans.refresh.quarantine`); staging keeps the valid rows."""
    wh = warehouse(spark, data_dir, "quarantine")
    raw = read_raw(spark, data_dir)
    rf.quarantine(spark, wh, raw).collect()
    return checks.with_quarantine_reason(raw)


# --- ingestion ----------------------------------------------------------------------------

def ingest_responses(spark: SparkSession, data_dir: str,
                     run_time=as_utc("2026-04-20T06:00:00")) -> DataFrame:
    """Flatten every landed response and append the rows to a new raw table."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "ingest"))
    rf.ingest_responses(spark, wh, read_responses(spark, data_dir), run_time)
    return wh.read_raw(spark)


#: Run times and the metrics each run covers.
METRIC_RUNS = (("2026-03-10T07:00:00", (STEPS, HEART_RATE, SLEEP)),
               ("2026-03-11T07:00:00", (HEART_RATE, SLEEP)), ("2026-03-12T07:00:00", (HEART_RATE, SLEEP)))


def incremental_metric_runs(spark: SparkSession, data_dir: str,
                            runs: Sequence[tuple[str, Sequence[str]]] = METRIC_RUNS, days: int = 14) -> DataFrame:
    """Consecutive scheduled runs on empty tables, each for its own metrics; returns the final staged table."""
    configure(spark)
    wh = Warehouse(scratch_dir(spark, "metric-runs"))
    for run_time, metrics in runs:
        rf.sweeping_run(spark, wh, read_responses(spark, data_dir), run_time, metrics, days)
    return wh.read_staged(spark)


def response_vs_raw_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed points against the raw log per person, metric and day."""
    configure(spark)
    landed = ingest(read_responses(spark, data_dir), as_utc("1970-01-01"))
    return audits.reconcile_landed(landed, read_raw(spark, data_dir))


def raw_month_slice(spark: SparkSession, data_dir: str,
                    data_types: Sequence[str] = (HEART_RATE, SLEEP),
                    months: Sequence[str] = ("2026-02", "2026-03")) -> DataFrame:
    """Raw rows of chosen metrics and calendar months."""
    configure(spark)
    return audits.month_slice(read_raw(spark, data_dir), data_types, months)


# --- diagnostics --------------------------------------------------------------------------

def point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, empty responses and points per person and metric, to spot sources that return nothing."""
    configure(spark)
    return diagnostics.point_counts(read_responses(spark, data_dir))


def last_point_per_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last point by list position beside the latest point by time, exposing unordered responses."""
    configure(spark)
    return diagnostics.last_point(read_responses(spark, data_dir))


def response_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: missing or empty lists, odd value lists, wrong value fields, points outside the requested range and unordered points."""
    configure(spark)
    return diagnostics.response_anomalies(read_responses(spark, data_dir))


def source_diagnostics(spark: SparkSession, data_dir: str, as_of=as_utc("2026-04-06"),
                       days: int = 14, term: str = HEART_RATE) -> DataFrame:
    """Per person: heart-rate streams in the latest listing, heart-rate points
    fetched in the trailing days and the last point fetched."""
    configure(spark)
    return diagnostics.source_diagnostics(read_catalogs(spark, data_dir),
                                          read_responses(spark, data_dir), as_of, days, term)


def stream_inventory(spark: SparkSession, data_dir: str, term: str = HEART_RATE) -> DataFrame:
    """Per person, every listed stream whose type name contains the term, with first and last listing time."""
    configure(spark)
    return diagnostics.stream_inventory(read_catalogs(spark, data_dir), term)


def request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset range ids and metric lists each logged refresh request must fetch."""
    configure(spark)
    return diagnostics.request_ranges(read_runs(spark, data_dir))


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged refresh requests with empty windows, unknown metric names or nothing to refresh."""
    configure(spark)
    return diagnostics.validate_requests(read_runs(spark, data_dir))


# --- audits -------------------------------------------------------------------------------

def sync_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the event each metric first arrives, to size late-data sweeps."""
    configure(spark)
    return audits.sync_lag_profile(read_raw(spark, data_dir))


def sweep_coverage(spark: SparkSession, data_dir: str,
                   lengths: Sequence[int] = audits.SWEEP_LENGTHS) -> DataFrame:
    """Measurements a daily run plus an N-day sweep would miss or leave stale, per metric and N."""
    configure(spark)
    return audits.sweep_coverage(read_raw(spark, data_dir), lengths)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extracted, changed and ambiguously tied measurements per person and metric."""
    configure(spark)
    return audits.correction_audit(read_raw(spark, data_dir))


def raw_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated raw rows per metric, as left by re-appended loads."""
    configure(spark)
    return audits.raw_duplicate_audit(read_raw(spark, data_dir))


def missing_metric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days inside each person's active span missing steps, heart rate or sleep."""
    configure(spark)
    return audits.missing_metric_days(read_raw(spark, data_dir))


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much late and corrected rows change daily figures against what was known the day after."""
    configure(spark)
    return audits.late_data_impact(read_raw(spark, data_dir))


def daily_active_subjects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people with data per UTC day and metric."""
    configure(spark)
    return audits.daily_active_subjects(read_raw(spark, data_dir))


def heart_rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile heart rate per person and day."""
    return audits.heart_rate_quantiles(_staged_all(spark, data_dir))


# --- dashboard tables ---------------------------------------------------------------------

def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, sleep hours and mean heart rate side by side per person and day."""
    return insights.daily_overview(_daily_all(spark, data_dir))


def trailing_month_overview(spark: SparkSession, data_dir: str, as_of=as_utc("2026-04-06"),
                            days: int = 30) -> DataFrame:
    """Dashboard feed of the trailing days: steps, sleep hours and mean heart rate."""
    configure(spark)
    window = Window.trailing(as_of, days)
    daily = reports.daily_metrics(stage(read_raw(spark, data_dir), window))
    return insights.daily_overview(daily)


def enrich_daily_with_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily overview with device, time zone and birth year from the person list."""
    overview = insights.daily_overview(_daily_all(spark, data_dir))
    return insights.enrich(overview, read_subjects(spark, data_dir))


def step_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily steps against the 10,000-step goal: fraction reached and whether it was met."""
    return insights.step_goal(_daily_all(spark, data_dir))


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and sedentary days per person against a 5,000-step threshold."""
    return insights.activity_days(_daily_all(spark, data_dir))


def goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days on which a person reached the step goal."""
    return insights.goal_streaks(_daily_all(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of each weekly metric per person."""
    return insights.weekly_trend(reports.weekly_metrics(_staged_all(spark, data_dir)))


def resting_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest non-zero heart rate and its trailing 7-day mean per person."""
    return insights.resting_heart_rate(_staged_all(spark, data_dir))


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per heart-rate zone by person and day."""
    return insights.heart_rate_zones(_staged_all(spark, data_dir))


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per sleep stage by person and day, one column per stage."""
    return insights.stage_timeline(reports.sleep_stage_hours(_staged_all(spark, data_dir)))


def stage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sleep stage's share of a person's sleep hours over the whole period."""
    return insights.stage_share(_staged_all(spark, data_dir))


def deep_rem_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep and REM hours per person and day and their ratio."""
    return insights.deep_rem_ratio(reports.sleep_stage_hours(_staged_all(spark, data_dir)))


def sleep_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each day's sleep-stage hours add up to the daily sleep total."""
    staged = _staged_all(spark, data_dir)
    return insights.sleep_total_reconcile(reports.daily_metrics(staged),
                                          reports.sleep_stage_hours(staged))


def heart_rate_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate samples per sleep stage of the segments they fall in: count and mean bpm."""
    return insights.heart_rate_by_stage(_staged_all(spark, data_dir))


def nightly_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each night's hours asleep beside the heart rate during it and the steps of the day before."""
    staged = _staged_all(spark, data_dir)
    nights = scratch_dir(spark, "nights")
    insights.sleep_sessions(staged).write.parquet(nights)
    return insights.nightly_recovery(staged, spark.read.parquet(nights))


def local_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report by each person's own calendar day instead of the UTC day."""
    return reports.local_daily_metrics(_staged_all(spark, data_dir), read_subjects(spark, data_dir))


def long_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and yearly report per person and metric, added up from stored sums per day."""
    wh = warehouse(spark, data_dir, "long-term")
    sinks.replace_all(staged_partition(_staged_all(spark, data_dir)), wh.staged, STAGED_PART, rf.STAGED_CLUSTER)
    rf.refresh_long_term(spark, wh, [dt.date.fromisoformat(d) for d in current(spark, wh.staged)])
    return wh.read_long_term(spark)


def overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping step intervals per person and day, which the reports add up twice."""
    return insights.overlap_audit(_staged_all(spark, data_dir))


def deduplicated_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily steps per person with overlapping step intervals counted once, beside
    the plain total that adds every row in full."""
    return insights.deduplicated_daily_steps(_staged_all(spark, data_dir))


def sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep segments grouped into sessions separated by gaps of more than an hour."""
    return insights.sleep_sessions(_staged_all(spark, data_dir))


def weekly_goal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal, active and total step days per person and Monday week."""
    return insights.weekly_goal_summary(_daily_all(spark, data_dir))


def sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest measurement and extraction per person and metric, and the hours it is behind the log."""
    configure(spark)
    return audits.sync_freshness(read_raw(spark, data_dir))


def sleep_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sleep session: time in bed, hours asleep, asleep share and wake-ups."""
    return insights.sleep_session_report(_staged_all(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which resting heart rate, sleep or steps left the person's range of the four weeks before."""
    return insights.unusual_days(_staged_all(spark, data_dir))


def daily_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure the daily report ever had, and from when to when."""
    configure(spark)
    return audits.daily_report_history(read_raw(spark, data_dir))


def fetch_plan(spark: SparkSession, data_dir: str, window=Window.of("2026-01-05", "2026-04-06"),
               as_of=as_utc("2026-04-06")) -> DataFrame:
    """Day ranges still to be requested per person and metric: never fetched, or fetched too early."""
    configure(spark)
    return diagnostics.fetch_plan(read_subjects(spark, data_dir), read_responses(spark, data_dir), window, as_of)


def honour_source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements rebuilt from the landed responses, without points since deleted at the source."""
    configure(spark)
    return without_deleted(read_responses(spark, data_dir)).select(
        "subject_id", "data_type", "start_time", "end_time", "value", "extracted_at")
