"""Dashboard tables derived from the staged table and the reports.

Per-person sequences over calendar rows (goal streaks, trailing means,
week-over-week change) are windows over at most one row per day or week of a
person. Sequences over measurement rows (sleep sessions, overlapping steps) are
windowed per person and UTC day, with prefix offsets from a per-day table, so
no task holds all of a heavy person's rows; the one genuinely sequential rule
runs per night.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlake.functions.measures import (ACTIVE_DAY_STEPS, ASLEEP_CODES, AWAKE_CODE, HEART_RATE,
                                         SLEEP, SLEEP_STAGES, STEP_GOAL, STEPS, UNKNOWN_STAGE)
from wearlake.functions.time import utc_date, week_start

METRIC_COLUMNS = ((STEPS, "steps"), (SLEEP, "sleep_hours"), (HEART_RATE, "mean_heart_rate"))


def daily_overview(daily: DataFrame) -> DataFrame:
    """Steps, sleep hours and mean heart rate side by side; a missing metric is NULL."""
    metrics = [m for m, _ in METRIC_COLUMNS]
    return (daily.where(F.col("data_type").isin(metrics))
            .groupBy("subject_id", "date")
            .agg(*[F.max(F.when(F.col("data_type") == F.lit(m), F.col("metric_value"))).alias(name)
                   for m, name in METRIC_COLUMNS]))


def enrich(overview: DataFrame, subjects: DataFrame) -> DataFrame:
    """Attach person attributes; people missing from the list keep their rows.

    No broadcast hint: the person list grows with the cohort, so adaptive
    execution picks a broadcast only when the runtime size allows it."""
    attrs = subjects.select("subject_id", "device_model", "time_zone", "birth_year")
    return overview.join(attrs, "subject_id", "left")


def step_goal(daily: DataFrame, goal: float = STEP_GOAL) -> DataFrame:
    """Daily steps against the goal: fraction reached and whether it was met (>=)."""
    steps = F.col("metric_value")
    return (daily.where(F.col("data_type") == F.lit(STEPS))
            .select("subject_id", "date", steps.alias("steps"),
                    (steps / F.lit(float(goal))).alias("goal_fraction"),
                    (steps >= F.lit(float(goal))).alias("goal_met")))


def activity_days(daily: DataFrame, threshold: float = ACTIVE_DAY_STEPS) -> DataFrame:
    """Active (steps >= threshold) and sedentary days per person."""
    steps = F.col("metric_value")
    return (daily.where(F.col("data_type") == F.lit(STEPS))
            .groupBy("subject_id")
            .agg(F.count_if(steps >= F.lit(float(threshold))).alias("active_days"),
                 F.count_if(steps < F.lit(float(threshold))).alias("sedentary_days")))


def goal_streaks(daily: DataFrame, goal: float = STEP_GOAL) -> DataFrame:
    """Maximal runs of consecutive goal days per person (gaps and islands)."""
    goal_days = (daily.where((F.col("data_type") == F.lit(STEPS))
                             & (F.col("metric_value") >= F.lit(float(goal))))
                 .select("subject_id", "date"))
    order = W.partitionBy("subject_id").orderBy("date")
    island = F.unix_date("date") - F.row_number().over(order)
    return (goal_days.withColumn("island", island)
            .groupBy("subject_id", "island")
            .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("island"))


def resting_heart_rate(staged: DataFrame, days: int = 7) -> DataFrame:
    """Daily lowest non-zero heart rate and its trailing mean over `days` days."""
    resting = (staged.where((F.col("data_type") == F.lit(HEART_RATE)) & (F.col("value") > 0))
               .groupBy("subject_id", utc_date("start_time").alias("date"))
               .agg(F.min("value").alias("resting_bpm")))
    trailing = (W.partitionBy("subject_id").orderBy(F.unix_date("date"))
                .rangeBetween(-(days - 1), 0))
    return resting.withColumn("trailing_7d_mean", F.avg("resting_bpm").over(trailing))


def unusual_days(staged: DataFrame, days: int = 28, least: int = 7) -> DataFrame:
    """Days on which resting heart rate, minutes asleep or in bed, or steps left the person's usual range.

    The range spans the figures of the `days` dates before; it takes `least` of them to judge a day.
    Dates without a figure are left out of the range, and a figure on its edge is usual."""
    value = F.when(~F.isnan("value"), F.col("value"))
    metric = F.col("data_type")
    minutes = F.sum(F.timestamp_diff("MINUTE", F.col("start_time"), F.col("end_time"))).cast("double")
    figure = (F.when(metric == HEART_RATE, F.min(F.when(value > 0, value))).when(metric == SLEEP, minutes)
              .when(metric == STEPS, F.sum(value)))
    daily = (staged.where(metric.isin(HEART_RATE, SLEEP, STEPS))
             .groupBy("subject_id", utc_date("start_time").alias("date"), "data_type").agg(figure.alias("value"))
             .where(F.col("value").isNotNull()))
    before = W.partitionBy("subject_id", "data_type").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    judged = daily.select("*", F.min("value").over(before).alias("usual_low"), F.max("value").over(before).alias("usual_high"),
                          F.count("value").over(before).alias("known"))
    direction = F.when(F.col("value") < F.col("usual_low"), "low").when(F.col("value") > F.col("usual_high"), "high")
    return (judged.where(F.col("known") >= least).drop("known").withColumn("direction", direction)
            .where(F.col("direction").isNotNull()))


def weekly_trend(weekly: DataFrame) -> DataFrame:
    """Each weekly value next to the same person's and metric's previous week."""
    order = W.partitionBy("subject_id", "data_type").orderBy("week_start")
    prev_week = F.lag("week_start").over(order)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("metric_value").over(order))
    return (weekly.select("subject_id", "data_type", "week_start", "metric_value",
                          prev.alias("previous_value"))
            .withColumn("change", F.col("metric_value") - F.col("previous_value")))


STAGE_COLUMNS = tuple(SLEEP_STAGES.values()) + (UNKNOWN_STAGE,)


def stage_timeline(stage_hours: DataFrame) -> DataFrame:
    """One column of hours per sleep stage by person and day (0 when absent)."""
    def hours(name):
        match = (F.col("sleep_stage").isNull() if name == UNKNOWN_STAGE
                 else F.col("sleep_stage") == F.lit(name))
        return F.coalesce(F.sum(F.when(match, F.col("duration_hours"))), F.lit(0.0)).alias(name)
    return stage_hours.groupBy("subject_id", "date").agg(*[hours(s) for s in STAGE_COLUMNS])


def stage_share(staged: DataFrame) -> DataFrame:
    """Each stage's hours over the whole period and its share of the person's total."""
    hours = (staged.where(F.col("data_type") == F.lit(SLEEP))
             .groupBy("subject_id", "sleep_stage")
             .agg(F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("hours")))
    total = F.sum("hours").over(W.partitionBy("subject_id"))
    return hours.withColumn("share", F.when(total != 0, F.col("hours") / total))


def deep_rem_ratio(stage_hours: DataFrame) -> DataFrame:
    """Deep and REM hours per person and day and their ratio (NULL without REM)."""
    def hours(name):
        return F.coalesce(F.sum(F.when(F.col("sleep_stage") == F.lit(name),
                                       F.col("duration_hours"))), F.lit(0.0))
    return (stage_hours.groupBy("subject_id", "date")
            .agg(hours("deep").alias("deep_hours"), hours("rem").alias("rem_hours"))
            .withColumn("ratio", F.when(F.col("rem_hours") != 0,
                                        F.col("deep_hours") / F.col("rem_hours"))))


def sleep_total_reconcile(daily: DataFrame, stage_hours: DataFrame) -> DataFrame:
    """Daily sleep totals against the sum of that day's stage hours."""
    sleep = (daily.where(F.col("data_type") == F.lit(SLEEP))
             .select("subject_id", "date", F.col("metric_value").alias("daily_sleep_hours")))
    sums = (stage_hours.groupBy("subject_id", "date")
            .agg(F.sum("duration_hours").alias("stage_hours_sum")))
    a, b = F.col("daily_sleep_hours"), F.col("stage_hours_sum")
    agree = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull()
        & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))))
    return (sleep.join(sums, ["subject_id", "date"], "left")
            .select("subject_id", "date", "daily_sleep_hours", "stage_hours_sum",
                    agree.alias("matches")))


#: Spans up to this length meet one or two buckets of it; each next width is GROWTH times as long.
SPAN_MICROS = 2 * 3_600_000_000
GROWTH = 16
WIDTHS = 8


def spans_at(points: DataFrame, spans: DataFrame) -> DataFrame:
    """Pairs each point with the spans of the same person that hold it, start <= at < end.

    Points have subject_id and `at`, spans subject_id, `span_start` and `span_end`; both keep their other
    columns. The range join is an equi-join on person and time bucket. A span goes to the one or two
    buckets it meets among those at least as wide as itself, so one with a wrong end centuries ahead costs
    no more than any other. Points look in one bucket for each width in use, which is counted first."""
    at = F.unix_micros("at")
    start, last = F.unix_micros("span_start"), F.unix_micros("span_end") - 1
    longer = [(last - start >= F.lit(SPAN_MICROS * GROWTH ** k)).cast("int") for k in range(WIDTHS - 1)]
    sized = spans.where(F.col("span_end") > F.col("span_start")).withColumn("width", sum(longer, F.lit(0)))
    used = [r.width for r in sized.select("width").distinct().collect()]  # WIDTHS at most

    def bucket(time: Column, width: int) -> Column:
        return F.call_function("div", time, F.lit(SPAN_MICROS * GROWTH ** width))

    met = F.coalesce(*[F.when(F.col("width") == w, F.sequence(bucket(start, w), bucket(last, w))) for w in range(WIDTHS)])
    places = F.array(*[F.struct(F.lit(w).alias("width"), bucket(at, w).alias("bucket")) for w in used or [0]])
    looking = points.select("*", F.inline(places))
    held = looking.join(sized.withColumn("bucket", F.explode(met)), ["subject_id", "width", "bucket"])
    return held.where((F.col("span_start") <= F.col("at")) & (F.col("at") < F.col("span_end"))).drop("width", "bucket")


def heart_rate_by_stage(staged: DataFrame) -> DataFrame:
    """Heart-rate samples per sleep stage: count and mean bpm.

    A sample belongs to every segment with start <= t < end."""
    segments = (staged.where(F.col("data_type") == F.lit(SLEEP))
                .select("subject_id", "sleep_stage", F.col("start_time").alias("span_start"), F.col("end_time").alias("span_end")))
    samples = (staged.where(F.col("data_type") == F.lit(HEART_RATE))
               .select("subject_id", F.col("start_time").alias("at"), "value"))
    return (spans_at(samples, segments).groupBy("subject_id", "sleep_stage")
            .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("value").alias("mean_bpm")))


def nightly_recovery(staged: DataFrame, nights: DataFrame) -> DataFrame:
    """Each night's sleep beside the heart rate during it and the steps of the 24 hours before.

    `nights` are sleep sessions. They start more than an hour apart and do not overlap, so a
    sample lies in one night and a step row before a few dozen at most."""
    night = nights.select("subject_id", F.col("session_start").alias("night_start"), F.col("session_end").alias("night_end"),
                          "asleep_hours")
    samples = (staged.where((F.col("data_type") == F.lit(HEART_RATE)) & (F.col("value") > 0))
               .select("subject_id", F.col("start_time").alias("at"), "value"))
    during = night.select("subject_id", "night_start", F.col("night_start").alias("span_start"), F.col("night_end").alias("span_end"))
    heart = (spans_at(samples, during).groupBy("subject_id", "night_start")
             .agg(F.min("value").alias("lowest_bpm"), F.avg("value").alias("mean_bpm")))
    steps = (staged.where(F.col("data_type") == F.lit(STEPS))
             .select("subject_id", F.col("start_time").alias("at"), "value"))
    day_before = night.select("subject_id", "night_start", (F.col("night_start") - F.expr("INTERVAL 24 HOURS")).alias("span_start"),
                              F.col("night_start").alias("span_end"))
    walked = spans_at(steps, day_before).groupBy("subject_id", "night_start").agg(F.sum("value").alias("steps_before"))
    return (night.join(heart, ["subject_id", "night_start"], "left").join(walked, ["subject_id", "night_start"], "left")
            .select("subject_id", "night_start", "night_end", "asleep_hours", "lowest_bpm", "mean_bpm", "steps_before"))


def _day_offsets(per_day: DataFrame, value: str, combine) -> DataFrame:
    """Per person and day, `combine` of `value` over the person's earlier days.

    The input has one row per person and day, so this window over a person is
    bounded by the calendar, not by how many rows a person has."""
    earlier = W.partitionBy("subject_id").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    return per_day.select("subject_id", "day", combine(value).over(earlier).alias(f"prior_{value}"))


def overlap_audit(staged: DataFrame) -> DataFrame:
    """Per person and day: step rows, overlapping pairs and overlapped rows.

    Pairs are counted, never emitted: for a row a, the later rows starting
    inside it number #(starts < a.end) - #(starts <= a.start). Both counts come
    from a running count over a merged stream of start and end events. The
    stream is windowed per person and UTC day (a heavy person spreads over
    many days) and each day adds the start count of the person's earlier days;
    likewise, a row is covered by an earlier row when the greatest end among
    earlier starts, within the day or on earlier days, lies after its start."""
    steps = (staged.where((F.col("data_type") == F.lit(STEPS)) & F.col("end_time").isNotNull())
             .select("subject_id", "start_time", "end_time"))
    # Ends sort before starts at equal times, so a start equal to an end is not inside.
    bounds = F.array(F.struct(F.col("start_time").alias("t"), F.lit(1).alias("kind")),
                     F.struct(F.col("end_time").alias("t"), F.lit(0).alias("kind")))
    events = (steps.select("subject_id", "start_time", "end_time", F.explode(bounds).alias("e"))
              .select("subject_id", "e.t", "e.kind", "start_time", "end_time")
              .withColumn("day", utc_date("t")))
    per_day = (events.groupBy("subject_id", "day")
               .agg(F.sum("kind").alias("starts"),
                    F.max(F.when(F.col("kind") == 1, F.col("end_time"))).alias("latest_end")))
    offsets = (_day_offsets(per_day, "starts", F.sum)
               .join(_day_offsets(per_day, "latest_end", F.max), ["subject_id", "day"]))
    order = W.partitionBy("subject_id", "day").orderBy("t", "kind", "start_time")
    local_starts = F.sum("kind").over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    local_end = F.max(F.when(F.col("kind") == 1, F.col("end_time"))).over(
        order.rowsBetween(W.unboundedPreceding, -1))
    counted = (events.select("*", local_starts.alias("local_starts"), local_end.alias("local_end"))
               .join(offsets, ["subject_id", "day"])
               .select("subject_id", "start_time", "end_time", "kind",
                       (F.col("local_starts") + F.coalesce("prior_starts", F.lit(0))).alias("starts"),
                       F.greatest("local_end", "prior_latest_end").alias("earlier_end")))
    per_row = (counted.groupBy("subject_id", "start_time", "end_time")
               .agg(F.max(F.when(F.col("kind") == 1, F.col("starts"))).alias("rank"),
                    F.max(F.when(F.col("kind") == 0, F.col("starts"))).alias("before_end"),
                    F.max(F.when(F.col("kind") == 1, F.col("earlier_end"))).alias("earlier_end")))
    later_inside = F.when(F.col("end_time") > F.col("start_time"),
                          F.greatest(F.col("before_end") - F.col("rank"), F.lit(0))).otherwise(0)
    covered = F.coalesce(F.col("earlier_end") > F.col("start_time"), F.lit(False))
    return (per_row.select("subject_id", utc_date("start_time").alias("date"),
                           later_inside.alias("pairs"), ((later_inside > 0) | covered).alias("hit"))
            .groupBy("subject_id", "date")
            .agg(F.count(F.lit(1)).alias("step_rows"),
                 F.sum("pairs").cast("long").alias("overlapping_pairs"),
                 F.count_if("hit").alias("overlapped_rows")))


def deduplicated_daily_steps(staged: DataFrame) -> DataFrame:
    """Per person and UTC start day: step rows, the plain step total (every row
    added in full, as in the daily report) and the total with overlapping
    intervals counted once.

    A row's steps are spread evenly over [start, end). Where k rows cover the
    same instant, each counts 1/k of its rate there, so overlapped time holds
    the mean rate of the rows covering it, once. A row keeps the share of its
    steps given by its time weighted by 1/k over its length, and that share
    stays on its start day like the plain total, so without overlaps the two
    totals are equal. Rows without a positive length count in full. Expects
    staged rows: one per person and start time.

    The weight G(t), the integral of 1/k up to t, is a running sum over start
    and end events. As in overlap_audit, events are windowed per person and
    UTC day, and each day adds what the person's earlier days carry (rows
    still open, accumulated weight, the covered gap since their last event),
    so no task holds all of a heavy person's rows and no pairs are formed."""
    steps = (staged.where(F.col("data_type") == F.lit(STEPS))
             .select("subject_id", "start_time", "end_time", "value"))
    is_span = F.coalesce(F.col("end_time") > F.col("start_time"), F.lit(False))
    bounds = F.array(F.struct(F.unix_micros("start_time").alias("t"), F.lit(1).alias("delta")),
                     F.struct(F.unix_micros("end_time").alias("t"), F.lit(-1).alias("delta")))
    events = (steps.where(is_span)
              .select("subject_id", "start_time", F.explode(bounds).alias("e"))
              .select("subject_id", "start_time", "e.t", "e.delta")
              .withColumn("day", utc_date(F.timestamp_micros("t"))))
    days = (events.groupBy("subject_id", "day")
            .agg(F.sum("delta").alias("day_delta"),
                 F.min("t").alias("first_t"), F.max("t").alias("last_t")))
    by_day = W.partitionBy("subject_id").orderBy("day")
    days = days.select("*", F.coalesce(F.sum("day_delta").over(
        by_day.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("prior_open"))
    # Within a day: rows open after each event, and the weight of the stretch
    # up to the next event of the same day.
    order = W.partitionBy("subject_id", "day").orderBy("t", "delta", "start_time")
    open_rows = F.col("prior_open") + F.sum("delta").over(
        order.rowsBetween(W.unboundedPreceding, W.currentRow))
    stretch = F.when(F.col("open_rows") > 0,
                     (F.lead("t").over(order) - F.col("t")) / F.col("open_rows"))
    weighed = (events.join(days.select("subject_id", "day", "prior_open"), ["subject_id", "day"])
               .withColumn("open_rows", open_rows)
               .withColumn("stretch", F.coalesce(stretch, F.lit(0.0))))
    weighed = weighed.withColumn("local_g", F.coalesce(F.sum("stretch").over(
        order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
    # Across days: weight of earlier days plus the covered gap from the last
    # event of the previous event day to the first event of this one.
    open_after = F.col("prior_open") + F.col("day_delta")
    gap = F.when(F.lag(open_after).over(by_day) > 0,
                 (F.col("first_t") - F.lag("last_t").over(by_day))
                 / F.lag(open_after).over(by_day)).otherwise(F.lit(0.0))
    starts = (days.join(weighed.groupBy("subject_id", "day").agg(F.sum("stretch").alias("day_g")),
                        ["subject_id", "day"])
              .withColumn("gap", gap)
              .select("subject_id", "day",
                      (F.coalesce(F.sum("day_g").over(by_day.rowsBetween(W.unboundedPreceding, -1)),
                                  F.lit(0.0))
                       + F.sum("gap").over(by_day.rowsBetween(W.unboundedPreceding, W.currentRow)))
                      .alias("day_start_g")))
    at_event = (weighed.join(starts, ["subject_id", "day"])
                .select("subject_id", "start_time", "delta",
                        (F.col("day_start_g") + F.col("local_g")).alias("g")))
    shares = (at_event.groupBy("subject_id", "start_time")
              .agg(F.max(F.when(F.col("delta") == 1, F.col("g"))).alias("g_start"),
                   F.max(F.when(F.col("delta") == -1, F.col("g"))).alias("g_end")))
    length = (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double")
    counted = (steps.join(shares, ["subject_id", "start_time"], "left")
               .select("subject_id", "start_time", "value",
                       F.when(is_span, (F.col("g_end") - F.col("g_start")) / length)
                       .otherwise(F.lit(1.0)).alias("share")))
    return (counted.groupBy("subject_id", utc_date("start_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("step_rows"),
                 F.sum("value").alias("total_steps"),
                 F.sum(F.col("value") * F.col("share")).alias("deduplicated_steps")))


#: Lowest heart rate, in beats a minute, of each zone.
HEART_RATE_ZONES = {"low": 0, "normal": 60, "light": 100, "moderate": 120, "vigorous": 140, "peak": 160}
SAMPLE_HOLDS = dt.timedelta(minutes=5)


def heart_rate_zones(staged: DataFrame, zones: dict[str, int] = HEART_RATE_ZONES,
                     holds: dt.timedelta = SAMPLE_HOLDS) -> DataFrame:
    """Minutes per heart-rate zone, person and UTC day.

    A sample holds until the person's next one, but for `holds` at most, and
    counts on the day it starts. Samples are ordered within a day; the last one
    of a day takes its end from the person's next day with samples, so a person
    with a continuous monitor is never ordered in one task. Missing, zero and
    negative values are no samples."""
    value = F.col("value")
    samples = (staged.where((F.col("data_type") == F.lit(HEART_RATE)) & (value > 0) & ~F.isnan("value"))
               .select("subject_id", utc_date("start_time").alias("date"),
                       F.unix_micros("start_time").alias("at"), "value"))
    following = (samples.groupBy("subject_id", "date").agg(F.min("at").alias("first"))
                 .select("subject_id", "date", F.lead("first").over(
                     W.partitionBy("subject_id").orderBy("date")).alias("next_day")))
    after = F.coalesce(F.lead("at").over(W.partitionBy("subject_id", "date").orderBy("at")), F.col("next_day"))
    longest = int(holds.total_seconds() * 1_000_000)
    held = F.least(F.coalesce(after - F.col("at"), F.lit(longest)), F.lit(longest))
    zone = F.coalesce(*[F.when(value >= low, F.lit(name))
                        for name, low in sorted(zones.items(), key=lambda z: -z[1])])
    return (samples.join(following, ["subject_id", "date"])
            .select("subject_id", "date", zone.alias("zone"), held.alias("held"))
            .groupBy("subject_id", "date", "zone")
            .agg((F.sum("held") / F.lit(60_000_000.0)).alias("minutes")))


SESSION_GAP = dt.timedelta(minutes=60)

SESSION_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("segments", T.LongType()),
    T.StructField("total_hours", T.DoubleType()),
    T.StructField("asleep_hours", T.DoubleType()),
    T.StructField("awake_segments", T.LongType()),
])


def _split_nights(pdf: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Exact session rule inside one night: a segment starts a session when it
    begins more than `gap` microseconds after the latest end of the current session."""
    pdf = pdf.sort_values("s", kind="stable")
    starts = pdf["s"].to_numpy(dtype=np.int64)
    ends = pdf["e"].to_numpy(dtype=np.int64)
    session = np.zeros(len(pdf), dtype=np.int64)
    latest = ends[0]
    for i in range(1, len(pdf)):
        if starts[i] > latest + gap:
            session[i] = session[i - 1] + 1
            latest = ends[i]
        else:
            session[i] = session[i - 1]
            latest = max(latest, ends[i])
    pdf = pdf.assign(session=session)
    out = pdf.groupby("session", sort=True).agg(
        session_start=("s", "min"), session_end=("e", "max"), segments=("s", "size"),
        total_hours=("hours", lambda x: float(x.sum(min_count=0))),
        asleep_hours=("asleep", lambda x: float(x.sum(min_count=0))),
        awake_segments=("awake", "sum"))
    out.insert(0, "subject_id", int(pdf["subject_id"].iloc[0]))
    out["session_start"] = pd.to_datetime(out["session_start"], unit="us", utc=True)
    out["session_end"] = pd.to_datetime(out["session_end"], unit="us", utc=True)
    return out.reset_index(drop=True)[[f.name for f in SESSION_SCHEMA.fields]]


def sleep_sessions(staged: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sleep segments grouped into sessions: subject_id, session_start,
    session_end, segments, total_hours and asleep_hours (see session_details)."""
    return session_details(staged, gap).drop("awake_segments")


def sleep_session_report(staged: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Per session: time in bed, hours asleep, the asleep share of recorded hours
    (NULL without hours) and the number of awake segments (wake-ups)."""
    d = session_details(staged, gap)
    in_bed = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(3_600_000_000.0)
    return d.select("subject_id", "session_start", "session_end", "segments",
                    in_bed.alias("in_bed_hours"), "total_hours", "asleep_hours",
                    F.when(F.col("total_hours") != 0, F.col("asleep_hours") / F.col("total_hours"))
                    .alias("asleep_share"),
                    "awake_segments")


def session_details(staged: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Group each person's sleep segments into sessions separated by gaps longer
    than `gap` (default one hour). A NULL end counts as end = start.

    Nights are first cut where a segment starts more than the gap after every
    earlier segment's end. That running max is windowed per person and UTC day,
    combined with the greatest end of the person's earlier days, and night
    numbers add the night starts of earlier days, so a heavy person spreads over
    many tasks. The session rule compares with the current session's latest end
    only, which can split a night further only when an end lies before its
    start; that exact rule then runs per night in pandas, never per person."""
    gap_us = int(gap.total_seconds() * 1_000_000)
    seg = (staged.where(F.col("data_type") == F.lit(SLEEP))
           .select("subject_id",
                   F.unix_micros("start_time").alias("s"),
                   F.unix_micros(F.coalesce("end_time", "start_time")).alias("e"),
                   "duration_hours",
                   F.col("value").isin([float(c) for c in ASLEEP_CODES]).alias("is_asleep"),
                   (F.col("value") == F.lit(float(AWAKE_CODE))).alias("is_awake"),
                   utc_date("start_time").alias("day")))
    day_end = seg.groupBy("subject_id", "day").agg(F.max("e").alias("e"))
    order = W.partitionBy("subject_id", "day").orderBy("s")
    earlier_here = F.max("e").over(order.rowsBetween(W.unboundedPreceding, -1))
    flagged = (seg.join(_day_offsets(day_end, "e", F.max), ["subject_id", "day"])
               .withColumn("prior_end", F.greatest(earlier_here, F.col("prior_e")))
               .withColumn("new_night", F.coalesce(
                   F.col("s") > F.col("prior_end") + F.lit(gap_us), F.lit(True)).cast("int")))
    starts = flagged.groupBy("subject_id", "day").agg(F.sum("new_night").alias("new_night"))
    nights = (flagged.join(_day_offsets(starts, "new_night", F.sum), ["subject_id", "day"])
              .withColumn("night", F.sum("new_night").over(
                  order.rowsBetween(W.unboundedPreceding, W.currentRow))
                  + F.coalesce(F.col("prior_new_night"), F.lit(0))))
    hours = F.col("duration_hours")
    asleep = F.when(F.col("is_asleep"), hours)
    # A night is clean when no segment ends before it starts; the flag is a
    # window over one night, and both branches below keep its partitioning.
    nights = nights.withColumn("clean", F.min(F.col("e") >= F.col("s")).over(
        W.partitionBy("subject_id", "night")))
    simple = (nights.where("clean").groupBy("subject_id", "night")
              .agg(F.min("s").alias("s0"), F.max("e").alias("e0"),
                   F.count(F.lit(1)).alias("segments"),
                   F.coalesce(F.sum(hours), F.lit(0.0)).alias("total_hours"),
                   F.coalesce(F.sum(asleep), F.lit(0.0)).alias("asleep_hours"),
                   F.count_if("is_awake").alias("awake_segments"))
              .select("subject_id", F.timestamp_micros("s0").alias("session_start"),
                      F.timestamp_micros("e0").alias("session_end"), "segments",
                      "total_hours", "asleep_hours", "awake_segments"))
    tricky = (nights.where(~F.col("clean"))
              .select("subject_id", "night", "s", "e", hours.alias("hours"), asleep.alias("asleep"),
                      F.coalesce(F.col("is_awake"), F.lit(False)).cast("long").alias("awake"))
              .groupBy("subject_id", "night")
              .applyInPandas(lambda pdf: _split_nights(pdf.drop(columns=["night"]), gap_us), SESSION_SCHEMA))
    return simple.unionByName(tricky)


def weekly_goal_summary(daily: DataFrame, goal: float = STEP_GOAL,
                        threshold: float = ACTIVE_DAY_STEPS) -> DataFrame:
    """Per person and Monday week with step data: days with steps, goal days,
    active days, total steps and the best day's steps."""
    steps = F.col("metric_value")
    return (daily.where(F.col("data_type") == F.lit(STEPS))
            .groupBy("subject_id", week_start("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("step_days"),
                 F.count_if(steps >= F.lit(float(goal))).alias("goal_days"),
                 F.count_if(steps >= F.lit(float(threshold))).alias("active_days"),
                 F.sum(steps).alias("total_steps"),
                 F.max(steps).alias("best_day_steps")))
