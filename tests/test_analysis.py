"""Queries without reference SQL against brute-force Python versions, checks with
seeded violations, and plan shapes."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from helpers import EDGE_ROWS, raw_frame, ts, write_raw_folder
from wearlake.functions.time import Window
from wearlake.operators import audits, checks, diagnostics, insights, staging
from wearlake.operators.staging import stage
from wearlake.plans import jobs
from wearlake.sources import schemas
from wearlake.sources.tables import read_catalogs, read_raw, read_responses

GAP = dt.timedelta(minutes=60)


def brute_sessions(staged_rows):
    by_subject = defaultdict(list)
    for r in staged_rows:
        if r.data_type == "sleep":
            by_subject[r.subject_id].append(r)
    out = []
    for s, rows in by_subject.items():
        rows.sort(key=lambda r: r.start_time)
        cur = None
        for r in rows:
            end = r.end_time or r.start_time
            if cur is None or r.start_time > cur["latest"] + GAP:
                cur = {"start": r.start_time, "end": end, "latest": end, "n": 0, "total": 0.0,
                       "asleep": 0.0, "awake": 0}
                out.append(cur)
            else:
                cur["latest"] = max(cur["latest"], end)
                cur["end"] = max(cur["end"], end)
            cur["n"] += 1
            cur["total"] += r.duration_hours or 0.0
            if r.value in (2.0, 4.0, 5.0, 6.0):
                cur["asleep"] += r.duration_hours or 0.0
            cur["awake"] += r.value == 1.0
            cur["subject"] = s
    return [(c["subject"], c["start"], c["end"], c["n"], c["total"], c["asleep"], c["awake"])
            for c in out]


# Made-up sleep segments with an end before its start, which splits a night.
DIRTY_SLEEP = [
    (9, "sleep", 4, "2026-03-02 22:00:00", "2026-03-02 23:00:00", "2026-03-04 06:00:00"),
    (9, "sleep", 5, "2026-03-03 00:30:00", "2026-03-02 20:00:00", "2026-03-04 06:00:00"),
    (9, "sleep", 6, "2026-03-03 01:00:00", "2026-03-03 02:00:00", "2026-03-04 06:00:00"),
    (9, "sleep", 1, "2026-03-03 02:30:00", None, "2026-03-04 06:00:00"),
    (9, "sleep", 2, "2026-03-03 05:00:00", "2026-03-03 05:10:00", "2026-03-04 06:00:00"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd", "edge"])
def test_sleep_sessions_match_sequential_rule(spark, request, scale):
    if scale == "edge":
        raw = raw_frame(spark, EDGE_ROWS + DIRTY_SLEEP)
    else:
        raw = read_raw(spark, request.getfixturevalue(scale))
    staged = stage(raw)
    expected = brute_sessions(staged.collect())
    got = insights.sleep_sessions(staged).collect()
    assert_same_rows(got, [e[:6] for e in expected], "sleep_sessions")
    report = insights.sleep_session_report(staged).collect()
    assert_same_rows(report, [(s, a, b, n, (b - a).total_seconds() / 3600, t, z,
                               z / t if t else None, w) for s, a, b, n, t, z, w in expected],
                     "sleep_session_report")


def brute_anomalies(r):
    pts = r.point or []

    def n(p):
        try:
            return int(p.startTimeNanos)
        except (TypeError, ValueError):
            return None
    lo, hi = (int(x) for x in r.dataset_id.split("-")[:2])
    starts = [n(p) for p in pts]
    field = "fpVal" if r.data_type == "heart_rate" else "intVal"
    return (r.response_id, r.subject_id, r.data_type, len(pts), r.point is None,
            sum(1 for p in pts if not p.value),
            sum(1 for p in pts if p.value and len(p.value) > 1),
            sum(1 for p in pts if p.value and getattr(p.value[0], field) is None),
            sum(1 for x in starts if x is not None and (x < lo or x >= hi)),
            any(a is not None and b is not None and b < a for a, b in zip(starts, starts[1:])))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_response_anomalies_match_python(spark, request, scale):
    responses = read_responses(spark, request.getfixturevalue(scale))
    expected = [brute_anomalies(r) for r in responses.collect()]
    assert_same_rows(diagnostics.response_anomalies(responses).collect(), expected, "anomalies")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_source_diagnostics_match_python(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    cats, resp = read_catalogs(spark, data_dir).collect(), read_responses(spark, data_dir).collect()
    as_of = dt.datetime(2026, 4, 6)
    latest, expected = {}, []
    for c in cats:
        if c.subject_id not in latest or (c.fetched_at, c.catalog_id) > latest[c.subject_id][0]:
            latest[c.subject_id] = ((c.fetched_at, c.catalog_id), c)
    recent = [r for r in resp if r.data_type == "heart_rate"
              and as_of - dt.timedelta(days=14) <= r.fetched_at < as_of]
    for s in sorted({c.subject_id for c in cats} | {r.subject_id for r in resp}):
        streams = 0
        if s in latest:
            ds = latest[s][1].dataSource or []
            streams = len({d.dataStreamId for d in ds if d.dataStreamId is not None and d.dataType
                           and d.dataType.name and "heart_rate" in d.dataType.name.lower()})
        mine = [r for r in recent if r.subject_id == s]
        points = sum(len(r.point or []) for r in mine)
        last = max(mine, key=lambda r: (r.fetched_at, r.response_id)) if mine else None
        lp = last.point[-1] if last is not None and last.point else None
        expected.append((s, streams, points, lp.startTimeNanos if lp else None))
    got = [(r.subject_id, r.matching_streams, r.point_count, r.last_start_nanos)
           for r in diagnostics.source_diagnostics(
               read_catalogs(spark, data_dir), read_responses(spark, data_dir),
               as_of.replace(tzinfo=dt.timezone.utc)).collect()]
    assert_same_rows(got, expected, "source_diagnostics")


def test_distinct_people_within_error(spark, odd):
    raw = read_raw(spark, odd)
    from wearlake.functions.time import utc_date
    exact = {(r.date, r.data_type): r.n for r in raw.groupBy(
        utc_date("start_time").alias("date"), "data_type").agg(
        F.count_distinct("subject_id").alias("n")).collect()}
    got = {(r.date, r.data_type): r.subjects for r in audits.daily_active_subjects(raw).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_meet_rank_bounds(spark, sf001):
    staged = stage(read_raw(spark, sf001))
    samples = defaultdict(list)
    for r in staged.where("data_type = 'heart_rate' AND value IS NOT NULL").collect():
        samples[(r.subject_id, r.start_time.date())].append(r.value)
    for r in audits.heart_rate_quantiles(staged).collect():
        vals = samples[(r.subject_id, r.date)]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert sum(x <= v for x in vals) / len(vals) >= q - 0.01
            assert sum(x < v for x in vals) / len(vals) <= q + 0.01


def test_checks_report_seeded_violations(spark):
    base = stage(raw_frame(spark, EDGE_ROWS), Window.of("2026-03-01", "2026-03-04"))
    bad = spark.createDataFrame([
        # Made-up staged rows, each breaking one check.
        (2, "steps", ts("2026-03-02 01:00:00"), None, None, 5.0, ts("2026-03-04 00:00:00"), None),
        (2, "steps", ts("2026-03-02 02:00:00"), ts("2026-03-02 02:05:00"), 5 / 60, -3.0,
         ts("2026-03-04 00:00:00"), None),
        (2, "steps", ts("2026-03-02 03:00:00"), ts("2026-03-02 02:00:00"), -1.0, 3.0,
         ts("2026-03-04 00:00:00"), None),
        (1, "steps", ts("2026-03-02 08:00:00"), ts("2026-03-02 09:00:00"), 1.0, 6000.0,
         ts("2026-03-04 06:00:00"), None),
    ], schemas.STAGED)
    got = {(r.check_name, r.column_name): (r.observed, r.passed)
           for r in checks.staging_checks(base.unionByName(bad)).collect()}
    assert got == {
        ("not_null", "data_type"): (0, True), ("not_null", "start_time"): (0, True),
        ("not_null", "end_time"): (1, False), ("non_negative", "duration_hours"): (1, False),
        ("non_negative", "value"): (1, False),
        ("no_duplicate_records", "subject_id,data_type,start_time"): (1, False),
    }
    clean = {r.check_name: r.passed for r in checks.staging_checks(base).collect()}
    assert all(clean.values())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan_prunes_and_stays_in_the_jvm(spark, sf001):
    df = stage(read_raw(spark, sf001), Window.of("2026-02-02", "2026-03-02"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def brute_deduplicated_steps(staged_rows):
    """Elementary time slices per person: each slice's k covering rows share it."""
    rows = [r for r in staged_rows if r.data_type == "steps"]
    spans = defaultdict(list)
    for r in rows:
        if r.end_time is not None and r.end_time > r.start_time:
            spans[r.subject_id].append(r)
    share = {}
    for s, rs in spans.items():
        cuts = sorted({x for r in rs for x in (r.start_time, r.end_time)})
        weighted = defaultdict(float)
        for a, b in zip(cuts, cuts[1:]):
            cover = [r for r in rs if r.start_time <= a and b <= r.end_time]
            for r in cover:
                weighted[r.start_time] += (b - a).total_seconds() / len(cover)
        for r in rs:
            share[(s, r.start_time)] = (weighted[r.start_time]
                                        / (r.end_time - r.start_time).total_seconds())
    out = {}
    for r in rows:
        key = (r.subject_id, r.start_time.date())
        n, total, dedup = out.get(key, (0, None, None))
        if r.value is not None:
            total = (total or 0.0) + r.value
            dedup = (dedup or 0.0) + r.value * share.get((r.subject_id, r.start_time), 1.0)
        out[key] = (n + 1, total, dedup)
    return [k + v for k, v in out.items()]


# Made-up step rows: nested and crossing midnight, one spanning days without
# other events, and rows with no value, no end, zero length or an end before
# the start; person 8 has touching intervals, which do not overlap.
OVERLAPPING_STEPS = [
    (7, "steps", 600, "2026-03-01 23:50:00", "2026-03-02 00:10:00", "2026-03-06 06:00:00"),
    (7, "steps", 300, "2026-03-02 00:00:00", "2026-03-02 00:05:00", "2026-03-06 06:00:00"),
    (7, "steps", 900, "2026-03-02 00:05:00", "2026-03-05 00:05:00", "2026-03-06 06:00:00"),
    (7, "steps", 50, "2026-03-03 12:00:00", "2026-03-03 12:00:00", "2026-03-06 06:00:00"),
    (7, "steps", None, "2026-03-04 10:00:00", "2026-03-04 11:00:00", "2026-03-06 06:00:00"),
    (7, "steps", 80, "2026-03-04 10:30:00", None, "2026-03-06 06:00:00"),
    (7, "steps", 70, "2026-03-04 12:00:00", "2026-03-04 11:00:00", "2026-03-06 06:00:00"),
    (7, "steps", 40, "2026-03-04 23:59:00", "2026-03-05 00:01:00", "2026-03-06 06:00:00"),
    (8, "steps", 100, "2026-03-02 08:00:00", "2026-03-02 09:00:00", "2026-03-06 06:00:00"),
    (8, "steps", 200, "2026-03-02 09:00:00", "2026-03-02 10:00:00", "2026-03-06 06:00:00"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd", "edge"])
def test_deduplicated_daily_steps_match_time_slices(spark, request, scale):
    if scale == "edge":
        raw = raw_frame(spark, EDGE_ROWS + OVERLAPPING_STEPS)
    else:
        raw = read_raw(spark, request.getfixturevalue(scale))
    staged = stage(raw)
    got = insights.deduplicated_daily_steps(staged).collect()
    assert_same_rows(got, brute_deduplicated_steps(staged.collect()), "deduplicated_daily_steps")


def test_deduplicated_steps_without_overlap_equal_plain_totals(spark):
    staged = stage(raw_frame(spark, [r for r in OVERLAPPING_STEPS if r[0] == 8]))
    rows = insights.deduplicated_daily_steps(staged).collect()
    assert [(r.total_steps, r.deduplicated_steps) for r in rows] == [(300.0, 300.0)]


def brute_heart_rate_by_stage(staged_rows):
    segs = defaultdict(list)
    for r in staged_rows:
        if r.data_type == "sleep" and r.end_time is not None and r.end_time > r.start_time:
            segs[r.subject_id].append(r)
    out = {}
    for h in (r for r in staged_rows if r.data_type == "heart_rate"):
        for g in segs[h.subject_id]:
            if g.start_time <= h.start_time < g.end_time:
                n, vals = out.get((h.subject_id, g.sleep_stage), (0, []))
                out[(h.subject_id, g.sleep_stage)] = (
                    n + 1, vals + ([h.value] if h.value is not None else []))
    return [(s, st, n, sum(v) / len(v) if v else None) for (s, st), (n, v) in out.items()]


# Made-up sleep and heart-rate rows: a deep segment over three days holding a
# light one, samples exactly at segment bounds, an unknown stage code, a sample
# without a value, and samples on days without any segment event.
STAGE_SAMPLES = [
    (5, "sleep", 5, "2026-03-01 22:00:00", "2026-03-04 02:00:00", "2026-03-06 06:00:00"),
    (5, "sleep", 4, "2026-03-02 10:00:00", "2026-03-02 11:00:00", "2026-03-06 06:00:00"),
    (5, "sleep", 7, "2026-03-02 10:30:00", "2026-03-02 12:00:00", "2026-03-06 06:00:00"),
    (5, "sleep", 6, "2026-03-05 01:00:00", "2026-03-05 01:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 50, "2026-03-01 22:00:00", "2026-03-01 22:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 52, "2026-03-02 10:00:00", "2026-03-02 10:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 54, "2026-03-02 11:00:00", "2026-03-02 11:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", None, "2026-03-02 10:45:00", "2026-03-02 10:45:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 56, "2026-03-03 12:00:00", "2026-03-03 12:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 58, "2026-03-04 02:00:00", "2026-03-04 02:00:00", "2026-03-06 06:00:00"),
    (5, "heart_rate", 60, "2026-03-05 01:00:00", "2026-03-05 01:00:00", "2026-03-06 06:00:00"),
    (6, "heart_rate", 70, "2026-03-02 10:30:00", "2026-03-02 10:30:00", "2026-03-06 06:00:00"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd", "edge"])
def test_heart_rate_by_stage_matches_pairwise_matching(spark, request, scale):
    if scale == "edge":
        raw = raw_frame(spark, EDGE_ROWS + STAGE_SAMPLES)
    else:
        raw = read_raw(spark, request.getfixturevalue(scale))
    staged = stage(raw)
    got = insights.heart_rate_by_stage(staged).collect()
    assert_same_rows(got, brute_heart_rate_by_stage(staged.collect()), "heart_rate_by_stage")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_deduplicated_steps_agree_with_overlap_audit(spark, request, scale):
    staged = stage(read_raw(spark, request.getfixturevalue(scale)))
    audit = {(r.subject_id, r.date): r.overlapped_rows
             for r in insights.overlap_audit(staged).collect()}
    checked = 0
    for r in insights.deduplicated_daily_steps(staged).collect():
        if r.total_steps is None:
            continue
        if audit.get((r.subject_id, r.date), 0) == 0:
            assert r.deduplicated_steps == pytest.approx(r.total_steps, rel=1e-9, abs=1e-9)
            checked += 1
    assert checked > 0


def test_interval_and_overlap_plans_avoid_pair_joins(spark, sf001):
    staged = stage(read_raw(spark, sf001))
    for df in (insights.heart_rate_by_stage(staged), insights.overlap_audit(staged),
               insights.deduplicated_daily_steps(staged)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_last_point_json_keeps_every_field(spark, sf001):
    import json
    rows = diagnostics.source_diagnostics(
        read_catalogs(spark, sf001), read_responses(spark, sf001),
        dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)).collect()
    docs = [json.loads(r.last_point_json) for r in rows if r.last_point_json]
    assert docs
    for d in docs:
        assert set(d) == {"startTimeNanos", "endTimeNanos", "value"}
        assert all(set(v) == {"intVal", "fpVal"} for v in d["value"] or [])


def test_longer_logs_give_more_partitions(spark, monkeypatch):
    """Measurements are sorted and counted in partitions of bounded size."""
    monkeypatch.setattr(staging, "PARTITION_ROWS", 10)
    rows = [(n % 7, "steps", n, f"2026-03-{1 + n % 28:02d} 00:{n // 28:02d}:00", None, "2026-04-01 00:00:00") for n in range(1000)]
    raw = raw_frame(spark, rows)
    folder = write_raw_folder(spark, rows)
    for result, partitions in ((audits.correction_audit(raw), 100), (audits.daily_report_history(raw), 100),
                               (audits.reconcile_landed(raw, raw), 200), (jobs._staged_all(spark, folder), 100)):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan) == [str(partitions)]


def test_landed_points_without_a_metric_match_nothing(spark):
    rows = [(1, None, 5, "2026-03-01 00:00:00", None, "2026-03-02 00:00:00"), (1, "steps", 5, "2026-03-01 00:00:00", None, "2026-03-02 00:00:00")]
    found = audits.reconcile_landed(raw_frame(spark, rows + rows), raw_frame(spark, rows)).collect()
    assert {r.data_type: (r.landed_starts, r.raw_starts, r.missing_in_raw) for r in found} == {None: (1, 1, 1), "steps": (1, 1, 0)}
