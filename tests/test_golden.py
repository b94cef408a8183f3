"""Hand-made edge rows and payloads with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import EDGE_ROWS, raw_frame, ts
from wearlake.functions.time import Window
from wearlake.operators import diagnostics, insights, reports
from wearlake.operators.ingest import ingest
from wearlake.operators.staging import stage
from wearlake.sources import schemas

W = Window.of("2026-03-01", "2026-03-04")
D = dt.date


@pytest.fixture
def staged(spark):
    return stage(raw_frame(spark, EDGE_ROWS), W)


def test_staging_keeps_latest_and_window(staged):
    rows = {(r.data_type, r.start_time): r for r in staged.collect()}
    assert len(rows) == 13
    assert rows[("steps", dt.datetime(2026, 3, 1))].value == 120.0
    assert ("steps", dt.datetime(2026, 3, 4)) not in rows
    assert rows[("sleep", dt.datetime(2026, 3, 2, 23, 30))].duration_hours == 1.5
    assert rows[("sleep", dt.datetime(2026, 3, 3, 4, 16, 59))].duration_hours == 0.0
    assert rows[("sleep", dt.datetime(2026, 3, 3, 6))].sleep_stage is None
    assert rows[("heart_rate", dt.datetime(2026, 3, 2, 8))].sleep_stage is None


def test_tie_on_extraction_goes_to_greater_value(spark):
    # Made-up copy of a step row with the same extraction time and another value.
    rows = EDGE_ROWS + [(1, "steps", 6500, "2026-03-02 08:00:00", "2026-03-02 09:00:00",
                         "2026-03-04 06:00:00")]
    out = stage(raw_frame(spark, rows), W).where(F.col("start_time") == ts("2026-03-02 08:00:00"))
    assert [r.value for r in out.where("data_type = 'steps'").collect()] == [6500.0]


def test_tie_prefers_non_null_end(spark):
    rows = [(1, "steps", 5, "2026-03-02 08:00:00", None, "2026-03-04 06:00:00"),
            (1, "steps", 4, "2026-03-02 08:00:00", "2026-03-02 08:01:00", "2026-03-04 06:00:00")]
    out = stage(raw_frame(spark, rows), W).collect()
    assert [(r.value, r.duration_hours) for r in out] == [(4.0, 1 / 60)]


def test_daily_report(staged):
    got = {(r.date, r.data_type): r.metric_value for r in reports.daily_metrics(staged).collect()}
    assert got == {
        (D(2026, 3, 1), "steps"): 120.0,
        (D(2026, 3, 2), "steps"): 10000.0, (D(2026, 3, 2), "heart_rate"): 75.0,
        (D(2026, 3, 2), "sleep"): 1.5,
        (D(2026, 3, 3), "heart_rate"): 0.0, (D(2026, 3, 3), "sleep"): pytest.approx(4.0),
    }


def test_weekly_report(staged):
    got = {(r.week_start, r.data_type): r.metric_value for r in reports.weekly_metrics(staged).collect()}
    assert got == {
        (D(2026, 2, 23), "steps"): 120.0,
        (D(2026, 3, 2), "steps"): 10000.0,
        (D(2026, 3, 2), "heart_rate"): 50.0,
        (D(2026, 3, 2), "sleep"): pytest.approx(2.75),
    }


def test_sleep_stage_hours(staged):
    got = {(r.date, r.sleep_stage): r.duration_hours for r in reports.sleep_stage_hours(staged).collect()}
    assert got == {
        (D(2026, 3, 2), "light"): 1.5,
        (D(2026, 3, 3), "deep"): 2.0, (D(2026, 3, 3), "rem"): 1.0,
        (D(2026, 3, 3), "awake"): 0.25, (D(2026, 3, 3), "out_of_bed"): 0.0,
        (D(2026, 3, 3), "sleep"): 0.5, (D(2026, 3, 3), None): 0.25,
    }


def test_heart_rate_by_stage_uses_half_open_segments(staged):
    got = [tuple(r) for r in insights.heart_rate_by_stage(staged).collect()]
    assert got == [(1, "rem", 1, 0.0)]


def test_step_goal_is_met_at_exactly_the_goal(staged):
    got = {r.date: r.goal_met for r in insights.step_goal(reports.daily_metrics(staged)).collect()}
    assert got == {D(2026, 3, 1): False, D(2026, 3, 2): True}


def test_overview_keeps_missing_metrics_null(staged):
    got = {r.date: (r.steps, r.sleep_hours, r.mean_heart_rate)
           for r in insights.daily_overview(reports.daily_metrics(staged)).collect()}
    assert got[D(2026, 3, 1)] == (120.0, None, None)
    assert got[D(2026, 3, 3)][0] is None


def _responses(spark, points, data_type="heart_rate"):
    return spark.createDataFrame(
        [(1, 7, data_type, "s", "1-2", ts("2026-03-02 00:00:00"), points)],
        schemas.DATASET_RESPONSES)


# A made-up heart-rate response: a two-value point, a point with the other field
# set, and a point with an empty value list that is last by position.
PAYLOAD = [
    ("1772323200000000000", "1772323200000000000", [(None, 61.5), (None, 99.0)]),
    ("1772323260123456789", "1772323260123456789", [(70, None)]),
    ("1772323230000000000", "1772323230000000000", []),
]


def test_flattening_reads_first_value_and_rounds_nanos(spark):
    rows = ingest(_responses(spark, PAYLOAD), ts("2026-03-05 00:00:00")).collect()
    assert [(r.value, r.start_time) for r in rows] == [
        (61.5, dt.datetime(2026, 3, 1)),
        (0.0, dt.datetime(2026, 3, 1, 0, 1, 0, 123457)),
        (0.0, dt.datetime(2026, 3, 1, 0, 0, 30)),
    ]
    steps = ingest(_responses(spark, PAYLOAD, "steps"), ts("2026-03-05 00:00:00")).collect()
    assert [r.value for r in steps] == [0.0, 70.0, 0.0]


def test_empty_responses_give_no_rows_and_zero_points(spark):
    df = spark.createDataFrame(
        [(1, 7, "steps", "s", "1-2", ts("2026-03-02 00:00:00"), None),
         (2, 7, "steps", "s", "1-2", ts("2026-03-02 00:00:00"), [])], schemas.DATASET_RESPONSES)
    assert ingest(df, ts("2026-03-05 00:00:00")).count() == 0
    counts = diagnostics.point_counts(df).collect()
    assert [(r.responses, r.empty_responses, r.points) for r in counts] == [(2, 2, 0)]
    assert diagnostics.last_point(df).count() == 0


def test_last_point_is_by_position(spark):
    row = diagnostics.last_point(_responses(spark, PAYLOAD)).collect()[0]
    assert row.last_by_position_nanos == "1772323230000000000"
    assert row.latest_start_nanos == "1772323260123456789"
    assert row.in_order is False


def test_catalog_search_matches_type_names_only(spark):
    # A made-up source listing: the third stream's id matches but its type does not.
    listing = [("a", ("example.heart_rate.bpm",)), ("b", ("example.HEART_RATE.summary",)),
               ("heart_rate", ("example.step_count.delta",)), ("c", None), ("d", (None,))]
    df = spark.createDataFrame([(1, 7, ts("2026-03-02 00:00:00"), listing)], schemas.SOURCE_CATALOGS)
    got = sorted(r.data_stream_id for r in diagnostics.find_sources(df, "heart_rate").collect())
    assert got == ["a", "b"]
