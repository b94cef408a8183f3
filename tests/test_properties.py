"""Random raw logs against a brute-force staging: latest extraction wins, ties go
to the greater end then value with NULLs losing, and row order never matters."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from wearlake.operators.staging import stage
from wearlake.sources import schemas

BASE = dt.datetime(2026, 3, 1)
CODES = {1: "awake", 2: "sleep", 3: "out_of_bed", 4: "light", 5: "deep", 6: "rem"}

row = st.tuples(
    st.integers(1, 2),
    st.sampled_from(["steps", "heart_rate", "sleep", "calories"]),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 4.5, 6.0, 7.0, -3.0])),
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(-90, 600)),
    st.integers(0, 2),
)


def to_raw(r):
    s, d, v, start, dur, ext = r
    st_ = BASE + dt.timedelta(minutes=30 * start)
    en = None if dur is None else st_ + dt.timedelta(seconds=dur)
    return (s, d, v, st_, en, BASE + dt.timedelta(days=2 + ext))


def brute(rows):
    best = {}
    for s, d, v, a, b, e in rows:
        rank = (e, b is not None, b or BASE, v is not None, v if v is not None else 0.0)
        if (s, d, a) not in best or rank > best[(s, d, a)][0]:
            best[(s, d, a)] = (rank, (s, d, a, b, v, e))
    out = []
    for _, (s, d, a, b, v, e) in best.values():
        hours = None
        if b is not None:
            secs = (b - a).total_seconds()
            hours = int(secs / 60) / 60.0
        stage_name = CODES.get(int(v)) if d == "sleep" and v is not None and v == int(v) else None
        out.append((s, d, a, b, hours, v, e, stage_name))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30), st.randoms())
def test_staging_matches_brute_force_in_any_order(spark, rows, rnd):
    raw = [to_raw(r) for r in rows]
    raw = raw + raw[: len(raw) // 3]
    rnd.shuffle(raw)
    data = [(s, d, v, a.replace(tzinfo=dt.timezone.utc),
             None if b is None else b.replace(tzinfo=dt.timezone.utc),
             e.replace(tzinfo=dt.timezone.utc)) for s, d, v, a, b, e in raw]
    df = spark.createDataFrame(data, schemas.RAW).repartition(3)
    assert_same_rows(stage(df).collect(), brute(raw), "staging")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1_600_000_000_000_000_000, 1_900_000_000_000_000_000), min_size=1,
                max_size=40))
def test_time_expressions_match_integer_arithmetic(spark, nanos):
    from pyspark.sql import functions as F
    from wearlake.functions.time import nanos_to_timestamp, utc_date, week_start
    nanos = nanos + [n - n % 1000 + 500 for n in nanos]  # exact halves round up
    df = spark.createDataFrame([(str(n),) for n in nanos], "n string")
    got = df.select(nanos_to_timestamp("n").alias("t")).select(
        "t", utc_date("t").alias("d"), week_start(utc_date("t")).alias("w")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for n, r in zip(nanos, got):
        micros = (n + 500) // 1000
        t = epoch + dt.timedelta(microseconds=micros)
        assert r.t == t
        assert r.d == t.date()
        assert r.w == t.date() - dt.timedelta(days=t.weekday())
    assert df.select(F.lit(1)).count() == len(nanos)


step_row = st.tuples(
    st.integers(1, 2),
    st.one_of(st.none(), st.sampled_from([0.0, 10.0, 37.0, 500.0])),
    st.integers(0, 100),
    st.one_of(st.none(), st.integers(-30, 2000)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(step_row, min_size=1, max_size=25))
def test_deduplicated_steps_match_time_slices(spark, rows):
    from test_analysis import brute_deduplicated_steps
    from wearlake.operators import insights
    utc = dt.timezone.utc
    data = []
    for s, v, k, minutes in rows:
        a = (BASE + dt.timedelta(minutes=45 * k)).replace(tzinfo=utc)
        b = None if minutes is None else a + dt.timedelta(minutes=minutes)
        data.append((s, "steps", v, a, b, (BASE + dt.timedelta(days=9)).replace(tzinfo=utc)))
    staged = stage(spark.createDataFrame(data, schemas.RAW).repartition(3))
    assert_same_rows(insights.deduplicated_daily_steps(staged).collect(),
                     brute_deduplicated_steps(staged.collect()), "deduplicated_daily_steps")
