"""Compaction, erasure, ingestion and replacement when a run stops halfway, and their laws."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from helpers import raw_frame
from wearlake.functions.time import Window
from wearlake.operators import insights, reports
from wearlake.operators.staging import stage
from wearlake.plans import maintenance
from wearlake.plans import refresh as rf
from wearlake.plans.layout import Warehouse
from wearlake.session import scratch_dir
from wearlake.sources import schemas, sinks, versions
from wearlake.sources.tables import read_raw, read_responses, read_table


class Stopped(Exception):
    pass


@pytest.fixture
def stops(monkeypatch):
    """Makes runs stop before they fill a table, or before what they wrote takes effect."""
    def at(step):
        def stop(*_):
            raise Stopped
        monkeypatch.setattr(*{"fill": (sinks, "_fill"), "swap": (versions, "_write")}[step], stop)
    return at


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("step", ["fill", "swap"])
def test_compaction_that_stops_loses_nothing(spark, odd, monkeypatch, stops, step):
    wh = Warehouse(scratch_dir(spark, "compact"))
    rf.import_raw(spark, wh, read_raw(spark, odd))
    before = rows(wh.read_raw(spark))
    stops(step)
    with pytest.raises(Stopped):
        maintenance.compact_raw_log(spark, wh, "2026-03-15")
    monkeypatch.undo()
    assert rows(wh.read_raw(spark)) == before
    count, = maintenance.compact_raw_log(spark, wh, "2026-03-15").collect()
    after = rows(wh.read_raw(spark))
    assert (count.rows_left, count.rows_left + count.rows_removed) == (len(after), len(before)) and count.rows_removed > 0
    for moment in ("2026-03-15", "2026-03-20T11:00:00", "2027-01-01"):
        moment = dt.datetime.fromisoformat(moment)
        assert rows(stage(wh.read_raw(spark), as_of=moment)) == rows(stage(read_raw(spark, odd), as_of=moment))
    maintenance.compact_raw_log(spark, wh, "2026-03-15")
    assert rows(wh.read_raw(spark)) == after
    assert spark.read.parquet(wh.raw).count() == len(after)


def test_erasure_leaves_no_row_on_disk(spark, sf001, monkeypatch, stops):
    wh = Warehouse(scratch_dir(spark, "erase"))
    rf.import_raw(spark, wh, read_raw(spark, sf001))
    for name in ("dataset_responses", "source_catalogs", "subjects"):
        sinks.replace_all(read_table(spark, sf001, name), wh.path(name), None)
    rf.refresh(spark, wh, Window.of("2026-02-01", "2026-02-20"))
    person = read_raw(spark, sf001).groupBy("subject_id").count().orderBy("count").first().subject_id
    tables = maintenance.people_tables(wh)

    def stored():
        return {t.name: sinks.read_current(spark, t.path, t.schema, t.part_col) for t in tables}

    before = {name: rows(df) for name, df in stored().items()}
    stops("swap")
    with pytest.raises(Stopped):
        maintenance.erase_people(spark, wh, [person])
    monkeypatch.undo()
    assert {name: rows(df) for name, df in stored().items()} == before
    counts = {r.table_name: (r.rows_removed, r.rows_left) for r in maintenance.erase_people(spark, wh, [person]).collect()}
    for table, (name, df) in zip(tables, stored().items()):
        place = df.columns.index("subject_id")
        others = [r for r in before[name] if r[place] != person]
        assert rows(df) == others
        assert counts[name] == (len(before[name]) - len(others), len(others))
        assert spark.read.parquet(table.path).where(F.col("subject_id") == person).count() == 0


def test_ingestion_that_stops_loads_each_point_once(spark, sf001, monkeypatch, stops):
    wh = Warehouse(scratch_dir(spark, "ingest"))
    responses = read_responses(spark, sf001)
    for run_time in ("2026-03-10T07:00:00", "2026-05-01T07:00:00"):
        for step in ("fill", "swap"):
            stops(step)
            with pytest.raises(Stopped):
                rf.ingest_new(spark, wh, responses, run_time)
            monkeypatch.undo()
        for _ in range(2):
            rf.ingest_new(spark, wh, responses, run_time)
    assert wh.read_raw(spark).count() == responses.selectExpr("explode(point)").count()


def test_replacement_that_stops_keeps_the_old_days(spark, sf001, monkeypatch, stops):
    wh = Warehouse(scratch_dir(spark, "replace"))
    rf.import_raw(spark, wh, read_raw(spark, sf001))
    week = Window.of("2026-02-09", "2026-02-16")
    rf.refresh(spark, wh, week, as_of=dt.datetime(2026, 2, 12))
    old = rows(wh.read_staged(spark)), rows(wh.read_weekly(spark))
    for step in ("fill", "swap"):
        stops(step)
        with pytest.raises(Stopped):
            rf.refresh(spark, wh, Window.of("2026-02-10T06:00:00", "2026-02-12"), ["steps"])
        monkeypatch.undo()
        assert (rows(wh.read_staged(spark)), rows(wh.read_weekly(spark))) == old
    rf.refresh(spark, wh, week)
    assert rows(wh.read_staged(spark)) == rows(stage(read_raw(spark, sf001), week))


def test_one_changed_day_updates_its_month_and_year(spark, odd):
    wh = Warehouse(scratch_dir(spark, "long-term"))
    rf.import_raw(spark, wh, read_raw(spark, odd))
    window = Window.of("2026-01-05", "2026-04-13")
    rf.restage(spark, wh, window, as_of=dt.datetime(2026, 3, 1))
    rf.refresh_long_term(spark, wh, window.days())
    day = Window.of("2026-02-11", "2026-02-12")
    rf.restage(spark, wh, day)
    rf.refresh_long_term(spark, wh, day.days())
    expected = reports.period_metrics(reports.day_partials(wh.read_staged(spark)))
    assert_same_rows(wh.read_long_term(spark).collect(), expected.collect(), "long term")


def test_points_meet_the_spans_that_hold_them(spark):
    start = dt.datetime(2026, 3, 1, 22)
    hours = [0, 0.5, 2, 2.5, 31, 33, 700, 9000, -1]
    spans = [(p, i, start + dt.timedelta(hours=3 * i), start + dt.timedelta(hours=3 * i + h)) for p in (1, 2) for i, h in enumerate(hours)]
    spans += [(1, 90, start, dt.datetime(9999, 12, 31)), (2, 91, start, None)]
    points = [(p, start + dt.timedelta(minutes=37 * i)) for p in (1, 3) for i in range(400)] + [(1, s[3]) for s in spans if s[3]]
    got = insights.spans_at(spark.createDataFrame(points, "subject_id long, at timestamp"),
                            spark.createDataFrame(spans, "subject_id long, id int, span_start timestamp, span_end timestamp"))
    want = sorted((a, i, at) for p, at in points for a, i, s, e in spans if a == p and e and s <= at < e)
    assert sorted((r.subject_id, r.id, r["at"]) for r in got.collect()) == want


def test_local_days_follow_the_zone_database(spark):
    """Made-up people on both sides of changes to and from daylight saving."""
    zones = ["Europe/Berlin", "America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu", "Etc/GMT+5",
             "europe/berlin", " Europe/Berlin", "CET", "UTC", "+05:00", "GMT+5", "Mars/Base", "", None]
    people = spark.createDataFrame([(i, None, None, z, None) for i, z in enumerate(zones)], schemas.SUBJECTS)
    times = [dt.datetime(2026, m, d, h, 30, tzinfo=dt.timezone.utc) for m, d in ((3, 8), (3, 29), (10, 25), (1, 1)) for h in (0, 4, 5, 13, 22, 23)]
    raw = raw_frame(spark, [(i, "steps", 1, t.strftime("%Y-%m-%d %H:%M:%S"), None, "2026-12-01 00:00:00") for i in range(len(zones) + 1) for t in times])
    got = {(r.subject_id, r.date): r.metric_value for r in reports.local_daily_metrics(stage(raw), people).collect()}
    want = {}
    for i, zone in enumerate([*zones, None]):
        for t in times:
            day = t.astimezone(ZoneInfo(zone if i < 5 else "UTC")).date()
            want[i, day] = want.get((i, day), 0) + 1
    assert got == want


@pytest.mark.parametrize("step", ["fill", "swap"])
def test_backing_out_a_load_that_stops_changes_nothing(spark, monkeypatch, stops, step):
    def row(metric, value, start, extracted):
        return 1, metric, value, f"2026-03-{start}", f"2026-03-{start}", f"2026-03-{extracted}"

    good = [row("steps", 10, "02 08:00:00", "03 06:00:00"), row("steps", 5, "02 09:00:00", "03 06:00:00"),
            row("steps", 7, "04 08:00:00", "11 06:00:00"), row("heart_rate", 60, "04 08:00:00", "05 06:00:00")]
    faulty = [row("steps", 99, "02 08:00:00", "10 06:00:00"), row("steps", 98, "04 08:00:00", "10 06:00:00"),
              row("heart_rate", 97, "06 08:00:00", "10 06:00:00")]
    wh, clean = Warehouse(scratch_dir(spark, "load")), Warehouse(scratch_dir(spark, "clean"))
    for target, kept in ((wh, good + faulty), (clean, good)):
        rf.import_raw(spark, target, raw_frame(spark, kept))
        rf.full_refresh(spark, target, None)

    def stored(of):
        return [rows(df) for df in (of.read_raw(spark), of.read_staged(spark), of.read_daily(spark), of.read_weekly(spark), of.read_sleep_stages(spark))]

    before = stored(wh)
    load = Window.of("2026-03-10", "2026-03-11")
    stops(step)
    with pytest.raises(Stopped):
        maintenance.back_out_load(spark, wh, load)
    monkeypatch.undo()
    assert stored(wh) == before
    day = dt.date(2026, 3, 2)
    assert rows(maintenance.back_out_load(spark, wh, load)) == [
        (1, day, "steps", 0, 1, 104.0, 15.0), (1, dt.date(2026, 3, 6), "heart_rate", 1, 0, 97.0, None)]
    assert stored(wh) == stored(clean)
    assert maintenance.back_out_load(spark, wh, load).count() == 0
    assert stored(wh) == stored(clean)


def test_faulty_rows_of_read_only_sources_are_refused(spark, sf001):
    wh = Warehouse(scratch_dir(spark, "load"), (f"{sf001}/fitness_raw.parquet",))
    with pytest.raises(ValueError):
        maintenance.back_out_load(spark, wh, Window.of("2026-03-10", "2026-03-11"))


def test_erasure_reaches_tables_that_only_some_warehouses_have(spark):
    wh = Warehouse(scratch_dir(spark, "erase-more"))
    day = "2026-03-02 08:00:00"
    rf.import_raw(spark, wh, raw_frame(spark, [(p, "steps", v, day, day, f"2026-03-{e}") for p in (1, 2) for v, e in ((5, "03"), (6, "10"))]))
    rf.quarantine(spark, wh, raw_frame(spark, [(p, "steps", -1, day, day, day) for p in (1, 2)]))
    rf.full_refresh(spark, wh, None)
    maintenance.back_out_load(spark, wh, Window.of("2026-03-10", "2026-03-11"))
    rf.refresh_long_term(spark, wh, [dt.date(2026, 3, 2)])
    left = {r.table_name: (r.rows_removed, r.rows_left) for r in maintenance.erase_people(spark, wh, [1]).collect()}
    assert {t: left[t] for t in ("day_sums", "long_term", "quarantine", "backed_out")} == {
        "day_sums": (1, 1), "long_term": (2, 2), "quarantine": (1, 1), "backed_out": (1, 1)}
