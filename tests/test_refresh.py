"""Range replacement, refresh repeatability and the replay of logged runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from helpers import EDGE_ROWS, write_raw_folder
from wearlake.functions.time import Window, as_utc
from wearlake.operators.staging import stage
from wearlake.plans import refresh as rf
from wearlake.plans.jobs import warehouse
from wearlake.plans.layout import Warehouse
from wearlake.sources import schemas
from wearlake.sources.tables import read_parquet, read_raw
from wearlake.sources.versions import current


def partition_files(spark, path):
    """Files in use for each day."""
    out = {}
    for day, slots in current(spark, path).items():
        for slot in slots:
            d = os.path.join(path.removeprefix("file:"), f"slot={slot}", f"start_date={day}")
            out.setdefault(f"start_date={day}", []).extend(sorted((slot, f, os.path.getmtime(os.path.join(d, f))) for f in os.listdir(d)))
    return out


def tables(spark, wh):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in (
        ("staged", wh.read_staged(spark)), ("daily", wh.read_daily(spark)),
        ("weekly", wh.read_weekly(spark)), ("stages", wh.read_sleep_stages(spark)))}


def test_refresh_twice_changes_nothing(spark, sf001):
    wh = warehouse(spark, sf001, "twice")
    w = Window.of("2026-02-04T06:00:00", "2026-02-12")
    rf.refresh(spark, wh, w)
    first = tables(spark, wh)
    rf.refresh(spark, wh, w)
    assert tables(spark, wh) == first
    log = wh.read_checks(spark).collect()
    assert log and all(r.passed for r in log)


def test_emptied_partition_is_dropped(spark, sf001):
    wh = warehouse(spark, sf001, "emptied")
    w = Window.of("2026-03-01", "2026-03-03")
    rf.restage(spark, wh, w)
    assert "start_date=2026-03-01" in partition_files(spark, wh.staged)
    rf.restage(spark, wh, w, as_of=as_utc("2000-01-01"))
    assert partition_files(spark, wh.staged) == {}
    assert wh.read_staged(spark).count() == 0


def test_sub_day_refresh_rewrites_only_its_partition(spark, sf001):
    wh = warehouse(spark, sf001, "subday")
    rf.restage(spark, wh, Window.of("2026-02-09", "2026-02-12"), as_of=as_utc("2026-02-13T12:00:00"))
    before = partition_files(spark, wh.staged)
    rf.restage(spark, wh, Window.of("2026-02-10T08:15:00", "2026-02-10T10:00:00"))
    after = partition_files(spark, wh.staged)
    for part in ("start_date=2026-02-09", "start_date=2026-02-11"):
        assert after[part] == before[part]
    staged = wh.read_staged(spark)
    raw = read_raw(spark, sf001)
    outside = stage(raw, Window.of("2026-02-09", "2026-02-12"), as_of=as_utc("2026-02-13T12:00:00")) \
        .where(~Window.of("2026-02-10T08:15:00", "2026-02-10T10:00:00").contains("start_time"))
    inside = stage(raw, Window.of("2026-02-10T08:15:00", "2026-02-10T10:00:00"))
    assert_same_rows(staged.collect(), outside.unionByName(inside).collect(), "sub-day")


def test_midweek_refresh_keeps_one_row_per_week(spark, sf001):
    wh = warehouse(spark, sf001, "midweek")
    rf.refresh(spark, wh, Window.of("2026-02-02", "2026-02-09"))
    rf.refresh(spark, wh, Window.of("2026-02-05", "2026-02-06"))
    weekly = wh.read_weekly(spark)
    assert weekly.count() == weekly.select("subject_id", "week_start", "data_type").distinct().count()


def test_full_refresh_holds_only_the_window(spark, sf001):
    wh = warehouse(spark, sf001, "full")
    rf.refresh(spark, wh, Window.of("2026-02-01", "2026-02-15"))
    w = Window.of("2026-03-01", "2026-03-08")
    rf.full_refresh(spark, wh, w)
    staged = wh.read_staged(spark)
    assert staged.where(~w.contains("start_time")).count() == 0
    assert_same_rows(staged.collect(), stage(read_raw(spark, sf001), w).collect(), "full")
    assert wh.read_daily(spark).where(F.col("date") < dt.date(2026, 3, 1)).count() == 0
    assert not os.path.exists(wh.raw)


def replayed(spark, wh):
    return sorted(tuple(r) for r in wh.read_staged(spark)
                  .select("subject_id", "data_type", "start_time", "end_time", "value",
                          "extracted_at").collect())


def test_partitioned_raw_source_is_pruned_by_day(spark, sf001):
    from wearlake.functions.time import utc_date
    from wearlake.plans.layout import Warehouse
    from wearlake.session import scratch_dir
    folder = scratch_dir(spark, "partitioned-raw")
    read_raw(spark, sf001).withColumn("start_date", utc_date("start_time")) \
        .write.partitionBy("start_date").parquet(folder)
    wh = Warehouse(scratch_dir(spark, "pruned"), (folder,))
    days = [dt.date(2026, 2, 10)]
    df = wh.read_raw(spark, days)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan and "start_date" in plan
    w = Window.of("2026-02-10", "2026-02-11")
    rf.restage(spark, wh, w)
    assert_same_rows(wh.read_staged(spark).collect(), stage(read_raw(spark, sf001), w).collect(), "pruned")


def test_replacing_into_a_table_without_partitions(spark, sf001):
    from wearlake.session import scratch_dir
    from wearlake.sources import schemas, sinks
    path = scratch_dir(spark, "no-partitions")
    empty = spark.createDataFrame([], sinks.layer_schema(schemas.DAILY, "date"))
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert sinks.replace_partitions(spark, path, empty, schemas.DAILY, "date", days, None) == days
    assert sinks.replace_partitions(spark, path, empty, schemas.DAILY, "date", days, None) == days
    row = spark.createDataFrame([(1, dt.date(2026, 3, 2), "steps", 5.0)],
                                sinks.layer_schema(schemas.DAILY, "date"))
    assert sinks.replace_partitions(spark, path, row, schemas.DAILY, "date", days, None) == days[:1]
    assert sinks.replace_partitions(spark, path, empty, schemas.DAILY, "date", days, None) == days
    assert sinks.read_current(spark, path, schemas.DAILY, "date").count() == 0


def test_appended_late_extraction_is_swept_in(spark):
    from helpers import EDGE_ROWS, raw_frame
    from wearlake.functions.time import utc_date
    from wearlake.plans.layout import Warehouse
    from wearlake.session import scratch_dir
    from wearlake.sources import sinks
    wh = Warehouse(scratch_dir(spark, "late-append"))
    first = [r for r in EDGE_ROWS if r[5] == "2026-03-04 06:00:00"]
    later = [r for r in EDGE_ROWS if r[5] == "2026-03-06 06:00:00"]

    def load(rows):
        sinks.append(raw_frame(spark, rows).withColumn("start_date", utc_date("start_time")),
                     wh.raw, "start_date")

    load(first)
    rf.refresh(spark, wh, Window.of("2026-03-01", "2026-03-04"))
    daily = {(r.date, r.data_type): r.metric_value for r in wh.read_daily(spark).collect()}
    assert daily[(dt.date(2026, 3, 1), "steps")] == 100.0
    assert (dt.date(2026, 3, 3), "heart_rate") not in daily
    load(later)
    rf.sweep(spark, wh, as_of="2026-03-06", days=5)
    daily = {(r.date, r.data_type): r.metric_value for r in wh.read_daily(spark).collect()}
    assert daily[(dt.date(2026, 3, 1), "steps")] == 120.0
    assert daily[(dt.date(2026, 3, 3), "heart_rate")] == 0.0
    assert daily[(dt.date(2026, 3, 4), "steps")] == 500.0
    weekly = {(r.week_start, r.data_type): r.metric_value for r in wh.read_weekly(spark).collect()}
    assert weekly[(dt.date(2026, 3, 2), "steps")] == 10500.0
    assert weekly[(dt.date(2026, 2, 23), "steps")] == 120.0


def test_quarantine_table_and_counts(spark, odd):
    from wearlake.operators import checks
    wh = warehouse(spark, odd, "quarantine")
    raw = read_raw(spark, odd)
    counts = {r.quarantine_reason: r.rows for r in rf.quarantine(spark, wh, raw).collect()}
    expected = {r.quarantine_reason: r.n for r in checks.with_quarantine_reason(raw)
                .where("quarantine_reason IS NOT NULL").groupBy("quarantine_reason")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == expected and counts
    assert rf.valid_rows(raw).count() + sum(counts.values()) == raw.count()
    staged = stage(rf.valid_rows(raw))
    got = {(r.check_name, r.column_name): r.observed for r in checks.staging_checks(staged).collect()}
    assert got[("not_null", "end_time")] == 0 and got[("non_negative", "value")] == 0


def test_imported_raw_log_refreshes_like_the_original(spark, odd):
    from wearlake.plans.layout import Warehouse
    from wearlake.session import scratch_dir
    wh = Warehouse(scratch_dir(spark, "imported"))
    rf.import_raw(spark, wh, read_raw(spark, odd))
    w = Window.of("2026-02-10", "2026-02-13")
    rf.restage(spark, wh, w)
    assert_same_rows(wh.read_staged(spark).collect(), stage(read_raw(spark, odd), w).collect(), "imported")
    plan = wh.read_raw(spark, w.days())._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "start_date#" in filters and "IN (2026-02-10,2026-02-11,2026-02-12)" in filters


def test_restaging_touched_groups_equals_restaging_whole_days(spark, odd):
    from helpers import raw_frame
    from wearlake.functions.time import utc_date
    from wearlake.plans.layout import Warehouse
    from wearlake.session import scratch_dir
    from wearlake.sources import sinks
    from wearlake.sources.tables import table_path
    window = Window.of("2026-01-05", "2026-04-13")
    wh = Warehouse(scratch_dir(spark, "groups"), (table_path(odd, "fitness_raw"),))
    rf.refresh(spark, wh, window)
    known = (read_raw(spark, odd)
             .where(F.col("subject_id").isNotNull() & (F.col("data_type") == "steps")
                    & window.contains("start_time"))
             .orderBy("start_time").first())
    at = known.start_time.strftime("%Y-%m-%d %H:%M:%S")
    # Made-up late rows: a correction of a known measurement, a new row for
    # another person, and one without a person id.
    late = [(known.subject_id, "steps", 4321, at, None, "2026-04-20 00:00:00"),
            (known.subject_id + 1000, "heart_rate", 77, at, at, "2026-04-20 00:00:00"),
            (None, "steps", 12, "2026-02-10 03:00:00", "2026-02-10 03:05:00", "2026-04-20 00:00:00")]
    rows = raw_frame(spark, late).withColumn("start_date", utc_date("start_time"))
    sinks.append(rows, wh.raw, "start_date")
    days = sorted({r.start_date for r in rows.select("start_date").collect()})
    rf.restage_groups(spark, wh, days, rows.select("subject_id", "start_date"))
    everything = read_raw(spark, odd).unionByName(raw_frame(spark, late))
    expected = stage(everything, window).collect()
    assert_same_rows(wh.read_staged(spark).collect(), expected, "staged")
    rf.restage_days(spark, wh, days)
    assert_same_rows(wh.read_staged(spark).collect(), expected, "staged by whole days")


def test_group_restaging_joins_on_keys(spark, sf001):
    from wearlake.plans.layout import staged_partition
    raw = staged_partition(read_raw(spark, sf001))
    keys = raw.select("subject_id", "start_date").distinct()
    for how in ("left_semi", "left_anti"):
        plan = raw.join(keys, rf._same_group(raw, keys), how)._jdf.queryExecution() \
            .executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_daily_runs_ingest_each_response_once(spark, sf001):
    responses = read_parquet(spark, f"{sf001}/dataset_responses.parquet", schemas.DATASET_RESPONSES)
    wh = Warehouse(tempfile.mkdtemp(prefix="wearlake-daily-"))
    last = responses.selectExpr("date_format(max(fetched_at) + interval 1 day, 'yyyy-MM-dd') d").first().d
    for day in ("2026-02-10", "2026-03-10", last, last):
        rf.daily_run(spark, wh, responses, "2026-02-09", day)
    points = responses.selectExpr("explode(point) p").count()
    assert wh.read_raw(spark).count() == points


def test_daily_run_takes_responses_that_land_late(spark, sf001):
    responses = read_parquet(spark, f"{sf001}/dataset_responses.parquet", schemas.DATASET_RESPONSES)
    wh = Warehouse(tempfile.mkdtemp(prefix="wearlake-late-"))
    last = responses.selectExpr("date_format(max(fetched_at) + interval 1 day, 'yyyy-MM-dd') d").first().d
    for landed in (responses.where("response_id % 3 > 0"), responses):
        rf.daily_run(spark, wh, landed, "2026-02-09", last)
    assert wh.read_raw(spark).count() == responses.selectExpr("explode(point) p").count()


def test_sweep_of_chosen_metrics_leaves_others(spark):
    folder = write_raw_folder(spark, EDGE_ROWS)
    wh = Warehouse(tempfile.mkdtemp(prefix="wearlake-sweep-"), (f"{folder}/fitness_raw.parquet",))
    rf.sweep(spark, wh, "2026-03-04", 3, data_types=["sleep", "heart_rate"])
    assert {r.data_type for r in wh.read_staged(spark).select("data_type").distinct().collect()} == {"sleep", "heart_rate"}
