"""Seeds, month layouts, views and small helpers."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import EDGE_ROWS, raw_frame
from wearlake.functions.measures import text_key
from wearlake.operators import checks
from wearlake.operators.ingest import combine
from wearlake.sources import schemas
from wearlake.sources.tables import as_view, read_months, read_seed

SEED = T.StructType([T.StructField("device_model", T.StringType()),
                     T.StructField("steps_per_km", T.IntegerType())])


def test_seed_csv_and_view(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    with open(os.path.join(folder, "devices.csv"), "w") as f:
        f.write("device_model,steps_per_km\nband 5,1300\nwatch,1250\n")
    df = as_view(read_seed(spark, folder, SEED), "devices")
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM devices").collect()) == \
        [("band 5", 1300), ("watch", 1250)]
    assert df.schema == SEED


def test_months_layout_reads_only_listed_kinds_and_months(spark):
    root = tempfile.mkdtemp(prefix="months-")
    raw = raw_frame(spark, EDGE_ROWS)
    for kind in ("steps", "sleep"):
        raw.where(F.col("data_type") == kind).write.parquet(f"{root}/{kind}/2026-03")
    got = read_months(spark, root, ["sleep", "heart_rate"], ["2026-03", "2026-04"], schemas.RAW)
    assert {r.data_type for r in got.collect()} == {"sleep"}


def test_combine_keeps_repeats_and_text_key(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    both = combine(raw, raw)
    assert both.count() == 2 * raw.count()
    key = raw.select(text_key("data_type", "start_time").alias("k")).first().k
    assert key == "steps2026-03-01 00:00:00"


def test_expect_compares_with_the_expected_value(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    rows = checks.run_checks(raw, [checks.expect("row_count", F.count(F.lit(1)), 15),
                                   checks.expect("sleep_rows", F.count_if(F.col("data_type") == "sleep"), 1)]).collect()
    assert {(r.check_name, r.observed, r.passed) for r in rows} == {("row_count", 15, True),
                                                                    ("sleep_rows", 7, False)}


def test_iso_day_and_conform(spark):
    import datetime as dt
    from wearlake.functions.time import iso_day_start
    from wearlake.sources.schemas import conform
    df = spark.createDataFrame([("2026-03-01", 7)], "d string, subject_id int")
    assert df.select(iso_day_start("d").alias("t")).first().t == dt.datetime(2026, 3, 1)
    out = conform(df.withColumnRenamed("d", "data_type"), T.StructType([
        T.StructField("subject_id", T.LongType()), T.StructField("data_type", T.StringType())]))
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        ("subject_id", T.LongType()), ("data_type", T.StringType())]


def test_command_line_refresh(spark, sf001):
    import os
    from wearlake.__main__ import main
    from wearlake.functions.time import Window
    from wearlake.operators.staging import stage
    from wearlake.plans.layout import Warehouse
    from wearlake.session import scratch_dir
    from wearlake.sources.tables import read_raw
    from compare import assert_same_rows
    root = scratch_dir(spark, "cli")
    raw = os.path.join(sf001, "fitness_raw.parquet")
    assert main(["refresh", "--root", root, "--raw", raw, "--start", "2026-02-10",
                 "--end", "2026-02-12"]) == 0
    got = Warehouse(root).read_staged(spark).collect()
    assert_same_rows(got, stage(read_raw(spark, sf001), Window.of("2026-02-10", "2026-02-12")).collect(), "cli")
