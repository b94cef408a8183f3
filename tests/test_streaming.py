"""Streams processed in several batches and restarts end equal to batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from helpers import EDGE_ROWS, raw_frame
from wearlake.functions.time import Window
from wearlake.operators import reports
from wearlake.operators.ingest import ingest
from wearlake.operators.staging import stage
from wearlake.plans.layout import Warehouse
from wearlake.plans.refresh import ingest_responses
from wearlake.session import scratch_dir
from wearlake.sources import schemas
from wearlake.sources.tables import read_raw, read_responses
from wearlake.streaming import ingest_stream as ing
from wearlake.streaming import jobs
from wearlake.streaming.refresh_stream import raw_stream, refresh_batch, start_refresh_stream

W = Window.of("2026-01-05", "2026-04-13")


def land_in_parts(df, parts, folder):
    """Write a table as `parts` files, in an order unrelated to extraction time."""
    bucket = F.pmod(F.hash(*df.columns), F.lit(parts))
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(bucket == i).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def move_into(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_refresh_stream_equals_batch_across_restarts(spark, odd):
    raw = read_raw(spark, odd)
    work = tempfile.mkdtemp(prefix="wearlake-stream-")
    parts = land_in_parts(raw, 5, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    move_into(parts[:2], landing)
    wh = Warehouse(scratch_dir(spark, "stream-test"), (landing,))
    checkpoint = os.path.join(work, "checkpoint")

    def run():
        q = start_refresh_stream(spark, wh, raw_stream(spark, landing, max_files_per_trigger=1),
                                 checkpoint, W)
        q.awaitTermination()
        return q

    run()
    move_into(parts[2:], landing)
    q = run()
    assert q.lastProgress is not None
    run()  # nothing new: a restart with no input changes nothing
    assert_same_rows(wh.read_staged(spark).collect(), stage(raw, W).collect(), "staged")
    assert_same_rows(wh.read_daily(spark).collect(),
                     reports.daily_metrics(stage(raw, W)).collect(), "daily")
    assert_same_rows(wh.read_weekly(spark).collect(),
                     reports.weekly_metrics(stage(raw, W)).collect(), "weekly")


def test_streams_and_batch_loads_fill_one_raw_log(spark, odd):
    responses = read_responses(spark, odd)
    work = tempfile.mkdtemp(prefix="wearlake-ingest-")
    parts = land_in_parts(responses, 5, os.path.join(work, "parts"))
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    wh = Warehouse(os.path.join(work, "warehouse"))

    def load(part):
        ingest_responses(spark, wh, spark.read.schema(responses.schema).parquet(part), "2026-04-20")

    def run():
        ing.start_ingest_stream(wh, ing.response_stream(spark, landing, max_files_per_trigger=1), checkpoint).awaitTermination()

    load(parts[0])
    move_into(parts[1:3], landing)
    run()
    load(parts[3])
    move_into(parts[4:], landing)
    run()
    last = max(int(name.split("=")[1]) for _, names, _ in os.walk(wh.streamed) for name in names if name.startswith("batch="))
    for name in (str(last), f".{last}.crc"):  # as if the stream had stopped before recording its last batch
        os.remove(os.path.join(checkpoint, "commits", name))
    run()
    got = wh.read_raw(spark)
    expected = ingest(responses, F.lit(None).cast("timestamp"))
    cols = ["subject_id", "data_type", "value", "start_time", "end_time"]
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect(), "ingest")
    assert got.select("extracted_at").distinct().count() <= 4


def test_late_arrivals_are_emitted_once(spark, odd):
    raw = read_raw(spark, odd)
    work = tempfile.mkdtemp(prefix="wearlake-late-")
    parts = land_in_parts(raw, 3, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    sink, checkpoint = os.path.join(work, "late"), os.path.join(work, "checkpoint")

    def run():
        ing.start_file_sink(ing.late_rows(raw_stream(spark, landing)), sink, checkpoint).awaitTermination()

    move_into(parts[:2], landing)
    run()
    move_into(parts[2:], landing)
    run()
    run()
    assert_same_rows(spark.read.parquet(sink).collect(), ing.late_rows(raw).collect(), "late")


def test_stream_without_raw_log_equals_staging_all(spark, tmp_path):
    """New rows, a late correction and a replayed batch, in an order unlike that of extraction."""
    late, early = EDGE_ROWS[1:2] + EDGE_ROWS[7:8], EDGE_ROWS
    wh = Warehouse(str(tmp_path / "warehouse"))
    handle = refresh_batch(wh)
    for rows in (late, early, early):
        handle(raw_frame(spark, rows), 0)
    columns = schemas.columns(schemas.STAGED)
    expected = stage(raw_frame(spark, EDGE_ROWS)).select(*columns)
    assert sorted(map(str, wh.read_staged(spark).collect())) == sorted(map(str, expected.collect()))


def test_streams_read_tables_of_one_or_many_files(spark, odd, tmp_path):
    raw, responses = read_raw(spark, odd), read_responses(spark, odd)
    for parts in (1, 3):
        folder = str(tmp_path / f"{parts}-files")
        raw.repartition(parts).write.parquet(os.path.join(folder, "fitness_raw.parquet"))
        responses.repartition(parts).write.parquet(os.path.join(folder, "dataset_responses.parquet"))
        assert_same_rows(jobs.stream_late_arrivals(spark, folder).collect(), ing.late_rows(raw).collect(), "late")
        assert jobs.stream_ingest_responses(spark, folder).count() == ingest(responses, F.current_timestamp()).count()
    assert_same_rows(jobs.stream_late_arrivals(spark, odd).collect(), ing.late_rows(raw).collect(), "late, single file")
    assert_same_rows(jobs.stream_daily_report(spark, folder).collect(), reports.daily_metrics(stage(raw)).collect(), "daily")
    os.makedirs(tmp_path / "empty" / "fitness_raw.parquet")
    assert jobs.stream_late_arrivals(spark, str(tmp_path / "empty")).count() == 0
