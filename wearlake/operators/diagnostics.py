"""Diagnostics of landed responses, source listings and refresh requests.

Everything here is a per-row projection with array functions or a small
aggregate per person; no response is ever exploded just to be counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wearlake.functions.measures import DEFAULT_METRICS, HEART_RATE, SLEEP
from wearlake.functions.time import (MICROS_PER_DAY, Window, as_utc, day_number, range_bounds, range_id,
                                     timestamp_to_nanos, utc_midnight)

#: Days after which a metric's data of a day has reached the source; others are there at once.
SYNC_DAYS = {HEART_RATE: 3, SLEEP: 3}
#: Start of the ids of merged streams, which hold what all of a person's devices measured.
MERGED = "derived:"


def point_total(point: Column | str = "point") -> Column:
    """Number of points; a NULL list counts 0."""
    p = F.col(point) if isinstance(point, str) else point
    return F.coalesce(F.array_size(p), F.lit(0)).cast("long")


def point_counts(responses: DataFrame) -> DataFrame:
    """Responses, empty responses and points per subject and metric."""
    n = point_total()
    return (responses.groupBy("subject_id", "data_type")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(n == 0).alias("empty_responses"),
                 F.sum(n).alias("points")))


def _start_nanos(p: Column) -> Column:
    return p.getField("startTimeNanos").try_cast("long")


def last_point(responses: DataFrame) -> DataFrame:
    """The last point by list position next to the latest point by time."""
    latest = F.array_max(F.transform(
        "point", lambda p: F.struct(_start_nanos(p).alias("n"),
                                    p.getField("startTimeNanos").alias("text"))))
    last = F.try_element_at("point", F.lit(-1)).getField("startTimeNanos")
    return (responses.where(point_total() > 0)
            .select("response_id",
                    last.alias("last_by_position_nanos"),
                    latest.getField("text").alias("latest_start_nanos"))
            .withColumn("in_order", F.col("last_by_position_nanos") == F.col("latest_start_nanos")))


def _count(arr: Column, pred) -> Column:
    return F.coalesce(F.array_size(F.filter(arr, pred)), F.lit(0)).cast("long")


def response_anomalies(responses: DataFrame) -> DataFrame:
    """Per response: shapes the flattening must tolerate."""
    bounds = F.split("dataset_id", "-")
    lo = F.get(bounds, 0).try_cast("long")
    hi = F.get(bounds, 1).try_cast("long")
    points = F.col("point")
    is_hr = F.col("data_type") == F.lit(HEART_RATE)

    def wrong_field(p):
        first = F.get(p.getField("value"), 0)
        empty = F.coalesce(F.array_size(p.getField("value")), F.lit(0)) == 0
        missing = F.when(is_hr, first.getField("fpVal").isNull()) \
            .otherwise(first.getField("intVal").isNull())
        return ~empty & missing

    # Start times are parsed once into a column; the order test then compares
    # neighbours of that array in one linear pass.
    starts = F.col("_starts")
    unordered = F.array_contains(
        F.transform(starts, lambda x, i: x < F.get(starts, i - 1)), True)
    return (responses.withColumn("_starts", F.transform(points, _start_nanos))
            .select(
                "response_id", "subject_id", "data_type",
                point_total().alias("point_count"),
                points.isNull().alias("missing_points"),
                _count(points, lambda p: F.coalesce(F.array_size(p.getField("value")), F.lit(0)) == 0)
                .alias("empty_values"),
                _count(points, lambda p: F.array_size(p.getField("value")) > 1).alias("multi_values"),
                _count(points, wrong_field).alias("wrong_field"),
                _count(starts, lambda n: (n < lo) | (n >= hi)).alias("out_of_range"),
                F.coalesce(unordered, F.lit(False)).alias("unordered"),
            ))


def type_matches(data_source: Column, term: str) -> Column:
    """A listed stream's type name, lower-cased, contains the term; NULL never matches."""
    name = data_source.getField("dataType").getField("name")
    return F.coalesce(F.lower(name).contains(term.lower()), F.lit(False))


def find_sources(catalogs: DataFrame, term: str) -> DataFrame:
    """Listing entries whose type name contains the term: subject_id,
    catalog_id, fetched_at, data_stream_id."""
    return (catalogs.select("subject_id", "catalog_id", "fetched_at",
                            F.explode("dataSource").alias("ds"))
            .where(type_matches(F.col("ds"), term))
            .select("subject_id", "catalog_id", "fetched_at",
                    F.col("ds.dataStreamId").alias("data_stream_id")))


def stream_inventory(catalogs: DataFrame, term: str) -> DataFrame:
    """Per subject and matching stream: first and last listing time and listings."""
    return (find_sources(catalogs, term)
            .groupBy("subject_id", "data_stream_id")
            .agg(F.min("fetched_at").alias("first_listed"),
                 F.max("fetched_at").alias("last_listed"),
                 F.count_distinct("catalog_id").alias("listings")))


def source_diagnostics(catalogs: DataFrame, responses: DataFrame, as_of: dt.datetime,
                       days: int = 14, term: str = HEART_RATE) -> DataFrame:
    """Per subject: matching streams in the latest listing, heart-rate points
    fetched in the trailing window and the last point of the latest response."""
    latest = (catalogs.groupBy("subject_id")
              .agg(F.max(F.struct("fetched_at", "catalog_id", "dataSource")).alias("l")))
    matching = F.filter(F.col("l.dataSource"), lambda ds: type_matches(ds, term))
    ids = F.filter(F.array_distinct(F.transform(matching, lambda ds: ds.getField("dataStreamId"))),
                   lambda x: x.isNotNull())
    streams = latest.select("subject_id", F.array_size(ids).cast("long").alias("matching_streams"))

    window = Window.trailing(as_of, days)
    recent = responses.where((F.col("data_type") == F.lit(term)) & window.contains("fetched_at"))
    fetched = (recent.groupBy("subject_id")
               .agg(F.sum(point_total()).alias("point_count"),
                    F.max(F.struct("fetched_at", "response_id",
                                   F.try_element_at("point", F.lit(-1)).alias("last")))
                    .alias("r")))
    subjects = catalogs.select("subject_id").unionByName(responses.select("subject_id")).distinct()
    return (subjects.join(streams, "subject_id", "left").join(fetched, "subject_id", "left")
            .select("subject_id",
                    F.coalesce("matching_streams", F.lit(0)).cast("long").alias("matching_streams"),
                    F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count"),
                    F.col("r.last.startTimeNanos").alias("last_start_nanos"),
                    F.when(F.col("r.last").isNotNull(),
                           F.to_json("r.last", {"ignoreNullFields": "false"}))
                    .alias("last_point_json")))


def requested_metrics(data_types: Column | str = "data_types") -> Column:
    """Metrics of a request: NULL means the default three; entries as written."""
    dts = F.col(data_types) if isinstance(data_types, str) else data_types
    default = F.array(*[F.lit(m) for m in DEFAULT_METRICS])
    return F.when(dts.isNull(), default).otherwise(F.array_distinct(dts))


def request_ranges(runs: DataFrame) -> DataFrame:
    """One row per run and requested metric with the dataset range to fetch."""
    start_ns = timestamp_to_nanos("window_start")
    end_ns = timestamp_to_nanos("window_end")
    return runs.select(
        "run_id", F.explode(requested_metrics()).alias("data_type"),
        range_id(start_ns, end_ns).alias("dataset_id"),
        start_ns.alias("range_start_ns"), end_ns.alias("range_end_ns"))


def validate_requests(runs: DataFrame) -> DataFrame:
    """Per run: empty window, unknown metric names and whether it refreshes nothing."""
    known = [F.lit(m) for m in DEFAULT_METRICS]

    def is_known(x):
        return F.coalesce(x.isin(*known), F.lit(False))

    empty = F.col("window_end") <= F.col("window_start")
    unknown = F.coalesce(F.array_size(F.filter("data_types", lambda x: ~is_known(x))), F.lit(0))
    none_known = F.col("data_types").isNotNull() & ~F.exists("data_types", is_known)
    span = (F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(float(MICROS_PER_DAY))
    return runs.select("run_id", empty.alias("empty_window"),
                       unknown.cast("int").alias("unknown_metrics"),
                       (empty | none_known).alias("refreshes_nothing"),
                       span.cast("double").alias("window_days"))


def fetch_plan(subjects: DataFrame, responses: DataFrame, window: Window, as_of: dt.datetime) -> DataFrame:
    """Ranges of whole days still to be requested per person and metric, as known at `as_of`.

    A day is settled once a response that spans all of it was fetched after its end and after the
    time that late devices take. Every other day of the window is in one range, with the
    number of days never fetched and of those fetched too early. Points are not read."""
    days = window.days()
    first, last = ((d - dt.date(1970, 1, 1)).days for d in (days[0], days[-1]))
    start, end = range_bounds("dataset_id")
    fetched = (responses.where((F.col("fetched_at") < F.lit(as_utc(as_of))) & F.col("data_source_id").startswith(MERGED))
               .select("subject_id", "data_type", "fetched_at", F.greatest(-day_number(-start), F.lit(first)).alias("low"),
                       F.least(day_number(end) - 1, F.lit(last)).alias("high"), start.alias("start"), end.alias("end"))
               .where("start is not null and end is not null and low <= high")
               .withColumn("day", F.explode(F.sequence("low", "high")))
               .groupBy("subject_id", "data_type", "day").agg(F.max("fetched_at").alias("fetched_at")))
    needed = (subjects.select("subject_id").distinct()
              .withColumn("data_type", F.explode(F.array(*[F.lit(m) for m in DEFAULT_METRICS])))
              .withColumn("day", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))))
    wait = F.coalesce(*[F.when(F.col("data_type") == m, F.lit(n)) for m, n in SYNC_DAYS.items()], F.lit(0))

    def midnight(day: Column) -> Column:
        return utc_midnight(F.date_from_unix_date(day.cast("int")))

    open_days = (needed.join(fetched, ["subject_id", "data_type", "day"], "left")
                 .where(F.col("fetched_at").isNull() | (F.col("fetched_at") < midnight(F.col("day") + 1 + wait))))
    place = F.row_number().over(W.partitionBy("subject_id", "data_type").orderBy("day"))
    runs = (open_days.withColumn("run", F.col("day") - place).groupBy("subject_id", "data_type", "run")
            .agg(F.min("day").alias("low"), (F.max("day") + 1).alias("high"),
                 F.count_if(F.col("fetched_at").isNull()).alias("never_fetched"), F.count("fetched_at").alias("fetched_early")))
    low, high = F.col("low"), F.col("high")
    return runs.select(
        "subject_id", "data_type", F.date_from_unix_date(low.cast("int")).alias("start_date"),
        F.date_from_unix_date(high.cast("int")).alias("end_date"), "never_fetched", "fetched_early",
        range_id(timestamp_to_nanos(midnight(low)), timestamp_to_nanos(midnight(high))).alias("dataset_id"))
