"""Flattening landed dataset responses into raw measurement rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlake.functions.measures import point_value
from wearlake.functions.time import MICROS_PER_DAY, as_utc, day_number, nanos_to_timestamp, range_bounds
from wearlake.sources import schemas


def flatten_points(responses: DataFrame) -> DataFrame:
    """One row per element of `point`, with its list position.

    A NULL or empty list gives no rows; repeated, unordered and out-of-range
    points are kept as they are."""
    keep = [c for c in responses.columns if c != "point"]
    return responses.select(*keep, F.posexplode("point").alias("position", "p"))


def to_measurements(points: DataFrame, extracted_at: Column | dt.datetime) -> DataFrame:
    """Raw rows from flattened points, all tagged with one extraction time."""
    ts = extracted_at if isinstance(extracted_at, Column) else F.lit(as_utc(extracted_at))
    return points.select(*_measurement(ts))


def _measurement(extracted_at: Column) -> list[Column]:
    return [
        F.col("subject_id").cast("long").alias("subject_id"),
        F.col("data_type"),
        point_value("data_type", "p.value").alias("value"),
        nanos_to_timestamp("p.startTimeNanos").alias("start_time"),
        nanos_to_timestamp("p.endTimeNanos").alias("end_time"),
        extracted_at.cast("timestamp").alias("extracted_at"),
    ]


def ingest(responses: DataFrame, extracted_at: Column | dt.datetime) -> DataFrame:
    """Landed responses to raw rows: flatten, read the first value, convert times."""
    return schemas.conform(to_measurements(flatten_points(responses), extracted_at), schemas.RAW)


def combine(*feeds: DataFrame) -> DataFrame:
    """Bag union of metric feeds with the same columns (repeats are kept)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def without_deleted(responses: DataFrame) -> DataFrame:
    """Raw rows of all responses, without points that the source has since deleted.

    A later response of the same stream replaces all that earlier ones held for its range, even
    with nothing. Of the points left, one per person, metric and start stays: the one fetched last.

    Ranges are cut by UTC day, and days fetched again and again keep one piece with the latest fetch, so a
    point meets few pieces, and a person with very many points is spread over many days."""
    stream = ["subject_id", "data_type", "data_source_id", "day"]
    start, end = range_bounds("dataset_id")
    whole_day = MICROS_PER_DAY * 1000
    midnight = F.col("day") * F.lit(whole_day)
    fetch = F.struct("fetched_at", "response_id")
    pieces = (responses.select(*stream[:3], "fetched_at", "response_id", start.alias("start"), end.alias("end")).where("start < end")
              .withColumn("day", F.explode(F.sequence(day_number(F.col("start")), day_number(F.col("end") - 1))))
              .groupBy(*stream, F.greatest("start", midnight).alias("start"), F.least(F.col("end") - 1, midnight + F.lit(whole_day - 1)).alias("last"))
              .agg(F.max(fetch).alias("latest")))

    nanos = F.col("p.startTimeNanos").try_cast("long")
    points = flatten_points(responses).withColumn("at", nanos).where("at is not null").withColumn("day", day_number(F.col("at")))
    replaced = [points[c].eqNullSafe(pieces[c]) for c in stream] + [
        points["at"] >= pieces["start"], points["at"] <= pieces["last"],
        F.struct(points["fetched_at"], points["response_id"]) < pieces["latest"]]
    left = points.join(pieces, replaced, "left_anti")

    rows = left.select("response_id", *_measurement(F.col("fetched_at")))
    newest = Window.partitionBy("subject_id", "data_type", "start_time").orderBy(
        *[F.col(c).desc_nulls_last() for c in ("extracted_at", "response_id", "end_time", "value")])
    return schemas.conform(rows.withColumn("place", F.row_number().over(newest)).where("place = 1"), schemas.RAW)
