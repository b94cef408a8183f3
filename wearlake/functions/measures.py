"""Metric vocabulary and the per-row expressions of staging and ingestion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = "steps"
HEART_RATE = "heart_rate"
SLEEP = "sleep"

# Metrics a refresh covers when no list is given.
DEFAULT_METRICS = (STEPS, HEART_RATE, SLEEP)

# Sleep-segment codes of the fitness API and the stage names they decode to.
SLEEP_STAGES = {1: "awake", 2: "sleep", 3: "out_of_bed", 4: "light", 5: "deep", 6: "rem"}

# Stages that count as time asleep in sleep sessions.
ASLEEP_CODES = (2, 4, 5, 6)

# Stage code of an awake segment (a wake-up inside a session).
AWAKE_CODE = 1

# Stage column name used for segments whose code is not in SLEEP_STAGES.
UNKNOWN_STAGE = "unknown"

STEP_GOAL = 10_000
ACTIVE_DAY_STEPS = 5_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes, truncated toward zero, as hours; NULL without an end."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)) / F.lit(60.0)


def sleep_stage(data_type: Column | str, value: Column | str) -> Column:
    """Stage name of a sleep row's code; NULL for other codes and other metrics.

    The double value is compared directly, so 4.5 is no code."""
    dtype, v = _col(data_type), _col(value)
    expr = None
    for code, name in SLEEP_STAGES.items():
        cond = (dtype == F.lit(SLEEP)) & (v == F.lit(float(code)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def point_value(data_type: Column | str, values: Column | str) -> Column:
    """First entry of a point's value list: fpVal for heart rate, intVal otherwise.

    An empty or missing list, or a NULL field, gives 0."""
    first = F.get(_col(values), 0)
    v = F.when(_col(data_type) == F.lit(HEART_RATE), first.getField("fpVal")) \
        .otherwise(first.getField("intVal").cast("double"))
    return F.coalesce(v, F.lit(0.0))


def metric_value(data_type: Column | str, mean_value: Column, total_value: Column,
                 sleep_hours: Column) -> Column:
    """Reducer chosen by metric: heart rate a mean, sleep hours, anything else a total."""
    dtype = _col(data_type)
    return (F.when(dtype == F.lit(HEART_RATE), mean_value)
            .when(dtype == F.lit(SLEEP), sleep_hours)
            .otherwise(total_value))


def text_key(data_type: Column | str, start_time: Column | str) -> Column:
    """Metric and start time as one text key; NULL when either part is NULL."""
    return F.concat(_col(data_type), _col(start_time).cast("string"))
