"""Data checks that report, never drop rows.

Each check is an aggregate counting violating rows; a table's checks run as one
aggregation and come back as rows of (check_name, column_name, observed,
expected, passed).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    name: str
    column: str
    violations: Column
    expected: int = 0


def not_null(col: str) -> Check:
    return Check("not_null", col, F.count_if(F.col(col).isNull()))


def non_negative(col: str) -> Check:
    """Rows below 0; NULL and NaN pass (NaN is not below 0 in Spark)."""
    return Check("non_negative", col, F.count_if(F.col(col) < F.lit(0)))


def positive(col: str) -> Check:
    """Rows at or below 0; NULL passes."""
    return Check("positive", col, F.count_if(F.col(col) <= F.lit(0)))


def no_duplicates(keys: Sequence[str], name: str = "no_duplicate_records") -> Check:
    """Rows minus distinct keys; a key with a NULL part counts as a violation."""
    return Check(name, ",".join(keys), F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys]))


def unique(col: str) -> Check:
    """Rows minus distinct non-NULL values."""
    return Check("unique", col, F.count(F.lit(1)) - F.count_distinct(F.col(col)))


def accepted_values(col: str, values: Sequence[str]) -> Check:
    """Rows whose value is not exactly one of `values` (NULL is not accepted)."""
    ok = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return Check("accepted_values", col, F.count_if(~ok))


def keys_not_null(keys: Sequence[str]) -> Check:
    """Rows with a NULL in any key column."""
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    return Check("key_not_null", ",".join(keys), F.count_if(cond))


def expect(name: str, aggregate: Column, value: int, column: str = "") -> Check:
    """A named scalar aggregate that must equal `value`."""
    return Check(name, column, aggregate, value)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks in one pass: check_name, column_name, observed, expected, passed."""
    counts = df.agg(*[c.violations.cast("long").alias(f"_check{i}") for i, c in enumerate(checks)])
    rows = [F.struct(F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"),
                     F.coalesce(F.col(f"_check{i}"), F.lit(0)).cast("long").alias("observed"),
                     F.lit(c.expected).cast("long").alias("expected"))
            for i, c in enumerate(checks)]
    return (counts.select(F.inline(F.array(*rows)))
            .withColumn("passed", F.col("observed") == F.col("expected")))


STAGED_KEY = ("subject_id", "data_type", "start_time")


def staging_checks(staged: DataFrame) -> DataFrame:
    """Not-null time and metric columns, non-negative duration and value, unique keys."""
    return run_checks(staged, [
        not_null("data_type"), not_null("start_time"), not_null("end_time"),
        non_negative("duration_hours"), non_negative("value"),
        no_duplicates(STAGED_KEY),
    ])


def report_checks(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-negative metric_value and a unique, non-null primary key."""
    rows = run_checks(report, [non_negative("metric_value"), keys_not_null(keys),
                               no_duplicates(keys, "key_unique")])
    return rows.drop("column_name")


def quarantine_reason() -> Column:
    """First reason a raw row would break the staged table's checks, else NULL."""
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(F.col("end_time").isNull(), F.lit("null_end"))
            .when(F.col("value") < F.lit(0.0), F.lit("negative_value"))
            .when(F.col("end_time") < F.col("start_time"), F.lit("end_before_start")))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("quarantine_reason", quarantine_reason())
