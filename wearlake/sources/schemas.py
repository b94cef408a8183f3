"""Declared schemas of every table the library reads or writes.

Payload schemas list only the fields the flattening reads; no schema is ever
inferred from JSON or Parquet footers.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_ENTRY = T.StructType([
    T.StructField("intVal", T.LongType()),
    T.StructField("fpVal", T.DoubleType()),
])

POINT = T.StructType([
    T.StructField("startTimeNanos", T.StringType()),
    T.StructField("endTimeNanos", T.StringType()),
    T.StructField("value", T.ArrayType(VALUE_ENTRY)),
])

DATASET_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("data_source_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("point", T.ArrayType(POINT)),
])

# One landed response document as the API returns it; subject and metric come
# from the folder it was landed in.
DATASET_DOCUMENT = T.StructType([
    T.StructField("point", T.ArrayType(POINT)),
])

DATA_SOURCE = T.StructType([
    T.StructField("dataStreamId", T.StringType()),
    T.StructField("dataType", T.StructType([T.StructField("name", T.StringType())])),
])

SOURCE_CATALOGS = T.StructType([
    T.StructField("catalog_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("dataSource", T.ArrayType(DATA_SOURCE)),
])

SUBJECTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("enrolled_at", T.TimestampType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
])

BACKED_OUT = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("removed", T.LongType()),
    T.StructField("restored", T.LongType()),
    T.StructField("old_value", T.DoubleType()),
    T.StructField("new_value", T.DoubleType()),
    T.StructField("run", T.StringType()),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("full_refresh", T.BooleanType()),
    T.StructField("data_types", T.ArrayType(T.StringType())),
])

RAW = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("extracted_at", T.TimestampType()),
])

STAGED = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("duration_hours", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("sleep_stage", T.StringType()),
])

DAILY = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
])

WEEKLY = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
])

# Sums from which every report of whole days is made.
DAY_SUMS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("value_sum", T.DoubleType()),
    T.StructField("value_count", T.LongType()),
    T.StructField("hours_sum", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])

LONG_TERM = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("days", T.LongType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("lowest_day", T.DoubleType()),
    T.StructField("highest_day", T.DoubleType()),
])

SLEEP_STAGES = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("sleep_stage", T.StringType()),
    T.StructField("duration_hours", T.DoubleType()),
])

CHECK_RESULTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """The schema with one more (partition) column appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def conform(df, schema: T.StructType):
    """The declared columns of `schema`, in order, cast to their declared types
    (a subject id read from a folder name as int becomes a long, say)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
