import datetime as dt

from pyspark.sql import functions as F

from wearlake.functions.time import nanos_to_timestamp, utc_date


def test_times_before_1970_round_down(spark):
    row = spark.sql("select timestamp '1969-12-31 12:00:00 UTC' t").select(
        utc_date("t").alias("d"), F.unix_micros(nanos_to_timestamp(F.lit("-1600"))).alias("n")).first()
    assert (row.d, row.n) == (dt.date(1969, 12, 31), -2)
