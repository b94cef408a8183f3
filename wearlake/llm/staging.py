"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wearlake.session import scratch_dir

_saved: ContextVar[list[str]] = ContextVar("saved", default=[])


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write df below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running."""
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    _saved.set([*_saved.get(), folder])
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """An operator that saves its result, which should be small, and removes what it saved on the way."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        outer = _saved.set([])
        try:
            result = operator(*args, **kwargs)
            made = _saved.get()
            kept = save(result, operator.__name__)
        finally:
            _saved.reset(outer)
        jvm, conf = kept.sparkSession.sparkContext._jvm, kept.sparkSession.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        return kept
    return run


def text_batches(df: DataFrame) -> DataFrame:
    """df, with Arrow batches for Python kept small enough for long texts and packed sets."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


@contextmanager
def small_batches(spark: SparkSession, most: int) -> Iterator[None]:
    """Arrow batches for Python end at about `most` bytes in the jobs that run meanwhile, one row at least."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)
