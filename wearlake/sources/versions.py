"""Which files of a warehouse's tables are in use.

A table is a folder of numbered slots, each laid out by date. One small file beside the tables
lists the slots that hold the rows of each table and date. A write fills a slot that its dates do not
use, so rows in use are never touched, and then swaps that file in one step, for several tables at
once if they belong together. A run that stops before the swap has changed nothing; what it left behind
is overwritten when the slot is next filled. Run one writing process per warehouse at a time."""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

SLOT = "slot"
FILE = "_tables.json"
#: Stands for rows without a date, and for all rows of a table that is not laid out by date.
UNDATED = ""
_swap = threading.Lock()


class Write(NamedTuple):
    """Rows written to a slot that no reader sees yet."""

    path: str
    slot: int
    dates: frozenset[str]  # those that received rows
    replaced: frozenset[str] | None  # dates whose other rows go; None: of all dates


def _place(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(posixpath.join(posixpath.dirname(path.rstrip("/")), FILE))
    fs = place.getFileSystem(conf)
    return jvm, conf, fs, fs.makeQualified(place)


def _read(spark: SparkSession, path: str) -> dict[str, dict[str, list[int]]]:
    jvm, _, fs, place = _place(spark, path)
    if not fs.exists(place):
        return {}
    stream = fs.open(place)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """The slots in use for each date of a table."""
    return _read(spark, path).get(posixpath.basename(path.rstrip("/")), {})


def free_slot(used: dict[str, list[int]], dates: Iterable[str] | None = None) -> int:
    """The least slot that none of the dates use; with None, that no date uses."""
    taken = {slot for date in (used if dates is None else dates) for slot in used.get(date, [])}
    return next(slot for slot in range(len(taken) + 1) if slot not in taken)


def stored_slots(spark: SparkSession, path: str) -> set[int]:
    """All slots of a table that exist on disk, in use or not."""
    jvm, _, fs, _ = _place(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(name.removeprefix(f"{SLOT}=")) for name in names if name.startswith(f"{SLOT}=")}


def commit(spark: SparkSession, *writes: Write) -> None:
    """Makes the writes visible, all at once. Their tables must lie in one folder."""
    if not writes:
        return
    with _swap:
        tables = _read(spark, writes[0].path)
        for write in writes:
            name = posixpath.basename(write.path.rstrip("/"))
            gone = write.replaced
            slots = {} if gone is None else {d: s for d, s in tables.get(name, {}).items() if d not in gone}
            for date in write.dates:
                slots[date] = [*slots.get(date, []), write.slot]
            tables[name] = slots
        _write(spark, writes[0].path, json.dumps(tables, sort_keys=True))


def _write(spark: SparkSession, path: str, text: str) -> None:
    jvm, conf, fs, place = _place(spark, path)
    fresh = jvm.org.apache.hadoop.fs.Path(place.getParent(), f"{FILE}.{uuid.uuid4().hex}")
    stream = fs.create(fresh, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), conf).rename(fresh, place, options)
