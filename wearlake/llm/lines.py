"""Removal of passages that repeat across documents, found by runs of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlake.llm.staging import save

WIDTH = 3


def _with(value: Column, use) -> Column:
    """use(value), with the value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(lines: Column, width: int) -> Column:
    """(at, a, b) for each run of `width` lines that isn't blank; a and b are a 128-bit hash."""
    def one(i: Column) -> Column:
        run = [F.get(lines, i + k) for k in range(width)]
        return F.struct(i.alias("at"), F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(1), *run).alias("b"),
                        (F.length(F.trim(F.concat(*run))) == 0).alias("blank"))
    starts = F.when(F.size(lines) >= width, F.sequence(F.lit(0), F.size(lines) - width))
    return F.filter(F.transform(starts, one), lambda w: ~w["blank"])


def drop_repeated_windows(df: DataFrame, text: str = "text", key: str = "doc_id",
                          width: int = WIDTH) -> DataFrame:
    """Removes every later occurrence of `width` consecutive lines and adds `lines_removed`.

    Occurrences are ordered by key, then by line. The first stays whole, even where a later
    occurrence of another run overlaps it, so each passage is left in the corpus once; all other
    lines that repeated runs cover go. Blank runs never count as repeats. A NULL text stays
    NULL and a text of fewer lines stays as it is, both with 0 lines removed. Rows alike in key
    and text count as one document and are treated alike; NULL keys come first. An empty table
    gives no rows."""
    kept = [c for c in df.columns if c != "lines_removed"]
    whole = df.select(F.struct(*kept).alias("row"), F.col(text).alias("text"),
                      F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("t")).alias("id"))
    runs = save(whole.select("id", F.explode(_with(F.split("text", "\n"), lambda lines: _windows(lines, width))).alias("w"))
                .select("id", "w.at", "w.a", "w.b"), "line-windows")

    here = F.struct("id", "at")
    repeated = (runs.groupBy("a", "b").agg(F.min(here).alias("first"), F.max(here).alias("last"))
                .where("first != last"))
    # A line goes if a repeated run covers it, unless it belongs to the first occurrence of any.
    later = (runs.join(repeated, ["a", "b"])
             .select("id", F.explode(F.sequence("at", F.col("at") + width - 1)).alias("line"), (here == F.col("first")).alias("first"))
             .groupBy("id", "line").agg(F.max("first").alias("stays")).where("not stays"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("line"))
    islands = (later.withColumn("island", F.col("line") - place).groupBy("id", "island")
               .agg(F.min("line").alias("start"), (F.max("line") + 1).alias("stop")))
    covered = islands.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("gone"))

    gone = F.col("gone")

    def rest(lines: Column) -> Column:
        def between(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["stop"])
            stop = F.when(i == F.size(gone), F.size(lines)).otherwise(F.get(gone, i)["start"])
            return F.slice(lines, start + 1, stop - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between)), "\n")

    count = F.aggregate(gone, F.lit(0), lambda n, r: n + r["stop"] - r["start"])
    out = {c: F.col("row")[c] for c in kept} | {text: F.when(gone.isNull(), F.col("text")).otherwise(_with(F.split("text", "\n"), rest))}
    return whole.join(covered, "id", "left").select(
        *[v.alias(c) for c, v in out.items()], F.coalesce(count, F.lit(0)).alias("lines_removed"))
