"""Shards that all carry the corpus mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def _running_total(counts: DataFrame, groups: list[str], bin_: str) -> DataFrame:
    """Adds `before` (rows in earlier bins of the group) and `total` (rows of the group)."""
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*groups, bin_, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("total"))


def interleave(df: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id",
               seed: int = 0) -> DataFrame:
    """Proportional stratified interleaving: adds `shard` (0 to shards - 1) and `slot`.

    Rows are shuffled by seed within each stratum and placed by their fractional rank there;
    the merged order is cut into `shards` runs whose lengths differ by one row at most, so each
    run holds every stratum in proportion. `slot` counts from 0 within a shard without gaps.

    A NULL stratum is a stratum of its own; rows with a NULL or repeated key are placed like any
    others; an empty table gives no rows. Ranks are counted per hash bin and shifted by the bins
    before, so that a stratum holding most rows is never ordered in one task."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    shuffled = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.select(F.struct(*kept).alias("row"), F.struct(F.col(stratum).alias("s")).alias("stratum"),
                     shuffled.alias("h"), F.shiftrightunsigned(shuffled, 52).alias("bin"))

    per_bin = rows.groupBy("stratum", "bin").agg(F.count("*").alias("n"))
    inner = _running_total(per_bin, ["stratum"], "bin")
    tie = F.xxhash64("row")
    within = Window.partitionBy("stratum", "bin").orderBy("h", tie)
    rank = F.col("before") + F.row_number().over(within)
    ranked = rows.join(inner, ["stratum", "bin"]).select(
        "row", "stratum", rank.alias("rank"), ((rank - F.lit(0.5)) / F.col("total")).alias("at"))
    ranked = ranked.withColumn("step", F.floor(F.col("at") * BINS))

    per_step = ranked.groupBy("step").agg(F.count("*").alias("n"))
    outer = _running_total(per_step.withColumn("all", F.lit(0)), ["all"], "step").drop("all")
    merged = Window.partitionBy("step").orderBy("at", "stratum", "rank")
    position = (F.col("before") + F.row_number().over(merged) - 1).alias("position")
    placed = ranked.join(outer, "step").select("row", "total", position)
    shard = F.expr(f"position * {int(shards)} div total")
    first = F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))
