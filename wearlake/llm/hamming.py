"""Exact nearest neighbours of binary codes in Hamming distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlake.llm.staging import save

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS


def sign_code(vector: Column) -> Column:
    """A 64-bit code: bit i is set if the vector's entries i, i + 64, ... have a positive sum."""
    def bit(i: Column) -> Column:
        own = F.filter(vector, lambda x, at: at % BITS == i)
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0)))
        return (total > 0).cast("long")
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), F.expr("0L"),
                       lambda a, b: F.shiftleft(a, 1).bitwiseOR(b))


def _segments(code: str) -> Column:
    return F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, WIDTH * s).bitwiseAND(
        F.lit((1 << WIDTH) - 1)).cast("int").alias("value")) for s in range(SEGMENTS)])


def nearest(queries: DataFrame, corpus: DataFrame, k: int, key: str = "vec_id", code: str = "code") -> DataFrame:
    """(query_id, rank, neighbour_id, distance): each query's k nearest other rows, exactly.

    Codes are indexed by four 16-bit segments. Round r looks up every segment value r bits away
    from the query's, so after it all codes within 4 * r + 3 bits have been met and verified. A
    query is done once its k-th distance is within that. Equal codes are searched once, so large
    groups of copies cost no more than one code.

    Equal distances rank by key. A row is no neighbour of itself: rows with the query's key are
    left out. NULL codes have and are no neighbours; with fewer than k other rows all are listed;
    repeated query rows give their neighbours once; an empty table gives no rows."""
    wanted = k + 1  # one may be the query itself
    members = (corpus.where(F.col(code).isNotNull()).select(F.col(key).alias("id"), F.col(code).alias("code")).distinct()
               .withColumn("at", F.row_number().over(Window.partitionBy("code").orderBy("id")))
               .where(F.col("at") <= wanted))
    codes = save(members.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    index = codes.select("code", F.get("ids", F.lit(0)).alias("first"), F.size("ids").alias("n"),
                         F.explode(_segments("code")).alias("s")).select("code", "first", "n", "s.*")
    asked = queries.where(F.col(code).isNotNull()).select(F.col(key).alias("query_id"), F.col(code).alias("asked")).distinct()

    open_ = save(asked.select("asked").distinct(), "open-codes")
    found = done = None
    for radius in range(WIDTH + 1):
        masks = np.array([m for m in range(1 << WIDTH) if m.bit_count() == radius], "int32")
        probes = (open_.select("asked", F.explode(_segments("asked")).alias("s"))
                  .select("asked", "s.segment", "s.value", F.explode(F.lit(masks)).alias("mask"))
                  .select("asked", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
        # The planner takes the probes for as small as the codes they come from and would broadcast them.
        met = probes.hint("merge").join(index, ["segment", "value"]).select(
            "asked", "code", "first", "n", F.bit_count(F.col("asked").bitwiseXOR(F.col("code"))).alias("distance"))
        if found is not None:
            met = met.unionByName(found.join(open_, "asked", "left_semi"))
        best = Window.partitionBy("asked").orderBy("distance", "first")
        found = save(met.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted)
                     .drop("place"), "found-codes")
        covered = SEGMENTS * (radius + 1) - 1
        sure = found.where(F.col("distance") <= covered).groupBy("asked").agg(F.sum("n").alias("n")).where(
            F.col("n") >= wanted).select("asked")
        closed = found if radius == WIDTH else found.join(sure, "asked", "left_semi")
        done = closed if done is None else done.unionByName(closed)
        if radius == WIDTH:
            break
        open_ = save(open_.join(sure, "asked", "left_anti"), "open-codes")
        if open_.isEmpty():
            break

    rows = (done.join(codes.select("code", "ids"), "code").select("asked", "distance", F.explode("ids").alias("neighbour_id"))
            .withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy("distance", "neighbour_id")))
            .where(F.col("place") <= wanted))
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (asked.join(rows, "asked").where(~F.col("query_id").eqNullSafe(F.col("neighbour_id")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))
