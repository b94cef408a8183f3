"""URL filtering by rules and by the labelled purity of path templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlake.llm.staging import save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PRIOR_WEIGHT = 5.0
LEAST_PURITY = 0.8
#: Standard errors within which the shares of two branches count as alike.
ALIKE = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host with path prefix) that fits the host or a parent domain, or NULL."""
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(r)) for r in ordered])


def _templates(shapes: DataFrame) -> DataFrame:
    """Adds `template` to rows of (host, segments, paths): the path with variable segments as *.

    Walks the tree level by level. A segment stays if several different paths lead through it,
    however large the host is. The walk ends where no two paths share a branch any more, so a
    few very long paths don't prolong it."""
    at, level = shapes.withColumn("template", F.lit("")), 0
    branch = ["host", "template"]
    while not (at.where(F.size("segments") > level).groupBy(branch).agg(F.sum("paths").alias("here"))
               .where("here > 1").isEmpty()):
        at = at.withColumn("segment", F.get("segments", F.lit(level)))
        common = (at.where("segment is not null").groupBy(*branch, "segment").agg(F.sum("paths").alias("here"))
                  .where("here > 1").select(*branch, "segment", F.lit(True).alias("common")))
        step = F.concat("template", F.lit("/"), F.when(F.col("common"), F.col("segment")).otherwise("*"))
        at = save(at.join(common, [*branch, "segment"], "left").select(
            *shapes.columns, F.when(F.col("segment").isNull(), F.col("template")).otherwise(step).alias("template")),
            "url-templates")
        level += 1
    left = F.greatest(F.size("segments") - level, F.lit(0))
    return at.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), left)))


def judge_templates(df: DataFrame, url: str = "url", blocked: str = "blocked",
                    prior_weight: float = PRIOR_WEIGHT, least_purity: float = LEAST_PURITY) -> DataFrame:
    """Adds `host`, `path`, `template`, `purity` and `rejected` from URLs of which some are labelled.

    `blocked` is a boolean column, NULL for unlabelled URLs. Each host's paths form a tree of
    templates. Templates whose labelled share differs by less than chance from that of the
    templates beside them (same host and length) are merged with those. `purity` is the blocked
    share of the merged branch, smoothed towards the share over all labelled URLs with the weight
    of `prior_weight` URLs; a branch is rejected from `least_purity` on. Branches without labels
    take the overall share, but are never rejected.

    A NULL URL or one without :// has an empty host and path and forms a branch of its own.
    Repeated rows count as often as they occur; an empty table gives no rows."""
    added = ("host", "path", "template", "purity", "rejected")
    kept = [c for c in df.columns if c not in added]
    host, path = host_and_path(F.col(url))
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    pages = (df.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"),
                       F.col(blocked).cast("int").alias("label")).withColumn("segments", segments))
    shapes = pages.groupBy("host", "segments").agg(
        F.count_distinct("path").alias("paths"), F.count("label").alias("seen"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad"))
    shapes = _templates(save(shapes, "url-shapes")).withColumn("length", F.size("segments"))

    branches = shapes.groupBy("host", "length", "template").agg(F.sum("seen").alias("n"), F.sum("bad").alias("k"))
    beside = branches.groupBy("host", "length").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    overall = branches.agg((F.sum("k") / F.nullif(F.sum("n"), F.lit(0))).alias("prior"))
    n, k = F.nullif(F.col("n"), F.lit(0)), F.col("k")
    pooled = F.col("all_k") / F.nullif(F.col("all_n"), F.lit(0))
    alike = F.abs(k / n - pooled) <= ALIKE * F.sqrt(pooled * (1 - pooled) / n)
    merged = (branches.join(beside, ["host", "length"]).crossJoin(F.broadcast(overall))
              .withColumn("alike", F.coalesce(alike, F.lit(False)))
              .withColumn("seen", F.when(F.col("alike"), F.col("all_n")).otherwise(F.col("n")))
              .withColumn("bad", F.when(F.col("alike"), F.col("all_k")).otherwise(k)))
    purity = (F.col("bad") + prior_weight * F.coalesce("prior", F.lit(0.0))) / (F.col("seen") + prior_weight)
    judged = merged.select("host", "length", "template", purity.alias("purity"),
                           ((F.col("seen") > 0) & (purity >= least_purity)).alias("rejected"))
    by_shape = shapes.join(judged, ["host", "length", "template"]).select("host", "segments", "template", "purity", "rejected")
    return pages.join(by_shape, ["host", "segments"]).select("row.*", *added)
