"""Credential scanning with character spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds reported wherever they occur, in the order in which equal starts are listed.
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Parts of a credential that mean little alone: kind -> (role, pattern).
PARTS = {
    "account": ("identifier", r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[a-z0-9_.@+-]{3,}"""),
    "code": ("secret", r"""\b(?=[A-Za-z/+]{0,39}[0-9])(?=[a-z0-9/+]{0,39}[A-Z])(?=[A-Z0-9/+]{0,39}[a-z])[A-Za-z0-9/+]{16,}"""),
    "endpoint": ("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3a?)://[^\s"'<>]+"""),
}
#: The role that a certain kind plays for the weak parts near it.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
KINDS = ("assign", "access", "hex", *PARTS)
REACH = 200
#: Matches whose spans are gathered in one list before lists are joined, which keeps texts with very many of them fast.
RUN = 256

SPAN = "struct<start:int,kind:int,stop:int>"


def _spans(text: Column, kind: str, pattern: str, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, stop) in code points, the end excluded.

    Matches are fenced with two control characters that `text` must not hold. With `least`, a
    match counts only if its group 1 has at least so many characters."""
    sign = KINDS.index(kind)
    fenced = F.split(F.regexp_replace(text, f"({pattern})", "\x01$1\x02" + ("$2\x02" if least else "")), "\x01")
    none = F.array().cast(f"array<{SPAN}>")
    step = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(seen: Column, piece: Column) -> Column:
        match = F.substring_index(piece, "\x02", 1)
        stop = seen["at"] + F.char_length(match)
        rest = F.char_length(piece) - F.char_length(match) - 1
        found = F.array(F.struct(seen["at"].alias("start"), F.lit(sign).alias("kind"), stop.alias("stop")).cast(SPAN))
        if least:
            value = F.char_length(F.substring_index(F.substring_index(piece, "\x02", 2), "\x02", -1))
            rest = rest - value - 1
            found = F.when(value >= least, F.concat(seen["found"], found)).otherwise(seen["found"])
        else:
            found = F.concat(seen["found"], found)
        return F.struct((stop + rest).alias("at"), found.alias("found"))

    def runs(pieces: Column) -> Column:
        last = F.greatest(F.floor((F.size(pieces) - 2) / RUN), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(F.slice(pieces, i * RUN + 2, RUN), step, add))

    def moved(runs: Column, before: Column) -> Column:
        starts = F.aggregate(runs, F.array(before), lambda seen, run: F.concat(seen, F.array(F.element_at(seen, -1) + run["at"])))
        return F.flatten(F.zip_with(runs, F.slice(starts, 1, F.size(runs)), lambda run, at: F.transform(run["found"], lambda m: F.struct(
            (m["start"] + at).alias("start"), m["kind"].alias("kind"), (m["stop"] + at).alias("stop")))))

    found = _once(fenced, lambda pieces: _once(runs(pieces), lambda r: moved(r, F.char_length(F.get(pieces, F.lit(0))))))
    return F.when(text.rlike(pattern), found.cast(f"array<{SPAN}>")).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", reach: int = REACH) -> DataFrame:
    """Adds `secrets`: an array of (start, kind, stop), kinds numbered as in KINDS.

    Assignments, access ids and long hex runs are always reported. An account name, a mixed
    code or an endpoint is weak: it is reported only beside a part of a complementary role, with
    at most `reach` characters between the end of one and the start of the other, found by an
    interval join on blocks of that length inside each document. A code needs an identifier or an
    endpoint; an identifier or an endpoint needs a secret.
    Weak parts inside a certain one are left out.

    A NULL or empty text has an empty array. Rows alike in key and text count as one document;
    NULL keys are allowed; an empty table gives no rows."""
    kept = [c for c in df.columns if c != "secrets"]
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "\x01\x02", "\x03\x03")
    rows = df.select(F.struct(*kept).alias("row"), plain.alias("text"),
                     F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("t")).alias("id"))
    certain = F.concat(_spans(F.col("text"), "assign", ASSIGN, least=8), _spans(F.col("text"), "access", ACCESS),
                       _spans(F.col("text"), "hex", HEX))
    weak = F.concat(*[_spans(F.col("text"), k, p) for k, (_, p) in PARTS.items()])
    rows = rows.withColumn("certain", certain)

    names = F.array(*[F.lit(ROLES.get(k) or PARTS[k][0]) for k in KINDS])
    parts = (rows.withColumn("weak", weak).where(F.size("weak") > 0)
             .select("id", F.explode(F.concat("certain", F.filter("weak", lambda w: ~F.exists(
                 F.col("certain"), lambda c: (c["start"] < w["stop"]) & (w["start"] < c["stop"]))))).alias("p"))
             .distinct().select("id", "p", (F.get(names, F.col("p.kind")) == "secret").alias("secret")))
    earlier = parts.select("id", F.col("p").alias("before"), F.col("secret").alias("known"), F.explode(F.sequence(
        F.floor(F.col("p.start") / reach), F.floor((F.col("p.stop") + reach) / reach))).alias("block"))
    gap = F.col("p.start") - F.col("before.stop")
    linked = (parts.withColumn("block", F.floor(F.col("p.start") / reach)).join(earlier, ["id", "block"])
              .where((F.col("secret") != F.col("known")) & (F.col("p.start") >= F.col("before.start")) & (gap <= reach))
              .select("id", F.explode(F.array("before", "p")).alias("p")).where(F.col("p.kind") >= len(ROLES))
              .groupBy("id").agg(F.collect_set("p").alias("linked")))

    every = F.array_sort(F.concat("certain", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return rows.drop("text").join(linked, "id", "left").select("row.*", every.alias("secrets"))


def listed(spans: Column) -> Column:
    """kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
