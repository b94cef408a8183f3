"""Repair of conversations with blank, repeated, cut-off or misplaced turns.

A repaired conversation is empty, or alternates between user and assistant, starting with a user
turn and ending with an assistant turn, behind one system turn at most."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wearlake.llm.batches import packed, rows
from wearlake.llm.staging import save

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Grammar states: nothing yet, then the initial of the last turn kept.
START = 0
AFTER = {"s": 1, "u": 2, "a": 3}
EXPECTED = "uuau"
FOLLOWS = ("su", "u", "a", "u")
NAMES = {"u": "user", "a": "assistant"}
#: Cost and first edit from each state when no turn is left.
DONE = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and a digest that orders equal turns."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))


def _mark(repeated: Column) -> Column:
    """One letter for what the repair of a turn depends on.

    b: blank, d: duplicate, else the role's initial (o for other roles), as a capital if the text is cut off."""
    words = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*AFTER), initial).otherwise("o")
    whole = F.substring(words, -1, 1).isin(".", "!", "?")
    return F.when(words == "", "b").when(repeated, "d").when(whole, known).otherwise(F.upper(known))


def signatures(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps in its turn numbers, misplaced neighbours, and the marks of its turns in order.

    Turns are read in order, one at a time; only their marks are held."""
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = _turns(turns).withColumn("repeat", F.row_number().over(earlier))
    marked = marked.select("conv_id", "turn", "role", "digest", "repeat", _mark(F.col("repeat") > 1).alias("mark"))
    in_order = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "repeat")
    out = StructType([turns.schema["conv_id"], StructField("gaps", LongType()), StructField("illegal", LongType()),
                      StructField("signature", StringType())])
    in_order = in_order.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "mark")

    def read(conversation: Iterable[tuple]) -> tuple[int, int, str]:
        numbers, first, last, illegal, before, marks = 0, None, None, 0, None, []
        for _, turn, initial, mark in conversation:
            if turn is not None and turn != last:
                numbers, last = numbers + 1, turn
                first = turn if first is None else first
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            marks.append(mark)
        return last - first + 1 - numbers if numbers else 0, illegal, "".join(marks)

    return _map(in_order, out, lambda found: ((key, *read(part)) for key, part in groupby(found, itemgetter(0))))


def _map(df: DataFrame, schema: StructType, work) -> DataFrame:
    """Runs work, from an iterator of rows to one, over each partition."""
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: packed(work(rows(batches)), arrow), schema)


def _node(mark: str, after: tuple) -> tuple:
    """Least cost and first edit from each grammar state at a turn, given those at the turn behind it.

    Edits that cost the same differ in their first letter, so the least letter is the least audit."""
    ways = []
    for state in range(4):
        best = (DELETE + after[state][0], "D")
        if mark not in "bd":
            fault = CUT_OFF if mark.isupper() else 0
            initial = mark.lower()
            if initial in FOLLOWS[state]:
                best = min(best, (fault + after[AFTER[initial]][0], "K"))
            best = min(best, (REROLE + fault + after[AFTER[EXPECTED[state]]][0], "R"))
        ways.append(best)
    return tuple(min(ways[q], (INSERT + min(ways[to][0], INSERT + ways[5 - to][0]), "I"))
                 for q, to in enumerate(AFTER[e] for e in EXPECTED))


def cheapest(endings: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and audit for each signature given backwards, in order.

    Signatures that end alike share the nodes of that end, which are the last ones on the path;
    in sorted order each node is met once, so its costs are computed once."""
    path, before = [DONE], ""
    for ending in endings:
        shared = len(commonprefix((before, ending)))
        del path[shared + 1:]
        for mark in ending[shared:]:
            path.append(_node(mark, path[-1]))
        before = ending
        audit, state, at = [], START, len(path) - 1
        while edit := path[at][state][1]:
            audit.append(edit)
            if edit == "K":
                state = AFTER[ending[at - 1].lower()]
            elif edit != "D":
                state = AFTER[EXPECTED[state]]
            at -= edit != "I"
        yield ending[::-1], path[-1][START][0], "".join(audit)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in a table of conv_id, turn, role and text.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit. The audit lists the
    edits in order: Keep a turn, Rerole it, Delete it, or Insert an empty one. Conversations with the
    same marks share one plan, and all plans that end alike share the work on that end.

    Turns go by number, NULLs first, then by role and text; a NULL role or text counts as one space.
    Turns with a NULL conv_id form one conversation. Other columns are ignored; no turns give no rows."""
    signed = save(signatures(turns), "conversation-signatures")
    endings = signed.select(F.reverse("signature").alias("ending")).distinct().sort("ending")
    out = StructType([StructField("signature", StringType()), StructField("cost", LongType()), StructField("audit", StringType())])
    plans = _map(endings, out, lambda found: cheapest(ending for ending, in found))

    def count(marks: str) -> Column:
        return F.length(F.regexp_replace("signature", f"[^{marks}]", "")).cast("long")

    return signed.join(plans, "signature").select(
        "conv_id", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("A-Z").alias("truncated"),
        "illegal", "cost", "audit")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position from 0, role and text.

    Each conversation's turns lie together and in order. They pass through one at a time behind
    their plan, so a conversation of any length fits. One with nothing left has no rows."""
    plan = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                        F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = plan.unionByName(_turns(turns).withColumn("kind", F.lit(1)))
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    out = StructType([turns.schema["conv_id"], StructField("position", IntegerType()), StructField("role", StringType()),
                      StructField("text", StringType())])

    def mend(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, part in groupby(found, itemgetter(0)):
            _, _, audit = next(part)
            state, position = START, 0
            for edit in audit:
                role, text = ("", "") if edit == "I" else next(part)[1:]
                if edit == "D":
                    continue
                if edit != "K":
                    role = NAMES[EXPECTED[state]]
                yield key, position, role, text
                state, position = AFTER[role[0]], position + 1

    return _map(both.select("conv_id", "role", "text"), out, mend)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that apply_repairs returns, as lines of `role:text`."""
    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, part in groupby(found, itemgetter(0)):
            digest = hashlib.sha256()
            for _, position, role, text in part:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield key, digest.hexdigest()

    return _map(repaired, StructType([repaired.schema["conv_id"], StructField("sha256", StringType())]), run)
