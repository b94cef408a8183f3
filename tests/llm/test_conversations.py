"""Repair of made-up conversations against a search through all edits."""

import hashlib
import random
import re
from functools import lru_cache

from wearlake.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"
NAMES = {"u": "user", "a": "assistant"}


def search(turns):
    """Least cost, then least audit, over every way to edit the turns; with the roles and texts left."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, roles, inserts):
        found = [(0, "", ())] if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []

        def add(cost, edit, step, role="", text=None, more=0):
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                rest = best(at + step, roles + role[:1], more)
                if rest:
                    found.append((cost + rest[0], edit + rest[1], ((role, text),) * bool(role) + rest[2]))

        if inserts < 2:
            for name in NAMES.values():
                add(5, "I", 0, name, "", inserts + 1)
        if at < len(turns):
            _, role, text = turns[at]
            add(2, "D", 1)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                add(extra, "K", 1, role, text)
                for name in NAMES.values():
                    add(extra + 1, "R", 1, name, text)
        return min(found) if found else None

    return faults, best(0, "", 0)


def test_repairs_match_a_search_through_all_edits(spark):
    rng = random.Random(11)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No! \n", "cut off", " \t", "", None, f"Well {turn}?", f"Open {turn}"])
            rows.append((conv or None, rng.choice([turn, turn, turn + 3, None]), role, text, "x"))
    rows += [rows[-1]] * 3
    turns = spark.createDataFrame(rows, TURNS)
    plans = conversations.plan_repairs(turns)
    digests = {r.conv_id: r.sha256 for r in conversations.digests(conversations.apply_repairs(turns, plans)).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert len(found) == 150
    for conv, plan in found.items():
        mine = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        mine.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), hashlib.sha256(m[2].encode()).digest()))
        faults, (cost, audit, left) = search(mine)
        numbers = {t for t, _, _ in mine if t is not None}
        assert (plan.cost, plan.audit) == (cost, audit), mine
        assert [plan[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plan.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        repaired = "\n".join(f"{role}:{text}" for role, text in left)
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(repaired.encode()).hexdigest()


def test_no_turns_and_a_very_long_conversation(spark):
    assert conversations.plan_repairs(spark.createDataFrame([], TURNS)).count() == 0
    long = [(1, i, "ua"[i % 2], f"Turn {i}.", "") for i in range(20_000)]
    plan, = conversations.plan_repairs(spark.createDataFrame(long, TURNS)).collect()
    assert plan.audit == "K" * 20_000 and plan.cost == 0
