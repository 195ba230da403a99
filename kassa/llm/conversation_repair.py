"""Repairs the turns of conversations with the cheapest edits.

A well-formed conversation may open with a system turn, and then user and assistant take turns until the
assistant has the last word. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. Finding the cheapest edits is a lightest derivation: an item (turns read, last role) follows
from another by one edit, its value is (cost, turns read, edits so far), and no edit makes a value smaller.
So an agenda that always takes the least value next, as Knuth's generalisation of Dijkstra's
algorithm does, has the final value of each item as it takes it, and stops at the goal.

Long conversations are read in blocks. What a block does between any two roles is derived once and then serves
as a single edit, so that edit lists are not copied for every turn.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# Costs of the edits; their first letters make up the audit.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
# What a turn that stops in the middle of a sentence adds if it stays.
TRUNCATED_COST = 1
BLOCK_TURNS = 64

# Which role can follow which, by first letters; "" is the beginning. A conversation ends with these.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

Edit = tuple[str, int, str]  # the role after it, its cost, its letters


def _turn_edits(code: str) -> dict[str, list[Edit]]:
    """What can be done with one turn after each role.

    code is the first letter of its role ("x" if that is none of the three), upper-case if truncated, or "d" if it has to go.
    """
    role, extra = code.lower(), TRUNCATED_COST * code.isupper()
    edits: dict[str, list[Edit]] = {before: [(before, DELETE[1], DELETE[0])] for before in FOLLOWS}
    for before, after in FOLLOWS.items() if role != "d" else ():
        edits[before] += [(r, KEEP[1] + extra, KEEP[0]) for r in after if r == role]
        edits[before] += [(r, REROLE[1] + extra, REROLE[0]) for r in after if r in "ua"]
    return edits


def _derive(steps: list[dict[str, list[Edit]]], start: str, goals: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """The lightest (cost, letters) of each goal role after all steps; equal costs go by the letters."""
    agenda, final, found = [(0, 0, "", start)], set(), {}
    while agenda and len(found) < len(goals):
        cost, read, audit, role = heapq.heappop(agenda)
        if (read, role) in final:
            continue
        final.add((read, role))
        if read == len(steps) and role in goals:
            found[role] = (cost, audit)
        for r in FOLLOWS[role]:
            if r in "ua" and (read, r) not in final:
                heapq.heappush(agenda, (cost + INSERT[1], read, audit + INSERT[0], r))
        if read < len(steps):
            for r, more, letters in steps[read][role]:
                if (read + 1, r) not in final:
                    heapq.heappush(agenda, (cost + more, read + 1, audit + letters, r))
    return found


@lru_cache(maxsize=20_000)
def _block_edits(codes: str) -> dict[str, list[Edit]]:
    """A block of turns as one step: its lightest edits from each role to each other."""
    steps = [_turn_edits(c) for c in codes]
    return {
        before: [(after, cost, audit) for after, (cost, audit) in _derive(steps, before, tuple("ua") if before else ("", *"sua")).items()]
        for before in FOLLOWS
    }


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing turns with these codes, and the edits in order (the first in ASCII order of the cheapest)."""
    if len(codes) <= BLOCK_TURNS:
        steps = [_turn_edits(c) for c in codes]
    else:
        steps = [_block_edits(codes[k : k + BLOCK_TURNS]) for k in range(0, len(codes), BLOCK_TURNS)]
    return min(_derive(steps, "", ENDS).values())


def _result(audit: str) -> list[tuple[int, str | None]]:
    """The turns that edits lead to: the place of the turn that each comes from (None: inserted), and its new role (None: its own)."""
    left = [e for e in audit if e != "D"]
    at, out = 0, []
    for edit in audit:
        at += edit != "I"
        if edit != "D":
            # Behind a system turn, if the number is odd, user and assistant take turns.
            role = "user" if (len(out) + len(left)) % 2 == 0 else "assistant"
            out.append((None if edit == "I" else at, None if edit == "K" else role))
    return out


def _plans(codes: pd.Series) -> pd.DataFrame:
    best = [cheapest_edits(c) for c in codes]
    turns = [[{"at": at, "role": role} for at, role in _result(audit)] for _, audit in best]
    return pd.DataFrame({"cost": [c for c, _ in best], "audit": [a for _, a in best], "turns": turns})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the repaired turns.

    turns has conv_id, turn, role and text. Turns go by number (null first), then role and text. Each has
    one fault at most: blank (no visible text), duplicate (role and text stood before) or truncated (no
    sentence end). Blank and duplicate turns have to go. Returned are gaps (numbers missing between the
    least and greatest turn), blank, duplicate, truncated, illegal (neighbours whose roles cannot follow
    each other), cost, audit (the first letters of Keep, Rerole, Delete and Insert) and repaired, an
    array of (role, text).

    Null roles and texts count as empty, other columns are ignored, and turns without a conv_id take no part.
    A conversation is one value of the result, so it has to fit in a task; everything else streams through it.
    """
    named = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    first = F.substring("role", 1, 1)
    shown = F.btrim("text", F.lit(SPACES))
    fault = (
        F.when(shown == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(shown, -1, 1).isin(*SENTENCE_ENDS), "truncated")
        .otherwise("")
    )
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    follows = [a + b for a, after in FOLLOWS.items() if a for b in after]
    judged = (
        named.withColumn("copy", F.row_number().over(same))
        .withColumns({
            "n": F.row_number().over(in_order),
            "pair": F.concat(F.lag(first).over(in_order), first),
            "new": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        })
        .withColumn("fault", fault)
    )
    grouped = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin(*follows)).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("n", code.alias("code"), "role", "text"))).alias("old"),
    )
    plans = F.pandas_udf(_plans, "cost long, audit string, turns array<struct<at:int,role:string>>")
    planned = grouped.withColumn("plan", plans(F.array_join("old.code", "")))
    repaired = F.transform(
        "plan.turns",
        lambda x: F.struct(
            F.coalesce(x["role"], F.get("old", x["at"] - 1)["role"]).alias("role"),
            F.coalesce(F.get("old", x["at"] - 1)["text"], F.lit("")).alias("text"),
        ),
    )
    return planned.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit", repaired.alias("repaired")
    )
