"""Repair of damaged dialogues with the fewest edits.

A sound dialogue is an optional system message, then user and assistant in turn. Blank and repeated
messages are deleted; others can be kept, given the other role or deleted, and empty messages can
be put in. Every edit has a price, and the cheapest sequence of edits is searched depth first by
branch and bound:

* an explicit stack holds the open prefixes, the most promising on top,
* suffix bounds, computed from the last message backwards, tell the least that any completion of a
  prefix costs,
* the incumbent is the best complete sequence so far, by cost and then by its letters,
* a table keeps the best prefix that has reached each node (message and role before it).

A prefix that the incumbent or its node's table beats is dropped. When the stack is empty, the
incumbent is proved to be the best. Since the bounds take the roles into account, they leave few
prefixes open, and the time grows with the number of messages.

A dialogue of any length is cut into parts. Each is searched for every role that may come before
and after it, and the cheapest chain of parts makes the repair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.llm.ordering import numbered
from transitlab.llm.streams import map_groups
from transitlab.llm.tables import quoted, written

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICE = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What a truncated message costs unless it is deleted.
TRUNCATED_PRICE = 1

#: The last role's initial, or START before any message; each with the role that an edit can put next.
START = ""
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A part may end after any of these; END asks for a complete dialogue.
END = "end"
#: What completes a dialogue after each role.
ENDING = {START: "", "a": "", "u": INSERT, "s": INSERT * 2}
NEVER = float("inf")

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPOKEN = re.compile(r"[^\x20\x09-\x0D]")
LAST_SPOKEN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def fault_of(role: str, text: str, repeated: bool) -> str | None:
    """The first fault of a message."""
    if not SPOKEN.search(text):
        return BLANK
    if repeated:
        return DUPLICATE
    return None if LAST_SPOKEN.search(text)[1] in ".!?" else TRUNCATED


def _edits(initial: str, fault: str | None, before: str) -> Iterator[tuple[str, int, str]]:
    """What can be done with a message after the role ``before``: edit, cost, role after it."""
    yield DELETE, PRICE[DELETE], before
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_PRICE if fault else 0
        if initial == NEXT[before] or (initial == "s" and before == START):
            yield KEEP, PRICE[KEEP] + extra, initial
        yield REROLE, PRICE[REROLE] + extra, NEXT[before]


def suffix_bounds(messages: list[tuple[str, str | None]], goal: str) -> list[dict[str, float]]:
    """For each message and the role before it, the least that the messages from there on cost."""
    bounds = [{at: len(ENDING[at]) * PRICE[INSERT] if goal == END else 0 if at == goal else NEVER for at in NEXT}]
    for initial, fault in reversed(messages):
        after = bounds[-1]
        least = {at: min(cost + after[to] for _, cost, to in _edits(initial, fault, at)) for at in NEXT}
        for _ in range(2):  # more than two messages in a row are never worth putting in
            least = {at: min(least[at], PRICE[INSERT] + least[NEXT[at]]) for at in NEXT}
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(messages: list[tuple[str, str | None]], start: str = START, goal: str = END) -> tuple[float, str]:
    """Cost and letters of the cheapest edits of ``messages`` (role initial, fault); of equals the first in ASCII order.

    ``start`` is the role before them, ``goal`` the one to end with.
    """
    bounds = suffix_bounds(messages, goal)
    best: tuple[float, str] = (NEVER, "")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, before = stack.pop()
        bound = cost + bounds[at][before]
        if bound == NEVER or bound > best[0] or (bound == best[0] and audit > best[1]):
            continue
        if (at, before) in reached and reached[at, before] <= (cost, audit):
            continue
        reached[at, before] = (cost, audit)
        if at == len(messages):
            ending = ENDING[before] if goal == END else ""
            best = min(best, (cost + len(ending) * PRICE[INSERT], audit + ending))
            continue
        steps = [(cost + price, audit + edit, at + 1, to) for edit, price, to in _edits(*messages[at], before)]
        steps.append((cost + PRICE[INSERT], audit + INSERT, at, NEXT[before]))
        stack += sorted(steps, key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
    return best


def apply_edits(messages: list[tuple[str, str]], audit: str, before: str = START) -> list[tuple[str, str, str]]:
    """The repaired messages: role, text and the edit that made each."""
    repaired: list[tuple[str, str, str]] = []
    left = iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        role = role if edit == KEEP else ROLES[NEXT[before]]
        repaired.append((role, text, edit))
        before = role[:1]
    return repaired


COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")
ROUTE = T.StructType().add("start", "string").add("goal", "string").add("cost", "long").add("audit", "string")
MESSAGES = "array<struct<role: string, text: string, edit: string>>"


def _read_part(own: Iterator[tuple]) -> Iterator[tuple]:
    """The searched part of a dialogue: its counts, its messages, and the cheapest edits of every kind of end."""
    rows = list(own)
    dialogue, part = rows[0][:2]
    previous = rows.pop(0) if rows[0][2] < 0 else None
    last = rows[0][7]
    seen: set[tuple[str, str]] = set()
    faults = []
    for *_, role, text, repeated, _ in rows:
        faults.append(fault_of(role, text, (role, text) in seen if repeated is None else repeated))
        seen.add((role, text))
    read = [previous, *rows] if previous else rows
    turns = [number for number, _ in groupby(row[3] for row in read if row[3] is not None)]
    gaps = sum(b - a - 1 for a, b in pairwise(turns))
    illegal = sum(a[4][:1] + b[4][:1] not in ("su", "ua", "au") for a, b in pairwise(read))
    counts = [gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal]
    messages = [(row[4][:1], fault) for row, fault in zip(rows, faults)]
    routes = []
    for start in NEXT if part else [START]:
        for goal in [END] if last else NEXT:
            cost, audit = cheapest_edits(messages, start, goal)
            if cost < NEVER:
                routes.append({"start": start, "goal": goal, "cost": cost, "audit": audit})
    yield dialogue, part, *counts, [{"role": row[4], "text": row[5]} for row in rows], routes


def _chain(own: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of every part on the cheapest way through a dialogue, and what they cost.

    For each role that a part can end with, only the best way there goes on. Ways of equal cost are
    compared by their place in the letters' order so far, then by the new letters.
    """
    parts = []
    ways = {START: (0, 0)}  # the role after the parts so far: cost, place in the order
    for dialogue, part, routes in own:
        found: dict[str, tuple] = {}
        for start, goal, cost, audit in (r.values() for r in routes):
            if start in ways:
                way = (ways[start][0] + cost, ways[start][1], audit, start, cost)
                found[goal] = min(found.get(goal, way), way)
        order = {goal: i for i, goal in enumerate(sorted(found, key=lambda g: found[g][1:3]))}
        ways = {goal: (found[goal][0], order[goal]) for goal in found}
        parts.append((dialogue, part, {goal: way[2:] for goal, way in found.items()}))
    goal, chosen = END, []
    for dialogue, part, found in reversed(parts):
        audit, start, cost = found[goal]
        chosen.append((dialogue, part, {"start": start, "goal": goal, "cost": cost, "audit": audit}))
        goal = start
    yield from reversed(chosen)


def repair_dialogues(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    messages_per_part: int = 256,
) -> DataFrame:
    """Every dialogue, repaired, with its faults and the edits made.

    One row for each part of up to ``messages_per_part`` messages: ``conversation``, ``part``, the
    counts ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (each message's
    first fault), ``illegal`` (neighbours whose roles can't follow each other) and ``cost``, then
    ``audit`` (a letter for each edit: delete, insert, keep, rerole) and ``messages`` (role, text and
    edit). The counts of a dialogue are the sums over its parts, its audit and messages theirs in a row.

    Messages are ordered by turn number, those without one first, then by role and text. A null role
    or text counts as one space, so a null text is blank. Null is a conversation of its own. Repeated
    rows are duplicates. An empty table gives no rows; other columns are ignored.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(quoted(conversation_col)).alias("conversation"),
        F.col(quoted(turn_col)).cast("bigint").alias("turn"),
        F.coalesce(F.col(quoted(speaker_col)).cast("string"), space).alias("role"),
        F.coalesce(F.col(quoted(text_col)).cast("string"), space).alias("text"),
    )
    several = rows.groupBy(F.col("conversation").alias("_long")).agg(F.count("*").alias("n"))
    several = written(several.where(F.col("n") > messages_per_part).select("_long"), "long-dialogues")
    is_long = F.col("conversation").eqNullSafe(F.col("_long"))

    whole = rows.join(several, is_long, "left_anti").select("*", F.lit(0).cast("bigint").alias("part"), F.lit(0).cast("bigint").alias("place"))
    whole = _search(whole.select("*", F.lit(None).cast("boolean").alias("repeated"), F.lit(True).alias("last")))
    whole = whole.withColumn("route", F.col("routes")[0])

    long = numbered(written(rows.join(several, is_long, "left_semi"), "long-dialogues"), "conversation", ["turn", "role", "text"])
    parts = written(_search(_cut(long, messages_per_part)), "dialogue-parts")
    route = T.StructType([T.StructField("_of", rows.schema["conversation"].dataType), T.StructField("_part", T.LongType()), T.StructField("route", ROUTE)])
    chosen = map_groups(parts.select("conversation", "part", "routes"), ["conversation"], ["part"], _chain, route)
    same = F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("part") == F.col("_part"))
    parts = parts.join(chosen, same).drop("_of", "_part")

    @F.udf(MESSAGES, useArrow=True)
    def repaired(messages, route):
        own = [(m["role"], m["text"]) for m in messages]
        return [dict(zip(("role", "text", "edit"), m)) for m in apply_edits(own, route["audit"], route["start"])]

    found = whole.unionByName(parts)
    return found.select("conversation", "part", *COUNTS, "route.cost", "route.audit", repaired("messages", "route").alias("messages"))


def _search(rows: DataFrame) -> DataFrame:
    """One row for every part: its counts, ``messages`` and ``routes``."""
    columns = ["conversation", "part", "place", "turn", "role", "text", "repeated", "last"]
    schema = T.StructType([rows.schema["conversation"]]).add("part", "long")
    for name in COUNTS:
        schema.add(name, "long")
    schema.add("messages", T.ArrayType(T.StructType().add("role", "string").add("text", "string"))).add("routes", T.ArrayType(ROUTE))
    return map_groups(rows.select(*columns), ["conversation", "part"], ["place", "turn", "role", "text"], _read_part, schema)


def _cut(long: DataFrame, messages_per_part: int) -> DataFrame:
    """Long dialogues in parts; each part after the first begins with the message before it, in place -1."""
    said = F.sha2(F.col("text").cast("binary"), 256)
    first = long.groupBy(F.col("conversation").alias("_of"), "role", said).agg(F.min("place").alias("_first")).select("_of", "_first")
    is_first = F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("place") == F.col("_first"))
    rows = long.join(first, is_first, "left").withColumns(
        {
            "part": F.expr(f"place div {messages_per_part}"),
            "repeated": F.col("_first").isNull(),
            "last": F.expr(f"place div {messages_per_part} = (size - 1) div {messages_per_part}"),
        }
    )
    ends = long.where(F.expr(f"(place + 1) % {messages_per_part} = 0 AND place + 1 < size"))
    before = ends.select("conversation", "turn", "role", F.expr(f"place div {messages_per_part} + 1").alias("part"), F.lit(-1).cast("bigint").alias("place"))
    return rows.unionByName(before, allowMissingColumns=True)
