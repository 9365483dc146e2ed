"""Dialogue repair against an exhaustive search. All dialogues are made up and damaged on purpose."""

import heapq
import random
import re

import pytest

from transitlab.llm import dialogue_repair
from transitlab.llm.dialogue_repair import apply_edits, cheapest_edits, repair_dialogues

SOUND = re.compile(r"(s?(ua)+)?")


def exhaustive(messages):
    """The cheapest edits, found by trying all edit sequences in order of cost and letters."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(messages) and SOUND.fullmatch(roles):
            return cost, audit
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and roles != "s":
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role))
        if at < len(messages):
            initial, fault = messages[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 2 + extra, audit + "R", at + 1, roles + role))


def random_messages(rng, n):
    return [(rng.choice("ssuuuaaat "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_search_equals_an_exhaustive_one():
    rng = random.Random(2)
    for _ in range(400):
        messages = random_messages(rng, rng.randrange(6))
        assert cheapest_edits(messages) == exhaustive(messages)


def test_time_grows_with_the_messages():
    for messages in ([("u", None)] * 20_000, random_messages(random.Random(3), 2000)):
        cost, audit = cheapest_edits(messages)
        assert len(re.sub("I", "", audit)) == len(messages) and cost < 3 * len(messages)


def texts(rng, n):
    return [(rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Hi.", "Yes!", "cut", " \n", None, f"Own {i}?", f"and {i}"])) for i in range(n)]


@pytest.mark.parametrize("part", [4, 256])
def test_dialogues_in_parts_are_repaired_alike(spark, part):
    rng = random.Random(4)
    dialogues = {i: texts(rng, n) for i, n in enumerate([1, 2, 5, 9, 17, 60])} | {None: texts(rng, 12), 50: [("user", "Same.")] * 30}
    rows = [(i, None if t == 0 else 3 * t - t % 2, role, text, "x") for i, own in dialogues.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part string")
    got = {}
    for r in sorted(repair_dialogues(table, messages_per_part=part).collect(), key=lambda r: r.part):
        counts, audit, messages = got.setdefault(r.conversation, ([0] * 6, [], []))
        counts[:] = [a + b for a, b in zip(counts, r[2:8])]
        audit.append(r.audit)
        messages += [tuple(m) for m in r.messages]
    assert set(got) == set(dialogues)
    for key, own in dialogues.items():
        own = [(role or " ", " " if text is None else text) for role, text in own]
        faults = [dialogue_repair.fault_of(*m, m in own[:i]) for i, m in enumerate(own)]
        initials = [role[0] for role, _ in own]
        cost, audit = cheapest_edits(list(zip(initials, faults)))
        turns = [3 * t - t % 2 for t in range(1, len(own))]
        gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost]
        assert (got[key][0], "".join(got[key][1])) == (counts, audit)
        assert got[key][2] == apply_edits(own, audit)
        assert SOUND.fullmatch("".join(role[0] for role, *_ in got[key][2]))
    assert repair_dialogues(table.limit(0)).count() == 0
