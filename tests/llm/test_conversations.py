"""Conversation repair against a search through all cheap repairs."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from geofuse.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, initials, repaired turns) by trying edits in the order of cost and initials."""
    wrong, queue, most = faults(turns), [(0, "", 0, "", ())], {}
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, audit, [f"{r}:{t}" for r, t in lines]
        if not GOOD.fullmatch(roles) and not any(GOOD.fullmatch(roles + more) for more in ("a", "ua")):
            continue
        last = (at, "s" if roles == "s" else roles[-1:])
        if most.setdefault(last, (cost, audit)) < (cost, audit) and most[last][0] < cost:
            continue
        for r in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + r[0], (*lines, (r, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            if wrong[at] not in ("blank", "duplicate"):
                more = wrong[at] == "truncated"
                if role[:1] in "sua":
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, (role, text))))
                for r in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, roles + r[0], (*lines, (r, text))))
    raise AssertionError


@pytest.mark.parametrize("block", [1, 2, 16])
def test_repairs_are_the_cheapest(spark, block):
    pick = random.Random(block)
    rows, expected = [], {}
    for conv in range(250):  # made-up chats with every kind of damage
        turns = [(pick.choice(["user", "assistant", "system", "tool"][: pick.choice([2, 3, 4])]), pick.choice(["a.", "b?", "c! \n", "cut off", "", " \t"]) + "x." * pick.randrange(4)) for _ in range(pick.randrange(1, 8))]
        numbers = sorted(pick.sample(range(12), len(turns)))
        if pick.random() < 0.5:  # a turn comes twice under its number
            at = pick.randrange(len(turns))
            turns.insert(at, turns[at])
            numbers.insert(at, numbers[at])
        rows += [(conv, n, *t, "x") for n, t in zip(numbers, turns, strict=True)]
        cost, audit, lines = cheapest(turns)
        wrong, initials = faults(turns), [r[:1] for r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = numbers[-1] - numbers[0] + 1 - len(set(numbers))
        expected[conv] = (gaps, *(wrong.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r[0]: tuple(r[1:]) for r in conversations.summaries(conversations.repair(turns, block)).collect()}
    assert found == expected


def test_nulls_and_nothing(spark):
    rows = [(1, None, None, None), (2, None, "user", "a."), (2, 3, "assistant", None), (None, 1, None, "x."), (3, 5, None, None), (3, 5, "user", "b."), (3, 5, "user", "b.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in conversations.summaries(conversations.repair(turns)).collect()}
    assert found == {1: (0, 0, 0, 0, ""), 2: (0, 1, 0, 5, "KDI"), None: (0, 0, 0, 3, "D"), 3: (0, 0, 1, 5, "KDI")}
    assert conversations.summaries(conversations.repair(turns.limit(0))).collect() == []


def test_a_long_conversation(spark):
    rows = [(7, n, "user" if n % 2 else "assistant", f"text {n}.") for n in range(30_001)]
    (found,) = conversations.summaries(conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert (found.cost, found.audit) == (2, "I" + "K" * 30_001)
