"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A conversation should start with a system turn or none, and then alternate between user and assistant,
ending with the assistant. Keeping a turn costs nothing, giving it another role 2, deleting it 3 and putting in an
empty turn 2; a turn that is kept though cut off costs 1. The repair is a shortest path through a lattice:
a node says how many turns are dealt with and what came last, and each edit leads to another node.

The path is found by auction. Each node has a price, never more than an edit's cost and the price of
where it leads. A path grows from the start to the neighbour with the best sum while its own price
equals that sum; else the price rises to it and the path steps back. When it reaches the end, prices are
dual optimal, so the edits whose price difference equals their cost are just those of cheapest repairs.
Of these the one whose initials come first in the alphabet is taken.

Turns come from the last to the first, in blocks whose following prices are final already. So a task
holds one block, however long the conversation. A second walk from the first turn on applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Step, Last = Callable[[dict], list[dict]], Callable[[], list[dict]]

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
#: What came last: nothing yet, a system, user or assistant turn; and the role that has to follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)
#: Turns whose part of the lattice is solved at once.
BLOCK = 16
#: Costs of what has to follow the last turn.
CLOSED = (0, 2 * COST[INSERT], COST[INSERT], 0)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def edits_from(turn: tuple[int, str], last: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, turns dealt with, what came last then) for a turn's role (0: another one) and fault."""
    role, fault = turn
    cut = fault == "truncated"
    found = [(DELETE, COST[DELETE], 1, last), (INSERT, COST[INSERT], 0, NEXT[last])]
    if fault in ("blank", "duplicate"):
        return found
    if role == NEXT[last] or role == SYSTEM and last == NOTHING:
        found.append((KEEP, COST[KEEP] + cut, 1, role))
    if role != NEXT[last]:
        found.append((RENAME, COST[RENAME] + cut, 1, NEXT[last]))
    return found


@lru_cache(1 << 14)
def solve(turns: tuple[tuple[int, str], ...], after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, ...], ...]]:
    """Prices before the turns, and for each turn the edits that deal with it, by what came last.

    after: the price of what came last after these turns.
    """
    n = len(turns)
    arcs = {(k, last): [(e, c, (k + d, to)) for e, c, d, to in edits_from(turns[k], last)] for k in range(n) for last in range(4)}
    least = min(after)
    price = {node: least for node in arcs} | {(n, last): after[last] for last in range(4)}
    edits = [[""] * 4 for _ in range(n)]
    for first in range(4):
        path = [(0, first)]
        while path[-1][0] < n:
            node = path[-1]
            best, to = min((c + price[t], t) for _, c, t in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        _trace((0, first), arcs, price, n, edits)
    return tuple(price[0, last] for last in range(4)), tuple(map(tuple, edits))


def _trace(start, arcs, price, n: int, edits: list[list[str]]) -> None:
    """Note the edits of the first path in alphabetical order that follows tight arcs from start to the end."""
    path, dead = [(start, "")], set()
    while path[-1][0][0] < n:
        node = path[-1][0]
        tight = sorted((e, t) for e, c, t in arcs[node] if price[node] == c + price[t] and t not in dead)
        if tight:
            path.append((tight[0][1], tight[0][0]))
        else:
            dead.add(node)
            path.pop()
    at, made = start, ""
    for node, edit in path[1:]:
        made += edit
        if node[0] > at[0]:
            edits[at[0]][at[1]], at, made = made, node, ""


def _walked(df: DataFrame, columns: str, walk: Callable[[], tuple[Step, Last]]) -> DataFrame:
    """The rows that step() makes of each row of a partition in turn, and last() after them; walk() gives both."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, last = walk()
        for batch in batches:
            yield pa.RecordBatch.from_pylist([new for row in batch.to_pylist() for new in step(row)], schema)
        yield pa.RecordBatch.from_pylist(last(), schema)

    return df.mapInArrow(run, columns)


def _plan(block: int) -> tuple[Step, Last]:
    """Add `edits` to turns that come from last to first: how to deal with each, by what came before it."""
    held: list[dict] = []
    now, after = None, CLOSED

    def solved() -> list[dict]:
        nonlocal held, after
        if not held:
            return []
        prices, edits = solve(tuple((r["code"], r["fault"]) for r in reversed(held)), after)
        after = tuple(p - min(prices) for p in prices)
        done = [r | {"edits": list(e)} for r, e in zip(held, reversed(edits), strict=True)]
        held = []
        return done

    def step(row: dict) -> list[dict]:
        nonlocal now, after
        made = solved() if row["conv_id"] != now or row["nothing"] or len(held) == block else []
        if row["conv_id"] != now:
            now, after = row["conv_id"], CLOSED
        if row["nothing"]:
            return [*made, row]
        held.append(row)
        return made

    return step, solved


def _apply() -> tuple[Step, Last]:
    """The edits of each conversation in order; turns come from first to last."""
    now, last, place = None, NOTHING, 0

    def put_in() -> dict:
        nonlocal last, place
        last, place = NEXT[last], place + 1
        return {"conv_id": now, "place": place, "edit": INSERT, "cost": COST[INSERT], "role": ROLES[last], "text": ""}

    def closing() -> list[dict]:
        made = []
        while last not in COMPLETE:
            made.append(put_in())
        return made

    def step(row: dict) -> list[dict]:
        nonlocal now, last, place
        made = []
        if row["conv_id"] != now or place == 0:
            made = closing()
            now, last, place = row["conv_id"], NOTHING, 0
        if row["nothing"]:
            return [*made, {"conv_id": now, "place": 0}]
        *put, edit = row["edits"][last]
        made += [put_in() for _ in put]
        place += 1
        done = {"conv_id": now, "place": place, "edit": edit, "cost": COST[edit] + (edit != DELETE and row["fault"] == "truncated")}
        done |= {"fault": row["fault"], "turn": row["turn"], "old_role": row["role"], "role": row["role"], "text": row["text"]}
        if edit == RENAME:
            done["role"] = ROLES[NEXT[last]]
        if edit != DELETE:
            last = NEXT[last] if edit == RENAME else row["code"]
        return [*made, done]

    return step, closing


def _faults(text: Column, again: Column) -> Column:
    end = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    return F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")


def repair(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each edit of the cheapest repairs of conversations (conv_id, turn, role, text).

    place: from 1 on in each conversation; edit: D, I, K or R; cost; fault, turn and old_role: of the turn as
    it was (null for one put in); role and text: of the turn as it is now (of a deleted one: as it was). The rows of a
    conversation lie in one partition, in order.

    Turns count in ascending order, nulls first, and those with one number in the order of role and text. A null role
    or text counts as a space. A row where both are null isn't a turn: it only names its conversation, and
    gives a row with place 0 and no edit.
    """
    own = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        (F.col("role").isNull() & F.col("text").isNull()).alias("nothing"),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    ).repartition("conv_id")
    # Equal texts are told by their digests. Partitions by conv_id serve this window and both walks.
    equal = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("nothing", F.col("turn").asc_nulls_first())
    known = own.withColumn("copy", F.row_number().over(equal)).withColumn("fault", _faults(F.col("text"), F.col("copy") > 1))
    initial = F.substring("role", 1, 1)
    coded = known.withColumn("code", F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0))
    backwards = coded.sortWithinPartitions("conv_id", "nothing", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("copy"))
    conv_id = own.schema["conv_id"].dataType.simpleString()
    planned = _walked(backwards, f"conv_id {conv_id}, turn long, nothing boolean, role string, text string, copy int, fault string, code int, edits array<string>", partial(_plan, block))
    forwards = planned.sortWithinPartitions("conv_id", F.desc("nothing"), F.col("turn").asc_nulls_first(), "role", "text", "copy")
    return _walked(forwards, f"conv_id {conv_id}, place long, edit string, cost long, fault string, turn long, old_role string, role string, text string", _apply)


def summaries(repaired: DataFrame) -> DataFrame:
    """For each conversation of repair(): its faults, the cost and initials of its edits, and a digest of what it says now.

    gaps: numbers missing between its turns; illegal: neighbours whose roles may not follow each other.
    """

    def walk() -> tuple[Step, Last]:
        now: dict | None = None

        def closed() -> list[dict]:
            if now is None:
                return []
            return [now["out"] | {"audit": "".join(now["audit"]), "repaired_sha256": now["digest"].hexdigest()}]

        def step(row: dict) -> list[dict]:
            nonlocal now
            made = []
            if now is None or row["conv_id"] != now["out"]["conv_id"]:
                made = closed()
                now = {"out": {"conv_id": row["conv_id"]} | dict.fromkeys(COUNTS, 0), "audit": [], "digest": hashlib.sha256(), "lines": 0, "turn": None, "role": None}
            if row["edit"] is None:
                return made
            out = now["out"]
            now["audit"].append(row["edit"])
            out["cost"] += row["cost"]
            if row["edit"] != DELETE:
                now["digest"].update(f"{chr(10) * (now['lines'] > 0)}{row['role']}:{row['text']}".encode())
                now["lines"] += 1
            if row["edit"] != INSERT:
                if row["fault"]:
                    out[row["fault"]] += 1
                out["illegal"] += now["role"] is not None and now["role"] + row["old_role"][:1] not in ("su", "ua", "au")
                now["role"] = row["old_role"][:1]
                if row["turn"] is not None:
                    out["gaps"] += max(0, row["turn"] - now["turn"] - 1) if now["turn"] is not None else 0
                    now["turn"] = row["turn"]
            return made

        return step, closed

    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    return _walked(repaired, f"conv_id {conv_id}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string", walk)
