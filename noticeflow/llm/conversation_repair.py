"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system message and then pairs of a user's and an
assistant's message. Each message can be kept, given the other role or deleted, and
empty messages can be put in. All ways to do so form a lattice: a node is a number of
messages read and the role written last. The cheapest way through it is found by
Dijkstra's algorithm from both ends at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Longer conversations are searched in stretches of so many messages, so that the work grows with their length.
STRETCH = 500
BATCH_MESSAGES = 10_000
MUST_GO = "-"
_RESULT = ("messages_before long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "messages array<struct<role: string, text: string>>")


def _follower(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(code: str | None, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits in a state at a message (None: after the last): cost, initial, messages read, next state."""
    after = _follower(state)
    yield INSERT, "I", 0, after
    if code is None:
        return
    yield DELETE, "D", 1, state
    if code != MUST_GO:
        extra = TRUNCATED if code.isupper() else 0
        yield REROLE + extra, "R", 1, after
        if code.lower() == ROLES[after][0]:
            yield extra, "K", 1, after
        elif code.lower() == "s" and state == START:
            yield extra, "K", 1, SYSTEM


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str, start: int = START, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits from one state to one of `ends`, the least string of those
    equally cheap; None if no edits lead there.

    codes has a character per message: its role's initial, in upper case if the text is cut off, or MUST_GO.
    Two equally cheap ways to a node never start with each other, as only an insertion adds an initial
    without a message, and it costs something. So the least string to a node and the least from it make the least in all.
    """
    n = len(codes)
    if n == 0 and start in ends:
        return 0, ""
    before: dict[tuple[int, int], list[tuple[int, str, int]]] = {}

    def into(at: int, state: int) -> list[tuple[int, str, int, int]]:
        """Edits that lead to a node: cost, initial, messages read, previous state."""
        out = []
        for read in (0, 1):
            if at - read < 0:
                continue
            for last in range(4):
                for cost, initial, taken, to in _edits(codes[at - read] if at - read < n else None, last):
                    if taken == read and to == state:
                        out.append((cost, initial, read, last))
        return out

    # Of equal costs, the node nearer to where the search began comes first: free edits lead away from it.
    forward, backward = [(0, 0, "", start)], [(0, 0, "", end) for end in sorted(ends)]
    there: dict[tuple[int, int], tuple[int, str]] = {}
    back: dict[tuple[int, int], tuple[int, str]] = {}
    best: tuple[int, str] | None = None
    while forward and backward and (best is None or forward[0][0] + backward[0][0] <= best[0]):
        if forward[0][0] <= backward[0][0]:
            cost, at, audit, state = heappop(forward)
            if (at, state) in there:
                continue
            there[at, state] = cost, audit
            for more, initial, read, to in _edits(codes[at] if at < n else None, state):
                node = at + read, to
                if node in back:
                    crossing = cost + more + back[node][0], audit + initial + back[node][1]
                    best = crossing if best is None else min(best, crossing)
                if node not in there:
                    heappush(forward, (cost + more, at + read, audit + initial, to))
        else:
            cost, left, audit, state = heappop(backward)
            at = n - left
            if (at, state) in back:
                continue
            back[at, state] = cost, audit
            for more, initial, read, last in into(at, state):
                node = at - read, last
                if node in there:
                    crossing = there[node][0] + more + cost, there[node][1] + initial + audit
                    best = crossing if best is None else min(best, crossing)
                if node not in back:
                    heappush(backward, (cost + more, left + read, initial + audit, last))
    return best


def repair_plan(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, however long."""
    known = {START: (0, "")}
    last = max(0, len(codes) - 1) // STRETCH * STRETCH
    for at in range(0, last, STRETCH):
        part, now = codes[at:at + STRETCH], {}
        for state, (cost, audit) in known.items():
            for end in range(4):
                found = cheapest_edits(part, state, (end,))
                if found is not None:
                    way = cost + found[0], audit + found[1]
                    now[end] = min(now.get(end, way), way)
        known = now
    ways = [(cost + found[0], audit + found[1]) for state, (cost, audit) in known.items()
            if (found := cheapest_edits(codes[last:], state, COMPLETE)) is not None]
    return min(ways)


def apply_edits(audit: str, rows: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The messages (role, text) that the edits leave."""
    out, state, at = [], START, 0
    for initial in audit:
        if initial == "D":
            at += 1
            continue
        role, text = ("", "") if initial == "I" else rows[at]
        at += initial != "I"
        if initial == "K":
            state = SYSTEM if role[0] == "s" else _follower(state)
        else:
            state = _follower(state)
            role = ROLES[state]
        out.append((role, text))
    return out


def repair(messages: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """messages -> one row per conversation: id, messages_before, faults, cost, audit and the repaired messages.

    Messages are taken by turn, null first, equal turns by role and text. Nulls in role
    and text count as one space; messages with a null id form one conversation. Each
    message has one fault at most: `blank` without a visible character, `duplicate` if its role and text came
    before, `truncated` if the last visible character is none of .!? The first two kinds must go.
    `gaps` counts turns missing between the least and the greatest; `illegal` neighbours that aren't
    system-user, user-assistant or assistant-user. A role counts by its first letter; an empty one is no role.

    `audit` has one letter for each edit: K keep, R change the role (cost 1), D delete (2), I insert an empty
    message (5). A truncated message that stays costs 5. Of equally cheap repairs the first by audit is taken.
    An empty table gives no rows; other columns are left out. A conversation is one record of training data
    and is put together in one task, as is each result; its repeated messages are found before.
    """
    def filled(name: str):
        return F.coalesce(messages[name].cast("string"), F.lit(" "))

    rows = messages.select(messages[id_col].alias("id"), messages[turn_col].cast("long").alias("turn"),
                           filled(role_col).alias("role"), filled(text_col).alias("text"))
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    shown = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (F.when(shown == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
    order = [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "text")]
    rows = rows.withColumn("seen", seen).select("id", "turn", "role", "text", fault.alias("fault")).repartition("id").sortWithinPartitions(*order)

    result = T.StructType([rows.schema["id"], *T.StructType.fromDDL(_RESULT)])
    schema = to_arrow_schema(result)

    def repaired(group: list[tuple]) -> tuple:
        key, turns, roles, texts, faults = zip(*group)
        initials = [r[:1] for r in roles]
        codes = "".join(MUST_GO if f in ("blank", "duplicate") else c.upper() if f else c
                        for f, c in zip(faults, (i if i in ("s", "u", "a") else "o" for i in initials)))
        cost, audit = repair_plan(codes)
        known = {t for t in turns if t is not None}
        return (key[0], len(group), max(known) - min(known) + 1 - len(known) if known else 0,
                *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                [{"role": r, "text": t} for r, t in apply_edits(audit, list(zip(roles, texts)))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        done, size = [], 0
        for _, group in groupby(given, key=lambda row: row[0]):
            done.append(repaired(list(group)))
            size += done[-1][1]
            if size > BATCH_MESSAGES:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)

    return rows.mapInArrow(each, result).withColumnRenamed("id", id_col)
