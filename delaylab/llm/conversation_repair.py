"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong roles.

A good conversation may begin with a system turn; then user and assistant take turns,
and the assistant has the last word. The cheapest edits that make a conversation good
are found by dynamic programming over its turns:

* ``K`` keep a turn (0), ``R`` give it the role of user or assistant (2),
* ``D`` delete it (3), which blank and repeated turns need,
* ``I`` insert an empty turn of user or assistant (2).

A turn that stays although its text breaks off costs 1 more. Among equally cheap edits
those whose letters come first in the alphabet are taken.

Conversations are dealt out by id and sorted by turn within the partition, last turn first.
A stream of rows then carries the least costs from one row, and one Arrow batch, to the next
and leaves four letters with each turn: the best edit from each state. Sorted again, first turn
first, a second stream follows the letters. Both sorts are Spark's own and spill to disk, so
not even a conversation of millions of turns is ever held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.tables import text_of

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)  # after one more turn of the role that is due
_DUE = ("user", "user", "assistant", "user")
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_AT_END = (0, 4, 2, 0)
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
_EDITS = "id string, step long, edit string, fault string, turn long, has_turn boolean, old_role string, role string, text string"
_REPORT = (
    "id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _before(after: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], str]:
    """Least costs from each state before a turn, less the least of them, and each state's first edit.

    ``after`` are the costs after the turn. ``kind`` is the turn's initial, or ``D`` if it has
    to go, with ``~`` if its text breaks off. Costs differ by a few units only, so few
    different calls exist.
    """
    extra = int(kind.endswith("~"))
    best = []
    for state, cost in enumerate(after):
        ways = [(COSTS["D"] + cost, "D")]
        if kind != "D":
            ways.append((COSTS["R"] + extra + after[_NEXT[state]], "R"))
        if (kind[:1], state) in _KEPT:
            ways.append((COSTS["K"] + extra + after[_KEPT[kind[:1], state]], "K"))
        best.append(min(ways))
    for state in (2, 3), (0, 1):
        inserted = [(COSTS["I"] + best[_NEXT[s]][0], "I") for s in state]
        for s, way in zip(state, inserted):
            best[s] = min(best[s], way)
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


def _look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of conversations, last turn first, with the best edit from each state."""
    before = lru_cache(maxsize=None)(_before)
    now, costs, left = object(), _AT_END, 0
    for rows in batches:
        edits, places = [], []
        for conversation, kind in zip(rows["id"], rows["kind"]):
            if conversation != now:
                now, costs, left = conversation, _AT_END, 0
            costs, edit = before(costs, kind)
            left += 1
            edits.append(edit)
            places.append(left)
        yield rows.assign(edits=edits, left=places)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of conversations whose rows come first turn first."""
    names = [column.split()[0] for column in _EDITS.split(", ")]
    nothing = object()
    now, state, step, out = nothing, 0, 0, []

    def add(edit: str, fault=None, turn=0, has_turn=False, old_role=None, role=None, text="") -> None:
        nonlocal step
        step += 1
        out.append((now, step, edit, fault, turn, has_turn, old_role, role, text))

    def insert_while(wanted) -> None:
        nonlocal state
        while wanted():
            add("I", role=_DUE[state])
            state = _NEXT[state]

    for rows in batches:
        for conversation, edits, fault, turn, has_turn, role, text in zip(
            *(rows[c] for c in ("id", "edits", "fault", "turn", "has_turn", "role", "text"))
        ):
            if conversation != now:
                insert_while(lambda: _AT_END[state] > 0)
                now, state, step = conversation, 0, 0
            insert_while(lambda: edits[state] == "I")
            edit = edits[state]
            add(edit, fault, turn, has_turn, role, {"K": role, "R": _DUE[state], "D": None}[edit], text)
            if edit != "D":
                state = _KEPT[role[:1], state] if edit == "K" else _NEXT[state]
        yield pd.DataFrame(out, columns=names)
        out.clear()
    insert_while(lambda: _AT_END[state] > 0)
    yield pd.DataFrame(out, columns=names)


def repair_conversations(
    turns: DataFrame, *, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """(id, step, edit, fault, turn, has_turn, old_role, role, text): the edits of every conversation, in steps from 1.

    ``role`` and ``text`` of the steps other than ``D`` are the repaired conversation. ``fault``
    is the first that holds: ``blank`` (no text but ASCII white space), ``duplicate`` (role and
    text occurred earlier), ``truncated`` (the last character is none of ``.!?``), or null.

    Turns are sorted by ``order_column``, those without one first; ties by role, then by text.
    A null role or text counts as empty. Roles count by their first letter: s, u or a. Rows
    without an id form one conversation. ``id`` comes as text. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_column).cast("string").alias("id"), F.col(order_column).cast("long").alias("at"),
        text_of(role_column).alias("role"), text_of(text_column).alias("text"),
    ).repartition("id")
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("at"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "D").otherwise(
        F.concat(F.when(F.col("role").rlike("^[sua]"), F.left("role", F.lit(1))).otherwise("-"), F.when(F.col("fault") == "truncated", "~").otherwise(""))
    )
    judged = (
        rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn("kind", kind)
        .withColumn("turn", F.coalesce("at", F.lit(0))).withColumn("has_turn", F.col("at").isNotNull())
        .select("id", "turn", "has_turn", "role", "text", "copy", "fault", "kind")
    )
    last_first = judged.sortWithinPartitions("id", *[F.desc(c) for c in ("has_turn", "turn", "role", "text", "copy")])
    ahead = last_first.mapInPandas(
        _look_ahead, "id string, turn long, has_turn boolean, role string, text string, copy int, fault string, kind string, edits string, left long"
    )
    return ahead.sortWithinPartitions("id", F.desc("left")).mapInPandas(_follow, _EDITS)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation whose edits pass by in order."""
    names = [column.split()[0] for column in _REPORT.split(", ")]
    faults = ("blank", "duplicate", "truncated")
    now, out = None, []

    def close() -> None:
        if now is not None:
            gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
            out.append((now["id"], gaps, *(now[f] for f in faults), now["illegal"], now["cost"], "".join(now["audit"]), now["digest"].hexdigest()))

    for rows in batches:
        for conversation, step, edit, fault, turn, has_turn, old_role, role, text in rows.itertuples(index=False, name=None):
            if step == 1:
                close()
                now = {"id": conversation, "first": 0, "last": 0, "turns": 0, "illegal": 0, "cost": 0, "initial": None, "audit": [], "digest": hashlib.sha256(), "any": False}
                now |= dict.fromkeys(faults, 0)
            now["audit"].append(edit)
            now["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
            if edit != "I":
                if fault is not None:
                    now[fault] += 1
                now["illegal"] += now["initial"] is not None and now["initial"] + old_role[:1] not in ("su", "ua", "au")
                now["initial"] = old_role[:1]
                if has_turn and (not now["turns"] or turn != now["last"]):
                    now["first"] = now["first"] if now["turns"] else turn
                    now["last"], now["turns"] = turn, now["turns"] + 1
            if edit != "D":
                now["digest"].update(("\n" * now["any"] + f"{role}:{text}").encode())
                now["any"] = True
        yield pd.DataFrame(out, columns=names)
        out.clear()
    close()
    yield pd.DataFrame(out, columns=names)


def repair_report(turns: DataFrame, *, id_column: str = "conv_id", **columns: str) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row for each conversation.

    ``gaps`` are turn numbers missing between the first and the last, ``blank``, ``duplicate``
    and ``truncated`` faulty turns, ``illegal`` neighbouring turns whose roles don't follow
    each other, ``audit`` the letters of the edits and ``cost`` their price.
    ``repaired_sha256`` is the digest of the repaired turns, ``role:text`` on lines of their own.
    """
    found = repair_conversations(turns, id_column=id_column, **columns).mapInPandas(_summaries, _REPORT)
    return found.withColumn("id", F.col("id").cast(turns.schema[id_column].dataType)).withColumnRenamed("id", id_column)
