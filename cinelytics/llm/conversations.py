"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Rows may be kept, given another role, deleted, or joined by empty
turns. A depth-first branch-and-bound search finds each conversation's cheapest edits.

Conversations are compared by a few bytes a row. Their texts are only streamed past
the finished edits, so a very long conversation needs no more memory than its row
numbers and edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

SPACES = r"\x20\x09-\x0D"
# What has come before: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# The role that a turn can be given, or inserted with, after each of them.
ROLES = ("user", "user", "assistant", "user")
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5


def _row_edits(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) of the ways to treat a row, by letter."""
    edits = [("D", DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        left = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) in NEXT:
            edits.append(("K", left, NEXT[state, initial]))
        edits.append(("R", left + REROLE_COST, NEXT[state, ROLES[state][0]]))
    return edits


def suffix_bounds(initials: list[str], faults: list[int]) -> list[list[int]]:
    """The least that the rows from each one on can cost, by the state before it.

    What is relaxed: the conversation may end anywhere, and no turns are inserted. As an
    inserted turn costs more than it saves on the rows beside it, this stays a lower bound.
    """
    bounds = [[0] * 4]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after = bounds[-1]
        bounds.append([min(cost + after[to] for _, cost, to in _row_edits(state, initial, fault)) for state in range(4)])
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, str]:
    """(cost, audit): the cheapest edits, in order, as letters; of equally cheap ones the first by ASCII.

    Letters: D delete, I insert, K keep, R new role. Branches are tried in the order of
    their letters, so a prefix that comes to a row later than another, at no less cost and
    in the same state, can lead to nothing better and is dropped.
    """
    rows, bounds = len(initials), suffix_bounds(initials, faults)
    # Filling up the last pair always gives a sound end, so the optimum can't cost more than this.
    best, audit = bounds[0][START] + 2 * INSERT_COST, None
    cheapest = [[inf] * 4 for _ in range(rows + 1)]
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, letter, at, state, cost = stack.pop()
        least = cost + bounds[at][state]
        if least > best or (least == best and audit is not None) or cost >= cheapest[at][state]:
            continue
        cheapest[at][state] = cost
        del path[max(0, depth - 1):]
        if letter:
            path.append(letter)
        if at == rows and state in COMPLETE:
            best, audit = cost, "".join(path)
            continue
        edits = [(letter, more, at + 1, to) for letter, more, to in _row_edits(state, initials[at], faults[at])] if at < rows else []
        edits.append(("I", INSERT_COST, at, NEXT[state, ROLES[state][0]]))
        for letter, more, then, to in sorted(edits, reverse=True):
            stack.append((depth + 1, letter, then, to, cost + more))
    return best, audit


def _described(turns: DataFrame) -> DataFrame:
    """The rows with nulls as one space, a hash of role and text, and the faults that a row shows by itself."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    last = F.regexp_extract(text, rf"([^{SPACES}])[{SPACES}]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("content"), fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    Rows go by turn, nulls first, then by role and a hash of the content; nulls in role or
    text count as one space, and a null conv_id is a conversation of its own. Each row has
    one fault at most: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``illegal`` counts neighbours whose roles can't
    follow each other, ``gaps`` missing turn numbers. Only faults and hashes are gathered here.
    """
    row = F.struct("turn", "role", "content", "fault")
    gathered = _described(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", "rows.turn", F.transform("rows.role", lambda r: F.substring(r, 1, 1)).alias("initials"),
        "rows.content", "rows.fault")

    @F.pandas_udf("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def search(turn: pd.Series, initials: pd.Series, content: pd.Series, fault: pd.Series) -> pd.DataFrame:
        found = []
        for numbers, roles, hashes, own in zip(turn, initials, content, fault):
            numbers = np.unique([t for t in numbers if t is not None and t == t]).astype(np.int64)
            faults, roles = np.array(own), list(roles)
            first = np.zeros(len(faults), dtype=bool)
            first[np.unique(hashes, return_index=True)[1]] = True
            faults[~first & (faults != BLANK)] = DUPLICATE
            gaps = int(numbers[-1]) - int(numbers[0]) + 1 - len(numbers) if len(numbers) else 0
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            found.append((gaps, *[int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)], illegal,
                          *cheapest_edits(roles, faults.tolist())))
        return pd.DataFrame(found, columns=["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return gathered.select("conv_id", search("turn", "initials", "content", "fault").alias("plan")).select("conv_id", "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text) of every turn that the edits of ``plans`` leave or insert.

    A conversation's rows lie together and in order within one partition.
    """
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit(0).cast("long").alias("content"), F.col("audit").alias("text"))
    rows = _described(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "content", "text")
    order = ["conv_id", "kind", "turn", "role", "content"]
    together = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            done: list[tuple] = []
            for conv_id, kind, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if kind == 0:
                    audit, at, state, position = text, 0, START, 0
                else:
                    letter = audit[at]
                    at += 1
                    if letter == "D":
                        text = None
                    elif letter == "R":
                        role = ROLES[state]
                    if text is not None:
                        state = NEXT[state, role[0]]
                        done.append((conv_id, position, letter, role, text))
                        position += 1
                while audit[at:at + 1] == "I":
                    done.append((conv_id, position, "I", ROLES[state], ""))
                    state, at, position = NEXT[state, ROLES[state][0]], at + 1, position + 1
            columns = list(zip(*done)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("conv_id").type, pa.int64(), pa.string(),
                                                          pa.string(), pa.string()))],
                names=["conv_id", "position", "edit", "role", "text"])

    return together.mapInArrow(edit, f"conv_id {id_type}, position long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines ``role:text`` of each conversation, read in the order of ``repaired_turns``."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state, id_arrow = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([held], id_arrow), pa.array([state.hexdigest()], pa.string())],
                                              names=["conv_id", "sha256"])

        for batch in batches:
            id_arrow, ended = batch.schema.field("conv_id").type, []
            for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if state is not None:
                        ended.append(row())
                    held, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield from pa.Table.from_batches(ended).combine_chunks().to_batches() if ended else []
        if state is not None:
            yield row()

    return repaired.mapInArrow(digest, f"conv_id {id_type}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plans, turns): the faults and cheapest edits of each conversation, and its turns after them.

    See ``plan_repairs`` for what counts as a fault. Extra columns are left out. An empty
    table gives two empty tables.
    """
    plans = stored(plan_repairs(turns), "repair_plans")
    return plans, repaired_turns(turns, plans)
