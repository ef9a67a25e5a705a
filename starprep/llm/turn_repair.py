"""Conversation repair: the cheapest edits that make a list of turns a well-formed conversation.

A well-formed conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, the assistant having the last word.  Each turn is kept, given
another role or deleted, and empty turns may be inserted.

The edits are found by depth-first branch and bound with a stack of its own.  A prefix of
edits is dropped if its cost and the least that the remaining turns must cost exceed the best
complete solution so far, or if a better prefix led to the same turn and role.  Of equally
cheap solutions the one whose letters come first in the alphabet wins.

A long conversation is searched in pieces, for each role a piece can start and end with.
The best prefixes of all end roles go on into the next piece, so nothing is lost, and time
grows in proportion to the number of turns.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits; a truncated turn that is not deleted costs ``TRUNCATED`` more.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: What a conversation holds so far: nothing, a system turn only, or its last turn's role.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: The role that an inserted or changed turn gets, by what comes before it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Empty turns that complete a conversation which ends in each way.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: White space, and the marks that can end a turn.
BLANKS, ENDS = " \t\n\x0b\x0c\r", (".", "!", "?")
#: Turns searched together.
PIECE = 32

#: Figures of a conversation, in the order of the output columns.
FIGURES = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def moves(turn: str, state: str) -> list[tuple[str, int, str]]:
    """(letter, cost, what the conversation then ends with) of the edits that settle ``turn``."""
    found = [("D", DELETE, state)]
    if turn != "D":
        paid, role = TRUNCATED if turn in "SUA_" else 0, turn.lower()
        if role == NEXT[state] or (role == SYSTEM and state == START):
            found.append(("K", paid, role))
        found.append(("R", REROLE + paid, NEXT[state]))
    return found


def suffix_bounds(turns: str) -> list[dict[str, int]]:
    """What the turns from each place on cost at least after each state: their cost if the conversation could end anywhere."""
    bounds = [dict.fromkeys(NEXT, 0)]
    for turn in reversed(turns):
        settled = {state: min(cost + bounds[-1][end] for _, cost, end in moves(turn, state)) for state in NEXT}
        bounds.append({state: min(settled[state], INSERT + settled[after], 2 * INSERT + settled[NEXT[after]]) for state, after in NEXT.items()})
    return bounds[::-1]


@lru_cache(1 << 16)
def search(turns: str, start: str, end: str | None) -> tuple[int, str] | None:
    """(cost, audit) of the best edits of ``turns`` that lead from ``start`` to ``end``; None completes the conversation.

    A turn is the initial of its role: small, or large if the turn is truncated.  ``-`` stands for a
    turn with another role, ``_`` for a truncated one, and ``D`` for a turn that must go.
    """
    least = suffix_bounds(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if best is not None and (cost + least[i][state], audit) > (best[0], best[1][:len(audit)]):
            continue
        if (i, state) in reached and reached[i, state] <= (cost, audit):
            continue
        reached[i, state] = cost, audit
        if i == len(turns):
            if end is None:
                cost, audit = cost + INSERT * CLOSING[state], audit + "I" * CLOSING[state]
            if (end is None or state == end) and (best is None or (cost, audit) < best):
                best = cost, audit
            continue
        branches = [(i + 1, after, cost + paid, audit + letter) for letter, paid, after in moves(turns[i], state)]
        branches.append((i, NEXT[state], cost + INSERT, audit + "I"))
        # The most promising branch goes onto the stack last, to be followed first.
        stack += sorted(branches, key=lambda node: (node[2] + least[node[0]][node[1]], node[3]), reverse=True)
    return best


def repair(turns: str) -> tuple[int, str]:
    """(cost, audit) of the best edits of a whole conversation, given as in :func:`search`."""
    # For each end: cost, place of the audit in the alphabetical order of all ends, and its pieces as a chain.
    # Audits of the same turns end with a turn's letter, so none is the beginning of another.
    ends: dict[str, tuple[int, int, tuple]] = {START: (0, 0, ())}
    pieces = [turns[i:i + PIECE] for i in range(0, len(turns), PIECE)]
    for n, piece in enumerate(pieces, 1):
        found: dict[str | None, tuple[int, int, str, tuple]] = {}
        for start, (cost, order, before) in ends.items():
            for end in (START, SYSTEM, USER, ASSISTANT) if n < len(pieces) else (None,):
                if (own := search(piece, start, end)) is not None:
                    candidate = (cost + own[0], order, own[1], before)
                    if end not in found or candidate[:3] < found[end][:3]:
                        found[end] = candidate
        ranked = sorted(found.items(), key=lambda item: item[1][1:3])
        ends = {end: (cost, order, (before, audit)) for order, (end, (cost, _, audit, before)) in enumerate(ranked)}
    (cost, _, link), = ends.values()
    audits = []
    while link:
        link, audit = link
        audits.append(audit)
    return cost, "".join(reversed(audits))


def edit(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply the edits of ``audit`` to (role, text) turns, one at a time."""
    turns, state = iter(turns), START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[NEXT[state]]
        state = role[0]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _judge(turns: Iterable[tuple]) -> tuple:
    """``FIGURES`` of one conversation's (turn, initial, fault, key) in order; rows without an initial only name it."""
    numbers, n_numbers, last = None, 0, None
    initials, faults, keys = [], [], array("q")
    for number, initial, fault, key in turns:
        if initial is None:
            continue
        if number is not None:
            if number != last:
                n_numbers += 1
            last = number
            numbers = (number if numbers is None else numbers[0], number)
        initials.append(initial)
        faults.append(fault)
        keys.append(key)
    if len(set(keys) if len(keys) < 1000 else np.unique(keys)) < len(keys):
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        for i in np.flatnonzero(again).tolist():
            if faults[i] != "b":
                faults[i] = "d"
    codes = []
    for initial, fault in zip(initials, faults):
        code = initial if initial in ("s", "u", "a") else "-"
        codes.append("D" if fault in ("b", "d") else code if fault == "" else {"-": "_"}.get(code, code.upper()))
    cost, audit = repair("".join(codes)) if codes else (0, "")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = numbers[1] - numbers[0] + 1 - n_numbers if numbers else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations side by side, their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("figures").isNull(), F.col("turn").asc_nulls_first(), "role", "key")


def _judged(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's figures, followed by its turns: ``conv_id, figures, role, text``, in order within partitions."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key"))
    seen = F.btrim("text", F.lit(BLANKS))
    fault = F.when(seen == "", "b").when(F.substring(seen, -1, 1).isin(*ENDS), "").otherwise("t")
    facts = rows.select("conv_id", "turn", "role", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "key")
    if ids is not None:
        facts = facts.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)

    id_type = dict(turns.dtypes)["conv_id"]
    schema = StructType.fromDDL(f"conv_id {id_type}, figures struct<{FIGURES.replace(' ', ':').replace(',:', ', ')}>")
    names = schema["figures"].dataType.names

    def judge(batches):
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        found = ({"conv_id": conv_id, "figures": dict(zip(names, _judge(row[1:] for row in rows)))} for conv_id, rows in conversations)
        yield from _batches(found, schema)

    figures = (_in_order(facts.withColumn("figures", F.lit(None).cast("string"))).select("conv_id", "turn", "initial", "fault", "key")
               .mapInArrow(judge, schema))
    return _in_order(rows.unionByName(figures, allowMissingColumns=True)).select("conv_id", "figures", "role", "text")


def _batches(rows: Iterator[dict], schema: StructType, size: int = 5000) -> Iterator[pa.RecordBatch]:
    arrow, held, weight = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        weight += len(row.get("text") or "")
        if len(held) == size or weight > 1 << 24:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=arrow)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    """(conv_id, figures, repaired turns) of each conversation; the turns must be read before the next conversation."""
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        figures = next(rows)[1]
        yield conv_id, figures, edit(figures["audit"], (row[2:] for row in rows))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, role, text``, with ``place`` counted from 0.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns follow each other by ``turn``,
    NULL first; turns of one number by role, then by a hash of their text.  Turns without a visible
    character and turns whose role and text came up before are deleted.  Turns that don't end with a
    full stop, question or exclamation mark count as truncated: they stay unless deleting is cheaper.

    A NULL role or text counts as one space.  Rows without a ``conv_id`` form one conversation.  A
    conversation that is deleted whole has no rows in the result, an empty table gives an empty result,
    and other columns are ignored.  Texts pass one at a time, however many a conversation has; what a
    task holds of a conversation is its audit and a few bytes for each turn.
    """
    schema = StructType.fromDDL(f"conv_id {dict(turns.dtypes)['conv_id']}, place bigint, role string, text string")

    def run(batches):
        yield from _batches(({"conv_id": conv_id, "place": place, "role": role, "text": text}
                             for conv_id, _, repaired in _edited(batches) for place, (role, text) in enumerate(repaired)), schema)

    return _judged(turns, None).mapInArrow(run, schema)


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, the edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, and ``illegal`` counts neighbours whose roles may not follow each other.  ``audit`` holds
    one letter for each edit: K(eep), R(ole), D(elete), I(nsert).  ``repaired_sha256`` is the hash of the
    repaired turns as lines ``role:text``.  See :func:`repair_conversations` for order and odd rows.

    ``ids`` may name conversations that have no turns left: they get zeros and an empty audit.
    """
    schema = StructType.fromDDL(f"conv_id {dict(turns.dtypes)['conv_id']}, {FIGURES}, repaired_sha256 string")

    def run(batches):
        def rows():
            for conv_id, figures, repaired in _edited(batches):
                digest = hashlib.sha256()
                for place, (role, text) in enumerate(repaired):
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                yield {"conv_id": conv_id, **figures, "repaired_sha256": digest.hexdigest()}
        yield from _batches(rows(), schema)

    return _judged(turns, ids).mapInArrow(run, schema)
