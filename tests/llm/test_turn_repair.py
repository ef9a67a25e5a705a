"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from starprep.llm import turn_repair
from starprep.llm.turn_repair import audit_conversations, edit, repair, repair_conversations

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, figures STRING, place STRING, key STRING, audit STRING"
GOOD = [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!"), (3, "user", "Bye."), (4, "assistant", "Bye.")]


def _table(spark, conversations):
    rows = [(conv_id, *turn, "a", "b", "c", "d") for conv_id, turns in conversations.items() for turn in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _well_formed(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (len(rest) >= 2 and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def _all_edits(turns):
    """(cost, audit) of every way to edit the turns into a well-formed conversation, with up to two insertions in a row."""
    def go(i, roles, cost, audit):
        for letters in ("", "u", "a", "ua", "au"):
            so_far, paid, log = roles + letters, cost + 3 * len(letters), audit + "I" * len(letters)
            if i == len(turns):
                if _well_formed(so_far):
                    yield paid, log
                continue
            turn = turns[i]
            yield from go(i + 1, so_far, paid + 4, log + "D")
            if turn != "D":
                late = 3 if turn in "SUA_" else 0
                for role in "ua":
                    yield from go(i + 1, so_far + role, paid + 3 + late, log + "R")
                yield from go(i + 1, so_far + turn.lower(), paid + late, log + "K")
    return go(0, "", 0, "")


@pytest.mark.parametrize("piece", [1, 2, 32])
def test_repairs_are_the_cheapest_and_the_first_in_the_alphabet(monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(60):
        turns = "".join(rng.choice("suauaSUA-_D") for _ in range(rng.randint(1, 3)))
        assert repair(turns) == min(_all_edits(turns)), turns


def test_edits_give_a_well_formed_conversation_also_when_long():
    turns = "".join(random.Random(7).choice("suauauaSUA-_D") for _ in range(5000))
    cost, audit = repair(turns)
    repaired = list(edit(audit, [(c, "text") for c in turns.lower()]))
    assert _well_formed("".join(role[0] for role, _ in repaired)) and 0 < cost < 4 * len(turns)


def test_faults_and_repairs(spark):
    conversations = {
        1: GOOD,
        2: [(5, "user", "Well."), (7, "user", "Well."), (8, "assistant", " \t")],
        3: [(1, "user", "It stops in the mid"), (2, "user", "And goes on."), (3, "user", None)],
        4: [(None, None, "Who?"), (None, "assistant", "Me.")],
        None: [(1, "user", "No id."), (2, "assistant", "None.")],
    }
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(_table(spark, conversations), ids=spark.createDataFrame([(1,), (9,)], "conv_id BIGINT")).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKKKK", digest(*(f"{role}:{text}" for _, role, text in GOOD))),
        2: (1, 1, 1, 0, 1, 11, "KDDI", digest("user:Well.", "assistant:")),
        3: (0, 1, 0, 1, 2, 10, "KRD", digest("user:It stops in the mid", "assistant:And goes on.")),
        4: (0, 0, 0, 0, 1, 3, "RK", digest("user:Who?", "assistant:Me.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.", "assistant:None.")),
    }


def test_repaired_turns(spark):
    long = " ".join(["word"] * 200_000) + "."
    conversations = {1: GOOD, 2: [(1, "assistant", "Only an answer.")], 3: [(1, "user", long), (2, "assistant", "Long.")], 4: [(1, "user", "")]}
    found = {(r.conv_id, r.place): (r.role, r.text) for r in repair_conversations(_table(spark, conversations)).collect()}
    assert found == {
        **{(1, i): (role, text) for i, (_, role, text) in enumerate(GOOD)},
        (2, 0): ("user", ""), (2, 1): ("assistant", "Only an answer."),
        (3, 0): ("user", long), (3, 1): ("assistant", "Long."),
    }
    assert repair_conversations(_table(spark, {})).collect() == [] == audit_conversations(_table(spark, {})).collect()
