"""The repair of roles equals the best of all possible edits.  All turns here are made up for the test."""

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from clickflow.llm.turn_repair import SETTLE, Conversation, repair_turns

EMPTY = sha256(b"").hexdigest()


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def by_all_edits(rows):
    """Every way to edit the rows within a cost that deleting all of them never exceeds."""
    found = faults(rows)

    @cache
    def ways(at, budget):
        options = [(0, "", ())] if at == len(rows) else []
        if budget >= 3:
            options += [(3 + c, "I" + e, ((role, ""), *t)) for role in ("user", "assistant") for c, e, t in ways(at, budget - 3)]
        if at < len(rows):
            (role, text), extra = rows[at], 3 * (found[at] == "truncated")
            if budget >= 4:
                options += [(4 + c, "D" + e, t) for c, e, t in ways(at + 1, budget - 4)]
            if found[at] not in ("blank", "duplicate"):
                for cost, edit, new in [(extra, "K", role), (3 + extra, "R", "user"), (3 + extra, "R", "assistant")]:
                    if budget >= cost:
                        options += [(cost + c, edit + e, ((new, text), *t)) for c, e, t in ways(at + 1, budget - cost)]
        return options

    right = [x for x in ways(0, 4 * len(rows)) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in x[2]))]
    cost, audit, turns = min(right)
    return cost, audit, sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(150))
def test_equals_the_best_of_all_edits(seed):
    pick = random.Random(seed)
    rows = [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(["a.", "b!", "c?", "d", " ", "é.", "e. "])) for _ in range(pick.randrange(5))]
    talk = Conversation()
    for turn, row in enumerate(rows):
        talk.add(turn, *row)
    assert talk.report()[5:] == by_all_edits(rows)
    assert talk.report()[1:4] == tuple(faults(rows).count(x) for x in ("blank", "duplicate", "truncated"))


def test_long_conversation():
    talk, rows = Conversation(), 5 * SETTLE + 7
    for turn in range(rows):
        talk.add(turn, "user" if turn % 2 == 0 else "assistant", f"{turn}.")
    assert talk.report()[5:7] == (3, "K" * rows + "I")


def test_odd_rows(spark):
    rows = [
        (1, 3, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, 1, "user", "Is it?"), (2, None, None, None), (3, None, "user", None),
        (3, 5, "system", "Be kind."), (3, 9, "user", "Go on"), (None, 1, "user", "A" * 3_000_000 + "."), (4, None, None, "x."),
    ]
    table = spark.createDataFrame([(*row, 7) for row in rows], "conv_id long, turn int, role string, text string, cost int")
    found = {r[0]: tuple(r)[1:] for r in repair_turns(table).collect()}
    assert found[1] == (1, 0, 1, 0, 1, 4, "KDK", sha256(b"user:Is it?\nassistant:Yes.").hexdigest())
    assert found[2] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert found[3] == (3, 1, 0, 1, 1, 10, "DKKI", sha256(b"system:Be kind.\nuser:Go on\nassistant:").hexdigest())
    assert found[4] == (0, 0, 0, 0, 0, 4, "D", EMPTY)
    assert found[None][5:7] == (3, "KI")
    assert repair_turns(table.limit(0)).count() == 0
