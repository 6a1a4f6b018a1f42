"""Rules equal plain regular expressions, and learned formats tell credentials from other strings.

All credentials here are made up for the test.
"""

import random
import re

import numpy as np

from clickflow.llm.secret_spans import KINDS, ORDINARY, Automaton, Formats, find_secrets, rule_spans

PATTERNS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def by_expressions(text):
    found = [(m.start(), list(PATTERNS).index(kind), m.end()) for kind, (pattern, least) in PATTERNS.items() for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return [(a, KINDS[kind], b) for a, kind, b in sorted(found)]


def invented(seed):
    pick = random.Random(seed)
    digits = "0123456789abcdef"
    parts = [
        lambda: "".join(pick.choices(digits, k=pick.randrange(20, 45))), lambda: "AKIA" + "".join(pick.choices("ABCXYZ0123", k=pick.randrange(10, 20))),
        lambda: pick.choice(["password", "PASSWD", "Secret", "token", "apikey", "Api_Key", "toke"]) + pick.choice(["", '"', "'"]) + pick.choice([":", " = ", "  "]) + pick.choice(["", '"']),
        lambda: pick.choice([" ", "é", "\n", "word", "AKIA", "漢", "secret=token=abcdef", "abc"]),
    ]
    return "".join(pick.choice(parts)() for _ in range(pick.randrange(12)))


def test_rules_equal_plain_expressions(spark):
    texts = [*(invented(i) for i in range(400)), None, "", "token=" + "a" * 500_000, "AKIA" * 9]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.by_rule] for r in find_secrets(table).collect()}
    assert found == {i: by_expressions(t or "") for i, t in enumerate(texts)}
    assert find_secrets(table.limit(0)).count() == 0


def test_matches_stay_inside_a_text():
    texts = [b"tok", b"en=abcdefgh", b"AK", b"IA" + b"A" * 30, b"0" * 20, b"0" * 20, b"secret:", b"abcdefgh"]
    offsets = np.cumsum([0, *map(len, texts)])
    assert rule_spans(np.frombuffer(b"".join(texts), np.uint8), offsets) == [[]] * len(texts)


def test_merged_states_keep_the_format():
    pick = random.Random(4)
    keys = [b"sk_" + bytes(pick.choices(b"0123456789ABCDEF", k=24)) for _ in range(600)]
    automaton = Automaton(keys)
    reached, waiting = {0}, [0]
    while waiting:
        for state in automaton.after[waiting.pop()].values():
            if state not in reached:
                reached.add(state)
                waiting.append(state)
    assert len(reached) < 12 and automaton.passed[0] >= 600
    other = [bytes(pick.choices(b"abcdefghijklmnopqrstuvwxyz", k=27)) for _ in range(600)]
    formats = Formats({"access": keys[:500], ORDINARY: other[:500]})
    assert sum(formats.kind(x) == "access" for x in keys[500:]) >= 95
    assert all(formats.kind(x) is None for x in other[500:])


def test_learned_formats_find_more_than_rules(spark):
    pick = random.Random(6)
    values = ["".join(pick.choices("0123456789ABCDEF", k=32)) for _ in range(300)]
    rows = [(i, f'token = "{x}"') for i, x in enumerate(values[:250])] + [(i, f"ü see {x}, and donaudampfschifffahrtsgesellschaft") for i, x in enumerate(values[250:], 250)]
    rows += [(i, "".join(pick.choices("enrstaiodu", k=30))) for i in range(300, 500)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] == [(6, "assign", 38, False)] for i in range(250, 300)) >= 45
    assert not any(found[i] for i in range(300, 500))
