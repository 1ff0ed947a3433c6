"""Secret spans against plain regular expressions."""

import random
import re

from auditlens.llm.secrets import KINDS, secret_spans

SCHEMA = "doc_id long, text string, spans int"
ASSIGN = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def test_matches_regular_expressions(spark):
    pick = random.Random(8)
    # All of these credentials are made up for the test.
    text = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    parts = ["é", "😀 ", "token=", "Api_Key : '", "secret = \"token\"=", "password:", "\n", " ", "AKIA", "abc", "x" * 30]
    rows = [(-1, None, 0), (-2, "", 0), (-3, "token=abcdef " * 3000, 0)]
    for k in range(200):
        out = ""
        for _ in range(pick.randrange(12)):
            out += pick.choice(parts) if pick.random() < 0.7 else text(pick.choice(["0123456789abcdef", "ABCDEFG0123456"]), pick.choice([3, 5, 6, 16, 24, 40]))
        rows.append((k, out, 0))
    got = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, _ in rows:
        assert [tuple(s) for s in got[i].base] == expected(text), text
        assert {tuple(s) for s in got[i].base} <= {tuple(s) for s in got[i].spans}


def test_random_strings_are_told_from_ordinary_ones(spark):
    pick = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(k, "see " + "".join(pick.choice(letters) for _ in range(40)) + " there", 0) for k in range(100)]
    rows += [(1000 + k, f"see aaaa-bbbb-cccc-dddd-eeee-ffff-page-{k} there", 0) for k in range(100)]
    got = {r.doc_id for r in secret_spans(spark.createDataFrame(rows, SCHEMA)).collect() if any(s.kind == KINDS.index("random") for s in r.spans)}
    assert len([i for i in got if i < 1000]) >= 95
    assert not [i for i in got if i >= 1000]


def test_random_strings_of_other_encodings_are_found(spark):
    pick = random.Random(10)
    # All of these keys are made up for the test.
    text = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    makers = [
        lambda: text(small.upper() + digits, 40),
        lambda: text(small + digits, 64),
        lambda: text(small + "234567", 40),
        lambda: "-".join(text(digits + "abcdef", n) for n in (8, 4, 4, 4, 12)),
        lambda: "-".join(text(digits + "ABCDEF", n) for n in (8, 4, 4, 4, 12)),
    ]
    rows = [(1000 * m + k, f"see {make()} there", 0) for m, make in enumerate(makers) for k in range(60)]
    rows += [(10_000 + k, f"see {'aaaa-bbbb-cccc-dddd-eeee-ffff-' * (1 + k % 2)}page-{k} there", 0) for k in range(300)]
    got = {r.doc_id for r in secret_spans(spark.createDataFrame(rows, SCHEMA)).collect() if any(s.kind == KINDS.index("random") for s in r.spans)}
    for m in range(len(makers)):
        assert len([i for i in got if i // 1000 == m]) >= 54, m
    assert not [i for i in got if i >= 10_000]


def test_empty_table(spark):
    assert secret_spans(spark.createDataFrame([], SCHEMA)).collect() == []
