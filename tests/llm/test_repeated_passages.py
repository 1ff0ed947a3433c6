"""Removed passages against a plain search for earlier windows."""

import hashlib
import random
import re

import pytest

from auditlens.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string, at int"


def expected(rows, length=20):
    seen, out = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                gone.update(range(k, k + length))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("first", [5, 10, 20])
def test_matches_plain_search(spark, first):
    pick = random.Random(3)
    word = lambda: f"wörd{pick.randrange(300)}"
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    rows = [(-5, None, 0), (-4, "", 0), (-3, "a " * 50, 0), (-2, "a " * 19, 0), (-1, "  x y", 0)]
    for k in range(150):
        words = []
        for _ in range(pick.randrange(1, 5)):
            words += [word() for _ in range(pick.randrange(30))] + pick.choice(shared)
        rows.append((k, pick.choice([" ", "\n", "\t "]).join(words), k))
    rows += [(1000 + k, rows[10][1], 0) for k in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(df, first=first).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
