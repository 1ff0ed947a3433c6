"""Near-duplicate components against all pairs compared in plain Python."""

import random
import re

from auditlens.llm.near_duplicates import BLOCK_DOCUMENTS, _block_pairs, near_duplicates

SCHEMA = "doc_id long, text string, component long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}


def test_matches_all_pairs(spark):
    pick = random.Random(5)
    base = [[f"w{pick.randrange(900)}é" for _ in range(n)] for n in (3, 5, 40, 200, 600)]
    rows = [(-1, None, 1), (1, "", 1), (2, " \n\t", 1), (3, "One two", 1), (4, "one  TWO\n", 1), (5, "two one", 1)]
    for k in range(120):  # copies of made-up texts with more and more words replaced
        words = list(pick.choice(base))
        for _ in range(pick.randrange(0, 6)):
            words[pick.randrange(len(words))] = f"x{k}"
        rows.append((10 + k, pick.choice([" ", "\n"]).join(words), k))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)


def test_blocks_are_bounded_by_documents(spark):
    members = spark.range(9000).selectExpr("id as node", "10L as n_shingles", "0L as component")
    pairs = _block_pairs(members).groupBy("left", "right").count().collect()
    assert max(r["count"] for r in pairs) < 2.5 * BLOCK_DOCUMENTS
    assert {(r.left, r.right) for r in pairs} == {(a, b) for a in range(5) for b in range(a, 5)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
