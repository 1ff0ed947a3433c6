"""Repeated lines against all earlier lines compared in plain Python."""

import random

from auditlens.llm.repeated_lines import repeated_lines, without_lines

SCHEMA = "doc_id long, text string, removed string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_all_pairs(spark):
    pick = random.Random(4)
    base = ["".join(pick.choice("abcdé  ") for _ in range(n)).strip() + "." for n in (3, 12, 19, 20, 21, 30, 30, 45)]
    rows = [(-3, None, "x"), (-2, "", "x"), (-1, "\n \n\t", "x")]
    for k in range(60):
        lines = []
        for _ in range(pick.randrange(1, 5)):
            line = list(pick.choice(base))
            for _ in range(pick.choice([0, 0, 1, 2, 3, 4])):
                at = pick.randrange(len(line))
                line[at : at + pick.randrange(2)] = pick.choice(["", "z", "y", " "])
            lines.append("".join(line))
        rows.append((k, "\n".join(lines), "x"))
    first, expected = {}, {}
    for i, text, _ in rows:
        for at, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (i, at))
    for i, text, _ in rows:
        expected[i] = []
        for at, line in enumerate((text or "").split("\n")):
            near = lambda o: len(o) >= 20 and len(line) >= 20 and first[o] < first[line] and distance(o, line) <= 2
            if line.strip() and (first[line] != (i, at) or any(near(o) for o in first)):
                expected[i].append(at)
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = repeated_lines(docs)
    assert {r.doc_id: r.removed for r in marks.collect()} == expected
    left = {r.doc_id: r for r in without_lines(docs, marks).collect()}
    for i, text, other in rows:
        kept = [x for k, x in enumerate((text or "").split("\n")) if k not in expected[i]]
        assert (left[i].text, left[i].removed) == ("\n".join(kept) if expected[i] else text, other)


def test_copies_stay_whole_on_request(spark):
    rows = [(1, "a b c\nd e f\ng h i", ""), (2, "a b c\nd e f\ng h i", ""), (3, "a b c\nnew line here\nanother new line", "")]
    got = {r.doc_id: r.removed for r in repeated_lines(spark.createDataFrame(rows, SCHEMA), copy_share=0.5).collect()}
    assert got == {1: [], 2: [], 3: [0]}
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_near_duplicates_keep_lines(spark):
    line = lambda name: " ".join(f"{name}{k}" for k in range(12))
    page = lambda names: "\n".join(map(line, names))
    texts = {
        1: "abcd",
        2: "efgh",
        3: "ijkl",
        4: "abefijx",  # mostly lines of several documents
        5: "abcdyz",  # two thirds of one document, which is no near-duplicate
        6: "amnopqrstuv",
        7: "bmnopqrstuv",  # a copy of 6 but for a line that is in neither's own part
        8: "mnopqrstuv" + "ABCDEFGHIJKLMNOPQ",  # holds all of 6, but is much longer
    }
    docs = spark.createDataFrame([(i, page(names), "") for i, names in texts.items()], SCHEMA)
    got = {r.doc_id: r.removed for r in repeated_lines(docs, copy_share=0.5).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [0, 1, 2, 3, 4, 5], 5: [0, 1, 2, 3], 6: [0], 7: [0], 8: list(range(10))}
