"""Rearranged texts against plain slicing, and restored to the letter."""

import hashlib
import random
import re

from auditlens.llm.fill_in_middle import fill_in_middle, restore_texts, rotate

SCHEMA = "doc_id long, text string, output string"


def expected(doc, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc}".encode()).hexdigest()
    a, b, _, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    psm = order % 100 >= 50
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if psm else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm" if psm else "spm", len(prefix), len(middle), output


def test_matches_plain_slicing(spark):
    pick = random.Random(21)
    parts = ["\n", "\n", "a", "é", "😀", " ", "\r", " ", "<P", ">", "long " * 50]
    rows = [(-3, None, "x"), (-2, "", "x"), (-1, "\n", "x"), (0, "a<M>b\nc", "x"), (1, "one\n" * 200_000 + "end", "x"), (2, "no end", None)]
    rows += [(3 + k, "".join(pick.choice(parts) for _ in range(pick.randrange(60))), "x") for k in range(300)]
    rows.append(rows[-1])  # a repeated row
    got = restore_texts(fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.text == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_percent_and_empty_table(spark):
    docs = spark.createDataFrame([(k, f"{k}\nb", "") for k in range(200)] + [(None, "a\nb", "")], SCHEMA)
    forms = [r.form for r in fill_in_middle(docs, percent=50, spm_percent=0).collect()]
    assert 60 < forms.count("psm") < 140 and "spm" not in forms
    assert restore_texts(fill_in_middle(docs.limit(0))).collect() == []


def test_rotation_exchanges_blocks():
    buffer = bytearray(b"0123456789")
    rotate(buffer, 2, 5, 9)
    assert buffer == b"0156782349"
    rotate(buffer, 2, 6, 9)
    assert buffer == b"0123456789"
