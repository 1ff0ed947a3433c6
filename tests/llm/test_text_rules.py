"""Quality measures and license notices against plain Python."""

import random
import re
import textwrap

from auditlens.llm.licenses import TEMPLATES, license_notices
from auditlens.llm.quality_rules import quality_verdicts

SCHEMA = "doc_id long, text string, source string, n_words string"


def made_up_texts():
    pick = random.Random(2)
    texts = [None, "", " \n\n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 300, "# | <b>\n\n# | <b>\n y\n y", "é ü " * 30]
    for _ in range(120):
        words = [pick.choice(["ab", "the", "of", "mit", "MIT", "license", "License,", "apache", "general", "public", "#", "né"]) for _ in range(pick.randrange(90))]
        texts.append("".join(w + pick.choice([" ", " ", " ", "\n", "  "]) for w in words))
    texts += ["Released, under the MIT License!", "under the license released. mit\nlicense", "Licensed under CC BY-NC 4.0."]
    return [(i, t, pick.choice(["a", "b", None]), "x") for i, t in enumerate(texts)]


def test_measures_match_plain_python(spark):
    rows = made_up_texts()
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, text
        assert not (r.kept and failed)
        assert r.kept or failed or r.n_soft_failed


def test_hosts_with_many_failures_allow_none(spark):
    clean = " ".join(f"word{k}" for k in range(40))
    rows = [(k, clean + (" # # # # #" if k % 10 else ""), "bad", "") for k in range(100)]
    rows += [(100 + k, clean + (" # # # # #" if k == 0 else ""), "good", "") for k in range(100)]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {k for k in range(0, 100, 10)} | set(range(100, 200))


def test_licenses_match_plain_python(spark):
    rows = made_up_texts()
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = sorted((k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p)
        r = got[i]
        expected = (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == expected, text
        assert r.base_labels == ",".join(sorted({x[1] for x in found}))
        assert {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")}
    assert got[len(rows) - 2].labels == "mit"
    assert (got[len(rows) - 1].labels, got[len(rows) - 1].score) == ("cc-by-nc", 1.0)


def test_wrapped_notices_are_found(spark):
    wordings = [(label, wording) for label, wording in TEMPLATES if len(wording) > 60]
    texts = [("", "Permission is hereby granted.\n" + "Some other words stand here. " * 9 + "\nto any person obtaining a copy of this software free of charge")]
    for width in (20, 40, 72):
        for label, wording in wordings:
            wrapped = textwrap.wrap("Copyright (c) 2020 by the authors of this. " + wording + " and more words follow", width)
            texts.append((label, "First line\n\n" + "\n".join(" * " + x for x in wrapped) + "\n\nLast line"))
    rows = [(k, text, None, None) for k, (_, text) in enumerate(texts)]
    got = {r.doc_id: r.labels for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: label for k, (label, _) in enumerate(texts)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_verdicts(empty).collect() == []
    assert license_notices(empty).collect() == []


def test_words_far_apart_on_a_long_line_are_no_notice(spark):
    words = [f"w{k}" for k in range(5000)]
    for k, word in enumerate(["released", "under", "the", "mit", "license"]):
        words[1000 * k] = word
    near = [f"w{k}" for k in range(5000)]
    near[3001:3001] = "released here under the mit open license".split()
    rows = [(1, " ".join(words), "", ""), (2, " ".join(near), "", ""), (3, "long " * 300_000, "", "")]
    got = {r.doc_id: (r.labels, r.score) for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("", 0.0), 2: ("mit", 1.0), 3: ("", 0.0)}
