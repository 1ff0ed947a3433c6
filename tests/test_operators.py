"""Operators on small rows built here, against worked examples and brute force."""

from __future__ import annotations

import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from auditlens.functions import text as tx
from auditlens.operators import cves as cv
from auditlens.operators import history as hi
from auditlens.operators import sampling as sp
from auditlens.operators import snapshots as sn


def test_main_branch_priority_then_byte_order(spark):
    rows = [
        ("r1", "unstable", "a1"),
        ("r1", "master", "a2"),
        ("r2", "dev", "b1"),
        ("r2", "alpha", "b2"),
        ("r3", "Main", "c1"),
        ("r3", "trunk", "c2"),
        ("r4", "Zeta", "d1"),
        ("r4", "alpha", "d2"),
    ]
    df = spark.createDataFrame(rows, "repo_name string, branch string, tip_hash string")
    got = {r.repo_name: (r.branch, r.tip_hash) for r in sn.main_branch(df).collect()}
    assert got == {"r1": ("master", "a2"), "r2": ("alpha", "b2"), "r3": ("trunk", "c2"), "r4": ("Zeta", "d1")}


def test_patch_counts_inside_hunks_only(spark):
    patch = "\n".join(
        [
            "diff --git a/x.c b/x.c",
            "--- a/x.c",
            "+++ b/x.c",
            "@@ -1,3 +1,4 @@",
            " int a;",
            "++i;",
            "--count;",
            "+/* +++ marker */\r",
            "\\ No newline at end of file",
            "@@ -9 +10 @@",
            "-old",
        ]
    )
    df = spark.createDataFrame([(patch,), (None,), ("no hunk\n+x",)], "patch string")
    got = [
        (r.a, r.d)
        for r in df.select(tx.patch_added(F.col("patch")).alias("a"), tx.patch_deleted(F.col("patch")).alias("d")).collect()
    ]
    assert got == [(2, 2), (0, 0), (0, 0)]


def test_compat_counts_skip_header_like_lines(spark):
    patch = "--- a/x\n+++ b/x\n@@ -1 +1 @@\n+++i;\n+kept\n-gone\f-also\n"
    df = spark.createDataFrame([(patch,)], "patch string")
    r = df.select(tx.patch_plus_compat(F.col("patch")).alias("p"), tx.patch_minus_compat(F.col("patch")).alias("m")).first()
    # '+++i;' reads as a header; the form feed splits '-gone' from '-also'.
    assert (r.p, r.m) == (1, 2)


def test_blob_line_count_examples(spark):
    rows = [("a", b"a\nb\n"), ("b", b"a\nb"), ("c", b""), ("d", b"\xff"), ("e", b"x\r\ny\r\n")]
    df = spark.createDataFrame(rows, "blob_id string, content binary")
    got = {r.blob_id: r.n_lines for r in hi.blob_lines(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 0, "d": 0, "e": 2}


def test_source_profiles(spark):
    paths = ["a.c", "B.C", "c.cpp", ".github/d.py", "e.md", "src/.git_hooks/f.py", "g.git/h.h", "pkg/x.PY", "deps/y.hpp"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = {
        r.file_path: (r.ds, r.mod)
        for r in df.select(
            "file_path",
            tx.in_dataset_profile(F.col("file_path")).alias("ds"),
            tx.in_module_profile(F.col("file_path")).alias("mod"),
        ).collect()
    }
    assert got == {
        "a.c": (True, True),
        "B.C": (True, False),
        "c.cpp": (False, True),
        ".github/d.py": (False, False),
        "e.md": (False, False),
        "src/.git_hooks/f.py": (False, False),
        "g.git/h.h": (False, False),
        "pkg/x.PY": (True, False),
        "deps/y.hpp": (False, True),
    }


def test_pct_rank_example_and_brute_force(spark):
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate([1, 2, 2, 5])], "k string, v long")
    got = sorted(r.p for r in sp.pct_rank(df, "v", "p").collect())
    assert got == [0.25, 0.625, 0.625, 1.0]

    rnd = random.Random(7)
    vals = [rnd.randint(0, 20) for _ in range(300)]
    groups = [rnd.choice("ab") for _ in vals]
    df = spark.createDataFrame([(f"k{i}", g, v) for i, (g, v) in enumerate(zip(groups, vals))], "k string, g string, v long")
    got = {r.k: r.p for r in sp.pct_rank(df, "v", "p", ["g"]).collect()}
    for i, (g, v) in enumerate(zip(groups, vals)):
        same = [w for h, w in zip(groups, vals) if h == g]
        want = (sum(w < v for w in same) + (sum(w == v for w in same) + 1) / 2) / len(same)
        assert math.isclose(got[f"k{i}"], want)


@pytest.mark.parametrize("n_neg,n_pos", [(90, 10), (7, 3), (1000, 1), (5, 0)])
def test_stratified_split_exact_quotas(spark, n_neg, n_pos):
    rows = [("r", f"c{i % 7}", f"f{i}", 0) for i in range(n_neg)] + [("r", f"c{i % 7}", f"p{i}", 1) for i in range(n_pos)]
    df = spark.createDataFrame(rows, "repo_name string, commit_hash string, file_path string, label int").repartition(5)
    split = sp.stratified_split(df, 0.2, 42)
    got = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n = n_neg + n_pos
    test_n = math.ceil(0.2 * n)
    exact = {0: test_n * n_neg / n, 1: test_n * n_pos / n}
    base = {k: math.floor(v) for k, v in exact.items()}
    left = test_n - sum(base.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - base[k]), k))[:left]:
        base[k] += 1
    assert got.get((0, "test"), 0) == base[0] and got.get((1, "test"), 0) == base[1]
    assert sum(got.values()) == n
    again = {tuple(r) for r in sp.stratified_split(df.repartition(3), 0.2, 42).select("file_path", "split").collect()}
    assert again == {tuple(r) for r in split.select("file_path", "split").collect()}


def test_top_fraction_brute_force(spark):
    rnd = random.Random(3)
    rows = [("r", "c", f"f{i:04d}", rnd.choice("ab"), rnd.randint(0, 9) / 10) for i in range(1000)]
    df = spark.createDataFrame(rows, "repo_name string, commit_hash string, file_path string, split string, score double")
    chosen = {r.file_path for r in sp.top_fraction(df, "score", 0.05, "split").filter("chosen").collect()}
    want = set()
    for g in "ab":
        grp = sorted((r for r in rows if r[3] == g), key=lambda r: (-r[4], r[2]))
        want |= {r[2] for r in grp[: math.floor(len(grp) * 0.05)]}
    assert chosen == want


def test_class_weight_example(spark):
    df = spark.createDataFrame([(0,)] * 72 + [(1,)] * 8, "label int")
    r = sp.class_weight(df).first()
    assert (r.n_negative, r.n_positive, r.weight) == (72, 8, 9.0)
    with pytest.raises(ValueError):
        sp.checked_class_weight(spark.createDataFrame([(0,)] * 3, "label int"))


def _like(text: str, pattern: str) -> bool:
    """SQL LIKE with '%' and '_' wildcards and no escape character."""
    import re

    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, text, flags=re.S) is not None


def test_compat_alias_match_brute_force(spark):
    # Made-up product lists and aliases, with wildcard characters in both.
    products = [
        ["hollow-kv"],
        ["HollowXkv", "other"],
        ["hollowkv"],
        ["a_b", "zz"],
        ["acb"],
        ["x", "y"],
        [],
        ["pre-hollow_kv-post"],
        ["50%off"],
    ]
    repos = [("r1", ["hollow_kv"]), ("r2", ["A_B", "a_b"]), ("r3", ["x\",\"y"]), ("r4", ["50%"]), ("r5", ["x"])]
    cves = spark.createDataFrame(
        [(f"CVE-{i}", None, p) for i, p in enumerate(products)], "id string, published_at timestamp, affected_products array<string>"
    )
    repositories = spark.createDataFrame(repos, "repo_name string, aliases array<string>")
    got = {(r.repo_name, r.id) for r in cv.project_cves_compat(cves, repositories).collect()}
    want = set()
    for i, p in enumerate(products):
        text = json.dumps(p, separators=(",", ":"), ensure_ascii=False).lower()
        for repo, aliases in repos:
            if any(_like(text, f'%"{a.lower()}"%') for a in aliases):
                want.add((repo, f"CVE-{i}"))
    assert got == want


def test_compat_match_takes_any_alias(spark):
    products = [(1, ["alpha", "beta"]), (2, ["al-beta"]), (3, []), (4, ["x" * 40] * 3000 + ["tail"])]
    cves = spark.createDataFrame([(f"CVE-{k}", None, p) for k, p in products], "id string, published_at timestamp, affected_products array<string>")
    aliases = ["al%ta", "%", "_lpha", "%pha%", "tail", "a%x", "alpha___beta", "x_x%tail"]
    repositories = spark.createDataFrame([(a, [a]) for a in aliases], "repo_name string, aliases array<string>")
    got = {(r.repo_name, int(r.id[4:])) for r in cv.project_cves_compat(cves, repositories).collect()}

    def matches(alias, listed):
        text = "[" + ",".join(f'"{p}"' for p in listed) + "]"
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in f'%"{alias}"%')
        return re.fullmatch(pattern, text, re.S) is not None

    assert got == {(a, k) for a in aliases for k, p in products if matches(a, p)}
