"""History jobs against literal plain-Python restatements on the small tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from auditlens.operators.history import approximate_authors, history_features
from auditlens.plans import jobs
from tests import brute_force as ref


def _rows(spark, path, cols):
    return [r.asDict() for r in spark.read.parquet(path).select(*cols).collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    commits = {}
    for r in _rows(spark, f"{d}/commits.parquet", ["repo_name", "commit_hash", "parents", "author_email", "committed_at"]):
        commits[r["commit_hash"]] = r
    changes = {}
    seen = set()
    for r in _rows(spark, f"{d}/file_changes.parquet", ["repo_name", "commit_hash", "file_path", "old_path", "blob_id", "patch"]):
        if (r["commit_hash"], r["file_path"]) in seen:
            continue
        seen.add((r["commit_hash"], r["file_path"]))
        changes.setdefault(r["commit_hash"], []).append(r)
    branches = _rows(spark, f"{d}/branches.parquet", ["repo_name", "branch", "tip_hash"])
    mains = ref.main_branches(branches)
    history = {repo: ref.bfs(commits, tip) for repo, (_, tip) in mains.items()}
    return {"dir": d, "commits": commits, "changes": changes, "mains": mains, "history": history}


def test_main_branch_pick(spark, world):
    got = {r.repo_name: (r.branch, r.tip_hash) for r in jobs.main_branch_pick(spark, world["dir"]).collect()}
    assert got == world["mains"]


def test_commit_reachability(spark, world):
    got = {(r.repo_name, r.commit_hash): r.depth for r in jobs.commit_reachability(spark, world["dir"]).collect()}
    want = {(repo, h): d for repo, dist in world["history"].items() for h, d in dist.items()}
    assert got == want


@pytest.fixture(scope="module")
def picked(world):
    return {
        repo: ref.snapshots(world["commits"], hist) for repo, hist in world["history"].items() if hist
    }


def test_snapshot_asof(spark, world, picked):
    got = {(r.repo_name, r.commit_hash) for r in jobs.snapshot_asof(spark, world["dir"]).collect()}
    want = {(repo, h) for repo, hs in picked.items() for h in hs}
    assert got == want


def test_snapshot_file_trees(spark, world, picked):
    got = {(r.repo_name, r.commit_hash, r.file_path): r.blob_id for r in jobs.snapshot_file_trees(spark, world["dir"]).collect()}
    want = {}
    for repo, hs in picked.items():
        for h in hs:
            for path, blob in ref.tree_of(world["commits"], world["changes"], h).items():
                want[(repo, h, path)] = blob
    assert got == want


def _patch_counts(patch):
    if patch is None:
        return 0, 0
    lines = patch.split("\n")
    start = next((i for i, x in enumerate(lines) if x.startswith("@@")), len(lines))
    body = lines[start:]
    return sum(x.startswith("+") for x in body), sum(x.startswith("-") for x in body)


def test_file_history_features(spark, world, picked):
    got = {
        (r.repo_name, r.commit_hash, r.file_path): tuple(r)[3:]
        for r in jobs.file_history_features(spark, world["dir"]).collect()
    }
    blob_lines = {
        r.blob_id: r.n_lines for r in jobs.blob_line_count(spark, world["dir"]).collect()
    }
    commits, changes = world["commits"], world["changes"]
    checked = 0
    for repo, hs in picked.items():
        for s in sorted(hs)[:6]:
            anc = ref.bfs(commits, s)
            snap_t = commits[s]["committed_at"]
            tree = ref.tree_of(commits, changes, s)
            for path in tree:
                touching = [c for c in anc if any(r["file_path"] == path for r in changes.get(c, []))]
                added = deleted = 0
                for c in touching:
                    row = next(r for r in changes[c] if r["file_path"] == path)
                    if not commits[c]["parents"]:
                        added += blob_lines.get(row["blob_id"], 0)
                    else:
                        a, d = _patch_counts(row["patch"])
                        added, deleted = added + a, deleted + d
                times = [commits[c]["committed_at"] for c in touching]

                def days(t):
                    return math.floor((snap_t - t).total_seconds() / 86400)

                want = (
                    len(touching),
                    len({commits[c]["author_email"] for c in touching}),
                    added,
                    deleted,
                    days(min(times)) if times else 0,
                    days(max(times)) if times else 0,
                )
                assert got[(repo, s, path)] == want, (repo, s, path)
                checked += 1
    assert checked > 0


def test_approximate_authors_stay_close(spark, world):
    exact = {tuple(r[:3]): r.author_count for r in jobs.file_history_features(spark, world["dir"]).collect()}
    found = {tuple(r[:3]): r.approx_author_count for r in jobs.author_count_approx(spark, world["dir"]).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= math.ceil(0.05 * n) and (found[k] > 0 or n == 0) for k, n in exact.items())


def test_features_of_histories_that_lose_commits(spark):
    """Snapshots may hold any set of commits, as on branches that were merged late or never."""
    pick = random.Random(5)
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    times = {c: start + timedelta(hours=pick.randrange(5000)) for c in range(40)}
    authors = {c: pick.choice(["", "a@x", "A@x", "b@x", "c@x"]) for c in times}
    changes = [(c, p, pick.randrange(9), pick.randrange(9)) for c in times for p in "xyz" if pick.random() < 0.4]
    held = {s: {c for c in times if pick.random() < 0.6} for s in range(9)}
    held[4] = set()
    snapshots = spark.createDataFrame([("r", f"s{s}", start + timedelta(days=90 * s)) for s in held], "repo_name string, commit_hash string, snapshot_at timestamp")
    ancestors = spark.createDataFrame([("r", f"s{s}", f"c{c}") for s in held for c in held[s]], "repo_name string, snapshot_hash string, commit_hash string")
    facts = spark.createDataFrame(
        [("r", f"c{c}", p, authors[c], times[c], a, d) for c, p, a, d in changes],
        "repo_name string, commit_hash string, file_path string, author_email string, committed_at timestamp, lines_added long, lines_deleted long",
    )
    files = [(s, p) for s in held for p in "xyzw" if pick.random() < 0.8]
    trees = spark.createDataFrame([("r", f"s{s}", p) for s, p in files], "repo_name string, commit_hash string, file_path string")
    want = {}
    for s, path in files:
        mine = [(c, a, d) for c, p, a, d in changes if p == path and c in held[s]]
        ages = [(start + timedelta(days=90 * s) - times[c]).total_seconds() // 86400 for c, _, _ in mine] or [0]
        sums = [len(mine), len({authors[c] for c, _, _ in mine}), sum(m[1] for m in mine), sum(m[2] for m in mine)]
        want[f"s{s}", path] = (*sums, max(ages), min(ages))
    got = history_features(trees, snapshots, ancestors, facts).collect()
    assert {tuple(r)[1:3]: tuple(r)[3:] for r in got} == want and len(got) == len(files)
    approx = approximate_authors(trees, snapshots, ancestors, facts).collect()
    assert {tuple(r)[1:3]: r.approx_author_count for r in approx} == {k: v[1] for k, v in want.items()}
