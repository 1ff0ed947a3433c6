"""Walks over stretches of a commit graph against plain walks over its commits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from auditlens.operators.graph import Stretches, reach_with_chain
from auditlens.operators.history import held_stretches, snapshot_trees


def test_walks_reach_the_same_commits_in_fewer_rows(spark):
    pick = random.Random(8)
    parents = {0: []}
    for c in range(1, 150):
        first = c - 1 if pick.random() < 0.9 else pick.randrange(c)
        parents[c] = [first, pick.randrange(c)] if pick.random() < 0.06 else [first]
    parents[70] = [999, 3]  # its first parent isn't in the table
    starts = {149, 120, 64, 63, 5}
    graph = spark.createDataFrame([("r", f"c{c}", [f"c{p}" for p in ps]) for c, ps in parents.items()], "repo_name string, commit_hash string, parents array<string>")
    graph = graph.selectExpr("*", "TIMESTAMP'2020-01-01' AS committed_at")
    wanted = spark.createDataFrame([("r", f"c{c}") for c in starts], "repo_name string, commit_hash string")
    stretches = Stretches.build(graph, wanted)
    where = {r.commit_hash: (r.stretch, r.back) for r in stretches.commits.collect()}
    assert len(where) == len(set(where.values())) == len(parents)

    def walked(c, first_only):
        found, todo = [], [c]
        while todo:
            if (c := todo.pop(0)) in parents and c not in found:
                found.append(c)
                todo += parents[c][:1] if first_only else parents[c]
        return found

    n_rows = 0
    for walk, first_only in zip(reach_with_chain(stretches.sources(wanted), stretches.jumps), (True, False)):
        rows = walk.collect()
        n_rows += len(rows)
        for start in starts:
            assert where[f"c{start}"][1] == 0
            dist = {r.node: r.dist for r in rows if r.source == where[f"c{start}"][0]}
            got = sorted((dist[s], back, c) for c, (s, back) in where.items() if s in dist)
            expected = [f"c{c}" for c in walked(start, first_only)]
            assert [c for _, _, c in got] == expected if first_only else {c for _, _, c in got} == set(expected)
    assert n_rows < sum(len(walked(s, f)) for s in starts for f in (True, False)) / 2


def test_snapshots_share_the_legs_of_their_histories(spark):
    pick = random.Random(3)
    parents, changes = {0: []}, []
    for c in range(1, 300):
        first = c - 1 if pick.random() < 0.9 else pick.randrange(max(0, c - 25), c)
        parents[c] = [first, pick.randrange(max(0, c - 25), c)] if pick.random() < 0.2 else [first]
    for c in parents:
        for path in pick.sample(range(12), 2):
            changes.append(("r", f"c{c}", f"f{path}", None, f"b{c}" if pick.random() < 0.7 else None))
    schema = "repo_name string, commit_hash string, parents array<string>, committed_at timestamp"
    graph = spark.createDataFrame([("r", f"c{c}", [f"c{p}" for p in ps], datetime(2020, 1, 1) + timedelta(c)) for c, ps in parents.items()], schema)
    starts = range(9, 300, 10)
    snapshots = graph.filter(graph.commit_hash.isin([f"c{c}" for c in starts])).withColumnRenamed("committed_at", "snapshot_at").drop("parents")
    stretches = Stretches.build(graph, snapshots)

    def walked(c, first_only):
        found, todo = [], [c]
        while todo:
            if (c := todo.pop(0)) not in found:
                found.append(c)
                todo += parents[c][:1] if first_only else parents[c]
        return found

    held = held_stretches(snapshots, stretches).join(stretches.commits, ["repo_name", "stretch"])
    got = {(r.snapshot_hash, r.commit_hash) for r in held.select("snapshot_hash", "commit_hash").collect()}
    assert got == {(f"c{s}", f"c{c}") for s in starts for c in walked(s, False)}

    left = {(commit, path): blob for _, commit, path, _, blob in changes}
    trees = set()
    for s in starts:
        for path in {path for _, path in left}:
            blob = next((left[f"c{c}", path] for c in walked(s, True) if (f"c{c}", path) in left), None)
            trees |= {(f"c{s}", path, blob)} if blob else set()
    files = spark.createDataFrame(changes, "repo_name string, commit_hash string, file_path string, old_path string, blob_id string")
    got = snapshot_trees(snapshots, files, stretches).select("commit_hash", "file_path", "blob_id").collect()
    assert len(got) == len(trees) and {tuple(r) for r in got} == trees

    whole = reach_with_chain(stretches.sources(snapshots), stretches.jumps)
    for leg, walk in zip((stretches.legs.line, stretches.legs.reached), whole):
        assert leg.count() < walk.count() / 4
