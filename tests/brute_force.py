"""Plain-Python restatements of the history jobs, used as test oracles.

They follow the definitions literally (breadth-first walks, replaying
changes commit by commit) on small tables collected into memory, so they are
slow but easy to check by eye.  Only tests use them.
"""

from __future__ import annotations

from collections import deque
from datetime import timedelta

PRIORITY = ["main", "master", "trunk", "development", "unstable"]


def main_branches(branches):
    by_repo = {}
    for r in branches:
        by_repo.setdefault(r["repo_name"], []).append(r)
    out = {}
    for repo, rows in by_repo.items():
        names = {r["branch"]: r["tip_hash"] for r in rows}
        pick = next((b for b in PRIORITY if b in names), None) or min(names)
        out[repo] = (pick, names[pick])
    return out


def bfs(commits_by_hash, start):
    """{hash: fewest parent steps} for commits reachable from ``start``."""
    if start not in commits_by_hash:
        return {}
    dist = {start: 0}
    q = deque([start])
    while q:
        c = q.popleft()
        for p in commits_by_hash[c]["parents"]:
            if p in commits_by_hash and p not in dist:
                dist[p] = dist[c] + 1
                q.append(p)
    return dist


def snapshots(commits_by_hash, history, interval=timedelta(days=90)):
    """Picked commits: the latest history commit at or before each tick, descendant first on ties."""
    times = {h: commits_by_hash[h]["committed_at"] for h in history}
    t0, t1 = min(times.values()), max(times.values())
    picked = set()
    tick = t0
    while tick <= t1:
        best = max(t for t in times.values() if t <= tick)
        tied = [h for h, t in times.items() if t == best]
        if len(tied) > 1:
            undominated = [h for h in tied if not any(o != h and h in bfs(commits_by_hash, o) for o in tied)]
            tied = undominated
        picked.add(min(tied))
        tick = tick + interval
    return picked


def tree_of(commits_by_hash, changes_by_commit, commit):
    """{path: blob} of a commit, replaying changes along the first-parent chain."""
    chain = []
    c = commit
    while c is not None and c in commits_by_hash:
        chain.append(c)
        ps = commits_by_hash[c]["parents"]
        c = ps[0] if ps else None
    tree = {}
    for c in reversed(chain):
        rows = changes_by_commit.get(c, [])
        written = {r["file_path"] for r in rows}
        for r in rows:
            if r["old_path"] is not None and r["old_path"] not in written:
                tree.pop(r["old_path"], None)
        for r in rows:
            if r["blob_id"] is None:
                tree.pop(r["file_path"], None)
            else:
                tree[r["file_path"]] = r["blob_id"]
    return tree
