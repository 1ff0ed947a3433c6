"""Main branch, reachable history, the 90-day grid and the as-of snapshot pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators.graph import JumpTables, Stretches, reach
from auditlens.schema import MAIN_BRANCH_PRIORITY, SECONDS_PER_DAY, SNAPSHOT_INTERVAL_DAYS

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def main_branch(branches: DataFrame) -> DataFrame:
    """(repo_name, branch, tip_hash): the first present of the priority names, else the smallest name.

    A repository holds a handful of branches, so one partial aggregate per
    repository decides it without a window.
    """
    priority = F.array(*[F.lit(b) for b in MAIN_BRANCH_PRIORITY])
    pos = F.array_position(priority, F.col("branch"))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(MAIN_BRANCH_PRIORITY) + 1))
    best = branches.groupBy("repo_name").agg(F.min(F.struct(rank.alias("r"), "branch", "tip_hash")).alias("b"))
    return best.select("repo_name", F.col("b.branch").alias("branch"), F.col("b.tip_hash").alias("tip_hash"))


def main_commits(graph: DataFrame, tips: DataFrame) -> DataFrame:
    """Commits reachable from each main tip: (repo_name, commit_hash, committed_at)."""
    starts = tips.select("repo_name", F.col("tip_hash").alias("commit_hash"))
    stretches = Stretches.build(graph, starts)
    reached = reach(stretches.sources(starts), stretches.jumps).select("repo_name", F.col("node").alias("stretch"))
    return stretches.commits.join(reached, ["repo_name", "stretch"], "left_semi").select("repo_name", "commit_hash", "committed_at")


def main_history(graph: DataFrame, tips: DataFrame, jumps: JumpTables) -> DataFrame:
    """Main-branch commits with the fewest parent steps from the tip: (repo_name, commit_hash, committed_at, depth)."""
    sources = tips.select("repo_name", F.col("tip_hash").alias("source"), F.col("tip_hash").alias("node")).join(
        graph.select("repo_name", F.col("commit_hash").alias("node")), ["repo_name", "node"], "left_semi"
    )
    reached = reach(sources, jumps, exact_depth=True)
    return reached.join(
        graph.select("repo_name", F.col("commit_hash").alias("node"), "committed_at"), ["repo_name", "node"]
    ).select("repo_name", F.col("node").alias("commit_hash"), "committed_at", F.col("dist").alias("depth"))


def history_bounds(history: DataFrame) -> DataFrame:
    """(repo_name, first_at, last_at, n_commits) over each repository's main history."""
    return history.groupBy("repo_name").agg(
        F.min("committed_at").alias("first_at"),
        F.max("committed_at").alias("last_at"),
        F.count("*").alias("n_commits"),
    )


def _tick_count(bounds: DataFrame, step_us: int) -> F.Column:
    span = F.unix_micros("last_at") - F.unix_micros("first_at")
    return F.floor(span / F.lit(step_us)).cast("long")


def snapshot_grid(bounds: DataFrame, interval_days: int = SNAPSHOT_INTERVAL_DAYS) -> DataFrame:
    """(repo_name, tick_no, tick_at): first_at + k * interval while not after last_at."""
    step_us = interval_days * MICROS_PER_DAY
    ticks = bounds.select(
        "repo_name", "first_at", F.explode(F.sequence(F.lit(0).cast("long"), _tick_count(bounds, step_us))).alias("tick_no")
    )
    return ticks.select(
        "repo_name",
        "tick_no",
        F.timestamp_micros(F.unix_micros("first_at") + F.col("tick_no") * F.lit(step_us)).alias("tick_at"),
    )


def asof_candidates(history: DataFrame, bounds: DataFrame, interval_days: int = SNAPSHOT_INTERVAL_DAYS) -> DataFrame:
    """(repo_name, bucket, commit_hash, committed_at): the commits at the latest time of each bucket.

    A commit at time t belongs to bucket ceil((t - first_at) / interval); the
    tick of bucket b picks the bucket's latest commit, and an empty bucket is a
    tick that would repeat an earlier pick.  So the picks are the latest
    commit of every bucket up to the last tick: one partial aggregate, no
    range join.  Several commits sharing the latest time are all candidates.
    """
    step_us = interval_days * MICROS_PER_DAY
    b = bounds.select("repo_name", F.unix_micros("first_at").alias("t0"), _tick_count(bounds, step_us).alias("last_tick"))
    c = history.join(b, "repo_name").select(
        "repo_name",
        "commit_hash",
        "committed_at",
        F.ceil((F.unix_micros("committed_at") - F.col("t0")) / F.lit(step_us)).cast("long").alias("bucket"),
        "last_tick",
    ).filter(F.col("bucket") <= F.col("last_tick"))
    latest = c.groupBy("repo_name", "bucket").agg(F.max("committed_at").alias("committed_at"))
    return c.join(latest, ["repo_name", "bucket", "committed_at"]).select("repo_name", "bucket", "commit_hash", "committed_at")


def pick_snapshots(candidates: DataFrame, walks: DataFrame) -> DataFrame:
    """One commit per bucket, as (repo_name, commit_hash, snapshot_at, snapshot_date).

    Among candidates sharing a bucket's latest time, one that another
    candidate descends from loses; remaining ties go to the smallest hash.
    Candidates carry the ``stretch`` that they start.  ``walks`` is (repo_name,
    source, node, dist) of every candidate's stretch reachable from each, the same walk later
    stages use for the snapshots' histories, so breaking ties costs joins and no
    walk of its own.
    """
    sizes = candidates.groupBy("repo_name", "bucket").agg(F.count("*").alias("n"))
    cands = candidates.join(sizes, ["repo_name", "bucket"])
    single = cands.filter(F.col("n") == 1).select("repo_name", "commit_hash", "committed_at")
    tied = cands.filter(F.col("n") > 1).select("repo_name", "bucket", "commit_hash", "committed_at", "stretch")
    src = tied.select("repo_name", "bucket", F.col("stretch").alias("source"))
    dominated = (
        walks.filter(F.col("node") != F.col("source"))
        .join(src, ["repo_name", "source"])
        .select("repo_name", "bucket", F.col("node").alias("stretch"))
    )
    undominated = tied.join(dominated, ["repo_name", "bucket", "stretch"], "left_anti")
    picked = undominated.groupBy("repo_name", "bucket").agg(F.min(F.struct("commit_hash", "committed_at")).alias("p"))
    both = single.unionByName(
        picked.select("repo_name", F.col("p.commit_hash").alias("commit_hash"), F.col("p.committed_at").alias("committed_at"))
    )
    return both.select(
        "repo_name",
        "commit_hash",
        F.col("committed_at").alias("snapshot_at"),
        F.to_date("committed_at").alias("snapshot_date"),
    )
