"""Reachability and shortest parent distances on commit graphs.

A repository's history is a DAG whose edges point from a commit to its
parents.  Walking it one parent step per Spark round would need as many rounds
as the history is long, so the walk is organised around the first-parent
forest instead:

* ``JumpTables`` holds binary-lifting tables of that forest: level ``k`` maps a
  commit to its ``2**k``-th first-parent ancestor.  Level ``k + 1`` is level
  ``k`` joined with itself, so building all levels takes ``log2(depth)`` joins.
* ``descend`` pushes distance labels from a set of entry commits down their
  whole first-parent chains.  Round ``k`` moves every label by ``0`` or
  ``2**k`` steps and keeps the minimum per (source, commit); after all levels
  every commit on an entry's chain carries its exact distance.  This is
  ``log2(depth)`` rounds of one join and one aggregate, with one row per
  (source, reached commit).
* ``reach`` repeats ``descend`` while merges add new entries: every reached
  merge commit makes its second and later parents entries one step further on.
  The loop stops when no entry is new or closer, which takes one round more
  than the deepest nesting of merged branches on a shortest path.

Where only the commits of a history count, not their distances, ``Stretches`` shrinks the
graph first: commits in a row, with no merge or fork between them, are reached
together, so walks step from stretch to stretch.  ``Legs`` shares the walks of many
starts: each goes only as far as the next starts, and a walk over the starts joins them up.

Parents that are missing from the commit table end the walk.  Nothing here
groups a whole repository into one task: all state is keyed by
(repository, source, commit).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize


def parent_edges(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parent links into first-parent edges and the other edges.

    ``graph`` has (repo_name, commit_hash, parents), one row per commit.
    Returns two tables of (repo_name, node, parent): links to parents that are
    themselves in the table, the first parent apart from the others.
    """
    known = graph.select("repo_name", F.col("commit_hash").alias("parent"))
    links = graph.select("repo_name", F.col("commit_hash").alias("node"), F.posexplode("parents").alias("pos", "parent"))
    links = links.join(known, ["repo_name", "parent"], "left_semi")
    first = links.filter(F.col("pos") == 0).select("repo_name", "node", "parent")
    other = links.filter(F.col("pos") > 0).select("repo_name", "node", "parent").dropDuplicates()
    return first, other


@dataclass
class JumpTables:
    """Binary-lifting tables of the first-parent forest plus the merge edges."""

    levels: list[DataFrame]
    other_edges: DataFrame

    @staticmethod
    def build(graph: DataFrame) -> "JumpTables":
        """Levels up to the longest possible chain: log2 of the largest repository's commit count."""
        return JumpTables.of_edges(*parent_edges(graph), graph)

    @staticmethod
    def of_edges(first: DataFrame, other: DataFrame, nodes: DataFrame) -> "JumpTables":
        """Tables of a graph given by its first-parent and other edges; ``nodes`` has one row per node."""
        largest = nodes.groupBy("repo_name").count().agg(F.max("count")).first()[0] or 0
        n_levels = max(1, math.ceil(math.log2(largest))) if largest > 1 else 1
        level = materialize(first.select("repo_name", "node", F.col("parent").alias("anc")), "jump-0")
        levels = [level]
        for k in range(1, n_levels):
            nxt = (
                level.alias("a")
                .join(level.alias("b"), (F.col("a.repo_name") == F.col("b.repo_name")) & (F.col("a.anc") == F.col("b.node")))
                .select(F.col("a.repo_name").alias("repo_name"), F.col("a.node").alias("node"), F.col("b.anc").alias("anc"))
            )
            level = materialize(nxt, f"jump-{k}")
            if level.isEmpty():
                break
            levels.append(level)
        return JumpTables(levels, materialize(other, "merge-edges"))


@dataclass
class Stretches:
    """A commit graph shrunk to stretches: rows of commits that can only be reached together.

    ``commits`` is (repo_name, commit_hash, committed_at, stretch, back): each commit's stretch, and how
    many first-parent steps it lies behind the newest commit there.  ``links`` is
    (repo_name, node, parent, is_first, to_start): the graph of stretches.  ``begun`` has
    the stretch of every start, as (repo_name, stretch).
    """

    commits: DataFrame
    links: DataFrame
    begun: DataFrame

    @staticmethod
    def build(graph: DataFrame, starts: DataFrame) -> "Stretches":
        """Stretches of ``graph`` on which every commit of ``starts`` (repo_name, commit_hash) is the newest of its own.

        A commit continues its child's stretch if that is its only child, has no
        other parent, and the commit isn't a start.  So whatever reaches a stretch
        reaches its newest commit, and with it all others.
        """
        numbered = graph.select("repo_name", "commit_hash", "committed_at", "parents").withColumn("id", F.monotonically_increasing_id())
        numbered = materialize(numbered, "numbered-commits")
        known = numbered.select("repo_name", F.col("commit_hash").alias("hash"), F.col("id").alias("parent"))
        links = numbered.select("repo_name", F.col("id").alias("node"), F.posexplode("parents").alias("pos", "hash"))
        links = materialize(links.join(known, ["repo_name", "hash"]).drop("hash"), "parent-links")
        merges = links.filter(F.col("pos") > 0).select("node").distinct()
        begun = numbered.join(starts.select("repo_name", "commit_hash"), ["repo_name", "commit_hash"], "left_semi")
        only = links.groupBy("parent").agg(F.count("*").alias("n"), F.min("pos").alias("pos"), F.min("node").alias("node"))
        only = only.filter((F.col("n") == 1) & (F.col("pos") == 0)).join(merges, "node", "left_anti")
        only = only.join(begun.select(F.col("id").alias("parent")), "parent", "left_anti")
        placed = _newest(only.select(F.col("parent").alias("id"), F.col("node").alias("stretch"), F.lit(1).cast("long").alias("back")))
        commits = numbered.drop("parents").join(placed, "id", "left")
        commits = commits.withColumns({"stretch": F.coalesce("stretch", "id"), "back": F.coalesce("back", F.lit(0))})
        commits = materialize(commits, "stretches")
        # The links left over lead from the oldest commit of a stretch to the newest of another.
        newest = commits.filter(F.col("back") == 0)
        between = links.join(newest.select(F.col("id").alias("parent")), "parent", "left_semi")
        between = between.join(commits.select(F.col("id").alias("node"), "stretch"), "node")
        begun = materialize(begun.select("repo_name", F.col("id").alias("stretch")), "starts")
        between = between.join(begun.select(F.col("stretch").alias("parent"), F.lit(True).alias("to_start")), "parent", "left")
        between = between.select(
            "repo_name",
            F.col("stretch").alias("node"),
            "parent",
            (F.col("pos") == 0).alias("is_first"),
            F.coalesce("to_start", F.lit(False)).alias("to_start"),
        )
        return Stretches(commits.drop("id"), materialize(between.distinct(), "stretch-links"), begun)

    def _tables(self, links: DataFrame) -> JumpTables:
        first, other = (links.filter(c).select("repo_name", "node", "parent") for c in (F.col("is_first"), ~F.col("is_first")))
        return JumpTables.of_edges(first, other, self.commits.filter(F.col("back") == 0))

    @cached_property
    def jumps(self) -> JumpTables:
        """Tables of the whole graph of stretches."""
        return self._tables(self.links)

    @cached_property
    def legs(self) -> "Legs":
        """The histories of all starts."""
        sources = self.begun.select("repo_name", F.col("stretch").alias("source"), F.col("stretch").alias("node"))
        line, reached = reach_with_chain(sources, self._tables(self.links.filter(~F.col("to_start"))))

        def onward(leg: DataFrame, links: DataFrame) -> DataFrame:
            """Which starts come next after each leg."""
            return leg.join(links, ["repo_name", "node"]).select("repo_name", F.col("source").alias("node"), "parent").distinct()

        ends = self.links.filter("to_start")
        first = materialize(onward(line, ends.filter("is_first")), "next-starts")
        other = onward(reached, ends).join(first, ["repo_name", "node", "parent"], "left_anti")
        return Legs(line, reached, *reach_with_chain(sources, JumpTables.of_edges(first, other, self.begun)))

    def starts(self, commits: DataFrame) -> DataFrame:
        """``commits``, which must be starts of these stretches, with their ``stretch``."""
        newest = self.commits.filter(F.col("back") == 0).select("repo_name", "commit_hash", "stretch")
        return commits.join(newest, ["repo_name", "commit_hash"])

    def sources(self, commits: DataFrame) -> DataFrame:
        """Where walks from ``commits`` begin, for ``reach`` over ``jumps``."""
        found = self.starts(commits.select("repo_name", "commit_hash"))
        return found.select("repo_name", F.col("stretch").alias("source"), F.col("stretch").alias("node"))


@dataclass
class Legs:
    """Histories of many starts, in legs that they share.

    A leg is what a start reaches without passing another start.  A history is the
    legs of all starts in it, so what starts have in common is walked and kept once,
    and not again for each of them.

    All tables are (repo_name, source, node, dist).  ``line`` and ``reached`` hold the
    stretches of each start's own leg, along first parents and along all.  ``starts_on_line``
    and ``starts_reached`` hold the starts whose legs make up its whole line and history, itself included.
    """

    line: DataFrame
    reached: DataFrame
    starts_on_line: DataFrame
    starts_reached: DataFrame


def _newest(steps: DataFrame) -> DataFrame:
    """Follow (id, stretch, back) links to the last commit in each row; every round doubles the steps taken."""
    steps = materialize(steps, "stretch-steps")
    while True:  # ends, as no commit descends from itself
        ahead = steps.select(F.col("id").alias("stretch"), F.col("stretch").alias("further"), F.col("back").alias("more"))
        moved = steps.join(ahead, "stretch", "left").select(
            "id",
            F.coalesce("further", "stretch").alias("stretch"),
            (F.col("back") + F.coalesce("more", F.lit(0))).alias("back"),
            F.col("further").isNotNull().alias("moved"),
        )
        moved = materialize(moved, "stretch-steps")
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return steps


def descend(state: DataFrame, jumps: JumpTables) -> DataFrame:
    """Push (repo_name, source, node, dist) labels down first-parent chains.

    Returns one row per (repo_name, source, node) for every node on the chain
    of some input label, with the smallest label distance plus chain steps.
    Each round reads the previous one once, so the plan grows linearly.
    """
    state = state.select("repo_name", "source", "node", "dist")
    for k, level in enumerate(jumps.levels):
        state = _spread(state, level, "anc", 1 << k)
    return state


def _spread(state: DataFrame, edges: DataFrame, target: str, step: int) -> DataFrame:
    """Keep every label and copy it along ``edges`` ``step`` further; minimum per node."""
    moved = state.join(edges, ["repo_name", "node"], "left").select(
        "repo_name",
        "source",
        F.explode(
            F.array(
                F.struct(F.col("node").alias("n"), F.col("dist").alias("d")),
                F.struct(F.col(target).alias("n"), (F.col("dist") + F.lit(step)).alias("d")),
            )
        ).alias("m"),
    ).filter(F.col("m.n").isNotNull())
    return moved.groupBy("repo_name", "source", F.col("m.n").alias("node")).agg(F.min("m.d").alias("dist"))


def reach(sources: DataFrame, jumps: JumpTables, first_parent_only: bool = False, exact_depth: bool = False) -> DataFrame:
    """Every commit reachable from each source, with a parent-step distance.

    ``sources`` has (repo_name, source, node): the start commit of each walk.
    Returns (repo_name, source, node, dist); dist is 0 for the start itself.
    With ``first_parent_only`` the walk follows first parents only.

    Each round spreads labels over merge edges to second and later parents,
    then down first-parent chains; the labels reached are closed under both,
    so starting the next round from all of them is the same as starting from
    the new entries alone.  The reachable set is complete once a round adds no
    row, which takes one round more than the deepest nesting of merged
    branches.  ``dist`` is then an upper bound; with ``exact_depth`` the
    rounds go on until no distance shrinks either, giving the fewest parent
    steps (merge shortcuts can keep shortening distances for several rounds).
    """
    start = sources.select("repo_name", "source", "node", F.lit(0).cast("long").alias("dist")).dropDuplicates(
        ["repo_name", "source", "node"]
    )
    state = materialize(descend(start, jumps), "reach")
    if first_parent_only:
        return state
    return _close_over_merges(state, jumps, exact_depth)


def reach_with_chain(sources: DataFrame, jumps: JumpTables, exact_depth: bool = False) -> tuple[DataFrame, DataFrame]:
    """(first-parent chains, full histories) of the sources from one walk.

    The first round of ``reach`` is the first-parent walk, so both come out
    of the same jobs.
    """
    chain = reach(sources, jumps, first_parent_only=True)
    return chain, _close_over_merges(chain, jumps, exact_depth)


def _close_over_merges(state: DataFrame, jumps: JumpTables, exact_depth: bool) -> DataFrame:
    """Add what merge edges reach until nothing new (or, with ``exact_depth``, nothing closer) appears.

    Only the commits that the last round added can lead to new ones, and only
    those new ones are pushed down their first-parent chains and written.  What was
    reached before is neither grouped nor written again, unless exact distances are
    asked for: then a round may also bring known commits closer.
    """
    keys = ["repo_name", "source", "node"]
    fresh = state
    while True:  # ends, as each round adds commits of a finite graph
        entries = (
            fresh.join(jumps.other_edges, ["repo_name", "node"])
            .groupBy("repo_name", "source", F.col("parent").alias("node"))
            .agg((F.min("dist") + 1).alias("dist"))
        )
        # The round's entries are read twice; they are cached, not written,
        # since a lost block is recomputed from written tables in one join.
        news = _not_yet(entries, state, exact_depth).cache()
        if news.isEmpty():
            news.unpersist()
            return state
        grown = descend(news, jumps)
        if exact_depth:
            grown = grown.unionByName(state.select(*keys, "dist"))
            fresh = state = materialize(grown.groupBy(*keys).agg(F.min("dist").alias("dist")), "reach")
        else:
            fresh = materialize(_not_yet(grown, state, False), "reach")
            state = state.unionByName(fresh)
        news.unpersist()


def _not_yet(entries: DataFrame, state: DataFrame, closer: bool) -> DataFrame:
    """Entries that ``state`` lacks, or with ``closer`` also those it has only at a greater distance."""
    keys = ["repo_name", "source", "node"]
    if not closer:
        return entries.join(state.select(*keys), keys, "left_anti").select(*keys, "dist")
    known = entries.join(state.select(*keys, F.col("dist").alias("known")), keys, "left")
    return known.filter(F.col("known").isNull() | (F.col("dist") < F.col("known"))).select(*keys, "dist")
