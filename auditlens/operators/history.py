"""Point-in-time file trees and change-history features of every snapshot.

A snapshot's history is its set of ancestors (see ``graph.reach``).  The
features of a file at a snapshot aggregate the changes to that exact path made
by commits in that set; the file tree of a snapshot replays changes along its
first-parent chain.  Trees are equi-joins on (repository, commit) followed by
aggregates on (repository, snapshot, path).  Features are summed up per path and
author before the rows of a path meet, so no task sees a file's single changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from auditlens.functions import text as tx
from auditlens.operators.graph import JumpTables, Stretches, reach
from auditlens.schema import HISTORY_FEATURES, SECONDS_PER_DAY

PATH = ["repo_name", "file_path"]


def snapshot_sources(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("repo_name", F.col("commit_hash").alias("source"), F.col("commit_hash").alias("node"))


def snapshot_ancestors(snapshots: DataFrame, jumps: JumpTables, exact_depth: bool = True) -> DataFrame:
    """(repo_name, snapshot_hash, commit_hash, depth) for every commit in each snapshot's history.

    Without ``exact_depth`` the depth is an upper bound and the set is exact.
    """
    r = reach(snapshot_sources(snapshots), jumps, exact_depth=exact_depth)
    return r.select(
        "repo_name", F.col("source").alias("snapshot_hash"), F.col("node").alias("commit_hash"), F.col("dist").alias("depth")
    )


def tree_events(changes: DataFrame) -> DataFrame:
    """Per (commit, path), the state a commit leaves: a blob, or null for removed.

    A row for the path itself decides; a rename's old path is removed unless
    the same commit also writes that path.
    """
    own = changes.select("repo_name", "commit_hash", "file_path", "blob_id", F.lit(0).alias("prio"))
    moved = changes.filter(F.col("old_path").isNotNull()).select(
        "repo_name",
        "commit_hash",
        F.col("old_path").alias("file_path"),
        F.lit(None).cast("string").alias("blob_id"),
        F.lit(1).alias("prio"),
    )
    ev = own.unionByName(moved).groupBy("repo_name", "commit_hash", "file_path").agg(
        F.min(F.struct("prio", "blob_id")).alias("e")
    )
    return ev.select("repo_name", "commit_hash", "file_path", F.col("e.blob_id").alias("blob_id"))


def _held_starts(snapshots: DataFrame, stretches: Stretches, walk: DataFrame) -> DataFrame:
    """(repo_name, snapshot_hash, stretch) of the starts that ``walk`` reaches from each snapshot."""
    starts = stretches.starts(snapshots.select("repo_name", "commit_hash"))
    starts = starts.select("repo_name", F.col("commit_hash").alias("snapshot_hash"), F.col("stretch").alias("source"))
    return walk.join(starts, ["repo_name", "source"]).select("repo_name", "snapshot_hash", F.col("node").alias("stretch"))


def held_stretches(snapshots: DataFrame, stretches: Stretches) -> DataFrame:
    """(repo_name, snapshot_hash, stretch) for every stretch in each snapshot's history; some come more than once."""
    held = _held_starts(snapshots, stretches, stretches.legs.starts_reached).withColumnRenamed("stretch", "source")
    return held.join(stretches.legs.reached, ["repo_name", "source"]).select("repo_name", "snapshot_hash", F.col("node").alias("stretch"))


def snapshot_trees(snapshots: DataFrame, changes: DataFrame, stretches: Stretches) -> DataFrame:
    """(repo_name, commit_hash, file_path, blob_id) of every file in each snapshot's tree.

    Walking the first-parent line of a snapshot, the nearest commit that
    touches a path decides whether and with which blob the path is present.
    Every snapshot (repo_name, commit_hash, snapshot_at) starts one of the ``stretches``.

    Each leg of a line leaves one state per path that it touches.  That state counts from
    the first snapshot on, until a leg further up the line touches the path
    again, so the work grows with the changes and the tree files, not with changes times snapshots.
    """
    legs, order = stretches.legs, numbered_snapshots(snapshots)
    ev = tree_events(changes).join(stretches.commits.select("repo_name", "commit_hash", "stretch", "back"), ["repo_name", "commit_hash"])
    ev = ev.groupBy("repo_name", F.col("stretch").alias("node"), "file_path").agg(F.min(F.struct("back", "blob_id")).alias("left"))
    left = legs.line.join(ev, ["repo_name", "node"]).groupBy("repo_name", F.col("source").alias("stretch"), "file_path")
    left = left.agg(F.min(F.struct("dist", "left.blob_id")).alias("left"))
    # Of two legs on one line, the one with more legs behind it is nearer.
    height = legs.starts_on_line.groupBy("repo_name", F.col("source").alias("stretch")).agg(F.count("*").alias("height"))
    last = order.groupBy("repo_name").agg(F.max("n_snapshots").alias("last"))
    runs = commit_runs(order, _held_starts(snapshots, stretches, legs.starts_on_line)).join(height, ["repo_name", "stretch"]).join(last, "repo_name")
    steps = left.join(runs, ["repo_name", "stretch"]).select(*PATH, "since", "until", "last", F.struct("height", "left.blob_id").alias("state"))
    steps = steps.repartition(*PATH).withColumn("at", F.explode(F.sequence("since", F.coalesce("until", "since"))))
    by_path = steps.groupBy(*PATH, "at").agg(
        F.max("last").alias("last"),
        F.max(F.when(F.col("until").isNull(), F.col("state"))).alias("lasting"),
        F.max(F.when(F.col("until").isNotNull(), F.col("state"))).alias("here"),
    )
    past = Window.partitionBy(*PATH).orderBy("at")
    by_path = by_path.select(
        *PATH, "at", "here", F.max("lasting").over(past).alias("lasting"), F.coalesce(F.lead("at").over(past) - 1, "last").alias("stays")
    )
    held = by_path.withColumn("on", F.explode(F.sequence("at", "stays")))
    state = F.when(F.col("on") == F.col("at"), F.greatest("lasting", "here")).otherwise(F.col("lasting"))
    held = held.select(*PATH, F.col("on").alias("at"), state["blob_id"].alias("blob_id")).filter(F.col("blob_id").isNotNull())
    return held.join(order, ["repo_name", "at"]).select("repo_name", F.col("snapshot_hash").alias("commit_hash"), "file_path", "blob_id")


def counted_changes(changes: DataFrame, compat: bool = False) -> DataFrame:
    """File changes with the line counts of their patch in place of its text, one per commit and path.

    Counting comes first, so that no patch is sent to another task
    (``compat`` counts as the original tool did, reversed).
    """
    if compat:
        added, deleted = tx.patch_minus_compat(F.col("patch")), tx.patch_plus_compat(F.col("patch"))
    else:
        added, deleted = tx.patch_added(F.col("patch")), tx.patch_deleted(F.col("patch"))
    counted = changes.select("repo_name", "commit_hash", "file_path", "blob_id", added.alias("lines_added"), deleted.alias("lines_deleted"))
    return counted.dropDuplicates(["commit_hash", "file_path"])


def change_facts(changes: DataFrame, commits: DataFrame, blob_lines: DataFrame) -> DataFrame:
    """Per file change: author, time and its added and deleted line counts.

    ``changes`` comes from ``counted_changes``.  A root commit has no patch: it
    adds its blob's lines and deletes none.  Only its rows meet the blobs.
    The ``stretch`` of ``commits`` is kept where they have one.
    """
    own = ["author_email", "committed_at", *[c for c in commits.columns if c == "stretch"]]
    info = commits.select("commit_hash", *own, (F.size("parents") == 0).alias("is_root"))
    columns = ["repo_name", "commit_hash", "file_path", *own]
    later = changes.join(info.filter(~F.col("is_root")), "commit_hash").select(*columns, "lines_added", "lines_deleted")
    first = changes.select("repo_name", "commit_hash", "file_path", "blob_id").join(info.filter("is_root"), "commit_hash")
    zero = F.lit(0).cast("long")
    first = first.join(blob_lines, "blob_id", "left").select(*columns, F.coalesce("n_lines", zero).alias("lines_added"), zero.alias("lines_deleted"))
    return later.unionByName(first)


def blob_lines(blobs: DataFrame) -> DataFrame:
    """(blob_id, n_lines) for every stored content; copies are dropped after counting, so that no content is shuffled."""
    return blobs.select("blob_id", tx.blob_line_count(F.col("content")).alias("n_lines")).dropDuplicates(["blob_id"])


def numbered_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each repository's snapshots numbered by time from 1, with the last number as ``n_snapshots``."""
    repo = Window.partitionBy("repo_name")
    return snapshots.select(
        "repo_name",
        F.col("commit_hash").alias("snapshot_hash"),
        "snapshot_at",
        F.row_number().over(repo.orderBy("snapshot_at", "commit_hash")).alias("at"),
        F.count("*").over(repo).alias("n_snapshots"),
    )


def held_unit(ancestors: DataFrame) -> str:
    """What ``ancestors`` lists of each history: stretches of commits, or single ones."""
    return "stretch" if "stretch" in ancestors.columns else "commit_hash"


def commit_runs(order: DataFrame, ancestors: DataFrame) -> DataFrame:
    """(repo_name, commit_hash or stretch, since, until): every run of neighbouring snapshots that have it in their history.

    A run that lasts to the newest snapshot has no ``until``.  Most commits have
    one such run; others come from snapshots on branches that were not merged yet.
    """
    unit = held_unit(ancestors)
    held = ancestors.join(order, ["repo_name", "snapshot_hash"]).groupBy("repo_name", unit)
    held = held.agg(F.sort_array(F.collect_set("at")).alias("held"), F.max("n_snapshots").alias("n_snapshots"))

    def edges(step: int) -> F.Column:
        """Numbers in ``held`` whose neighbour ``step`` further isn't there."""
        return F.filter("held", lambda at, i: ~F.coalesce(F.get("held", i + step) == at + step, F.lit(False)))

    runs = held.select("repo_name", unit, "n_snapshots", edges(-1).alias("since"), edges(1).alias("until"))
    runs = runs.select("repo_name", unit, "n_snapshots", F.inline(F.arrays_zip("since", "until")))
    return runs.withColumn("until", F.when(F.col("until") < F.col("n_snapshots"), F.col("until"))).drop("n_snapshots")


def run_steps(files: DataFrame, order: DataFrame, ancestors: DataFrame, facts: DataFrame, by: list[str], totals: dict[str, F.Column]) -> DataFrame:
    """``totals`` of the changes that share a path, a run and ``by``, once for each snapshot ``at`` which they alter.

    ``change`` is 1 where the run begins, -1 after its end and else 0.  A lasting
    run gives one row.  One that ends gives a row for each of its snapshots, as
    extremes and sketches can't be taken back (``lasting``, ``here``).
    """
    touching = facts.join(files.select(*PATH).distinct(), PATH, "left_semi").join(commit_runs(order, ancestors), ["repo_name", held_unit(ancestors)])
    runs = touching.groupBy(*PATH, *by, "since", "until").agg(*[c.alias(name) for name, c in totals.items()])
    after = F.col("until") + 1
    steps = runs.repartition(*PATH).withColumn("at", F.explode(F.sequence("since", F.coalesce(after, "since"))))
    return steps.select(
        *PATH,
        *by,
        "at",
        F.when(F.col("at") == F.col("since"), 1).when(F.col("at") == after, -1).otherwise(0).alias("change"),
        F.col("until").isNull().alias("lasting"),
        (F.col("at") <= F.col("until")).alias("here"),
        *totals,
    )


def _with_files(steps: DataFrame, files: DataFrame, order: DataFrame) -> DataFrame:
    """``steps`` and one ``wanted`` row for each tree file, all rows of a path in one task."""
    wanted = files.select("repo_name", F.col("commit_hash").alias("snapshot_hash"), "file_path").join(order, ["repo_name", "snapshot_hash"])
    wanted = wanted.select(*PATH, "at", F.lit(True).alias("wanted"))
    return steps.unionByName(wanted, allowMissingColumns=True).repartition(*PATH)


def history_features(trees: DataFrame, snapshots: DataFrame, ancestors: DataFrame, facts: DataFrame) -> DataFrame:
    """The six change-history features of every tree file at every snapshot.

    ``ancestors`` is (repo_name, snapshot_hash, commit_hash), or has a ``stretch``
    in place of commits; ``facts`` has one row per file change.  Files with no touching commit get zeros.

    A change counts from the first snapshot that holds its commit, and running
    totals per path carry it on, so the work grows with the changes and the
    tree files, not with changes times snapshots.
    """
    order = numbered_snapshots(snapshots)
    sums = ["commit_count", "lines_added", "lines_deleted"]
    totals = {
        "commit_count": F.count("*"),
        "lines_added": F.sum("lines_added"),
        "lines_deleted": F.sum("lines_deleted"),
        "first_at": F.min("committed_at"),
        "last_at": F.max("committed_at"),
    }
    steps = run_steps(trees, order, ancestors, facts, ["author_email"], totals)
    by_author = steps.groupBy(*PATH, "author_email", "at").agg(
        *[F.sum(F.col("change") * F.col(c)).alias(c) for c in sums],
        *[f(F.when(F.col(when), F.col(c))).alias(f"{when}_{c}") for when in ("lasting", "here") for f, c in ((F.min, "first_at"), (F.max, "last_at"))],
    )
    # An author counts while any of their commits to the path does.
    so_far = F.sum("commit_count").over(Window.partitionBy(*PATH, "author_email").orderBy("at"))
    present = (so_far > 0).cast("long") - (so_far > F.col("commit_count")).cast("long")
    by_author = by_author.withColumn("author_count", F.when(F.col("author_email").isNotNull(), present))
    sums = [*sums, "author_count"]
    by_path = _with_files(by_author.drop("author_email"), trees, order).groupBy(*PATH, "at").agg(
        F.max("wanted").alias("wanted"),
        *[F.sum(c).alias(c) for c in sums],
        *[f(f"{when}_{c}").alias(f"{when}_{c}") for when in ("lasting", "here") for f, c in ((F.min, "first_at"), (F.max, "last_at"))],
    )
    past = Window.partitionBy(*PATH).orderBy("at")
    zero = F.lit(0).cast("long")
    found = by_path.select(
        *PATH,
        "at",
        "wanted",
        *[F.coalesce(F.sum(c).over(past), zero).alias(c) for c in sums],
        F.least(F.min("lasting_first_at").over(past), "here_first_at").alias("first_at"),
        F.greatest(F.max("lasting_last_at").over(past), "here_last_at").alias("last_at"),
    )

    def days_since(c: str) -> F.Column:
        days = F.floor((F.unix_micros("snapshot_at") - F.unix_micros(c)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("long")
        return F.coalesce(days, zero)

    return found.filter("wanted").join(order, ["repo_name", "at"]).select(
        "repo_name",
        F.col("snapshot_hash").alias("commit_hash"),
        "file_path",
        *sums,
        days_since("first_at").alias("days_since_first_commit"),
        days_since("last_at").alias("days_since_last_commit"),
    ).select("repo_name", "commit_hash", "file_path", *HISTORY_FEATURES)


def approximate_authors(trees: DataFrame, snapshots: DataFrame, ancestors: DataFrame, facts: DataFrame) -> DataFrame:
    """``approx_author_count`` of every tree file at every snapshot, from sketches in place of one row per author.

    The relative error is about 1%, and few authors are counted exactly.
    """
    order = numbered_snapshots(snapshots)
    # Sketches pass over empty texts, so emails are hashed first.
    sketch = F.hll_sketch_agg(F.xxhash64("author_email"), 14)
    steps = run_steps(trees, order, ancestors, facts.filter(F.col("author_email").isNotNull()), [], {"sketch": sketch})
    steps = steps.select(*PATH, "at", *[F.when(F.col(c), F.col("sketch")).alias(c) for c in ("lasting", "here")])

    def union(c: str, window: WindowSpec | None = None) -> F.Column:
        """The union of the sketches in ``c``, null where there is none."""
        n, all_of = F.count(c), F.hll_union_agg(c)
        return F.when((n.over(window) if window else n) > 0, all_of.over(window) if window else all_of)

    by_path = _with_files(steps, trees, order).groupBy(*PATH, "at").agg(
        F.max("wanted").alias("wanted"), union("lasting").alias("lasting"), union("here").alias("here")
    )
    found = by_path.withColumn("lasting", union("lasting", Window.partitionBy(*PATH).orderBy("at"))).filter("wanted")
    authors = F.hll_sketch_estimate(F.coalesce(F.hll_union("lasting", "here"), "lasting", "here"))
    return found.join(order, ["repo_name", "at"]).select(
        "repo_name", F.col("snapshot_hash").alias("commit_hash"), "file_path", F.coalesce(authors, F.lit(0)).cast("long").alias("approx_author_count")
    )
