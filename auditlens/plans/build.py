"""The dataset build as one lazy plan over the tables of a data folder.

``DatasetBuild`` wires the operators together: main branch and reachable
history, the 90-day as-of snapshots, CVE matching and forward labels, snapshot
trees, ancestors and history features, static metrics, and the assembled
datasets.  Every attribute is computed on first use and shared by the later
stages of the same build, so a job that needs several of them plans the
common steps once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions import text as tx
from auditlens.operators import cves as cv
from auditlens.operators import history as hi
from auditlens.operators import snapshots as sn
from auditlens.operators import static as st
from auditlens.operators.graph import JumpTables, Stretches
from auditlens.schema import HISTORY_DATASET_COLUMNS, STATIC_FEATURES, TRAINING_DATASET_COLUMNS
from auditlens.session import materialize, prepare
from auditlens.sources import tables as tb


class DatasetBuild:
    def __init__(self, spark: SparkSession, data_dir: str, compat: bool = False):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.compat = compat

    # -- raw tables -------------------------------------------------------
    @cached_property
    def graph(self) -> DataFrame:
        return tb.commit_graph(self.spark, self.data_dir)

    @cached_property
    def commits(self) -> DataFrame:
        return tb.commits(self.spark, self.data_dir)

    @cached_property
    def changes(self) -> DataFrame:
        return tb.file_changes(self.spark, self.data_dir, ["repo_name", "commit_hash", "file_path", "old_path", "blob_id"])

    @cached_property
    def items(self) -> DataFrame:
        return tb.nvd_items(self.spark, self.data_dir)

    @cached_property
    def repositories(self) -> DataFrame:
        return tb.repositories(self.spark, self.data_dir)

    @cached_property
    def blobs(self) -> DataFrame:
        return tb.blobs(self.spark, self.data_dir)

    # -- history and snapshots -------------------------------------------
    @cached_property
    def jumps(self) -> JumpTables:
        return JumpTables.build(self.graph)

    @cached_property
    def main_branch(self) -> DataFrame:
        return sn.main_branch(tb.branches(self.spark, self.data_dir))

    @cached_property
    def main_history(self) -> DataFrame:
        """The commits of each main branch, without their depth (see ``main_history_depth``)."""
        return sn.main_commits(self.graph, self.main_branch)

    @cached_property
    def main_history_depth(self) -> DataFrame:
        """Main-branch history with the exact fewest parent steps from the tip."""
        return sn.main_history(self.graph, self.main_branch, self.jumps)

    @cached_property
    def bounds(self) -> DataFrame:
        return sn.history_bounds(self.main_history)

    @cached_property
    def grid(self) -> DataFrame:
        return sn.snapshot_grid(self.bounds)

    @cached_property
    def asof_candidates(self) -> DataFrame:
        """Commits at the latest time of each 90-day bucket (several when times tie)."""
        return materialize(sn.asof_candidates(self.main_history, self.bounds), "asof-candidates")

    @cached_property
    def stretches(self) -> Stretches:
        """The commit graph in stretches on which every candidate, and so every snapshot, is the newest commit of its own."""
        return Stretches.build(self.graph, self.asof_candidates)

    @cached_property
    def snapshots(self) -> DataFrame:
        """One of the candidates for each bucket; the walk that breaks ties between them also gives the snapshots' histories."""
        return materialize(sn.pick_snapshots(self.stretches.starts(self.asof_candidates), self.stretches.legs.starts_reached), "snapshots")

    # -- CVEs and labels --------------------------------------------------
    @cached_property
    def cves(self) -> DataFrame:
        return cv.cve_table(self.items, compat=self.compat)

    @cached_property
    def matches(self) -> DataFrame:
        if self.compat:
            return cv.project_cves_compat(self.cves, self.repositories)
        return cv.project_cves(self.cves, self.repositories)

    @cached_property
    def labels(self) -> DataFrame:
        return cv.forward_label(self.snapshots, self.matches, minute_cut=self.compat)

    @cached_property
    def labeled_snapshots(self) -> DataFrame:
        return materialize(
            self.snapshots.join(self.labels, ["repo_name", "commit_hash"]).select(
                "repo_name", "commit_hash", "snapshot_at", "snapshot_date", "label"
            ),
            "labeled-snapshots",
        )

    # -- trees and history features --------------------------------------
    @cached_property
    def ancestors(self) -> DataFrame:
        """Each snapshot's history as a set of stretches."""
        return hi.held_stretches(self.labeled_snapshots, self.stretches)

    @cached_property
    def ancestors_depth(self) -> DataFrame:
        """Each snapshot's history with the exact fewest parent steps."""
        return hi.snapshot_ancestors(self.labeled_snapshots, self.jumps, exact_depth=True)

    @cached_property
    def trees(self) -> DataFrame:
        return materialize(hi.snapshot_trees(self.labeled_snapshots, self.changes, self.stretches), "trees")

    @cached_property
    def blob_lines(self) -> DataFrame:
        return hi.blob_lines(tb.read_table(self.spark, self.data_dir, "blobs"))

    def facts(self, compat_lines: bool = False, stretches: Stretches | None = None) -> DataFrame:
        """Every file change with its line counts, author, time and the stretch of its commit."""
        changes = tb.read_table(self.spark, self.data_dir, "file_changes")
        placed = (stretches or self.stretches).commits.select("commit_hash", "stretch")
        return hi.change_facts(hi.counted_changes(changes, compat_lines), self.commits.join(placed, "commit_hash"), self.blob_lines)

    def history_features(self, compat_lines: bool = False) -> DataFrame:
        return hi.history_features(self.trees, self.labeled_snapshots, self.ancestors, self.facts(compat_lines))

    @cached_property
    def approximate_authors(self) -> DataFrame:
        return hi.approximate_authors(self.trees, self.labeled_snapshots, self.ancestors, self.facts())

    @cached_property
    def file_history(self) -> DataFrame:
        return self.history_features()

    # -- datasets ---------------------------------------------------------
    def _with_snapshot(self, features: DataFrame, columns: list[str]) -> DataFrame:
        snap = self.labeled_snapshots.select("repo_name", "commit_hash", "snapshot_date", "label")
        return features.join(snap, ["repo_name", "commit_hash"]).select(*columns)

    @cached_property
    def dataset_tree_files(self) -> DataFrame:
        """Tree files of every snapshot that the dataset profile keeps (.c, .h, .py)."""
        return self.trees.filter(tx.in_dataset_profile(F.col("file_path")))

    def history_dataset_for(self, files: DataFrame) -> DataFrame:
        """History-dataset rows of the given (repo_name, commit_hash, file_path) tree files."""
        feats = hi.history_features(files, self.labeled_snapshots, self.ancestors, self.facts())
        return self._with_snapshot(feats, HISTORY_DATASET_COLUMNS)

    def training_dataset_for(self, files: DataFrame) -> DataFrame:
        """Training-dataset rows of the given tree files: a file needs both metric sets."""
        feats = hi.history_features(files, self.labeled_snapshots, self.ancestors, self.facts())
        static = st.static_metrics(files, self.blobs)
        return self._with_snapshot(static.join(feats, ["repo_name", "commit_hash", "file_path"]), TRAINING_DATASET_COLUMNS)

    @cached_property
    def history_dataset(self) -> DataFrame:
        """The six history features of every dataset-profile file per snapshot, with date and label."""
        return self.history_dataset_for(self.dataset_tree_files)

    @cached_property
    def training_dataset(self) -> DataFrame:
        """All eleven features, file, snapshot, date and label; the model's input."""
        return self.training_dataset_for(self.dataset_tree_files)


__all__ = ["DatasetBuild", "STATIC_FEATURES"]
