"""The saved dataset that all model jobs read, and the risk model trained on it.

``RiskModelStudy`` builds the full dataset of a data folder once, with its final
labels and its train/test split, and saves it below the work folder.  Training,
scoring and reports all read that table.  It and the model are named after the
state of the source tables, so a model is only ever used with the rows and the
split it was trained on.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators import model as md
from auditlens.operators import sampling as sp
from auditlens.operators.static import static_metrics
from auditlens.plans.build import DatasetBuild
from auditlens.schema import FEATURES, KEY, RELABELED_DATASET_COLUMNS, STATIC_FEATURES
from auditlens.session import materialize, work_dir
from auditlens.sources import sinks
from auditlens.sources.tables import table_path

# Tables that the dataset is built from.
DATASET_TABLES = ["branches", "commits", "repositories", "nvd_items", "file_changes", "blobs"]


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def data_fingerprint(data_dir: str) -> str:
    """A name for a data folder, whatever it holds."""
    return _digest(data_dir.rstrip("/"))


def tables_state(spark, data_dir: str, names: list[str]) -> str:
    """A name for the present content of some tables: it changes when a file is added, removed or written anew."""
    paths = [table_path(data_dir, name) for name in names]
    return _digest(repr([sinks.stored_files(spark, p) + sinks.stored_files(spark, f"{p}/*") for p in paths]))


class RiskModelStudy:
    def __init__(self, build: DatasetBuild, n_trees: int = md.N_TREES, test_fraction: float = 0.2, seed: int = 42):
        self.build = build
        self.spark = build.spark
        self.n_trees = n_trees
        self.test_fraction = test_fraction
        self.seed = seed

    @cached_property
    def _name(self) -> str:
        state = tables_state(self.spark, self.build.data_dir, DATASET_TABLES)
        return f"{state}-f{self.test_fraction}-s{self.seed}"

    @property
    def dataset_path(self) -> str:
        return f"{work_dir(self.spark)}/datasets/{self._name}"

    @property
    def model_path(self) -> str:
        return f"{work_dir(self.spark)}/models/risk-{self._name}-t{self.n_trees}"

    def _build_rows(self) -> DataFrame:
        """The history dataset with static features (0 where a file has none), split and final labels."""
        static = static_metrics(self.build.dataset_tree_files, self.build.blobs).select(*KEY, *STATIC_FEATURES)
        rows = self.build.history_dataset.join(static, KEY, "left").fillna(0, STATIC_FEATURES)
        split = materialize(sp.stratified_split(materialize(rows, "model-dataset"), self.test_fraction, self.seed), "split")
        return sp.pseudo_label(split).select(*RELABELED_DATASET_COLUMNS)

    @cached_property
    def relabeled(self) -> DataFrame:
        """The saved dataset with its final labels; built and saved first if there is none for these tables."""
        try:
            return sinks.read_version(self.spark, self.dataset_path)
        except FileNotFoundError:
            return sinks.publish(self._build_rows(), self.dataset_path)

    @cached_property
    def split(self) -> DataFrame:
        """The saved dataset with the labels that CVEs give, pseudo-labels left out."""
        observed = F.when(F.col("label_source") == "cve", F.col("label")).otherwise(F.lit(0)).cast("int")
        return self.relabeled.withColumn("label", observed)

    @property
    def dataset(self) -> DataFrame:
        return self.split

    @property
    def train_rows(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @property
    def test_rows(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test")

    def train(self) -> PipelineModel:
        """Fit on the train split and save the model with its feature names."""
        fitted = md.train(self.train_rows, self.n_trees)
        md.save(fitted, self.model_path)
        return fitted

    @cached_property
    def model(self) -> PipelineModel:
        """The saved model of this data folder, trained and saved first if there is none."""
        try:
            return md.load(self.model_path)
        except FileNotFoundError:
            return self.train()

    @cached_property
    def scored(self) -> DataFrame:
        """Every dataset row with risk_score and verdict."""
        s = md.score(self.model, self.dataset)
        return s.select(*KEY, "snapshot_date", "risk_score", md.verdict(F.col("risk_score")).alias("verdict"), *FEATURES, "label")

    @cached_property
    def test_predictions(self) -> DataFrame:
        return predictions(self.model, self.test_rows)


def predictions(model: PipelineModel, rows: DataFrame, *columns: str) -> DataFrame:
    """KEY, label, risk_score and prediction of ``rows``, with further ``columns`` of theirs."""
    s = md.score(model, rows)
    return s.select(*KEY, *columns, F.col("label").cast("int").alias("label"), "risk_score", F.col("prediction").cast("int").alias("prediction"))


def pseudo_label_training(rows: DataFrame, model_path: str, test_fraction: float = 0.2, seed: int = 42, n_trees: int = md.N_TREES) -> DataFrame:
    """Split rows without known vulnerabilities, mark the likeliest, train on the marks and score the test rows.

    The model is saved at ``model_path``, apart from those trained on CVEs.  Fails
    if no train row can be marked, which takes 200 of them.
    """
    split = materialize(sp.stratified_split(md.feature_frame(rows), test_fraction, seed), "split")
    marked = materialize(sp.pseudo_label(split), "pseudo-labels")
    train = marked.filter(F.col("split") == "train")
    if train.filter(F.col("label") == 1).isEmpty():
        raise ValueError(f"{train.count()} train rows are too few to mark any as positive: pseudo-labels take at least 200")
    model = md.train(train, n_trees)
    md.save(model, model_path)
    return predictions(model, marked.filter(F.col("split") == "test"), "complexity", "lines_added")


def unseen_repo_predictions(rows: DataFrame, folds: int = 5, n_trees: int = md.N_TREES) -> DataFrame:
    """Score every row with a model that has seen no row of its repository, nor of any other in the same fold.

    Where the other folds hold one label only, no model can be trained, and the
    fold's rows keep a null score and prediction.
    """
    dealt = materialize(rows.join(sp.repo_folds(rows, folds), "repo_name"), "repository-folds")
    by_label = dealt.groupBy("fold").agg(F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative"))
    counts = by_label.orderBy("fold").collect()  # one row per fold
    unscored = dealt.select(*KEY, "fold", F.col("label").cast("int").alias("label"))
    unscored = unscored.withColumns({"risk_score": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")})

    def learnable(fold: int) -> bool:
        others = [c for c in counts if c.fold != fold]
        return any(c.positive for c in others) and any(c.negative for c in others)

    def fit(fold: int) -> PipelineModel:
        return md.train(dealt.filter(F.col("fold") != fold), n_trees)

    # Boosting is a long row of short jobs, so the folds' models are trained side by side.
    folds_to_fit = [c.fold for c in counts if learnable(c.fold)]
    tasks = [inheritable_thread_target(rows.sparkSession)(partial(fit, fold)) for fold in folds_to_fit]
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        models = list(pool.map(lambda task: task(), tasks))
    found = unscored.filter(~F.col("fold").isin(folds_to_fit))
    for fold, model in zip(folds_to_fit, models):
        found = found.unionByName(predictions(model, dealt.filter(F.col("fold") == fold), "fold"))
    return found
