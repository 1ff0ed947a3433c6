"""Model invariants on rows built here: a planted signal, save and load, exact explanations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from auditlens.operators import model as md
from auditlens.plans.modeling import unseen_repo_predictions
from auditlens.schema import FEATURES, KEY

N_TREES = 8


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        feats = {f: rnd.randint(0, 100) for f in FEATURES}
        feats["average_complexity"] = round(rnd.random() * 10, 2)
        label = int(feats["complexity"] > 60 and feats["lines_added"] > 40)
        rows.append(("repo", f"c{i % 13:02d}", f"src/f{i:04d}.c", label, *[feats[f] for f in FEATURES]))
    schema = "repo_name string, commit_hash string, file_path string, label int, " + ", ".join(
        f"{f} {'double' if f == 'average_complexity' else 'long'}" for f in FEATURES
    )
    df = spark.createDataFrame(rows, schema)
    model = md.train(df, N_TREES)
    path = str(tmp_path_factory.mktemp("model") / "risk")
    md.save(model, path)
    return df, model, path


def test_planted_signal_is_learned(planted):
    df, model, _ = planted
    scored = md.score(model, df)
    acc = scored.selectExpr("avg(cast(prediction = label as double)) as a").first().a
    assert acc > 0.95


def test_scores_survive_save_and_load(planted):
    df, model, path = planted
    before = {tuple(r[k] for k in KEY): r.risk_score for r in md.score(model, df).collect()}
    after = {tuple(r[k] for k in KEY): r.risk_score for r in md.score(md.load(path), df).collect()}
    assert before == after


def test_missing_model_is_reported(tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved risk model"):
        md.load(str(tmp_path / "absent"))


def test_classification_report_example(spark):
    labels, preds = [0, 0, 0, 0, 1, 1], [0, 0, 0, 1, 1, 1]
    df = spark.createDataFrame([(a, b) for a, b in zip(labels, preds)], "label int, prediction int")
    got = {r.row: (r.precision, r.recall, r.f1, r.support) for r in md.classification_report(df).collect()}
    assert got["0"][:2] == (1.0, 0.75) and math.isclose(got["0"][2], 0.857143, abs_tol=1e-6)
    assert got["accuracy"][0] == got["accuracy"][1] == got["accuracy"][2] == 5 / 6
    assert got["accuracy"][3] == 6


def test_unseen_repositories_are_scored_by_others(spark):
    def rows(flipped):
        made = []
        for repo, n in {"a": 90, "b": 70, "c": 60, "d": 50, "e": 40}.items():
            for k in range(n):
                label = int(k % 3 == 0) ^ (repo == flipped)
                made.append((repo, "c", f"f{k:03}", label, *[float(k % 3) if f == "average_complexity" else k % 3 for f in FEATURES]))
        columns = ", ".join(f"{f} {'double' if f == 'average_complexity' else 'long'}" for f in FEATURES)
        return spark.createDataFrame(made, f"repo_name string, commit_hash string, file_path string, label int, {columns}")

    def scores(df):
        return {(r.repo_name, r.file_path): (r.fold, r.risk_score, r.prediction) for r in df.collect()}

    base, flipped = (scores(unseen_repo_predictions(rows(x), folds=3, n_trees=3)) for x in (None, "d"))
    assert len(base) == 310 and all(0 <= s <= 1 and p == int(s > 0.5) for _, s, p in base.values())
    assert {r: f for (r, _), (f, _, _) in base.items()} == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 2}
    for key, value in base.items():  # c shares the fold of d, so neither sees the change
        assert (flipped[key] == value) == (key[0] in "cd")
    # Only b has positive rows, so nothing can be learned for b itself.
    lone = rows(None).withColumn("label", F.when(F.col("repo_name") == "b", F.col("label")).otherwise(0))
    found = scores(unseen_repo_predictions(lone, folds=9, n_trees=3))
    assert {r for (r, _), (_, s, p) in found.items() if s is None and p is None} == {"b"}
    assert {f for f, _, _ in found.values()} == {1, 2, 3, 4, 5}
    assert unseen_repo_predictions(lone.limit(0)).collect() == []
