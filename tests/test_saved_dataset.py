"""Datasets that outlive a run: resumed builds, versions, and the one that all model jobs read."""

import pytest

from auditlens.operators.sampling import stratified_split
from auditlens.plans.build import DatasetBuild
from auditlens.plans.modeling import RiskModelStudy, pseudo_label_training
from auditlens.schema import FEATURES, KEY
from auditlens.sources import sinks


@pytest.fixture(scope="module")
def build(spark, data_root):
    return DatasetBuild(spark, f"{data_root}/sf0.001")


def keys(df):
    return sorted(tuple(r) for r in df.select(*KEY).collect())


def test_folder_names_stay_text(spark, tmp_path):
    df = spark.createDataFrame([("007", 1), ("042", 2)], "repo_name string, n long")
    assert {r.repo_name for r in sinks.publish(df, str(tmp_path / "t"), ["repo_name"]).collect()} == {"007", "042"}


def test_empty_and_stopped_versions(spark, tmp_path):
    base = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "n long")
    with pytest.raises(FileNotFoundError):
        sinks.read_version(spark, base)
    assert sinks.publish(df.limit(0), base).collect() == [] and sinks.read_version(spark, base).collect() == []
    (tmp_path / "t" / "v=000002").mkdir()  # left by a write that was stopped
    sinks.publish(df, base)
    assert sinks.list_versions(spark, base) == [1, 3] and sinks.read_version(spark, base).count() == 1
    assert sinks.read_version(spark, base, 1).count() == 0


def test_saved_dataset_is_shared(spark, build, data_root):
    first = RiskModelStudy(build)
    rows = first.relabeled
    history = build.history_dataset
    assert keys(rows) == keys(history)
    again = RiskModelStudy(DatasetBuild(spark, f"{data_root}/sf0.001"))
    assert sorted(map(str, again.relabeled.collect())) == sorted(map(str, rows.collect()))
    assert "jumps" not in again.build.__dict__  # read, not built
    assert rows.filter("split = 'test'").count() == -(-rows.count() // 5)
    assert set(rows.select(*FEATURES).toPandas().isna().sum()) == {0}


def test_pseudo_labels_need_rows(spark, tmp_path):
    columns = ", ".join(f"{f} {'double' if f == 'average_complexity' else 'long'}" for f in FEATURES)
    rows = [("r", "c", f"f{k:03}", 0, *[float(k) if f == "average_complexity" else k for f in FEATURES]) for k in range(300)]
    df = spark.createDataFrame(rows, f"repo_name string, commit_hash string, file_path string, label int, {columns}")
    got = pseudo_label_training(df, str(tmp_path / "model"), n_trees=3).collect()
    assert len(got) == 60 and all(0 <= r.risk_score <= 1 for r in got)
    with pytest.raises(ValueError, match="at least 200"):
        pseudo_label_training(df.limit(200), str(tmp_path / "other"), n_trees=3)
    assert stratified_split(df.limit(0)).collect() == []
