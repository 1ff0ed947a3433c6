"""Distributed ranks, quantiles and threshold curves against plain loops over small tables."""

import random

import numpy as np
import pytest

from auditlens.operators import ranks
from auditlens.operators.sampling import pct_rank, pseudo_label
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def values():
    pick = random.Random(31)
    return [(k, "ab"[k % 2], pick.randrange(40)) for k in range(500)]


def test_order_rank_counts_within_groups(spark, values):
    df = spark.createDataFrame(values, "id long, side string, v long").repartition(5)
    got = {r.id: r["rank"] for r in ranks.order_rank(df, [F.desc("v"), F.col("id")], ["side"]).collect()}
    for side in "ab":
        order = sorted((r for r in values if r[1] == side), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in order] == list(range(1, len(order) + 1))


def test_percentile_ranks_share_ties(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (5,)], "v long")
    assert sorted(r.p for r in pct_rank(df, "v", "p").collect()) == [0.25, 0.625, 0.625, 1.0]


def test_pseudo_labels_match_a_sort(spark):
    pick = random.Random(33)
    rows = [("r", f"c{k % 7}", f"f{k:04}", pick.choice(["train", "test"]), pick.randrange(9), pick.randrange(9), 0) for k in range(900)]
    schema = "repo_name string, commit_hash string, file_path string, split string, complexity long, lines_added long, label int"

    def rank(values, v):
        return sum(x < v for x in values) + (sum(x == v for x in values) + 1) / 2

    expected = set()
    for split in ("train", "test"):
        own = [r for r in rows if r[3] == split]
        complexity, churn = [r[4] for r in own], [r[5] for r in own]
        own.sort(key=lambda r: (-rank(complexity, r[4]) - rank(churn, r[5]), r[:3]))
        expected |= {r[:3] for r in own[: len(own) // 200]}
    df = spark.createDataFrame(rows, schema)
    got = pseudo_label(df).collect()
    assert len(got) == len(rows)
    assert {tuple(r[:3]) for r in got if r.label == 1} == {tuple(r[:3]) for r in got if r.label_source == "pseudo"} == expected
    known = pseudo_label(df.withColumn("label", (F.col("file_path") == "f0001").cast("int"))).collect()
    assert [r.file_path for r in known if r.label] == ["f0001"] and {r.label_source for r in known} == {"cve"}


def test_pseudo_labels_replace_an_earlier_source(spark):
    rows = [("r", "c", f"f{k:03}", "train", k, k, 0, "pseudo") for k in range(200)]
    df = spark.createDataFrame(rows, "repo_name string, commit_hash string, file_path string, split string, complexity long, lines_added long, label int, label_source string")
    got = pseudo_label(df)
    assert got.columns.count("label_source") == 1
    assert [r.file_path for r in got.filter("label_source = 'pseudo' AND label = 1").collect()] == ["f199"]
