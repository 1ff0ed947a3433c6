"""Seeded stratified split, class weight, percentile ranks, top fractions, pseudo-labels.

None of these ranks a whole label or split inside one window, which would put
the table on one task per group.  Ranks come from counts per distinct value or
per hash bucket, accumulated over the small table of counts and joined back;
only the single bucket where a quota is cut is ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.operators.ranks import average_ranks, order_rank
from auditlens.schema import KEY

# 2**16 hash buckets: the per-bucket counts stay small, and only the bucket
# where a quota is cut is ordered row by row.
HASH_BUCKET_SHIFT = 47


def _seeded_rank_key(seed: int, key: list[str]) -> Column:
    """A non-negative 63-bit pseudo-random value per row, fixed by seed and key."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in key]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _take_smallest(df: DataFrame, group: str, order: Column, quota: DataFrame, key: list[str]) -> DataFrame:
    """Mark the ``quota[group]`` rows with the smallest ``order`` in each group (column ``chosen``).

    Rows are counted per (group, bucket of ``order``); the running count over
    buckets finds the bucket where each quota is cut; rows below it are in,
    rows above out, and only the cut bucket is ranked row by row.
    """
    x = df.withColumn("_o", order).withColumn("_b", F.shiftrightunsigned(F.col("_o"), HASH_BUCKET_SHIFT))
    counts = x.groupBy(group, "_b").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_upto", F.sum("_n").over(w)).withColumn("_before", F.col("_upto") - F.col("_n"))
    cum = cum.join(quota, group).withColumn(
        "_state",
        F.when(F.col("_upto") <= F.col("_quota"), F.lit("in"))
        .when(F.col("_before") >= F.col("_quota"), F.lit("out"))
        .otherwise(F.lit("cut")),
    )
    x = x.join(F.broadcast(cum.select(group, "_b", "_state", "_before", "_quota")), [group, "_b"])
    cut = x.filter(F.col("_state") == "cut")
    wc = Window.partitionBy(group, "_b").orderBy("_o", *key)
    cut = cut.withColumn("_chosen", F.row_number().over(wc) <= F.col("_quota") - F.col("_before"))
    rest = x.filter(F.col("_state") != "cut").withColumn("_chosen", F.col("_state") == "in")
    return cut.unionByName(rest).drop("_o", "_b", "_state", "_before", "_quota").withColumnRenamed("_chosen", "chosen")


def split_quotas(df: DataFrame, test_fraction: float) -> DataFrame:
    """(label, _quota): test rows per label, floor of the proportional share plus largest remainders."""
    counts = df.groupBy("label").agg(F.count("*").alias("n_label"))
    total = counts.agg(F.sum("n_label").alias("n"))
    c = counts.crossJoin(total)  # total is one row
    test_n = F.ceil(F.lit(test_fraction) * F.col("n"))
    exact = test_n * F.col("n_label") / F.col("n")
    c = c.withColumn("_test_n", test_n).withColumn("_base", F.floor(exact)).withColumn("_frac", exact - F.floor(exact))
    w = Window.orderBy(F.desc("_frac"), "label")
    c = c.withColumn("_extra_rank", F.row_number().over(w))
    left = F.col("_test_n") - F.sum("_base").over(Window.partitionBy(F.lit(1)))
    c = c.withColumn("_quota", (F.col("_base") + F.when(F.col("_extra_rank") <= left, 1).otherwise(0)).cast("long"))
    return c.select("label", "_quota")


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: list[str] = KEY) -> DataFrame:
    """``df`` with a ``split`` column ('train' or 'test'): exact per-label quotas, seeded choice."""
    quota = split_quotas(df, test_fraction)
    marked = _take_smallest(df, "label", _seeded_rank_key(seed, key), quota, key)
    return marked.withColumn("split", F.when(F.col("chosen"), F.lit("test")).otherwise(F.lit("train"))).drop("chosen")


def repo_folds(df: DataFrame, folds: int) -> DataFrame:
    """(repo_name, fold): repositories dealt into at most ``folds`` folds of similar size, numbered from 1.

    The largest come first, one to each fold, and every further round deals in
    the opposite direction.  Only row counts and names decide, never labels.
    """
    ranked = order_rank(df.groupBy("repo_name").agg(F.count("*").alias("_n")), [F.desc("_n"), F.col("repo_name")])
    turn = F.floor((F.col("rank") - 1) / F.lit(folds))
    place = (F.col("rank") - 1) % F.lit(folds)
    fold = F.when(turn % 2 == 0, place + 1).otherwise(folds - place)
    return ranked.select("repo_name", fold.cast("int").alias("fold"))


def class_weight(train: DataFrame) -> DataFrame:
    """One row (n_negative, n_positive, weight = n_negative / n_positive)."""
    return train.agg(
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    ).withColumn("weight", F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive")))


def checked_class_weight(train: DataFrame) -> float:
    """The positive-row weight; fails clearly when the training rows hold one class only."""
    row = class_weight(train).first()
    if row is None or not row["n_positive"]:
        raise ValueError("training split holds no positive row: cannot weight classes or fit a classifier")
    if not row["n_negative"]:
        raise ValueError("training split holds no negative row: cannot fit a classifier")
    return float(row["weight"])


def pct_rank(df: DataFrame, col: str, out: str, by: list[str] | None = None) -> DataFrame:
    """Percentile rank with ties sharing their average rank: (smaller + (equal + 1) / 2) / n."""
    by = by or []
    sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    ranked = average_ranks(df, col, "_rank", by)
    ranked = ranked.join(sizes, by) if by else ranked.crossJoin(sizes)  # sizes is one row without ``by``
    return ranked.withColumn(out, F.col("_rank") / 2 / F.col("_size")).drop("_rank", "_size")


def top_fraction(df: DataFrame, score: str, fraction: float, by: str, key: list[str] = KEY) -> DataFrame:
    """The floor(n * fraction) highest-``score`` rows of each ``by`` group, ties by ascending key.

    Returns ``df`` with a boolean ``chosen`` column.
    """
    counts = df.groupBy(by).agg(F.floor(F.count("*") * F.lit(fraction)).cast("long").alias("_quota"))
    # Highest score first: order by the score's complement, which is a
    # non-negative 63-bit value for scores in [0, 1].
    order = (F.lit(1.0) - F.col(score)) * F.lit(float(1 << 62))
    return _take_smallest(df, by, order.cast("long"), counts, key)


def pseudo_label(split: DataFrame, fraction: float = 0.005, key: list[str] = KEY) -> DataFrame:
    """Final labels of a split dataset: the observed ones, or marks by complexity and churn when none is positive.

    Without any positive row, the floor(n * ``fraction``) rows of each split with
    the highest sum of their ranks by complexity and by lines_added get label 1;
    equal values share their average rank, ties go by ascending key.  Sets
    ``label_source``: 'pseudo' for those rows, 'cve' for all others.
    """
    if split.filter(F.col("label") == 1).isEmpty():
        ranked = average_ranks(split.select(*key, "split", "complexity", "lines_added"), "complexity", "_complexity", ["split"])
        ranked = average_ranks(ranked, "lines_added", "_churn", ["split"])
        order = [F.desc("_both"), *[F.col(k) for k in key]]
        ranked = order_rank(ranked.select(*key, "split", (F.col("_complexity") + F.col("_churn")).alias("_both")), order, ["split"])
        quotas = split.groupBy("split").agg(F.floor(F.count("*") * F.lit(fraction)).alias("_quota"))
        marked = ranked.join(quotas, "split").filter(F.col("rank") <= F.col("_quota")).select(*key, F.lit(1).alias("_marked"))
        rows = split.join(marked, key, "left")
    else:
        rows = split.withColumn("_marked", F.lit(None).cast("int"))
    return rows.select(
        *[c for c in split.columns if c not in ("label", "label_source")],
        F.coalesce("_marked", F.col("label")).cast("int").alias("label"),
        F.when(F.col("_marked") == 1, F.lit("pseudo")).otherwise(F.lit("cve")).alias("label_source"),
    )
