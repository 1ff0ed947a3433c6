"""Ranks, running totals and exact quantiles over whole tables, without a window over all rows.

Rows are dealt into ranges of the order and written, so that their ranges stay
as they are.  What lies before a row is what its own range holds before it plus
the totals of all earlier ranges; only the short list of ranges is gone through
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import materialize


def totals_before(rows: DataFrame, order: list[Column], sums: list[str], by: list[str] | None = None) -> DataFrame:
    """``rows`` with ``before_<column>``: the column's total over all rows that come earlier in ``order``.

    With ``by`` every group of these columns, which hold no nulls, counts on its
    own.  No two rows of a group may be equal in ``order``.
    """
    by = by or []
    spread = rows.repartitionByRange(*[F.col(c) for c in by], *order)
    dealt = materialize(spread.withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    ranges = dealt.groupBy("_range", *by).agg(*[F.sum(c).alias(f"_all_{c}") for c in sums])
    ranges = ranges.select("_range", *by, *[F.coalesce(F.sum(f"_all_{c}").over(earlier), zero).alias(f"_ahead_{c}") for c in sums])
    before = [(F.coalesce(F.sum(c).over(within), zero) + F.col(f"_ahead_{c}")).cast("long").alias(f"before_{c}") for c in sums]
    return dealt.join(ranges, ["_range", *by]).select(*rows.columns, *before)


def order_rank(df: DataFrame, order: list[Column], by: list[str] | None = None) -> DataFrame:
    """``df`` with ``rank``: its 1-based position in ``order``, within each ``by`` group if given."""
    counted = totals_before(df.withColumn("_one", F.lit(1).cast("long")), order, ["_one"], by)
    return counted.withColumn("rank", F.col("before__one") + 1).drop("_one", "before__one")


def average_ranks(df: DataFrame, col: str, out: str, by: list[str] | None = None) -> DataFrame:
    """``df`` with twice its rank by ``col`` as ``out``: equal values share their average rank, and doubling keeps it whole."""
    by = by or []
    counts = df.groupBy(*by, col).agg(F.count("*").alias("_n"))
    ranked = totals_before(counts, [F.col(col)], ["_n"], by)
    return df.join(ranked.select(*by, col, (2 * F.col("before__n") + F.col("_n") + 1).alias(out)), [*by, col])


def quantiles(values: DataFrame, shares: list[float]) -> DataFrame:
    """(feature, q): the exact quantiles of each feature's values, interpolated between neighbours.

    ``values`` has feature and v; null values don't count.  Quantile p lies at the 0-based position p * (n - 1).
    """
    counts = values.filter(F.col("v").isNotNull()).groupBy("feature", "v").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("feature").agg(F.sum("n").alias("size"))
    placed = totals_before(counts, [F.col("v")], ["n"], ["feature"]).join(sizes, "feature")

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("before_n") <= position) & (position < F.col("before_n") + F.col("n")), F.col("v")))

    parts = []
    for k, share in enumerate(shares):
        position = F.lit(share) * (F.col("size") - 1)
        parts += [value_at(F.floor(position)).alias(f"low{k}"), value_at(F.ceil(position)).alias(f"high{k}")]
    found = placed.groupBy("feature", "size").agg(*parts)

    def between(k: int, share: float) -> Column:
        position = F.lit(share) * (F.col("size") - 1)
        return F.col(f"low{k}") + (F.col(f"high{k}") - F.col(f"low{k}")) * (position - F.floor(position))

    return found.select("feature", F.array(*[between(k, share) for k, share in enumerate(shares)]).alias("q"))
