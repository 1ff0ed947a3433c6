"""Secrets in texts: known shapes, and strings that pass for random ones.

Known shapes are assignments to secret-like names, access keys and long hex
strings.  Beyond those, every long string of letters and digits is tested for
randomness in the encoding it seems to use (hex, also with hyphens, base 32,
digits with letters of one case, base 62 or base 64):
a chi-squared test that all characters are equally frequent, a runs test about
the middle of the alphabet and a test of correlation between neighbours.

Ordinary strings fail these tests.  Testing millions of strings, some true
secrets fail them by chance, and long strings fail more easily.  So the strings
of each length class are sorted out by the Benjamini-Hochberg procedure, which
bounds the expected share of random strings among those that are set aside.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.columns import let, running_totals, whole
from auditlens.session import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# A longest run that is too short holds no long enough one, so the length can be part of these.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# At least 20 characters, with a letter and a digit among them.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

_SPANS = "array<struct<start:long,kind:int,end:long>>"
# P-values are kept as steps of this many to a factor of e.
_STEPS = 8


def _found(text: Column, pattern: str, build) -> Column:
    """``build(start, end, match)`` for every match, leftmost first and non-overlapping; null without any."""

    def places(matches: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        steps = F.zip_with(between, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
        return F.zip_with(running_totals(steps), matches, lambda end, match: build(end - F.length(match), end, match))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, places(m)))


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation good to about 2e-4."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def non_randomness(string: Column) -> Column:
    """-ln of the joint p-value of the three tests; large for ordinary strings."""
    # The hyphens of a UUID are no part of its encoding; in base 64 they are.
    string = F.when(string.rlike("^([0-9a-f]+(-[0-9a-f]+)+|[0-9A-F]+(-[0-9A-F]+)+)$"), F.replace(string, F.lit("-"), F.lit(""))).otherwise(string)
    alphabet = (
        F.when(string.rlike("^[0-9a-f]+$"), digits + "abcdef")
        .when(string.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
        .when(string.rlike("^[A-Z2-7]+$"), ascii_uppercase + "234567")
        .when(string.rlike("^[a-z2-7]+$"), ascii_lowercase + "234567")
        .when(string.rlike("^[A-Z0-9]+$"), digits + ascii_uppercase)
        .when(string.rlike("^[a-z0-9]+$"), digits + ascii_lowercase)
        .when(string.rlike("^[A-Za-z0-9]+$"), digits + ascii_uppercase + ascii_lowercase)
        .otherwise(digits + ascii_uppercase + ascii_lowercase + "+/_-")
    )

    def tests(x: Column) -> Column:
        values, size = x["values"], x["size"].cast("double")
        n = F.size(values).cast("double")
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, v: a + v.cast("double"))
        squares = F.transform(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda w: w == v)).cast("double"), F.lit(2.0)))
        chi, free = size / n * total(squares) - n, size - 1
        p_even = _tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        after = F.slice(values, 2, F.size(values))
        before = F.slice(values, 1, F.size(values) - 1)
        high = total(F.transform(values, lambda v: (v >= size / 2).cast("int")))
        runs = 1 + total(F.zip_with(before, after, lambda a, b: ((a >= size / 2) != (b >= size / 2)).cast("int")))
        mean = 1 + 2 * high * (n - high) / n
        spread = F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-3))
        p_runs = 2 * _tail(F.abs(runs - mean) / F.sqrt(spread))
        middle = (size - 1) / 2
        along = total(F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle)))
        power = total(F.transform(values, lambda v: (v - middle) * (v - middle)))
        p_serial = 2 * _tail(F.abs(along / power) * F.sqrt(n))
        sum_ln = -F.ln(p_even) - F.ln(F.least(p_runs, F.lit(1.0))) - F.ln(F.least(p_serial, F.lit(1.0)))
        return sum_ln - F.ln(1 + sum_ln + sum_ln * sum_ln / 2)  # Fisher's sum of three, in closed form

    coded = let(
        alphabet,
        lambda a: F.struct(F.transform(F.split(string, ""), lambda c: F.position(c, a) - 1).alias("values"), F.length(a).alias("size")),
    )
    return let(coded, tests)


def _limits(strings: DataFrame, rate: float) -> dict[int, int]:
    """For each length class, the step of the p-value from which strings are set aside as ordinary.

    Only counts per class and step are ordered, so the window below holds a few
    thousand rows at most, and one row per class (about 20) reaches the driver.
    """
    counts = strings.groupBy("length_class", "step").count()
    every = Window.partitionBy("length_class")
    worse = F.sum("count").over(every.orderBy(F.desc("step")))
    passed = F.exp(-F.col("step") / _STEPS) <= rate * worse / F.sum("count").over(every)
    rows = counts.withColumn("passed", passed).filter("passed").groupBy("length_class").agg(F.min("step").alias("step")).collect()
    return {r["length_class"]: r["step"] for r in rows}


def secret_spans(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Spans of secrets in every document.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    base (spans of the known shapes) and spans (those and the random strings),
    each an array of (start, kind, end) in code points, end exclusive, sorted;
    ``kind`` counts from 0 in ``KINDS``.  Null and empty texts have none.
    ``rate`` bounds the expected share of random strings that are left out.
    """
    text = whole()
    keep = lambda kind: lambda start, end, match: _span(start, kind, end)
    assigned = _found(
        text, ASSIGN, lambda s, e, m: F.when(F.length(F.regexp_replace(m, ASSIGN_NAME, "")) >= 6, _span(s, 0, e))
    )
    none = F.array().cast(_SPANS)
    base = F.concat(
        F.coalesce(F.filter(assigned, lambda x: x.isNotNull()), none),
        F.coalesce(_found(text, ACCESS, keep(1)), none),
        F.coalesce(_found(text, HEX, keep(2)), none),
    )
    opaque = _found(
        text,
        OPAQUE,
        lambda s, e, m: F.struct(
            _span(s, 3, e).alias("span"),
            F.floor(F.log2(F.length(m) / 20.0)).cast("int").alias("length_class"),
            F.least(F.floor(non_randomness(m) * _STEPS), F.lit(10_000)).cast("int").alias("step"),
        ),
    )
    scanned = materialize(docs.select(F.col("doc_id").cast("long"), F.sort_array(base).alias("base"), opaque.alias("opaque")), "secrets")
    limits = _limits(scanned.select(F.explode("opaque").alias("x")).select("x.length_class", "x.step"), rate)
    ordinary = F.create_map(*(F.lit(v) for pair in limits.items() for v in pair)) if limits else F.lit(None).cast("map<int,int>")
    random = F.filter("opaque", lambda x: x["step"] < F.coalesce(F.element_at(ordinary, x["length_class"]), F.lit(math.inf)))
    spans = F.concat("base", F.coalesce(F.transform(random, lambda x: x["span"]), none))
    return scanned.select("doc_id", "base", F.sort_array(spans).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
