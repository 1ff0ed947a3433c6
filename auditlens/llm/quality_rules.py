"""Quality rules for documents, tightened for hosts whose documents often fail.

Every document is measured on its own text.  Failures are then added up by
host, and each host's failure rate is shrunk towards the rate of all hosts with
a beta prior fitted to the hosts themselves, so a small host isn't judged on a
few documents.  A document of an ordinary host may fail one soft rule; one of a
host with a high rate may fail none.  A document that fails nothing stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import SPACE, let, whole, words
from auditlens.session import materialize

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"


def repeated_words(found: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that the text holds twice or more."""
    size = WINDOW_WORDS
    zero = F.lit(0).cast("long")

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.coalesce(F.least(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, zero, lambda total, gap: total + gap)

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        marks = F.transform(ordered, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
        return F.sort_array(F.filter(marks, lambda i: i.isNotNull()))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), zero).otherwise(let(let(ordered, starts), covered))

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - size + 1), lambda i: F.xxhash64(F.slice(h, i, size))))
    return F.when(F.size(found) < size, zero).otherwise(let(windows, count))


def measures(docs: DataFrame, host: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, from its whole text."""
    text = whole()
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col(host).alias("host"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        let(words(text), counted).alias("words"),
    ).select(
        "doc_id", "host", "words.n_words", "word_chars", "n_symbols", F.col("lines.n").alias("n_lines"),
        F.col("lines.dup").alias("n_dup_lines"), "words.n_repeat_words",
    )


def quality_verdicts(
    docs: DataFrame,
    host: str = "source",
    symbol_share: float = 0.1,
    dup_line_share: float = 0.3,
    word_length: tuple[float, float] = (2.0, 12.0),
    host_limit: float = 0.5,
) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` has doc_id, text and the host column; other columns are ignored.
    base_failed: under 10 words, or more than a fifth of them in repeated
    five-word windows.  Soft rules: symbols per word, share of repeated lines,
    mean word length.  Null texts are empty and fail; a null host is a host of
    its own.  Returns doc_id, the measures, base_failed, n_soft_failed, host_rate and
    kept, one row per row of ``docs``.
    """
    measured = measures(docs, host)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    soft = [
        F.col("n_symbols") > symbol_share * F.col("n_words"),
        F.col("n_dup_lines") > dup_line_share * F.col("n_lines"),
        ~mean_length.between(*word_length),
    ]
    judged = materialize(
        measured.withColumn("base_failed", base).withColumn("n_soft_failed", sum(rule.cast("int") for rule in soft)), "quality-measures"
    )
    failed = (F.col("base_failed") | (F.col("n_soft_failed") > 0)).cast("double")
    hosts = judged.groupBy("host").agg(F.sum(failed).alias("failed"), F.count("*").alias("n"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()  # one row
    mean, spread = prior["mean"] or 0.0, max(prior["spread"] or 0.0, 1e-9)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    hosts = hosts.select(F.col("host").alias("its_host"), ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))
    allowed = F.when(F.col("host_rate") > host_limit, 0).otherwise(1)
    return (
        judged.join(hosts, F.col("host").eqNullSafe(F.col("its_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_soft_failed") <= allowed))
        .drop("host", "its_host", "n_lines")
    )
