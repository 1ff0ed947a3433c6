"""Lines that repeat an earlier line, exactly or with a few edits.

A line within ``edits`` edits of another shares one of its ``edits + 1``
segments with it unchanged, at nearly the same place.  So each line is indexed
by its segments, keyed by the line's length, and looked up with the substrings
that a segment of an equally long or slightly shorter line could match.  A
comparison of letter counts drops most chance matches inside the join, and the
banded edit distance decides.  Only hashes are shuffled for this; the texts of
candidate lines are fetched afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import SPACE, let, lower_ascii, whole, words
from auditlens.session import materialize

# Most line keys that are sent to every executor, 8 bytes each; more are joined by a shuffle.
BROADCAST_KEYS = 500_000
COMMON_LINES = 200_000
# Groups of characters that are counted together, the commonest in English first.
LETTERS = ["e", "t", "a", "o", "in", "sr", "hl", "du", "cm", "fwy", "pvb", "gkjqxz"]


def _segment(size: Column, number: int, segments: int) -> tuple[Column, Column]:
    """First character (from 1) and length of a segment of a line; the last segments are one longer where needed."""
    short = F.floor(size / segments).cast("int")
    longer = size - short * segments
    start = 1 + number * short + F.greatest(F.lit(0), number - (segments - longer))
    return start, short + (F.lit(number) >= segments - longer).cast("int")


def segment_keys(line: Column, edits: int) -> Column:
    """One key per segment, under which the line can be found."""
    size = F.length(line)
    keys = []
    for number in range(edits + 1):
        start, length = _segment(size, number, edits + 1)
        keys.append(_short(F.xxhash64(size, F.lit(number), F.substr(line, start, length))))
    return F.array(*keys)


def lookup_keys(line: Column, edits: int) -> Column:
    """Keys of every segment of an equal or shorter line that is within ``edits`` edits.

    A segment can only have moved by the edits before it, and by the edits after
    it seen from the end, which leaves a few places each.
    """
    keys = []
    for shorter in range(edits + 1):
        size = F.length(line) - shorter
        for number in range(edits + 1):
            start, length = _segment(size, number, edits + 1)
            first, last = max(-number, shorter - (edits - number)), min(number, shorter + edits - number)
            keys += [_short(F.xxhash64(size, F.lit(number), F.substr(line, start + move, length))) for move in range(first, last + 1)]
    return F.array(*keys)


def _short(key: Column) -> Column:
    """40 bits of a key: the rare wrong match is sorted out later, and each row is shorter."""
    return F.shiftrightunsigned(key, 24)


def _letter_counts(line: Column) -> Column:
    """Counts of the groups of letters, modulo 32, five bits each."""
    # Each letter is deleted from what the ones before have left, so later steps
    # read ever less; every deletion takes one byte.
    rest, counts = F.replace(line, F.lit(" "), F.lit("")), F.lit(0).cast("long")
    for k, group in enumerate(LETTERS):
        less = reduce(lambda text, letter: F.replace(text, F.lit(letter), F.lit("")), group, rest)
        counts = counts + ((F.octet_length(rest) - F.octet_length(less)) % 32).cast("long") * (1 << 5 * k)
        rest = less
    return counts


def _close(edits: int) -> Column:
    """Whether the letter counts of two lines allow so few edits; an edit changes two counts by one at most."""
    changed = F.lit(0)
    for k in range(len(LETTERS)):
        step = F.pmod(F.shiftright("letters", 5 * k) - F.shiftright("its_letters", 5 * k), F.lit(32))
        changed = changed + F.least(step, 32 - step)
    return changed <= 2 * edits


def _near_lines(lines: DataFrame, first: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """(a, b): keys of different lines within ``edits`` edits, each pair once."""
    # Of the commonest lines only the first copy is looked up.  At most
    # COMMON_LINES lines can be this common, whatever the number of lines.
    total = first.agg(F.sum("n")).first()[0] or 0
    common = first.filter(F.col("n") > total / COMMON_LINES).select("key", "first")
    once = lines.join(F.broadcast(common), "key", "left").filter("first is null or first = struct(doc_id, at)")
    long = once.filter(F.length("line") >= min_chars).select("key", "line")

    # Written once, as both sides of the join read it.
    marked = materialize(
        long.select(
            "key",
            segment_keys(F.col("line"), edits).alias("own"),
            F.array_distinct(lookup_keys(F.col("line"), edits)).alias("sought"),
            _letter_counts(F.col("line")).alias("letters"),
        ),
        "line-keys",
    )

    def dealt(keys: str) -> DataFrame:
        """A row for each segment key, dealt out by it as the join needs them, and without the copies that are left."""
        return marked.select(F.explode(keys).alias("segment"), "key", "letters").repartition("segment").distinct()

    index = dealt("own")
    lookup = dealt("sought").select("segment", F.col("key").alias("other"), F.col("letters").alias("its_letters"))
    found = index.join(lookup, (index.segment == lookup.segment) & (F.col("key") != F.col("other")) & _close(edits))
    pairs = materialize(found.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if wanted.count() <= BROADCAST_KEYS:  # so the texts of all other lines needn't be shuffled
        wanted = F.broadcast(wanted)
    texts = materialize(long.select("key", "line").join(wanted, "key", "left_semi").dropDuplicates(["key"]), "line-texts")
    left = texts.select(F.col("key").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("key").alias("b"), F.col("line").alias("line_b"))
    return pairs.join(left, "a").join(right, "b").filter(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b")


def _main_origin(gone: Column) -> Column:
    """The only document that can have over half of the characters of these lines, by a majority vote."""

    def vote(a: Column, x: Column) -> Column:
        lead = F.when(a["origin"] == x["origin"], a["lead"] + x["chars"]).otherwise(a["lead"] - x["chars"])
        return let(lead, lambda n: F.struct(F.when(n < 0, x["origin"]).otherwise(a["origin"]).alias("origin"), F.abs(n).alias("lead")))

    start = F.struct(F.lit(None).cast("long").alias("origin"), F.lit(0).cast("long").alias("lead"))
    return F.aggregate(gone, start, vote, lambda a: a["origin"])


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two texts have ``percent`` per cent of their five-word shingles in common."""

    def shingles(text: Column) -> Column:
        starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1)))
        return let(words(lower_ascii(text)), lambda w: F.array_distinct(F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, 5)))))

    def compare(x: Column) -> Column:
        return let(F.size(F.array_intersect(x["a"], x["b"])), lambda n: 100 * n >= percent * (F.size(x["a"]) + F.size(x["b"]) - n))

    return F.when(a == b, True).otherwise(let(F.struct(shingles(a).alias("a"), shingles(b).alias("b")), compare))


def _spare_copies(docs: DataFrame, by_doc: DataFrame, copy_share: float, percent: int) -> DataFrame:
    """``by_doc`` with the lines that a near-duplicate has from its original taken off its removed ones."""
    shared = F.aggregate(
        F.filter("gone", lambda x: x["origin"] == F.col("original")), F.lit(0).cast("long"), lambda total, x: total + x["chars"]
    )
    guessed = by_doc.withColumn("original", _main_origin(F.col("gone"))).withColumn("shared", shared)
    likely = (F.col("original") != F.col("doc_id")) & (F.col("shared") > copy_share * F.col("chars"))
    marked = materialize(guessed.withColumn("original", F.when(likely, F.col("original"))), "line-origins")
    others = F.filter("gone", lambda x: x["origin"] != F.col("original"))
    copies = marked.filter("original is not null").withColumn("removed", F.transform(others, lambda x: x["at"]))
    # An original is no copy itself, so its text is final here.
    originals = marked.filter("original is null").join(copies.select(F.col("original").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def texts(rows: DataFrame) -> DataFrame:
        some = docs.select(F.col("doc_id").cast("long"), "text").join(rows.select("doc_id"), "doc_id", "left_semi")
        return without_lines(some, rows).join(rows.drop("text"), "doc_id")

    first = texts(originals).select(F.col("doc_id").alias("original"), F.col("text").alias("its_text"), F.col("chars").alias("its_chars"))
    pairs = texts(copies).join(first, "original").filter(F.col("shared") > copy_share * F.col("its_chars"))
    spared = pairs.filter(_similar(F.col("text"), F.col("its_text"), percent)).select("doc_id", F.col("removed").alias("fewer"))
    return marked.join(spared, "doc_id", "left").withColumn("removed", F.coalesce("fewer", "removed"))


def repeated_lines(
    docs: DataFrame, edits: int = 2, min_chars: int = 20, copy_share: float = 1.0, copy_percent: int = 85
) -> DataFrame:
    """Documents with their lines that repeat an earlier one.

    ``docs`` has a unique long doc_id and text; other columns are ignored.  A
    line repeats if an earlier one (smaller doc_id, or above it in the same
    document) is equal, or first appears earlier and is within ``edits`` edits;
    lines under ``min_chars`` characters must be equal.  Blank lines never
    count.  Returns doc_id, n_lines (with a word), n_removed and removed (line
    numbers from 0).

    With a ``copy_share`` from 0.5 to under 1, a near-duplicate keeps the lines
    that it has from its original, so that it can still be told as one.  That is
    an earlier document which over this share of the characters of both come
    from, if what is left of the two has ``copy_percent`` per cent of its
    five-word shingles in common.  Null and empty texts have no lines.
    """
    lines = (
        docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(whole(), "\n")).alias("at", "line"))
        .filter(F.btrim("line", F.lit(SPACE)) != "")
        .withColumn("key", F.xxhash64("line"))
    )
    places = materialize(lines.select("key", "doc_id", "at", F.length("line").alias("chars")), "line-places")
    first = places.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    near = _near_lines(lines, first, edits, min_chars)
    begun = first.select("key", "first")
    late = (
        near.join(begun.select(F.col("key").alias("a"), F.col("first").alias("first_a")), "a")
        .join(begun.select(F.col("key").alias("b"), F.col("first").alias("first_b")), "b")
        .select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("key"), F.least("first_a", "first_b").alias("earlier"))
        .groupBy("key")
        .agg(F.min("earlier").alias("earlier"))
    )
    known = first.join(late, "key", "left").filter("n > 1 or earlier is not null")
    gone = F.coalesce(F.col("earlier").isNotNull() | (F.struct("doc_id", "at") != F.col("first")), F.lit(False))
    line = F.struct("at", F.coalesce("earlier", "first")["doc_id"].alias("origin"), "chars")
    by_doc = (
        places.join(known, "key", "left")
        .withColumn("gone", gone)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("chars").alias("chars"),
            F.sort_array(F.collect_list(F.when(F.col("gone"), line))).alias("gone"),
        )
        .withColumn("removed", F.transform("gone", lambda x: x["at"]))
    )
    if copy_share < 1:
        by_doc = _spare_copies(docs, by_doc, copy_share, copy_percent)
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(by_doc, "doc_id", "left")
        .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), removed.alias("removed"))
        .select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")
    )


def without_lines(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with the lines in ``marks`` (doc_id, removed) taken out of text; all other columns stay."""
    left = let(
        F.split(whole(), "\n"),
        lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_removed")), lambda i: F.get(x, i)),
    )
    text = F.when(F.size("_removed") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    marks = marks.select(F.col("doc_id").alias("_doc"), F.col("removed").alias("_removed"))
    return docs.join(marks, F.col("doc_id") == F.col("_doc"), "left").withColumn("text", text).drop("_doc", "_removed")
