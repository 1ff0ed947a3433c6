"""Words that differ from a far more frequent one by a single letter.

A word is a point whose coordinates are its letter counts.  One edit moves it
by at most one letter more and one letter fewer, so the words near it lie in few
boxes of a k-d tree, of its own length and the two next to it.  Trees over a
sample of the words, one for each length, deal all words out to cells; a word
also goes to every other cell that one edit can reach.  Each cell is searched
on its own with a finer tree, and what is found there is checked letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import lower_ascii, whole
from auditlens.session import materialize

# Letters of words: A-Z, a-z and the Latin letters with accents.
LETTERS = r"a-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form must be this many times as frequent as its variant.
FORM_RATIO = 5
# Words that the trees are fitted on, about this many at most; every word is dealt out and searched.
SAMPLE_WORDS = 100_000
CELL_WORDS = 4096
LEAF_WORDS = 32
# Queries that are compared with a leaf at once.
QUERY_ROWS = 20_000
# Coordinates of a point.  Letters with equal remainders share one, which only brings points closer.
COORDINATES = 32

# A leaf is its number; a node sends points with at most so many of a letter to the left.
Tree = int | tuple[int, int, "Tree", "Tree"]


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word) of every run of at least ``min_letters`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(whole()), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def code_points(words: list[str]) -> np.ndarray:
    """A row of code points for every word, filled up with zeros."""
    table = np.array(words, dtype=np.str_)
    return table.view(np.uint32).reshape(len(words), -1) if table.itemsize else np.zeros((len(words), 0), np.uint32)


def letter_counts(points: np.ndarray) -> np.ndarray:
    row, column = np.nonzero(points)
    at = row * COORDINATES + points[row, column] % COORDINATES
    return np.bincount(at, minlength=len(points) * COORDINATES).reshape(-1, COORDINATES).astype(np.int16)


def build_tree(counts: np.ndarray, size: int, first: int = 0) -> tuple[Tree, int]:
    """A tree whose leaves hold about ``size`` points, numbered from ``first``, and the next free number."""
    if len(counts) > size:
        shares = np.stack([(counts <= most).mean(axis=0) for most in range(max(1, int(counts.max())))])
        most, letter = map(int, np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape))
        if 0 < shares[most, letter] < 1:
            below = counts[:, letter] <= most
            left, first = build_tree(counts[below], size, first)
            right, first = build_tree(counts[~below], size, first)
            return (letter, most, left, right), first
    return first, first + 1


def leaves_near(tree: Tree, counts: np.ndarray, gain: bool, lose: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows of ``counts``) for all leaves whose box a point reaches by gaining or losing one letter, or staying."""
    every = np.arange(len(counts))
    stack = [(tree, every, np.full(len(every), gain), np.full(len(every), lose))]
    while stack:
        node, at, more, fewer = stack.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at
            continue
        letter, most, left, right = node
        own = counts[at, letter]
        below = own <= most
        to_left = below | (fewer & (own == most + 1))
        to_right = ~below | (more & (own == most))
        stack.append((left, at[to_left], more[to_left], (fewer & below)[to_left]))
        stack.append((right, at[to_right], (more & ~below)[to_right], fewer[to_right]))


def one_edit(queries: np.ndarray, n_query: int, members: np.ndarray, n_member: int) -> np.ndarray:
    """Whether each query differs from each member by exactly one edit; all of one kind have the same length."""
    if n_query == n_member:
        different = np.zeros((len(queries), len(members)), dtype=np.int16)
        for k in range(n_query):
            different += queries[:, k, None] != members[None, :, k]
        return different == 1
    shorter = min(n_query, n_member)
    matched = np.zeros((len(queries), len(members)), dtype=np.int16)
    for of_query, of_member in ((range(shorter), range(shorter)), (range(n_query - 1, -1, -1), range(n_member - 1, -1, -1))):
        same = np.ones(matched.shape, dtype=bool)
        for i, j in zip(of_query, of_member):
            same &= queries[:, i, None] == members[None, :, j]
            matched += same
    return matched >= shorter


def _deal(trees: dict[int, Tree]):
    """Rows that send each word to its own cell (``own``) and to all others that one edit can reach."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = code_points(batch.column("word").to_pylist())
            counts, lengths = letter_counts(points), (points > 0).sum(axis=1)
            for n in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == n)
                home = np.zeros(len(rows), dtype=np.int64)
                for leaf, at in leaves_near(trees.get(n, 0), counts[rows], False, False):
                    home[at] = leaf
                for length in (n - 1, n, n + 1):
                    for leaf, at in leaves_near(trees.get(length, 0), counts[rows], length >= n, length <= n):
                        part = batch.take(pa.array(rows[at]))
                        own = (home[at] == leaf) & (length == n)
                        cell = [pa.array(np.full(len(at), x), pa.int32()) for x in (length, leaf)]
                        yield pa.RecordBatch.from_arrays([*cell, pa.array(own), *part.columns], ["length", "leaf", "own", "word", "n"])

    return deal


def _search(table: pa.Table) -> pa.Table:
    """For every word sent to a cell: how many of the cell's own words are near, and the most frequent of them."""
    # Of several near words the first in this order is the best.
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    points = code_points(table.column("word").to_pylist())
    counts, lengths = letter_counts(points), (points > 0).sum(axis=1)
    members = np.flatnonzero(table.column("own").to_numpy())
    length = table.column("length")[0].as_py()
    near, best = np.zeros(len(points), dtype=np.int64), np.full(len(points), len(points))
    if len(members):
        tree, _ = build_tree(counts[members], LEAF_WORDS)
        held = {leaf: members[at] for leaf, at in leaves_near(tree, counts[members], False, False)}
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            for leaf, at in leaves_near(tree, counts[rows], length >= n, length <= n):
                for begin in range(0, len(at), QUERY_ROWS):
                    asked, own = rows[at[begin : begin + QUERY_ROWS]], held[leaf]
                    query, member = np.nonzero(one_edit(points[asked], n, points[own], length))
                    np.add.at(near, asked[query], 1)
                    np.minimum.at(best, asked[query], own[member])
    found = np.flatnonzero(near)
    partner = table.take(pa.array(best[found]))
    return pa.table(
        {
            "word": table.column("word").take(pa.array(found)),
            "n_near": pa.array(near[found]),
            "partner": partner.column("word"),
            "partner_n": partner.column("n"),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, partner, partner_n): near words of each (word, n) that has any, and the most frequent, ties by code points."""
    total = words.count()
    sampled = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE_WORDS
    sample = [r["word"] for r in words.filter(sampled).select("word").collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    size = max(1, CELL_WORDS * len(sample) // max(total, 1))
    trees = {n: build_tree(letter_counts(code_points(held)), size)[0] for n, held in by_length.items()}
    dealt = words.select("word", "n").mapInArrow(_deal(trees), "length int, leaf int, own boolean, word string, n long")
    found = dealt.groupBy("length", "leaf").applyInArrow(_search, "word string, n_near long, partner string, partner_n long")
    best = F.min(F.struct((-F.col("partner_n")).alias("less"), "partner"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.partner").alias("partner"), (-F.col("b.less")).alias("partner_n")
    )


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from a word ends.

    Each step leads to a word ``FORM_RATIO`` times as frequent, so ``most``, the
    highest count, bounds the steps; each join doubles those followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = math.log(max(most, MIN_COUNT) / MIN_COUNT, FORM_RATIO) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Every frequent word with the form it is probably a misspelling of.

    ``occurrences`` has a row per occurrence of a ``word``; other columns are
    ignored.  Words count from 6 letters and 5 occurrences on.  Returns word, n,
    form (the most frequent word one edit away, ties by code points, if it is at
    least 5 times as frequent, else null), form_n, root (the form's form, and so
    on to the last; the word itself without a form) and n_near (words one edit
    away).  Nulls are no words.  An empty table gives no rows.
    """
    counted = occurrences.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_COUNT)
    words = materialize(counted, "words")
    known = words.join(near_words(words), "word", "left")
    is_form = F.col("partner_n") >= FORM_RATIO * F.col("n")
    known = materialize(
        known.select(
            "word",
            "n",
            F.when(is_form, F.col("partner")).alias("form"),
            F.when(is_form, F.col("partner_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        ),
        "near-words",
    )
    most = known.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.filter(F.col("form").isNotNull()), most)
    rooted = known.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
