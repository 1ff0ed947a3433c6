"""Remove word passages that appeared earlier in the corpus, by level-wise doubling.

A passage of 20 words can only repeat if its parts repeat.  So short windows
are looked up first, and only what repeats at one length is extended to twice
that length: 10 words, then 20.  Below the full length it is enough to look
up one window in each passage, as long as equal passages pick the same one;
each passage picks its window with the smallest hash.  That loses no repeat and
sends about one word in six to the first level, and less to the later ones.

Occurrences inside one batch are compared before the shuffle, so a passage that
a third of all documents share sends a row per batch, not one per document.  At
the full length the passages that picked the same window travel together, dealt
out by that window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.words import Words, find_words, slices, window_hashes
from auditlens.session import materialize

PASSAGE_WORDS = 20
FIRST_WORDS = 10

_FOUND = "doc_id long, at int, key long, again boolean, repeated boolean"
_PASSAGES = "doc_id long, window long, at array<int>, keys array<long>"


def _window_starts(words: Words, size: int) -> np.ndarray:
    """Whether a window of ``size`` words starting at each word stays inside its text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(last)) + size <= last


def _picked(hashes: np.ndarray, passages: np.ndarray, size: int, length: int) -> np.ndarray:
    """For every passage start, the word where its smallest window of ``size`` words starts (the first of equals)."""
    span = length - size + 1
    windows = window_hashes(hashes, size)
    if not len(passages):
        return passages
    best = windows[passages]
    at = passages.copy()
    for k in range(1, span):
        other = windows[passages + k]
        less = other < best
        best = np.where(less, other, best)
        at = np.where(less, passages + k, at)
    return at


def _alive(words: Words, hashes: np.ndarray, marks: list, sizes: list[int], length: int) -> np.ndarray:
    """Passage starts whose picked windows were found repeated at every level so far."""
    passages = np.flatnonzero(_window_starts(words, length))
    for size, found in zip(sizes, marks):
        repeated = np.zeros(len(words.starts) + 1, dtype=bool)
        repeated[found] = True
        passages = passages[repeated[_picked(hashes, passages, size, length)]]
    return passages


def _positions(column: pa.Array, words: Words) -> np.ndarray:
    """Word indexes in the batch from a list column of word indexes in each text."""
    counts = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], counts)


def _again(docs: np.ndarray, place: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows ordered by key, document and place, and which of them repeat the key of the one before."""
    order = np.lexsort((place, docs, keys))
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = keys[order][1:] == keys[order][:-1]
    return order, again


def _occurrences(done: list[int], size: int, length: int):
    """Windows of ``size`` words to look up, given what the levels in ``done`` found.

    In one batch only the first occurrence of a window is sent to be compared
    with other batches.  The later ones (``again``) are repeats for sure, and so
    is the first then (``repeated``).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            marks = [_positions(batch.column(f"at_{k}"), words) for k in done]
            at = np.unique(_picked(hashes, _alive(words, hashes, marks, done, length), size, length))
            text = np.searchsorted(words.first, at, side="right") - 1
            keys, docs, place = window_hashes(hashes, size)[at], batch.column("doc_id").to_numpy()[text], at - words.first[text]
            order, again = _again(docs, place, keys)
            repeated = again.copy()
            repeated[:-1] |= again[1:]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[order], pa.int64()),
                    pa.array(place[order].astype(np.int32)),
                    pa.array(keys[order].view(np.int64)),
                    pa.array(again),
                    pa.array(repeated),
                ],
                ["doc_id", "at", "key", "again", "repeated"],
            )

    return find


def _passages(done: list[int], length: int):
    """Passages to look up: those of a document that picked the same window share a row.

    A row without keys lists the passages of a document that repeat one of the
    same batch for sure.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = done[-1] if done else length
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            hashes, ids = words.hashes(), batch.column("doc_id").to_numpy()
            at = _alive(words, hashes, [_positions(batch.column(f"at_{k}"), words) for k in done], done, length)
            text = np.searchsorted(words.first, at, side="right") - 1
            keys, place = window_hashes(hashes, length)[at], (at - words.first[text]).astype(np.int32)
            order, again = _again(ids[text], place, keys)
            sure = np.zeros(len(at), dtype=bool)
            sure[order] = again
            windows = _picked(hashes, at[~sure], size, length)
            for own, group, keyed in ((~sure, windows, True), (sure, text[sure], False)):
                begin = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else group
                ends = np.append(begin, len(group)).astype(np.int32)
                docs = ids[text[own][begin]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(window_hashes(hashes, size)[group[begin]].view(np.int64) if keyed else docs, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(place[own], pa.int32())),
                        pa.ListArray.from_arrays(ends if keyed else np.zeros_like(ends), pa.array(keys[own].view(np.int64) if keyed else [], pa.int64())),
                    ],
                    ["doc_id", "window", "at", "keys"],
                )

    return find


def _repeats(found: DataFrame) -> DataFrame:
    """Word positions per document whose window occurs elsewhere too.

    Sure repeats need no comparison: they get a group of their own each, which
    spreads a common window over all tasks.
    """
    alone = F.when(F.col("again"), F.xxhash64("doc_id", "at")).otherwise(F.lit(0))
    group = Window.partitionBy("key", "alone").orderBy("doc_id", "at")
    more = (F.row_number().over(group) > 1) | F.lead("doc_id").over(group).isNotNull()
    marked = found.withColumn("alone", alone).withColumn("more", more).filter("repeated or more")
    return marked.groupBy("doc_id").agg(F.collect_list("at").alias("at"))


def _earlier(found: DataFrame) -> DataFrame:
    """Word positions per document whose passage also starts earlier."""
    each = found.repartition("window").select("doc_id", "window", F.inline(F.arrays_zip("at", "keys")))
    rank = F.row_number().over(Window.partitionBy("window", "keys").orderBy("doc_id", "at"))
    marked = each.withColumn("rank", rank).filter("rank > 1 or keys is null")
    return marked.groupBy("doc_id").agg(F.collect_list("at").alias("at"))


def _kept(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            cover = np.zeros(len(words.starts) + length + 1, dtype=np.int64)
            found = _positions(batch.column("at"), words)
            np.add.at(cover, found, 1)
            np.add.at(cover, found + length, -1)
            gone = np.cumsum(cover)[: len(words.starts)] > 0
            totals = np.append(0, np.cumsum(gone))
            removed = totals[words.first[1:]] - totals[words.first[:-1]]
            texts = []
            for i, text in enumerate(batch.column("text").fill_null("").cast(pa.binary()).to_pylist()):
                parts = text.split()  # bytes split at the same six characters
                if removed[i]:
                    out = gone[words.first[i] : words.first[i + 1]].tolist()
                    parts = [w for w, drop in zip(parts, out) if not drop]
                texts.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return keep


def repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """What is left of every document without passages that started earlier.

    ``docs`` has a unique long doc_id and text; other columns are ignored.  A
    word goes if any window of ``length`` words over it also starts earlier: in
    a document with a smaller doc_id, or earlier in the same one.  Returns
    doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by one
    space).  Null and empty texts have no words; texts shorter than a window
    stay whole.  ``length`` is ``first`` times a power of two.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    alive, done, size = texts, [], first
    known = None
    while size < length:
        found = _repeats(alive.mapInArrow(_occurrences(done, size, length), _FOUND))
        marks = materialize(found.withColumnRenamed("at", f"at_{size}"), f"repeats-{size}")
        known = marks if known is None else known.join(marks, "doc_id")
        alive = texts.join(known, "doc_id")
        done, size = [*done, size], size * 2
    # Both joins below are one job, so Spark deals out the texts by doc_id once.
    found = _earlier(alive.mapInArrow(_passages(done, length), _PASSAGES))
    empty = F.array().cast("array<int>")
    return (
        texts.join(found, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("at", empty).alias("at"))
        .mapInArrow(_kept(length), "doc_id long, n_words long, n_removed long, kept_sha256 string")
    )
