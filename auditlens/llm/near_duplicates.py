"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

1. Every document becomes its set of hashed five-word shingles and a sketch of
   100 coordinates.  A sketching round throws every shingle into one coordinate
   and keeps the smallest; rounds go on until each coordinate is filled, so long
   texts need one round and short ones still get a full sketch.
2. Equal sets are one class from here on, however many copies there are.
3. Documents that agree on five coordinates of a band are candidates.  Their
   groups are found from one link per band and document, not from all pairs.
4. Inside a group the sizes of all intersections come from products of the
   shingle incidence matrix; only one link per connected document leaves the
   task.  Large groups are cut into blocks, and every pair of blocks is a task.

At a similarity of 0.85 a pair shares no band with probability 8e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.components import connected_components
from auditlens.llm.words import find_words, mix, slices, window_hashes
from auditlens.session import materialize

SHINGLE_WORDS = 5
BANDS = 20
BAND_ROWS = 5
# Shingles and documents of one block; a verification task holds two blocks at most,
# and a matrix with a row and a column for each of their documents.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 2_000

_SEED = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text (A-Z lower-cased).

    A text of fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    words = find_words(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(windows[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else hashes[:0])
    return sets


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fill ``size`` coordinates from a non-empty set of hashes, round by round."""
    edges = _edges(size)
    out = np.zeros(size, dtype=np.uint64)
    empty = np.ones(size, dtype=bool)
    for turn in range(2 * size):
        thrown = shingles if turn == 0 else mix(shingles + np.uint64(turn * int(_SEED) % (1 << 64)))
        if turn < size:
            thrown = np.sort(thrown) if turn else thrown
            at = np.searchsorted(thrown, edges)
            ends = np.append(at[1:], len(thrown))
            new = empty & (at < ends)
            out[new] = thrown[at[new]] + np.uint64(turn)
            empty &= ~new
        elif empty[turn - size]:  # the last rounds each serve one coordinate, so none stays empty
            out[turn - size] = thrown.min()
            empty[turn - size] = False
        if not empty.any():
            break
    return out


@lru_cache(maxsize=4)
def _edges(size: int) -> np.ndarray:
    """Smallest hash of each coordinate, when the hash range is cut into ``size`` equal parts."""
    return np.array([k * (1 << 64) // size for k in range(size)], dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, marks, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            marks.append(int(mix(shingles + _SEED).sum().astype(np.int64)) if len(shingles) else 0)
            if len(shingles):
                keys = band_keys(sketch(shingles, BANDS * BAND_ROWS))
                bands.append(keys.astype(np.int64))
            else:
                bands.append(np.zeros(0, dtype=np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "bands"],
        )


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band of ``BAND_ROWS`` coordinates; equal coordinates of different bands give different keys."""
    rows = coordinates.reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * _SEED + rows[:, k])
    return keys


def _verified_links(percent: int):
    """A function over one pair of blocks: links of each connected document to the smallest of its component."""

    def verify(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        order = np.argsort(docs, kind="stable")
        table, docs = table.take(pa.array(order)), docs[order]
        sets = [s for part in slices(table.combine_chunks().to_batches()) for s in shingle_sets(part.column("text"))]
        linked = _links_within(sets, percent)
        seen = np.zeros(len(docs), dtype=bool)
        low = np.arange(len(docs))
        for seed in range(len(docs)):  # ascending ids, so the seed is the smallest of its component
            if seen[seed]:
                continue
            front = np.array([seed])
            seen[seed] = True
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
                seen[front] = True
                low[front] = seed
        moved = low != np.arange(len(docs))
        return pa.table({"u": pa.array(docs[moved], pa.int64()), "v": pa.array(docs[low[moved]], pa.int64())})

    return verify


def _links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets reach the similarity: 100 * intersection >= percent * union, exactly."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.append(0, column[1:] != column[:-1])) if len(column) else column
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(64, 4_000_000 // len(sets))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), min(width, int(column[b - 1]) - begin + 1)), dtype=np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _block_pairs(members: DataFrame) -> DataFrame:
    """(doc_id, component, left, right): the pairs of blocks that each of the members (node, n_shingles, component) is compared in."""
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks")
    )
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.select(
        F.col("node").alias("doc_id"), "component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    return placed.select("doc_id", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of near-duplicate documents for every document.

    ``docs`` has a unique long doc_id and text; other columns are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links of at least ``percent`` per cent Jaccard similarity, itself included)
    and kept (whether the document is that one).  Null and empty texts have no
    shingles and link with nothing.
    """
    signatures = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_hash long, bands array<long>"
        ),
        "signatures",
    )
    some = signatures.filter("n_shingles > 0")
    classes = materialize(
        some.groupBy("set_hash", "n_shingles").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id")), "classes"
    )
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    candidates = connected_components(
        banded.join(hubs, "band").filter("doc_id <> hub").select(F.col("doc_id").alias("u"), F.col("hub").alias("v"))
    )
    members = classes.select(F.col("doc_id").alias("node"), "n_shingles").join(candidates, "node")
    links = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(_block_pairs(members), "doc_id")
        .groupBy("component", "left", "right")
        .applyInArrow(_verified_links(percent), "u long, v long")
    )
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    merged = classes.join(found, "doc_id").select("set_hash", "n_shingles", "component")
    copies = classes.select("set_hash", "n_shingles", F.col("doc_id").alias("first")).join(merged, ["set_hash", "n_shingles"], "left")
    component = F.coalesce("component", "first", "doc_id")
    return signatures.join(copies, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
