"""Benchmark passages in a corpus, verbatim or paraphrased, by latent semantic search.

1. Documents are read as overlapping passages, weighted by TF-IDF over the
   benchmark's own vocabulary.  A randomised SVD finds the main directions of
   that passage matrix: every task multiplies its passages by a random matrix
   and back, and the sums of all tasks give the range.
2. In that latent space, each passage is compared with every benchmark item by
   cosine.
   Short items have too few words for that; they are looked up by their rarest
   words, of which every copy must hold one.
3. Candidates that share enough words with the item are read word by word.  An
   item leaked if a document holds most of it as a common subsequence, or a good
   part of it and the answer, its last words, in one piece.

Benchmark items are handled in blocks of bounded size; no document row leaves
its task before it is found to hold an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import Words, find_words, slices

BLOCK_ITEMS = 1000
PASSAGE_WORDS = 40
STEP_WORDS = 20
DIRECTIONS = 96
# Words in more than this share of documents say nothing about a passage.
COMMON_SHARE = 0.05
MIN_COSINE = 0.4
ANSWER_WORDS = 5
# Items of up to so many words are looked up by their rarest words too.
SHORT_WORDS = 20
# Candidates that are compared at once.
CANDIDATES = 50_000
# Part of an item's less common words that must be found, as common words fall in order by chance.
MIN_TELLING = 0.5
# Rows of the term matrix that are summed up together.
TERM_ROWS = 1024
# Groups in which the sums of all tasks are added up first.
SUM_GROUPS = 64


@dataclass
class Item:
    """A benchmark text: its words as hashes, and for each word the places it stands at, as bits."""

    item_id: int
    words: list[int]
    places: dict[int, int]
    telling: Item | None = None  # the same text without common words

    @staticmethod
    def of(item_id: int, words: list[int], telling: Item | None = None) -> Item:
        places: dict[int, int] = {}
        for k, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << k
        return Item(item_id, words, places, telling)


def common_subsequence(item: Item, words: list[int]) -> int:
    """Length of the longest common subsequence, with a whole column of the table in each step."""
    full = (1 << len(item.words)) - 1
    row = full
    for word in words:
        match = row & item.places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item.words) - row.bit_count()


def _hashes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = find_words(texts, lower=True)
    return words, words.hashes()


def _terms(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word index, term index) of the words that are in the sorted vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    return known, at[known]


def _passages(words: Words, known: np.ndarray, terms: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, weighted sum of term vectors) of every passage that holds weighted terms.

    Words are summed up in steps that stay inside a text; a passage is two steps.
    """
    useful = weights[terms] > 0
    known, terms = known[useful], terms[useful]
    text = np.searchsorted(words.first, known, side="right") - 1
    step_at = words.first[text] + (known - words.first[text]) // STEP_WORDS * STEP_WORDS
    if not len(known):
        return known, np.zeros((0, vectors.shape[1]), dtype=np.float32)
    begin = np.flatnonzero(np.append(True, step_at[1:] != step_at[:-1]))
    sums = np.add.reduceat(vectors[terms] * weights[terms, None], begin, axis=0)
    starts, owner = step_at[begin], text[begin]
    next_to = np.flatnonzero((starts[1:] == starts[:-1] + STEP_WORDS) & (owner[1:] == owner[:-1]))
    return np.append(starts, starts[next_to]), np.concatenate([sums, sums[next_to] + sums[next_to + 1]])


def _rare_words(own: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """(term, item) pairs, sorted, for the rarest words of short items: so many that ``share`` of the item can't do without all."""
    pairs = []
    for item, words in enumerate(own):
        if len(words) <= SHORT_WORDS:
            terms = np.searchsorted(vocabulary, words)
            spare = len(words) - int(np.ceil(share * len(words)))
            pairs += [(int(t), item) for t in set(terms[np.argsort(counts[terms], kind="stable")][: spare + 1].tolist())]
    return tuple(np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T)


def _holders(known: np.ndarray, terms: np.ndarray, rare: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(word, item) for every word that is one of an item's rare words."""
    begin, end = np.searchsorted(rare[0], terms, side="left"), np.searchsorted(rare[0], terms, side="right")
    row, at = _ranges(begin, end)
    return known[row], rare[1][at]


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number) for every number from ``begin`` to ``end`` of each row."""
    sizes = end - begin
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[row]


def _shared_words(low: np.ndarray, high: np.ndarray, item: np.ndarray, known: np.ndarray, terms: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How many of the words from ``low`` to ``high`` each item holds: no common subsequence is longer."""
    row, at = _ranges(np.searchsorted(known, low), np.searchsorted(known, high))
    return np.bincount(row, held[item[row], terms[at]], minlength=len(low))


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Documents that hold each term, and documents in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in slices(batches):
            words, hashes = _hashes(batch.column("text"))
            known, terms = _terms(hashes, vocabulary)
            text = np.searchsorted(words.first, known, side="right") - 1
            own = np.unique(text * len(vocabulary) + terms)
            totals += np.bincount(own % len(vocabulary), minlength=len(vocabulary))
            n += batch.num_rows
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(totals[held], n))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()  # a row per term
    found = np.zeros(len(vocabulary), dtype=np.int64)
    total = 0
    for r in rows:
        if r["term"] < 0:
            total = r["n"]
        else:
            found[r["term"]] = r["n"]
    return found, total


def _range_of_passages(docs: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Orthonormal directions (terms x directions) that span most of the passage matrix.

    ``own`` has the benchmark items as rows of the same matrix; they count as
    much as the corpus, so that their terms are spanned too.
    """
    size = min(DIRECTIONS, len(vocabulary))
    random = np.random.default_rng(0).standard_normal((len(vocabulary), size)).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(vocabulary), size))
        for batch in slices(batches):
            words, hashes = _hashes(batch.column("text"))
            known, terms = _terms(hashes, vocabulary)
            useful = weights[terms] > 0
            known, terms = known[useful], terms[useful]
            if not len(known):
                continue
            text = np.searchsorted(words.first, known, side="right") - 1
            step = words.first[text] + (known - words.first[text]) // PASSAGE_WORDS * PASSAGE_WORDS
            begin = np.append(True, step[1:] != step[:-1])
            sums = np.add.reduceat(random[terms] * weights[terms, None], np.flatnonzero(begin), axis=0)
            order = np.argsort(terms, kind="stable")
            back = sums[np.cumsum(begin) - 1][order] * weights[terms[order], None]
            firsts = np.flatnonzero(np.append(True, terms[order][1:] != terms[order][:-1]))
            total[terms[order][firsts]] += np.add.reduceat(back, firsts, axis=0)
        parts = range(0, len(vocabulary), TERM_ROWS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p // TERM_ROWS for p in parts], pa.int32()), pa.array([total[p : p + TERM_ROWS].tobytes() for p in parts], pa.binary())],
            ["part", "sums"],
        )

    def add_up(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, dtype=np.float64) for x in table.column("sums").to_pylist())
        return pa.table({"part": table.column("part")[:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    sums = docs.select("text").mapInArrow(multiply, schema).withColumn("task", F.spark_partition_id() % SUM_GROUPS)
    rows = sums.groupBy("part", "task").applyInArrow(add_up, schema).groupBy("part").applyInArrow(add_up, schema).collect()  # terms x directions
    found = np.zeros((len(vocabulary), size))
    for r in rows:
        found[r["part"] * TERM_ROWS : (r["part"] + 1) * TERM_ROWS] = np.frombuffer(r["sums"], dtype=np.float64).reshape(-1, size)
    items = own.T @ (own @ random)
    scale = np.linalg.norm(found) / max(np.linalg.norm(items), 1e-9)
    directions, _ = np.linalg.qr(found + max(scale, 1.0) * items)
    return directions.astype(np.float32)


def _search(docs: DataFrame, items: list[tuple[int, str]], min_share: float, answer_share: float) -> DataFrame:
    schema = "doc_id long, item_id long, share double, cosine double"
    found, hashes = _hashes(pa.array([text for _, text in items], pa.string()))
    own = [hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
    vocabulary = np.unique(hashes)
    counts, n = _document_counts(docs, vocabulary)
    weights = np.where(counts <= max(COMMON_SHARE * n, len(items) + 1), np.log((n + 1) / (counts + 1)) + 1, 0).astype(np.float32)
    matrix = np.zeros((len(items), len(vocabulary)), dtype=np.float32)
    for row, words in zip(matrix, own):
        np.add.at(row, np.searchsorted(vocabulary, words), 1)
    held = matrix > 0
    # An item of common words alone keeps their weight, or it could not be found.
    bare = (matrix * weights).sum(axis=1) == 0
    weights[(matrix[bare] > 0).any(axis=0)] = 1
    matrix *= weights
    directions = _range_of_passages(docs, vocabulary, weights, matrix)
    latent = matrix @ directions
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    texts = []
    for (item_id, _), words in zip(items, own):
        telling = words[weights[np.searchsorted(vocabulary, words)] > 0]
        texts.append(Item.of(item_id, words.tolist(), Item.of(item_id, telling.tolist())))

    def leaked(item: Item, words: list[int]) -> float:
        """Share of the item in these words, or 0 if that or the share of its telling words is too little."""
        if common_subsequence(item.telling, words) < MIN_TELLING * len(item.telling.words):
            return 0.0
        share = common_subsequence(item, words) / len(item.words)
        if share >= min_share:
            return share
        answer = item.words[-ANSWER_WORDS:]
        if share >= answer_share and any(words[k : k + len(answer)] == answer for k in range(len(words) - len(answer) + 1)):
            return share
        return 0.0

    rare = _rare_words(own, vocabulary, counts, min(min_share, answer_share))
    sizes = np.array([len(words) for words in own])
    least = np.array([[MIN_TELLING * len(t.telling.words), min(min_share, answer_share) * len(t.words)] for t in texts])

    def candidates(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(passage start, item, cosine, first word, last word) of pairs that may be a leak."""
        known, terms = _terms(hashes, vocabulary)
        starts, sums = _passages(words, known, terms, weights, directions)
        norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        useful = weights[terms] > 0
        telling = known[useful], terms[useful]

        def likely(at: np.ndarray, item: np.ndarray, cosine: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
            for begin in range(0, len(at), CANDIDATES):
                pairs = [x[begin : begin + CANDIDATES] for x in (at, item, cosine)]
                text = np.searchsorted(words.first, pairs[0], side="right") - 1
                low = np.maximum(words.first[text], pairs[0] - sizes[pairs[1]])
                high = np.minimum(words.first[text + 1], pairs[0] + PASSAGE_WORDS + sizes[pairs[1]])
                pairs += [low, high]
                for places, part in ((telling, 0), ((known, terms), 1)):
                    enough = _shared_words(pairs[3], pairs[4], pairs[1], *places, held) >= least[pairs[1], part]
                    pairs = [x[enough] for x in pairs]
                yield tuple(pairs)

        for begin in range(0, len(starts), 20_000):
            part = slice(begin, begin + 20_000)
            cosines = sums[part] @ latent.T / norms[part]
            at, item = np.nonzero(cosines >= MIN_COSINE)
            yield from likely(starts[part][at], item, cosines[at, item])
        at, item = _holders(known, terms, rare)
        yield from likely(at, item, np.zeros(len(at)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, hashes = _hashes(batch.column("text"))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for pairs in candidates(words, hashes):
                for at, i, cosine, low, high in zip(*(x.tolist() for x in pairs)):
                    text = int(np.searchsorted(words.first, at, side="right")) - 1
                    if best.get((text, i), (0.0, 0.0))[0] == 1:
                        continue
                    if share := leaked(texts[i], hashes[low:high].tolist()):
                        best[text, i] = max(best.get((text, i), (0.0, 0.0)), (share, cosine))
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[t].as_py() for t, _ in best], pa.int64()),
                    pa.array([texts[i].item_id for _, i in best], pa.int64()),
                    pa.array([s for s, _ in best.values()], pa.float64()),
                    pa.array([c for _, c in best.values()], pa.float64()),
                ],
                ["doc_id", "item_id", "share", "cosine"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.75, answer_share: float = 0.6) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, share, cosine).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  ``share`` is the part of the item's words that the document
    holds in order and close together; at least ``min_share``, or
    ``answer_share`` with the item's last words unbroken.  Letter case doesn't
    count.  Null and empty texts hold nothing, and items without words are
    found nowhere.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):  # hashing makes blocks about equal
        part = [(r["item_id"], r["text"]) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        if part:
            hits = _search(docs, sorted(part, key=lambda x: (x[0] is None, x)), min_share, answer_share)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, cosine double")
    return found
