"""Token counts by greedy longest match, in one pass over the bytes of each word.

The vocabulary becomes a trie.  Where a word leaves the trie, a failure link
names the state of the unread rest, and a stored count says how many tokens the
read part gave; so no piece is ever built and no byte is read twice.  Links are
resolved into a full transition table, and all words of a batch advance through
it together, one byte a step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import find_words, slices

# With fewer unfinished words than this, plain steps are faster than array steps.
FEW_WORDS = 24


class LongestMatch:
    """Counts of greedy longest-match tokens.

    Every single byte counts as a piece, so each word can be split.  A word is
    matched with a blank before it, as pieces that begin a word carry one.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][byte]
            final[node] = True
        n = len(children)
        self.after = np.zeros((n, 256), dtype=np.int32)
        self.popped = np.zeros((n, 256), dtype=np.uint8)
        self.rest = np.zeros(n, dtype=np.int32)  # tokens of what a state still holds when its word ends
        link, given = [0] * n, [0] * n
        level = [0]
        while level:  # breadth first: a failure link always leads to a shorter state, which is complete
            below = []
            for node in level:
                if node:
                    self.after[node] = self.after[link[node]]
                    self.popped[node] = self.popped[link[node]] + given[node]
                    self.rest[node] = given[node] + self.rest[link[node]]
                for byte, child in children[node].items():
                    if final[child]:
                        link[child], given[child] = 0, 1
                    else:
                        link[child] = int(self.after[link[node], byte])
                        given[child] = given[node] + int(self.popped[link[node], byte])
                    below.append(child)
                    # Set after the link was read from the failure state's own row.
                for byte, child in children[node].items():
                    self.after[node, byte] = child
                    self.popped[node, byte] = 0
            level = below

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: unfinished words stay a prefix
        begin, size = starts[order], (ends - starts)[order]
        state = np.full(len(order), self.after[0, 0x20], dtype=np.int32)
        total = np.zeros(len(order), dtype=np.int64)
        step, left = 0, len(order)
        while left >= FEW_WORDS:
            byte = data[begin[:left] + step]
            total[:left] += self.popped[state[:left], byte]
            state[:left] = self.after[state[:left], byte]
            step += 1
            left = int(np.searchsorted(-size[:left], -step, side="left"))
        for i in range(left):
            node, popped = int(state[i]), 0
            for byte in data[begin[i] + step : begin[i] + size[i]].tolist():
                popped += int(self.popped[node, byte])
                node = int(self.after[node, byte])
            state[i], total[i] = node, total[i] + popped
        out = np.empty(len(order), dtype=np.int64)
        out[order] = total + self.rest[state]
        return out


@lru_cache(maxsize=2)
def load_matcher(name: str) -> LongestMatch:
    """The matcher of a vocabulary file that Spark has sent to this worker: a piece in base64 and its id on each line."""
    with open(SparkFiles.get(name), "rb") as lines:
        return LongestMatch(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words, greedy longest-match tokens and UTF-8 bytes of every document.

    ``docs`` has doc_id and text; other columns are ignored and repeated rows
    are counted each.  ``vocabulary`` is the path of a ranks file.  Returns
    doc_id, n_words, n_tokens and n_bytes, all 0 for null and empty texts.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            sums = np.append(0, np.cumsum(load_matcher(name).count(words.data, words.starts, words.ends)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(sums[words.first[1:]] - sums[words.first[:-1]], pa.int64()),
                    batch.column("n_bytes"),
                ],
                ["doc_id", "n_words", "n_tokens", "n_bytes"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), "text", size).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_bytes long"
    )
