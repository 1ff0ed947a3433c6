"""Packing documents into token sequences with a grouping genetic algorithm.

Documents are tokenized once, in whole; only longer ones are cut.  The pieces
are dealt into shards of bounded size.  Each shard evolves on several islands:
a child takes over whole well-filled sequences of one parent, drops the
sequences of the other that hold the same pieces, and puts the displaced ones
back by best fit.  The best packings of all islands then migrate to one that
goes on from them.
"""

from __future__ import annotations

import json
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import slices
from auditlens.session import materialize

SHARD_PIECES = 4096
ISLANDS = 2
POPULATION = 4
GENERATIONS = 12
# Known words of a worker; beyond this many the table starts anew.
WORD_TABLE = 400_000

# How the vocabulary splits texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that stand for themselves in a vocabulary file; the others follow from code point 256 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TokenIds(dict):
    """Token ids of whole texts as little-endian 32-bit numbers.

    ``added`` are strings with an id of their own, wherever they stand.  Apart
    from them the vocabulary always splits before a blank that a visible
    character follows, so the parts between such blanks are looked up on their own.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        super().__init__()
        self.added = added
        self.coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise KeyError(part)
        if len(self) >= WORD_TABLE:
            self.clear()
        self[part] = ids = self.encode(" " + part)
        return ids

    def of(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.coder.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        first, *parts = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, parts))
        except KeyError:  # several blanks in a row
            return self.encode(text)


@lru_cache(maxsize=1)
def load_ids(name: str) -> TokenIds:
    """The tokenizer of a vocabulary file that Spark has sent to this worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        vocabulary = json.load(file)
    letters = [*VISIBLE, *(b for b in range(256) if b not in VISIBLE)]
    byte_of = {chr(b if k < len(VISIBLE) else 256 + k - len(VISIBLE)): b for k, b in enumerate(letters)}
    added = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in added}
    return TokenIds(ranks, added)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (doc_id, piece, start, length, ids_crc32).

    Token id 0 ends every document.  A longer document is cut into full pieces
    after a first one that may be shorter.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_ids(name)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist()):
                ids = tokenizer.of(text) + bytes(4)
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    end = start + ((total - start - 1) % capacity + 1)
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, piece = end, piece + 1
            doc_id, piece, start, length, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add each item to the fullest bin that has room for it, or to a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for number, held in enumerate(bins):
        room = capacity - sum(lengths[i] for i in held)
        by_room[room].append(number)
        rooms |= 1 << room
    for item in items:
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


def _fitness(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer bins are better; then the more unevenly filled ones, as they leave more room together."""
    return len(bins), -sum(sum(lengths[i] for i in held) ** 2 for held in bins)


def crossover(lengths: list[int], ours: list[list[int]], theirs: list[list[int]], capacity: int, pick: random.Random) -> list[list[int]]:
    """``ours`` with some of the fullest bins of ``theirs`` in place of the bins that hold the same items."""
    full = sorted(theirs, key=lambda held: -sum(lengths[i] for i in held))[: max(1, len(theirs) // 2)]
    taken = [list(held) for held in full if pick.random() < 0.5] or [list(full[0])]
    moved = {i for held in taken for i in held}
    kept, displaced = [], []
    for held in ours:
        if moved.isdisjoint(held):
            kept.append(list(held))
        else:
            displaced += [i for i in held if i not in moved]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, taken + kept, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[list[list[int]]]) -> list[list[int]]:
    """The best packing found from the elites, a plain best fit and noisy ones."""
    pick = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    people = list(elites)
    while len(people) < POPULATION:
        noise = 0.0 if not people else 0.2
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + noise * pick.random()))
        people.append(best_fit(lengths, order, [], capacity))
        if len(people[-1]) == least:
            return people[-1]
    people.sort(key=lambda p: _fitness(lengths, p))
    for _ in range(GENERATIONS):
        if len(people[0]) == least:
            break
        a, b = pick.sample(people, 2)
        people.append(crossover(lengths, a, b, capacity, pick))
        people.sort(key=lambda p: _fitness(lengths, p))
        people.pop()
    return people[0]


def _island(capacity: int, last: bool):
    """A function over the pieces of one shard: their packing on one island, or on the last with all elites."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("island", "ascending")])
        island = table.column("island").to_numpy()
        shard = table.column("shard")[0].as_py()
        islands = np.unique(island)
        own = table.filter(pa.array(island == islands[0]))
        lengths = own.column("length").to_pylist()
        elites = []
        if last:
            for i in islands:
                groups: dict[int, list[int]] = {}
                for item, number in enumerate(table.filter(pa.array(island == i)).column("bin").to_pylist()):
                    groups.setdefault(number, []).append(item)
                elites.append(list(groups.values()))
        bins = evolve(lengths, capacity, hash((shard, int(islands[0]), last)), elites)
        number, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        for n, held in enumerate(bins):
            at = 0
            for i in held:
                number[i], offset[i] = n, at
                at += lengths[i]
        return own.drop_columns(["bin", "offset"]).append_column("bin", pa.array(number)).append_column("offset", pa.array(offset))

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """All documents packed into few sequences of at most ``capacity`` tokens.

    ``docs`` has a unique long doc_id and text; other columns are ignored.  Null
    and empty texts are one token, the id 0 that ends every document.  Returns a
    row per piece: doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset in the sequence.
    ``vocabulary`` is the path of a byte-level tokenizer's JSON file; strings that
    it lists as added tokens count as such in texts too.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity), "token-pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.select(
        "*",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard"),
        F.explode(F.array(*(F.lit(i) for i in range(ISLANDS)))).alias("island"),
        F.lit(0).cast("long").alias("bin"),
        F.lit(0).cast("long").alias("offset"),
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, shard long, island int, bin long, offset long"
    elites = dealt.groupBy("shard", "island").applyInArrow(_island(capacity, last=False), schema)
    packed = elites.groupBy("shard").applyInArrow(_island(capacity, last=True), schema)
    sequence = (F.col("shard") * (1 << 32) + F.col("bin")).alias("sequence_id")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, "offset")
