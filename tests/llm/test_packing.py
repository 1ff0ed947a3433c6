"""Packed sequences hold every token once, and ids equal those of the tokenizers library."""

import os
import random
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from auditlens.llm.packing import best_fit, evolve, pack_documents

SCHEMA = "doc_id long, text string, offset string"


def test_every_token_is_packed_once(spark):
    pick = random.Random(6)
    folder = os.environ["TOKENIZER_DIR"]
    parts = ["the", " the", " ", "  ", "\n", "\n ", " 12é", "don't", " x'll", " ", "  a", "😀", "<|endoftext|>", " <|endoftext|> ", "\t", " a\n\n b"]
    rows = [(-2, None, "x"), (-1, "", "x"), (0, "word " * 5000, "x"), (1, "a" * 3000, "x")]
    rows += [(2 + k, "".join(pick.choice(parts) for _ in range(pick.randrange(400))), "x") for k in range(200)]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), os.path.join(folder, "byte_bpe_50k.json"), capacity=512).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        docs[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
    for i, own in ids.items():
        found = sorted(docs[i])
        assert [p for p, _, _ in found] == list(range(-(-len(own) // 512)))
        assert [s for _, s, _ in found] == [sum(x[2] for x in found[:k]) for k in range(len(found))]
        assert sum(x[2] for x in found) == len(own) and all(x[2] == 512 for x in found[1:])
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(x[1] for x in held[:k]) for k in range(len(held))] and sum(x[1] for x in held) <= 512
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 512) + 1


def test_evolution_never_loses_to_best_fit():
    pick = random.Random(7)
    for seed in range(5):
        lengths = [pick.randrange(200, 700) for _ in range(200)]
        plain = best_fit(lengths, sorted(range(200), key=lambda i: -lengths[i]), [], 1000)
        found = evolve(lengths, 1000, seed, [])
        assert sorted(i for held in found for i in held) == list(range(200))
        assert all(sum(lengths[i] for i in held) <= 1000 for held in found) and len(found) <= len(plain)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).collect() == []
