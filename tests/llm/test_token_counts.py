"""Automaton counts against a plain greedy search."""

import base64
import random

from auditlens.llm.token_counts import LongestMatch, token_counts

SCHEMA = "doc_id long, text string, n_bytes string"


def greedy(word, pieces):
    data, at, n = b" " + word, 0, 0
    while at < len(data):
        size = max((k for k in range(1, len(data) - at + 1) if data[at : at + k] in pieces), default=1)
        at, n = at + size, n + 1
    return n


def test_matches_greedy_search(spark, tmp_path):
    pick = random.Random(11)
    make = lambda n: "".join(pick.choice("abcé") for _ in range(n))
    pieces = {(pick.choice(["", " "]) + make(pick.randrange(1, 9))).encode() for _ in range(300)} | {b"aaaaaaaaaaaaaaaa"}
    path = tmp_path / "pieces.ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(sorted(pieces))))
    rows = [(1, None, ""), (2, "", ""), (2, "", ""), (3, "a" * 500 + " \n" + make(3000), "")]
    rows += [(10 + k, " ".join(make(pick.randrange(1, 40)) for _ in range(60)), "x") for k in range(60)]
    got = sorted(tuple(r) for r in token_counts(spark.createDataFrame(rows, SCHEMA), str(path)).collect())
    words = lambda t: (t or "").encode().split()
    assert got == sorted((i, len(words(t)), sum(greedy(w, pieces) for w in words(t)), len((t or "").encode())) for i, t, _ in rows)


def test_no_pieces_means_bytes():
    import numpy as np

    data = np.frombuffer(b"abc", dtype=np.uint8)
    assert LongestMatch([]).count(data, np.array([0]), np.array([3])).tolist() == [4]
