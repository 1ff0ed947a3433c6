"""Benchmark items planted in made-up documents are found, and nothing else."""

import random

from auditlens.llm.contamination import Item, common_subsequence, contaminated_documents

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def test_planted_items_are_found(spark):
    pick = random.Random(12)
    word = lambda: pick.choice(["the", "of", "and", "to"]) if pick.random() < 0.5 else f"w{pick.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(pick.randrange(15, 60))), "x") for i in range(40)]
    docs, expected = [(-2, None, "x"), (-1, "", "x")], set()
    for k in range(400):
        words = [word() for _ in range(pick.randrange(300))]
        if k % 4 == 0:
            i, text, _ = pick.choice(items)
            own = text.upper().split() if k % 8 else text.split()
            for _ in range(len(own) // 8 if k % 3 == 0 else 0):  # a paraphrase: some words replaced
                own[pick.randrange(len(own))] = "other"
            at = pick.randrange(len(words) + 1)
            words[at:at] = own
            expected.add((k, i))
        docs.append((k, " ".join(words), "x"))
    benchmark = spark.createDataFrame([*items, (98, None, ""), (99, " ", "")], ITEMS)
    found = contaminated_documents(spark.createDataFrame(docs, DOCS), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert contaminated_documents(spark.createDataFrame([], DOCS), benchmark).collect() == []
    assert contaminated_documents(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).collect() == []


def test_short_items_are_found(spark):
    pick = random.Random(14)
    items = [(i, " ".join(f"w{pick.randrange(5000)}" for _ in range(pick.randrange(4, 16))), "x") for i in range(1100)]  # two blocks
    docs = []
    for k in range(0, 1100, 5):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(200))]
        words.insert(pick.randrange(len(words) + 1), items[k][1])
        docs.append((k, " ".join(words), "x"))
    docs.append((-1, "filler " * 300_000 + items[0][1], "x"))
    found = contaminated_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.share == 1} >= {(k, max(k, 0)) for k, _, _ in docs}
    assert len(found) < 1.1 * len(docs)


def test_common_subsequence_matches_the_table():
    pick = random.Random(13)
    for _ in range(200):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(1, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert common_subsequence(Item.of(0, a), b) == row[-1]
