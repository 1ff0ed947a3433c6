"""Scores of held-out documents; all texts and insults are made up for the test."""

import random

from auditlens.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity

DOCS = "doc_id long, text string, score string"


def made_up_documents(n=600):
    pick = random.Random(24)
    ordinary = [f"word{k:03}".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(300)]
    docs, toxic = [], {}
    for k in range(n):
        words = [pick.choice(ordinary) for _ in range(pick.randrange(20, 200))]
        toxic[k] = int(k % 5 == 0)
        for _ in range(3 if toxic[k] else 0):
            words.insert(pick.randrange(len(words)), pick.choice(["Blorkish", "BL0RKER", "grumpf", "grumpf!"]))
        if k % 7 == 3 and not toxic[k]:
            words[5:5] = ["grumpf", "bin"]  # harmless as a phrase
        docs.append((k, " ".join(words), "x"))
    return docs, toxic


def test_held_out_accuracy(spark):
    docs, toxic = made_up_documents()
    table = spark.createDataFrame(docs, DOCS)
    labels = spark.createDataFrame([(k, v, "x") for k, v in toxic.items() if k % 4], "doc_id long, toxic int, text string")
    lexicon = learn_lexicon(table, labels.unionByName(labels.limit(9)))
    assert any(e.startswith("blork") for e in lexicon.weights) and "grumpf bin" in lexicon.exceptions
    odd = [(-4, None, ""), (-3, "", ""), (-2, "word " * 300_000, ""), (-1, "you BLОRKISH grumpf", ""), (None, "a", ""), docs[0]]
    got = toxicity(table.unionByName(spark.createDataFrame(odd, DOCS)), lexicon).collect()
    assert len(got) == len(docs) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    found = {r.doc_id: r.predicted for r in got}
    held_out = [k for k in toxic if k % 4 == 0]
    assert sum(found[k] == toxic[k] for k in held_out) >= 0.98 * len(held_out)
    assert [found[k] for k in (-4, -3, -2, -1)] == [0, 0, 0, 1]  # the O in the last one is a Cyrillic letter


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame(made_up_documents(20)[0], DOCS)
    none = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    assert {(r.score, r.predicted) for r in toxicity(docs, learn_lexicon(docs, none)).collect()} == {(0.0, 0)}
    assert toxicity(docs.limit(0), Lexicon({"a": 1.0}, set(), 0.0, 1.0)).collect() == []


def test_exceptions_excuse_only_their_own_words():
    lexicon = Lexicon({"trash": 2.0, "idiot": 3.0}, {"trash can"}, -1.0, 1.0)
    assert lexicon.found(fold("The TRASH can")) == []
    assert [e for _, e in lexicon.found(fold("trash can idiot, trashy can"))] == ["idiot", "trash"]
    assert fold("1D10T's") == " idiot s "
