"""Near words, forms and roots against a comparison of all pairs of words."""

import random
from collections import Counter

from auditlens.llm import spelling_variants as sv


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out, form = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
        out[w] = len(others)
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (words[w], form[w], words.get(form[w]), root(w), out[w]) for w in words}


def test_matches_all_pairs(spark, monkeypatch):
    pick = random.Random(22)
    counts = Counter({"aaaaaa": 5, "aaaaab": 25, "aaaabb": 130, "aaabbb": 700, "aabbbb": 4000, "short": 90, "seldom": 4, "ééàöüß": 60, "ééàöü": 9, "eéàöüß": 7})
    for _ in range(700):  # words of few letters, so that many are near each other
        counts["".join(pick.choice("abcñ") for _ in range(pick.randrange(6, 9)))] += pick.choice([1, 5, 6, 30, 200])
    counts["x" * 3000] = counts["x" * 3001] = 6
    # Small cells and leaves, so that near words often lie in different ones.
    monkeypatch.setattr(sv, "CELL_WORDS", 40)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    got = sv.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in got} == expected(counts)
    assert len(got) == len({r.word for r in got})


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Étude ÉTUDES-colour, COLOURS1favourite"), (2, None), (3, ""), (4, "a b")], "doc_id long, text string")
    assert sorted(r.word for r in sv.letter_runs(docs).collect()) == ["colour", "colours", "favourite", "Études"]


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_leaves_miss_no_edit():
    pick = random.Random(23)
    words = ["".join(pick.choice("abcd") for _ in range(7)) for _ in range(500)]
    counts = sv.letter_counts(sv.code_points(words))
    tree, n = sv.build_tree(counts, 10)
    home = {int(w): leaf for leaf, at in sv.leaves_near(tree, counts, False, False) for w in at}
    assert len(home) == 500 and n > 20
    reached = {(int(w), leaf) for leaf, at in sv.leaves_near(tree, counts, True, True) for w in at}
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            if near(a, b):
                assert (i, home[j]) in reached
