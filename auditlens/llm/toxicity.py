"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, letters of other scripts that look Latin,
and digits or signs that stand in for letters.  A lexicon entry is the
beginning of a word, so that it covers inflected forms.  It is kept if labelled
documents show that it goes with toxic ones.  An Aho-Corasick automaton finds
all entries of a text in one pass, along with phrases in which an entry is
harmless; the weights found, set against the length of the text, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import slices
from auditlens.session import materialize

# Labelled documents that the lexicon is learned from, about this many at most.
TRAIN_ROWS = 20_000
# Letters of a lexicon entry.
MIN_LETTERS, MAX_LETTERS = 4, 10
# Share of the toxic documents that an entry must occur in, which bounds the lexicon, and a least number.
MIN_SHARE, MIN_DOCS = 0.02, 4
# Standard errors by which an entry's log-odds must exceed 0, and fewer for one that no clean document holds.
MIN_ERRORS, MIN_ERRORS_UNSEEN = 4.0, 3.0
# Log-odds that an entry must reach.
MIN_ODDS = 1.5
# Clean documents that a phrase must occur in to become an exception.
EXCEPTION_DOCS = 3
# Words of a text at which its length begins to count.
LENGTH_WORDS = 100

# Cyrillic and Greek letters by the Latin ones they look like, and stand-ins for letters.
LOOKALIKES = str.maketrans(
    {
        "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
        "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
        "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
        "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    }
)
_GAPS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Folded words with one blank in front of and behind each."""
    return f" {_GAPS.sub(' ', text.lower().translate(LOOKALIKES)).strip()} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the curve from evidence to score."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    intercept: float = 0.0
    slope: float = 0.0
    _matcher: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matcher": None}

    def found(self, folded: str) -> list[tuple[int, str]]:
        """(position of the blank in front, entry) of every entry outside exception phrases."""
        if not self.weights:
            return []
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for entry in self.weights:
                self._matcher.add_word(f" {entry}", (entry, False))
            for phrase in self.exceptions:
                self._matcher.add_word(f" {phrase} ", (phrase, True))
            self._matcher.make_automaton()
        entries, excused = [], set()
        for end, (text, harmless) in self._matcher.iter(folded):
            if harmless:
                begin = end - len(text) - 1
                excused |= {begin, *(begin + m.start() + 1 for m in re.finditer(" ", text))}
            else:
                entries.append((end - len(text), text))
        return [(at, entry) for at, entry in entries if at not in excused]

    def evidence(self, text: str) -> float:
        """Weights found, set against the length of the text."""
        folded = fold(text)
        total = sum(self.weights[entry] for _, entry in self.found(folded))
        return math.log1p(10 * total / math.sqrt(LENGTH_WORDS + folded.count(" "))) if total else 0.0

    def score(self, text: str) -> float:
        if not self.slope:
            return 0.0
        return 1 / (1 + math.exp(-self.intercept - self.slope * self.evidence(text)))


def _counted(docs: DataFrame, parts_of, least: int) -> DataFrame:
    """(part, toxic documents, clean documents) of the parts that ``parts_of`` finds and ``least`` documents share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            totals = Counter(), Counter()
            for text, toxic in zip(batch.column("text").fill_null("").to_pylist(), batch.column("toxic").to_pylist()):
                totals[toxic].update(parts_of(fold(text)))
            parts = list(totals[0] | totals[1])
            columns = [pa.array([totals[k][p] for p in parts], pa.int64()) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), *columns], ["part", "toxic", "clean"])

    found = docs.mapInArrow(count, "part string, toxic long, clean long").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return found.filter(F.greatest("toxic", "clean") >= least)


def _beginnings(folded: str) -> set[str]:
    return {w[:k] for w in set(folded.split()) for k in range(MIN_LETTERS, min(len(w), MAX_LETTERS) + 1)}


def _entries(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """Beginnings that go with toxic documents: the longest that loses few of them, without forms that add nothing."""
    held, weights = {r["part"]: r["toxic"] for r in rows}, {}
    for r in rows:
        odds = math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["clean"] + 0.5) / (clean + 1))
        error = math.sqrt(1 / (r["toxic"] + 0.5) + 1 / (r["clean"] + 0.5))
        if odds > max(MIN_ODDS, error * (MIN_ERRORS if r["clean"] else MIN_ERRORS_UNSEEN)):
            weights[r["part"]] = odds - 2 * error
    longer = Counter()
    for entry in weights:
        longer[entry[:-1]] = max(longer[entry[:-1]], held[entry])
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=lambda w: (len(w), w)):
        known = max((kept.get(entry[:k], 0.0) for k in range(MIN_LETTERS, len(entry))), default=0.0)
        if longer[entry] < 0.9 * held[entry] and known < weights[entry] - 0.5:
            kept[entry] = weights[entry]
    return kept


def _phrases(lexicon: Lexicon):
    """The two-word phrases around every entry found in a folded text."""

    def around(folded: str) -> set[str]:
        out = set()
        for at, _ in lexicon.found(folded):
            end = folded.index(" ", at + 1)
            if end + 1 < len(folded):
                out.add(folded[at + 1 : folded.index(" ", end + 1)])
            if at:
                out.add(folded[folded.rindex(" ", 0, at) + 1 : end])
        return out

    return around


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a small penalty on the slope."""
    x, w, penalty = np.stack([np.ones(len(evidence)), evidence], axis=1), np.zeros(2), np.array([1e-6, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - toxic) + penalty * w)
    return float(w[0]), max(float(w[1]), 0.0)


def learn_lexicon(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Lexicon:
    """A lexicon from about ``train_rows`` documents at most that ``labels`` (doc_id, toxic) marks as 1 or 0.

    If they are more, a hash of doc_id chooses them.  Of several labels of one
    document the highest counts.  Without documents of
    both kinds nothing is learned, and every score is 0.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(marked.count(), 1))) < train_rows)
    train = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-train")
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}  # two rows
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    # A text has a limited number of beginnings, so only a limited number can reach this share of all texts.
    least = max(MIN_DOCS, math.ceil(MIN_SHARE * toxic))
    lexicon = Lexicon(_entries(_counted(train, _beginnings, least).filter(F.col("toxic") >= least).collect(), toxic, clean))
    if not lexicon.weights:
        return lexicon
    near = _counted(train, _phrases(lexicon), EXCEPTION_DOCS).filter(F.col("clean") >= F.greatest(F.lit(EXCEPTION_DOCS), F.col("toxic") * clean / toxic))
    exceptions = {r["part"] for r in near.collect()}  # phrases around entries in clean texts of the sample
    lexicon = Lexicon(lexicon.weights, exceptions)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [lexicon.evidence(t) for t in batch.column("text").fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("toxic")], ["evidence", "toxic"])

    rows = train.mapInArrow(weigh, "evidence double, toxic int").toPandas()  # about train_rows at most
    lexicon.intercept, lexicon.slope = _curve(rows["evidence"].to_numpy(), rows["toxic"].to_numpy())
    return lexicon


def toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every document: score from 0 to 1, predicted 1 from ``threshold`` on.

    ``docs`` has a long doc_id and text; other columns are ignored, and repeated
    rows are scored alike.  Null texts count as empty, which hold no evidence.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [lexicon.score(t) for t in batch.column("text").fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double, predicted int")
