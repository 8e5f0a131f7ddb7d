"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A sentence's score is a logistic function of its words, and a document's score is the noisy-or of its
sentences: the chance that at least one of them is toxic. Training needs only document labels, yet
the model tells which sentences offend.

Null and empty texts score as one sentence without known words, near 0. Labels that are null are not
used. Without labelled rows every score is 0.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared_files import in_batches
from starmart.llm.words import words_of
from starmart.sources.tables import read_table

#: The model is fitted on at most this many labelled documents of each label. Of texts longer than MAX_TRAINING_CHARS, it gets about as
#: many characters, in whole sentences.
TRAINING_DOCUMENTS, MAX_TRAINING_CHARS = 4000, 20_000
#: A word takes part if it is in this many training documents.
MIN_DOCUMENTS = 4
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
SCORES = "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>"


@dataclass
class SentenceScorer:
    """Weights by word; a sentence's logit is ``bias`` and the weights of its distinct words."""

    bias: float
    weights: dict[bytes, float]

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and logit of each sentence that holds a known word."""
        get, found = self.weights.get, []
        for m in _SENTENCE.finditer(text or ""):
            known = self.weights.keys() & words_of(m[0])
            if known:
                found.append((*m.span(), self.bias + sum(map(get, known))))
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and the sentences at least as likely toxic as not."""
        if not self.weights.keys() & words_of(text):
            return 0.0, []
        sentences = [(a, b, float(1 / (1 + np.exp(-x)))) for a, b, x in self.sentences(text)]
        clean = float(np.prod([1 - p for _, _, p in sentences]))
        return 1 - clean, [s for s in sentences if s[2] >= 0.5]


def excerpt(text: str) -> str:
    """A text, or sentences from all over it, chosen by checksum, if it is too long to train on whole."""
    share = MAX_TRAINING_CHARS / max(1, len(text))
    return text if share >= 1 else "".join(m[0] for m in _SENTENCE.finditer(text) if zlib.crc32(m[0].encode("utf-8", "replace")) < share * 2 ** 32)


def fit(texts: list[str], labels: list[int], prior: float, steps: int = 300, rate: float = 0.1, penalty: float = 5e-5) -> SentenceScorer:
    """Fit by gradient descent on the noisy-or likelihood; ``prior`` is the share of label 1 among all documents.

    Words start at zero, and a small L1 penalty keeps those there that do not help. No weight goes below zero, so harmless
    words never excuse an offending one beside them.
    """
    counts = Counter(w for t in texts for w in set(words_of(t)))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= MIN_DOCUMENTS))}
    del counts
    if not vocabulary:
        return SentenceScorer(-30.0, {})
    rows, columns, owners = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for m in _SENTENCE.finditer(text):
            known = [vocabulary[w] for w in set(words_of(m[0])) & vocabulary.keys()]
            rows.extend([len(owners)] * len(known))
            columns.extend(known)
            owners.append(d)
    row, column, owner = (np.frombuffer(x, np.int32) for x in (rows, columns, owners))
    y = np.array(labels, float)
    share = max(y.mean(), 1e-6)
    importance = np.where(y == 1, prior / share, (1 - prior) / max(1 - share, 1e-6))
    weights, bias = np.zeros(len(vocabulary)), -6.0
    first, second = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for step in range(1, steps + 1):
        logit = np.clip(bias + np.bincount(row, weights[column], len(owner)), -30, 30)
        p = 1 / (1 + np.exp(-logit))
        clean = np.exp(np.bincount(owner, np.log1p(-p), len(y)))
        pull = importance * np.where(y == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        gradient = np.bincount(column, (pull[owner] * p)[row], len(weights)) / len(y)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        pace = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-5)
        moved = weights + pace * first / (1 - 0.9 ** step)
        weights = np.maximum(moved - pace * penalty, 0)
    known = np.flatnonzero(weights)
    names = list(vocabulary)
    return SentenceScorer(bias, {names[i]: float(weights[i]) for i in known})


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> SentenceScorer:
    """Fit a scorer on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic), of which ``usable`` picks rows.

    The sample is bounded and chosen by a hash of the id, separately for each label.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts, marks = [], []
    for label in (0, 1):
        chosen = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
        found = documents.where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id").select(F.udf(excerpt, "string", useArrow=True)("text").alias("text"))
        for r in found.limit(2 * TRAINING_DOCUMENTS).collect():
            texts.append(r.text)
            marks.append(label)
    return fit(texts, marks, shares.get(1, 0) / max(1, sum(shares.values()))) if texts else SentenceScorer(-30.0, {})


def score_documents(documents: DataFrame, scorer: SentenceScorer) -> DataFrame:
    """Score of each row of ``documents`` (doc_id, text), and its toxic sentences by character range."""
    model = documents.sparkSession.sparkContext.broadcast(scorer)
    sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("sentences", pa.list_(sentence))])

    def rows(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                score, found = model.value.score(text.as_py())
                yield doc_id, score, [{"start": a, "end": b, "score": p} for a, b, p in found]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: in_batches(rows(b), schema), SCORES)


def drop_toxic(documents: DataFrame, scorer: SentenceScorer, threshold: float = 0.5) -> DataFrame:
    """``documents`` without rows that score ``threshold`` or more; all columns stay."""
    model = documents.sparkSession.sparkContext.broadcast(scorer)
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([model.value.score(t.as_py())[0] < threshold for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def held_out() -> Column:
    """One fifth of the documents, by a checksum of the id; their labels never train a model."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that has seen no label of the held-out fifth."""
    documents = read_table(spark, sf_dir, "documents")
    scorer = train(documents, read_table(spark, sf_dir, "labels"), ~held_out())
    scored = score_documents(documents, scorer)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("sentences").alias("toxic_sentences"))
