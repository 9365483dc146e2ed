"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model reads the words of a text and the
probabilities of the categories before it, so "toxic" can build on "insult". For training, those
probabilities come from models that haven't seen the document (out-of-fold): a model's opinion of
its own training rows would be too sure for the next one to rely on.

The categories are the given labels. Where there is a single label, the documents that have it are
first grouped by the words that give them away, and these kinds come before it in the chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm.tables import quoted

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None, dimensions: int) -> np.ndarray:
    """The distinct hashed words of a text."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(dimensions)).astype(np.int64)


@dataclass
class LinearModel:
    """A logistic model of hashed words and of the probabilities of earlier categories."""

    bias: float
    words: np.ndarray
    earlier: np.ndarray

    def predict(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        sums = np.array([self.words[r].sum() for r in rows], float)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums + earlier @ self.earlier, -50, 50)))


def fit_linear(
    rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, dimensions: int, penalty: float, steps: int = 200
) -> LinearModel:
    """Fit by adaptive gradient steps with an absolute (L1) penalty, so that few words count.

    Words in under three of the rows are left out, and so are those that go with the label too
    little to outweigh the penalty on their own.
    """
    index, doc = np.concatenate([np.zeros(0, np.int64), *rows]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    mean = labels.mean() if len(labels) else 0.0
    pull = np.abs(np.bincount(index, (labels - mean)[doc], dimensions)) / max(1, len(rows))
    kept = ((np.bincount(index, minlength=dimensions) >= 3) & (pull > penalty))[index]
    used, index = np.unique(index[kept], return_inverse=True)
    doc = doc[kept]
    bias = float(np.log((mean + 1e-6) / (1 - mean + 1e-6)))
    weights, size = np.zeros(len(used) + earlier.shape[1]), len(used)
    speed, bias_speed = np.full(len(weights), 1e-12), 1e-12
    for _ in range(steps):
        margin = bias + np.bincount(doc, weights[index], len(rows)) + earlier @ weights[size:]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / max(1, len(rows))
        slope = np.concatenate([np.bincount(index, error[doc], size), earlier.T @ error])
        speed += slope**2
        rate = 0.5 / np.sqrt(speed)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        bias_speed += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_speed)
    words = np.zeros(dimensions)
    words[used] = weights[:size]
    return LinearModel(bias, words, weights[size:])


@dataclass
class ToxicityChain:
    """The fitted models, in the order of the chain."""

    categories: list[str]
    models: list[LinearModel]
    dimensions: int

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probabilities, a row for each text and a column for each category."""
        rows = [features(text, self.dimensions) for text in texts]
        found = np.zeros((len(rows), 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(rows, found)])
        return found


def fit_chain(
    rows: list[np.ndarray], labels: np.ndarray, categories: Sequence[str], dimensions: int, folds: int = 3, penalty: float = 0.001
) -> ToxicityChain:
    """Fit a model for each column of ``labels`` (0 or 1), in this order; ``rows`` are the texts' ``features``.

    Row i is in fold i modulo ``folds``. Later models are trained with the probabilities that
    models of the other folds give a row.
    """
    fold = np.arange(len(rows)) % folds
    earlier = np.zeros((len(rows), 0))
    models = []
    for i in range(len(categories)):
        models.append(fit_linear(rows, earlier, labels[:, i], dimensions, penalty))
        if i + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for k in range(folds):
                inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                model = fit_linear([rows[j] for j in outside], earlier[outside], labels[outside, i], dimensions, penalty)
                unseen[inside] = model.predict([rows[j] for j in inside], earlier[inside])
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), models, dimensions)


def kinds_of_toxicity(rows: list[np.ndarray], toxic: np.ndarray, kinds: int, dimensions: int, most_words: int = 100) -> np.ndarray:
    """0 or 1 for each row and kind: the toxic rows, grouped by the telling words that they hold.

    Telling words are those with the largest weights in a linear model of the label. The groups
    come from k-means on the words' weights, and the largest is first. Rows that aren't toxic, or
    hold no telling word, are of no kind.
    """
    found = np.zeros((len(rows), kinds))
    weights = fit_linear(rows, np.zeros((len(rows), 0)), toxic, dimensions, 0.001).words
    telling = np.argsort(-weights, kind="stable")[:most_words]
    telling = telling[weights[telling] > 0]
    held = np.array([np.isin(telling, row) for row in rows]).reshape(len(rows), len(telling)) * weights[telling]
    some = np.flatnonzero((toxic > 0) & held.any(axis=1))
    if not len(some):
        return found
    own = held[some] / np.linalg.norm(held[some], axis=1, keepdims=True)
    centres = own[:1]
    while len(centres) < kinds:  # the row that is least like the centres so far
        centres = np.vstack([centres, own[np.argmin((own @ centres.T).max(axis=1))]])
    for _ in range(20):
        nearest = np.argmax(own @ centres.T, axis=1)
        sums = np.array([own[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(kinds)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    place = np.argsort(np.argsort(-np.bincount(nearest, minlength=kinds), kind="stable"))
    found[some, place[nearest]] = 1
    return found


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_cols: Sequence[str] = ("toxic",),
    kinds: int = 2,
    threshold: float = 0.5,
    most_training_rows: int = 10_000,
    dimensions: int = 2**18,
    **training,
) -> DataFrame:
    """Every document row with its category probabilities: ``id``, ``p_<category>``..., ``toxic``.

    ``labels`` has a column of 0 and 1 for each category; the chain takes them in the order of
    ``label_cols``, of which the last is toxicity as a whole. If it is the only one, ``kinds`` kinds
    of toxicity are formed from the labelled documents and come first, as ``p_kind_1`` and so on.
    ``toxic`` is true where the last category's probability is ``threshold`` or more.

    The chain is fitted on at most ``most_training_rows`` labelled documents, those with the
    smallest hashes of their ids; only their distinct words, hashed to ``dimensions`` numbers, leave
    the executors. Labels with a null are left out. Null and empty texts have no words and get the
    base rates; repeated rows are scored alike; without labelled documents all probabilities are
    null. ``training`` goes to ``fit_chain``; other columns are ignored.
    """
    kinds = kinds if len(label_cols) == 1 else 0
    names = [f"p_{c}" for c in (*[f"kind_{k + 1}" for k in range(kinds)], *label_cols)]
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))

    @F.pandas_udf("array<bigint>")
    def hashed_words(part: pd.Series) -> pd.Series:
        return pd.Series([features(text, dimensions) for text in part], dtype=object)

    given = [F.col(quoted(c)).cast("double").alias(f"label_{i}") for i, c in enumerate(label_cols)]
    known = labels.select(F.col(quoted(id_col)).alias("id"), *given).dropna().groupBy("id")
    known = known.agg(F.array(*[F.max(f"label_{i}") for i in range(len(label_cols))]).alias("labels"))
    drawn = known.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(most_training_rows)
    sample = texts.join(F.broadcast(drawn), "id").select("id", "labels", hashed_words("text").alias("words"))
    sample = sample.groupBy("id").agg(F.max("labels").alias("labels"), F.max("words").alias("words")).orderBy(F.xxhash64("id"), "id").collect()
    if not sample:
        return texts.select("id", *[F.lit(None).cast("double").alias(n) for n in names], F.lit(None).cast("boolean").alias("toxic"))
    rows, known_labels = [np.array(r.words, np.int64) for r in sample], np.array([r.labels for r in sample])
    if kinds:
        known_labels = np.column_stack([kinds_of_toxicity(rows, known_labels[:, 0], kinds, dimensions), known_labels])
    sent = docs.sparkSession.sparkContext.broadcast(fit_chain(rows, known_labels, names, dimensions, **training))

    @F.pandas_udf("array<double>")
    def probabilities(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(list(sent.value.predict(part)))

    scored = texts.select("id", probabilities("text").alias("p"))
    return scored.select("id", *[F.col("p")[i].alias(n) for i, n in enumerate(names)], (F.col("p")[len(names) - 1] >= threshold).alias("toxic"))
