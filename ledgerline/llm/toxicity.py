"""Predict toxicity categories with a classifier chain of linear models.

Categories are learned one after the other. Each model sees the words of a text and the
probabilities of all earlier categories, so it can use that they tend to occur together.
While training, those probabilities are out-of-fold predictions: a text's own label never
shapes the features that later models learn from.

Spark turns texts into hashed terms and scores all of them; the models are small and learn
from a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import let

#: Labelled rows to learn from at most, drawn by a hash of their key. Models keep the same
#: size, and more rows than this hardly change them.
TRAINING_ROWS = 12_000
#: Number of hashed features, letters of a word's stem, and folds for out-of-fold predictions.
FEATURES, STEM, FOLDS = 1 << 18, 5, 3
#: A term counts if its share differs between the classes by this many standard errors.
LEAST_EVIDENCE = 3
PENALTY, STEPS, RATE = 1e-4, 60, 0.1


def term_ids(text: Column) -> Column:
    """Hashed ids of a text's distinct lower-cased words and of their stems."""
    bucket = lambda *of: F.pmod(F.xxhash64(*of), F.lit(FEATURES)).cast("int")

    def ids(words: Column) -> Column:
        stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM),
                            lambda w: bucket(F.lit("stem"), F.substring(w, 1, STEM)))
        return F.array_union(F.transform(words, lambda w: bucket(w)), stems)

    return let(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")), ids)


@dataclass
class Terms:
    """Term ids of several texts, one after the other, and where each text's begin."""

    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> Terms:
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        ids = np.asarray(lists.flatten())
        return cls(ids, np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))]).astype("int64"))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each text's term weights."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.ids])])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def texts(self) -> np.ndarray:
        """The text of each term."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Logistic regression on terms and on the probabilities of earlier categories."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    earlier: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def predict(self, terms: Terms, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(terms.sums(self.terms) + earlier @ self.earlier + self.bias)


def fit_linear(terms: Terms, earlier: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> LinearModel:
    """Learn from the texts that ``rows`` marks; a single class gives a constant model."""
    positive, n = labels[rows].sum(), rows.sum()
    share = (positive + 0.5) / (n + 1)
    model = LinearModel(earlier=np.zeros(earlier.shape[1]), bias=float(np.log(share / (1 - share))))
    if positive in (0, n):
        return model
    text_of = terms.texts()
    used = rows[text_of]
    with_, without = (np.bincount(terms.ids[used & (labels[text_of] == c)], minlength=FEATURES) + 0.5 for c in (1, 0))
    ratio = np.log(with_ / (positive + 1)) - np.log(without / (n - positive + 1))
    telling = np.abs(ratio) >= LEAST_EVIDENCE * np.sqrt(1 / with_ + 1 / without)
    used &= telling[terms.ids]
    ids, text_of = terms.ids[used], text_of[used]
    # Adam on the penalized log loss; only telling terms have weights, so a step is cheap.
    columns, ids = np.unique(ids, return_inverse=True)
    x = np.concatenate([np.zeros(len(columns) + earlier.shape[1]), [model.bias]])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        margin = np.bincount(text_of, x[ids], len(labels)) + earlier @ x[len(columns):-1] + x[-1]
        error = np.where(rows, sigmoid(margin) - labels, 0) / n
        gradient = np.concatenate([np.bincount(ids, error[text_of], len(columns)), error @ earlier, [error.sum()]])
        gradient[:-1] += PENALTY * x[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.terms[columns], model.earlier, model.bias = x[:len(columns)], x[len(columns):-1], float(x[-1])
    return model


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories."""

    categories: list[str]
    models: list[LinearModel]

    def probabilities(self, terms: Terms) -> np.ndarray:
        """One column for each category; each model is given the columns before its own."""
        found = np.zeros((len(terms.starts) - 1, 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(terms, found)])
        return found

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the probability of each category, named ``p_<category>``, to every row.

        Null and empty texts have no terms and get the same, low probabilities; repeated
        rows are scored alike. Columns with these names are replaced.
        """
        chain = docs.sparkSession.sparkContext.broadcast(self)  # of fixed size
        names = [f"p_{c}" for c in self.categories]

        def predict(ids: pa.Array) -> pa.Array:
            columns = chain.value.probabilities(Terms.of(ids)).T
            return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

        predict = F.arrow_udf(predict, ",".join(f"{n} double" for n in names))
        scored = docs.withColumn("_scores", predict(term_ids(F.col(text))))
        return scored.withColumns({n: F.col("_scores")[n] for n in names}).drop("_scores")


def fit_chain(terms: Terms, labels: dict[str, np.ndarray]) -> ToxicityChain:
    """Learn the chain from the terms of some texts and their 0/1 labels of each category."""
    fold = np.arange(len(terms.starts) - 1) % FOLDS
    earlier, models = np.zeros((len(fold), 0)), []
    for values in labels.values():
        models.append(fit_linear(terms, earlier, values, np.ones(len(fold), bool)))
        held_out = np.zeros(len(fold))
        for f in range(FOLDS):
            own = fold == f
            held_out[own] = fit_linear(terms, earlier, values, ~own).predict(terms, earlier)[own]
        earlier = np.column_stack([earlier, held_out])
    return ToxicityChain(list(labels), models)


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id",
                   text: str = "text", most: int = TRAINING_ROWS) -> ToxicityChain:
    """Learn the chain from labelled documents, ``most`` at most, drawn by a hash of their key.

    Rows of ``labels`` with a null key or label are left out. Without any labelled document
    every probability is one half.
    """
    drawn = (labels.select(key, *[F.col(c).cast("double").alias(f"_{c}") for c in categories]).dropna()
             .orderBy(F.xxhash64(key), key).limit(most))
    rows = (docs.join(F.broadcast(drawn), key).select(term_ids(F.col(text)).alias("_terms"), *[f"_{c}" for c in categories],
                                                       F.xxhash64(key, text).alias("_order")).toArrow())
    rows = rows.sort_by("_order")  # the same folds, whatever task is first
    return fit_chain(Terms.of(rows["_terms"]), {c: np.asarray(rows[f"_{c}"]) for c in categories})
