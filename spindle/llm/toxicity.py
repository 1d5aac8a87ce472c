"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's words and their first bytes, hashed into a fixed number of
buckets. Besides a weight per term, the machine learns a small vector per
term; the product of two vectors weighs the pair, such as an insult next to
the mention of a group, which no sum of single weights can express.

The model is fitted on a bounded sample of labelled texts, so one task can
train it; every text is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.hashed_text import hashed_words
from spindle.llm.tables import add_columns, discard, stored

BUCKETS = 1 << 22
# Leading bytes of a word that count as terms of their own, besides the whole word.
PREFIX_BYTES = (4, 5, 6, 7)
# Most labelled texts used for training, and most terms that the machine weighs.
SAMPLE_ROWS = 20_000
TERMS = 4096


def hashed_terms(words) -> list[np.ndarray]:
    """One array of buckets per kind of term, each with one value per word."""
    kinds = [words.hashes, *(words.prefix_hashes(size) for size in PREFIX_BYTES)]
    return [((h + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int32) for kind, h in enumerate(kinds)]


def _distinct(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.int64) << 32 | terms)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``places`` maps a bucket to its row, or to -1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Log odds of each of ``size`` rows, given the terms that each row holds."""
        linear = np.bincount(rows, self.weights[places], size)
        pairs = np.zeros(size)
        for factor in self.factors.T:
            values = factor[places]
            pairs += np.bincount(rows, values, size) ** 2 - np.bincount(rows, values**2, size)
        return self.bias + linear + pairs / 2


def choose_terms(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, size: int = TERMS) -> np.ndarray:
    """The terms whose presence tells most about the label (chi-square), at most ``size``."""
    texts, bad = len(labels), labels.sum()
    found = np.bincount(terms, minlength=BUCKETS).astype(float)
    with_bad = np.bincount(terms, labels[rows], BUCKETS)
    expected = found * bad / texts
    spread = expected * (1 - bad / texts) * (1 - found / texts) + 1e-9
    chi = np.where(found >= 5, (with_bad - expected) ** 2 / spread, 0)
    best = np.argsort(-chi, kind="stable")[:size]
    return np.sort(best[chi[best] > 15])


def fit_machine(
    rows: np.ndarray, places: np.ndarray, labels: np.ndarray, terms: int, factors: int = 4, passes: int = 30, seed: int = 0
) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad over small batches of texts."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(terms), rng.normal(0, 0.01, (terms, factors)))
    squares, factor_squares, bias_square = np.full(terms, 1e-2), np.full((terms, factors), 1e-2), 1e-2
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    size, decay, rate = 256, 1e-4, 0.1
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for first in range(0, len(order), size):
            texts = order[first : first + size]
            counts = bounds[texts + 1] - bounds[texts]
            own = np.repeat(np.arange(len(texts)), counts)
            at = places[np.repeat(bounds[texts] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            error = 1 / (1 + np.exp(-np.clip(model.margins(own, at, len(texts)), -30, 30))) - labels[texts]
            bias_square += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_square)
            used, inverse = np.unique(at, return_inverse=True)
            gradient = np.bincount(inverse, error[own], len(used)) + decay * len(texts) * model.weights[used]
            squares[used] += gradient**2
            steps = rate * gradient / np.sqrt(squares[used])
            for f in range(factors):
                values = model.factors[at, f]
                others = np.bincount(own, values, len(texts))[own] - values
                slope = np.bincount(inverse, error[own] * others, len(used)) + decay * len(texts) * model.factors[used, f]
                factor_squares[used, f] += slope**2
                model.factors[used, f] -= rate * slope / np.sqrt(factor_squares[used, f])
            model.weights[used] -= steps
    return model


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, FactorizationMachine]:
    """Fit on labelled texts (at most about ``SAMPLE_ROWS``; the caller draws the sample).

    Returns the chosen terms' buckets and their model. Rows with a null label
    are left out. Without both labels among the rows, the model knows no terms
    and gives every text the same score.
    """
    schema = "bias double, terms binary, weights binary, factors binary"

    def train(batches):
        rows, terms, labels, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], 0
        for batch in batches:
            labels.append(np.asarray(batch.column(1), float))
            for words in hashed_words(batch.column(0)):
                own = words.rows() + words.first + count
                for kind in hashed_terms(words):
                    r, t = _distinct(own, kind)
                    rows.append(r)
                    terms.append(t)
            count += len(batch)
        rows, terms, labels = np.concatenate(rows), np.concatenate(terms), np.concatenate(labels)
        if len(set(labels)) > 1:
            chosen = choose_terms(rows, terms, labels)
            places = np.full(BUCKETS, -1, np.int32)
            places[chosen] = np.arange(len(chosen))
            known = places[terms] >= 0
            rows, at = _distinct(rows[known], places[terms[known]])
            model = fit_machine(rows, at, labels, len(chosen))
        else:
            share = labels.mean() if len(labels) else 0.0
            chosen, model = np.zeros(0, np.int64), FactorizationMachine(30.0 if share else -30.0, np.zeros(0), np.zeros((0, 4)))
        arrays = [pa.array([x.tobytes()], pa.binary()) for x in (chosen.astype(np.int64), model.weights, model.factors)]
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), *arrays], ["bias", "terms", "weights", "factors"])

    data = labelled.where(F.col(label_column).isNotNull()).select(text_column, F.col(label_column).cast("double"))
    # Stored, the sample is drawn by all tasks, and only its texts reach the one that trains.
    data = stored(data, "labelled")
    row = data.coalesce(1).mapInArrow(train, schema).first()
    discard(data)
    if row is None:  # a table without rows has no partition either
        return np.zeros(0, np.int64), FactorizationMachine(-30.0, np.zeros(0), np.zeros((0, 4)))
    weights = np.frombuffer(row["weights"])
    model = FactorizationMachine(row["bias"], weights, np.frombuffer(row["factors"]).reshape(len(weights), -1 if len(weights) else 4))
    return np.frombuffer(row["terms"], np.int64), model


def score_toxicity(
    documents: DataFrame, terms: np.ndarray, model: FactorizationMachine, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without known terms.
    """
    places = np.full(BUCKETS, -1, np.int16)
    places[terms] = np.arange(len(terms))
    shared = documents.sparkSession.sparkContext.broadcast((places, model))

    def make(texts):
        places, machine = shared.value
        for words in hashed_words(texts):
            rows, found = words.rows(), []
            for kind in hashed_terms(words):
                at = places[kind]
                hit = np.flatnonzero(at >= 0)
                found.append(rows[hit] << 32 | at[hit])
            pairs = np.unique(np.concatenate(found))
            margins = machine.margins(pairs >> 32, pairs & 0xFFFFFFFF, words.last - words.first)
            yield [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))]

    return add_columns(documents, text_column, "score double", make)
