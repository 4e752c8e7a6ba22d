"""A toxicity classifier: a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short vector for it; the product of two
terms' vectors is the weight of their meeting in one text. So it can learn that an insult
together with the mention of a group is worse than either, which a sum of weights can't say.

Terms are the lower-cased words of a text and their first letters, known by their 64-bit hashes, and
each counts once. The first letters stand for a word in all its forms, which are rare one by one in
languages that inflect or compound their words. The model holds the terms that go with a label, either
by themselves or in the company of others that do. Others add nothing to a score, so long texts of
unknown words don't drift towards either label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.llm.samples import labelled_sample
from listing_risk.llm.words import WordCodes, word_codes

#: Standard deviations from chance beyond which a term's company with a label counts.
MIN_SURPRISE = 3.0

#: Numbers of letters by which words are also known.
STEMS = (5, 6, 7)

TERM = regex.compile(r"[\p{L}\p{N}]+")


class FactorizationMachine(NamedTuple):
    terms: np.ndarray  #: sorted hashes of the known terms
    bias: float
    weights: np.ndarray  #: one for each term
    factors: np.ndarray  #: a row for each term

    def score(self, hashes: np.ndarray) -> float:
        """The log-odds of label 1 for a text with these term hashes."""
        if not len(self.terms):
            return self.bias
        places = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = places[self.terms[places] == hashes]
        rows = self.factors[known]
        return float(self.bias + self.weights[known].sum() + 0.5 * ((rows.sum(axis=0) ** 2).sum() - (rows**2).sum()))


def term_hashes(text: str, codes: WordCodes) -> np.ndarray:
    """Sorted hashes of the different terms of a text."""
    terms = set(TERM.findall(text.lower()))
    terms.update([word[:letters] for word in terms for letters in STEMS])
    return np.sort(np.fromiter(map(codes.__getitem__, terms), np.uint64, len(terms)))


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, min_documents: int) -> np.ndarray:
    """Sorted terms that go with a label more or less often than chance has it.

    They are looked for among all texts, and again among the texts that hold a sign of label 1. So a
    term that says nothing by itself is found if it makes such a sign weigh more, or less.
    """
    every, term_of = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True)
    text_of = np.repeat(np.arange(len(texts)), [len(text) for text in texts])

    def surprise(chosen: np.ndarray) -> np.ndarray:
        """How far each term's share of label 1 among the chosen texts is from chance."""
        share = min(max(labels[chosen].mean(), 0.01), 0.99) if chosen.any() else 0.5
        here = chosen[text_of]
        counts = np.bincount(term_of[here], minlength=len(every))
        marked = np.bincount(term_of[here], labels[text_of[here]], len(every))
        far = (marked - share * counts) / np.sqrt(share * (1 - share) * np.maximum(counts, 1))
        return np.where(counts >= min_documents, far, 0)

    alone = surprise(np.ones(len(texts), bool))
    with_sign = np.zeros(len(texts), bool)
    with_sign[text_of[(alone >= MIN_SURPRISE)[term_of]]] = True
    return every[np.maximum(np.abs(alone), np.abs(surprise(with_sign))) >= MIN_SURPRISE]


def fit_machine(
    texts: list[np.ndarray], labels: np.ndarray, min_documents: int, n_factors: int = 4, passes: int = 6, rate: float = 0.1, penalty: float = 1e-3
) -> FactorizationMachine:
    """Fit by gradient steps, one text after the other, each parameter with its own step size.

    Only :func:`telling_terms` take part, since thousands of others would drown the few that matter.
    """
    share = min(max(labels.mean(), 0.01), 0.99) if len(labels) else 0.5
    terms = telling_terms(texts, labels, min_documents)
    known = [np.flatnonzero(np.isin(terms, text, assume_unique=True)) for text in texts]
    chance = np.random.default_rng(0)
    weights, factors = np.zeros(len(terms)), chance.normal(0, 0.01, (len(terms), n_factors))
    weight_steps, factor_steps = np.full(len(terms), 1e-2), np.full((len(terms), n_factors), 1e-2)
    bias = float(np.log(share / (1 - share)))
    for _ in range(passes):
        for at, label in zip(known, labels):
            rows = factors[at]
            total = rows.sum(axis=0)
            odds = bias + weights[at].sum() + 0.5 * ((total**2).sum() - (rows**2).sum())
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label
            gradient = error + penalty * weights[at]
            weight_steps[at] += gradient**2
            weights[at] -= rate * gradient / np.sqrt(weight_steps[at])
            gradient = error * (total - rows) + penalty * rows
            factor_steps[at] += gradient**2
            factors[at] -= rate * gradient / np.sqrt(factor_steps[at])
            bias -= 0.01 * error
    return FactorizationMachine(terms, bias, weights.astype(np.float32), factors.astype(np.float32))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, min_documents: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> FactorizationMachine:
    """A machine learned from about ``sample_rows`` labelled documents (``labels``: id and ``label``, 0 or 1).

    The bound keeps learning in one task, and the model, of known size. Without any label every
    score is 0.5.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [term_hashes(text, word_codes()).view(np.int64) for text in batch.column("text").to_pylist()]
            columns = {"place": batch.column("place"), "label": batch.column("label"), "terms": pa.array(hashes, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += [hashes.view(np.uint64) for hashes in batch.column("terms").to_numpy(zero_copy_only=False)]
            marks += batch.column("label").to_pylist()
        model = fit_machine(texts, np.array(marks, float), min_documents)
        yield pa.RecordBatch.from_pydict(
            {"terms": [model.terms.tobytes()], "bias": [model.bias], "weights": [model.weights.tobytes()], "factors": [model.factors.tobytes()]}
        )

    sample = labelled_sample(docs, labels.withColumn("label", F.col("label").cast("double")), sample_rows, id_col, text_col)
    rows = sample.mapInArrow(terms, "place long, label double, terms array<long>").repartition(1).sortWithinPartitions("place")
    found = rows.mapInArrow(learn, "terms binary, bias double, weights binary, factors binary").first()
    if not found:
        return fit_machine([], np.empty(0), min_documents)
    known = np.frombuffer(bytes(found.terms), np.uint64)
    factors = np.frombuffer(bytes(found.factors), np.float32)
    return FactorizationMachine(
        known, found.bias, np.frombuffer(bytes(found.weights), np.float32), factors.reshape(len(known), -1) if len(known) else factors.reshape(0, 1)
    )


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """How likely each whole text is toxic, from 0 to 1; a null text is scored as the empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [machine.score(term_hashes(text or "", word_codes())) for text in (text.as_py() for text in texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))), pa.float64())

    return score(text)
