"""A factorisation machine that scores document quality.

A document's features are its distinct words (hashed), structure statistics cut
into bins, and metadata. Every feature has a weight and a short vector; the
vectors' products add what pairs of features say together. All pairs are summed
in linear time: half of the squared sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.labels import best_threshold, fitted_rows, labelled_logits, labelled_sample, score_documents, sigmoid
from pitwall.llm.words import LETTERS, LINES, NOT_SPACE, blocks, byte_class, find_runs, hash_runs, mix, owners, utf8

WORDS, BINS, SIZE = 1 << 16, 8, 4
#: Labelled documents of each class that the model is fitted on, at most.
FITTED = 2500
CUT = 0.3
CLASSES = {
    "upper": byte_class((0x41, 0x5A)),
    "digits": byte_class((0x30, 0x39)),
    "signs": byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
}


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each document, as (document, value) in that order."""
    table = np.unique(np.stack([owners(offsets).astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)]), axis=None)
    return (table >> np.uint64(40)).astype(np.int64), table & np.uint64((1 << 40) - 1)


def structure(column: pa.Array) -> np.ndarray:
    """Statistics of each text: length, word and line shape, signs, and repetition."""
    data, texts = utf8(column)
    size = np.maximum(np.diff(texts), 1)
    shares = []
    for members in CLASSES.values():
        counted = np.append(0, np.cumsum(members[data], dtype=np.int64))
        shares.append(np.diff(counted[texts]) / size)
    out = [np.log1p(size), *shares]
    for members in (NOT_SPACE, LINES):
        runs = find_runs(column, members)
        count = np.maximum(np.diff(runs.offsets), 1)
        document, _ = _distinct(hash_runs(runs.data, runs.starts, runs.lengths), runs.offsets)
        out += [size / count, np.bincount(document, minlength=size.size) / count]
    return np.stack(out, axis=1)


@dataclass
class Model:
    edges: np.ndarray  # bin edges of each statistic
    weights: np.ndarray
    vectors: np.ndarray
    constant: float
    metadata: tuple

    def features(self, batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The feature, value and document of every entry, by document."""
        column = batch.column("text")
        runs = find_runs(column, LETTERS, lower=True)
        document, words = _distinct(hash_runs(runs.data, runs.starts, runs.lengths), runs.offsets)
        values = 1 / np.sqrt(np.bincount(document, minlength=len(column)))[document] if document.size else np.zeros(0)
        found = [(words % np.uint64(WORDS)).astype(np.int64)]
        every = np.arange(len(column))
        statistics = structure(column)
        for i, edges in enumerate(self.edges):
            found.append(WORDS + i * BINS + np.searchsorted(edges, statistics[:, i], "right"))
        for i, name in enumerate(self.metadata):
            # Numbers count by their order of magnitude, null as a value of its own.
            number = np.nan_to_num(np.asarray(pc.fill_null(batch.column(name).cast("double"), -1.0)), nan=-1.0)
            level = np.where(number < 0, 0, 1 + np.log2(np.maximum(number, 0) + 1).astype(np.int64)).astype(np.uint64)
            found.append((mix(level + np.uint64(i << 32)) % np.uint64(WORDS)).astype(np.int64))
        more = len(found) - 1
        where = np.concatenate([document, np.tile(every, more)])
        order = np.argsort(where, kind="stable")
        return np.concatenate(found)[order], np.append(values, np.full(every.size * more, 0.5))[order], where[order]

    def logits(self, feature: np.ndarray, value: np.ndarray, document: np.ndarray) -> np.ndarray:
        if not feature.size:
            return np.zeros(0)
        begins = np.flatnonzero(np.diff(document, prepend=-1))
        scaled = self.vectors[feature] * value[:, None]
        total = np.add.reduceat(scaled, begins)
        pairs = (total**2 - np.add.reduceat(scaled**2, begins)).sum(axis=1) / 2
        return self.constant + np.add.reduceat(self.weights[feature] * value, begins) + pairs

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return sigmoid(self.logits(*self.features(batch)))

    def measure(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """One group for all, and each text's logit."""
        return np.zeros(batch.num_rows, np.int32), self.logits(*self.features(batch))


def train(sample: pa.Table, metadata: tuple = (), epochs: int = 8, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit on ``text, label`` and the metadata columns, all but every fifth row."""
    rng = np.random.default_rng(seed)
    parts = list(blocks(sample.combine_chunks().to_batches()))
    statistics = np.concatenate([structure(x.column("text")) for x in parts]) if parts else np.zeros((1, 8))
    edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0).T
    rows = WORDS + len(edges) * BINS
    model = Model(edges, np.zeros(rows), rng.normal(0, 0.05, (rows, SIZE)), 0.0, metadata)
    docs = []
    for part in parts:
        feature, value, document = model.features(part)
        cuts = np.searchsorted(document, np.arange(part.num_rows + 1))
        docs += [(feature[a:b], value[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    if not docs:
        return model
    truth = sample.column("label").to_numpy().astype(np.float64)
    fitted = fitted_rows(len(docs))
    share = min(max(truth[fitted].mean(), 1e-3), 1 - 1e-3)
    balance = np.where(truth > 0, 0.5 / share, 0.5 / (1 - share))
    squares = [np.full(model.weights.shape, 1e-3), np.full(model.vectors.shape, 1e-3)]

    def gather(chosen):
        sizes = [docs[i][0].size for i in chosen]
        return (*(np.concatenate([docs[i][k] for i in chosen]) for k in (0, 1)), np.repeat(np.arange(len(chosen)), sizes))

    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(fitted), max(1, fitted.size // batch)):
            feature, value, document = gather(chosen)
            error = (sigmoid(model.logits(feature, value, document)) - truth[chosen]) * balance[chosen] / chosen.size
            scaled = model.vectors[feature] * value[:, None]
            total = np.add.reduceat(scaled, np.flatnonzero(np.diff(document, prepend=-1)))
            push = (error[document] * value)[:, None]
            unique, which = np.unique(feature, return_inverse=True)
            for values, square, change in (
                (model.weights, squares[0], push[:, 0]), (model.vectors, squares[1], push * (total[document] - scaled))
            ):
                summed = np.zeros((unique.size, *values.shape[1:]))
                np.add.at(summed, which, change)
                square[unique] += summed**2
                values[unique] -= rate * summed / np.sqrt(square[unique])
            model.constant -= rate * error.sum()
    return model


def fit(documents: DataFrame, labels: DataFrame, per_label: int = FITTED, metadata: tuple = ("n_chars",)) -> Model:
    """Fit on at most ``per_label`` labelled documents of each class; all others that are not held out set the threshold.

    ``metadata`` names numeric columns of ``documents`` to learn from as well.
    """
    sample = labelled_sample(documents, labels, "quality", per_label, (*metadata, "doc_id"))
    model = train(sample, metadata)
    _, *found = labelled_logits(documents, labels, "quality", model.measure, sample, metadata)
    # Documents at the threshold shall score CUT.
    model.constant -= best_threshold(*found) - np.log(CUT / (1 - CUT))
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; empty texts are scored by their structure."""
    return score_documents(documents, model.score, CUT, model.metadata)
