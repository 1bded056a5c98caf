"""A convolutional text classifier for toxicity, trained in numpy.

A word's embedding is the sum of three rows of a hashed table: for the whole
word and for its first four and five bytes, so that unseen forms of a known
stem are recognised. Filters over one, two and three words slide over the whole
text; each keeps its largest value, and a logistic layer scores those. The
decision threshold is calibrated for each language, which the model tells from
the words themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.labels import best_threshold, fitted_rows, labelled_logits, labelled_sample, score_documents, sigmoid
from pitwall.llm.words import LETTERS, blocks, find_runs, hash_runs

ROWS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Labelled documents of each class that the model is fitted on, at most.
FITTED = 2500
CUT = 0.5
#: The filter columns of each width and word offset in the table of projections.
TAPS = [(width, offset) for width in WIDTHS for offset in range(width)]


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three table rows for each word, and the first word of each text."""
    runs = find_runs(column, LETTERS, lower=True)
    parts = [hash_runs(runs.data, runs.starts, np.minimum(runs.lengths, n)) + np.uint64(n) for n in (1 << 30, 4, 5)]
    return np.stack([(x % np.uint64(ROWS)).astype(np.int64) for x in parts], axis=1), runs.offsets


def convolve(taps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each width's projections over its words; beyond the end of a text there are zeros."""
    out, column = [], 0
    for width in WIDTHS:
        total = taps[:, column : column + FILTERS].copy()
        for offset in range(1, width):
            column += FILTERS
            moved = np.zeros_like(total)
            moved[:-offset] = taps[offset:, column : column + FILTERS]
            for back in range(1, offset + 1):
                last = offsets[1:] - back
                moved[last[last >= offsets[:-1]]] = 0
            total += moved
        column += FILTERS
        out.append(total)
    return np.concatenate(out, axis=1)


def languages_of(rows: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> np.ndarray:
    """The likeliest language of each text by its words; 0 without words."""
    found = np.zeros(offsets.size - 1, np.int64)
    some = np.flatnonzero(np.diff(offsets))
    if some.size:
        found[some] = np.add.reduceat(language[rows[:, 0]], offsets[some], axis=0).argmax(axis=1)
    return found


@dataclass
class Model:
    embedding: np.ndarray
    filters: np.ndarray  # one column for each tap and filter
    bias: np.ndarray
    output: np.ndarray
    constant: float
    language: np.ndarray  # log-probability of each row's words by language
    thresholds: np.ndarray

    def logits(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not hasattr(self, "_table"):
            self._table = self.embedding @ self.filters
        pooled = np.zeros((offsets.size - 1, self.bias.size), np.float32)
        some = np.flatnonzero(np.diff(offsets))
        if some.size:
            taps = self._table[rows[:, 0]]
            taps += self._table[rows[:, 1]]
            taps += self._table[rows[:, 2]]
            pooled[some] = np.maximum.reduceat(convolve(taps, offsets), offsets[some], axis=0)
        return np.maximum(pooled + self.bias, 0) @ self.output + self.constant

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        spoken, logits = self.measure(batch)
        return sigmoid(np.where(np.isnan(logits), -3.0, logits - self.thresholds[spoken]))

    def measure(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and logit, which is not a number for texts without words."""
        rows, offsets = word_rows(batch.column("text"))
        return languages_of(rows, offsets, self.language), np.where(np.diff(offsets) > 0, self.logits(rows, offsets), np.nan)

    def calibrate(self, spoken: np.ndarray, logits: np.ndarray, truth: np.ndarray, count: np.ndarray) -> None:
        """Set each language's threshold by ``count`` documents of each language, logit and label."""
        overall = best_threshold(logits, truth, count)
        self.thresholds = np.full(self.language.shape[1], overall)
        for i in range(self.thresholds.size):
            own = spoken == i
            toxic = count[own & (truth > 0)].sum()
            if 0 < toxic < count[own].sum():  # the fewer examples, the closer to the threshold of all languages
                trust = toxic / (toxic + 20)
                self.thresholds[i] += trust * (best_threshold(logits[own], truth[own], count[own]) - overall)


def _language_table(rows: np.ndarray, owner: np.ndarray, language: np.ndarray, count: int) -> np.ndarray:
    table = np.full((ROWS, count), 0.05, np.float32)
    np.add.at(table, (rows[:, 0], language[owner]), 1)
    return np.log(table / table.sum(axis=0))


def train(sample: pa.Table, steps: int = 200, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit on ``text, label, lang`` in about ``steps`` steps, all but every fifth row; thresholds are left at 0."""
    rng = np.random.default_rng(seed)
    parts = [word_rows(x.column("text")) for x in blocks(sample.combine_chunks().to_batches())]
    docs = [rows[a:b] for rows, offsets in parts for a, b in zip(offsets, offsets[1:], strict=False)]
    truth = sample.column("label").to_numpy().astype(np.float32)
    names = pc.fill_null(sample.column("lang").cast("string"), "").combine_chunks().dictionary_encode()
    language = names.indices.to_numpy()
    filters = rng.normal(0, 0.5, (SIZE, len(TAPS) * FILTERS)).astype(np.float32)
    model = Model(
        np.zeros((ROWS, SIZE), np.float32), filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32),
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0, np.zeros((ROWS, 1)), np.zeros(1),
    )
    usable = np.array([i for i, doc in enumerate(docs) if len(doc)], np.int64)
    if not usable.size:
        return model
    every = np.concatenate([docs[i] for i in usable])
    sizes = np.array([len(docs[i]) for i in usable])
    model.language = _language_table(every, np.repeat(usable, sizes), language, max(1, len(names.dictionary)))
    model.thresholds = np.zeros(model.language.shape[1])
    fitted = np.intersect1d(usable, fitted_rows(len(docs)))
    if not fitted.size:
        fitted = usable
    balance = np.where(truth > 0, 0.5 / max(truth[fitted].mean(), 1e-3), 0.5 / max(1 - truth[fitted].mean(), 1e-3))
    squares = [np.full(x.shape, 1e-3, np.float32) for x in (model.embedding, model.filters, model.bias, model.output)]
    for _ in range(max(3, steps * batch // fitted.size)):
        for chosen in np.array_split(rng.permutation(fitted), max(1, fitted.size // batch)):
            _step(model, squares, [docs[i] for i in chosen], truth[chosen], balance[chosen], rate)
    del model._table
    return model


def _step(model: Model, squares: list, docs: list, truth: np.ndarray, balance: np.ndarray, rate: float) -> None:
    """One step of Adagrad; only the words where a filter was largest get a gradient."""
    rows = np.concatenate(docs)
    offsets = np.append(0, np.cumsum([len(x) for x in docs]))
    words = model.embedding[rows].sum(axis=1)
    maps = convolve(words @ model.filters, offsets)
    at = np.stack([a + maps[a:b].argmax(axis=0) for a, b in zip(offsets, offsets[1:], strict=False)])
    pooled = np.take_along_axis(maps, at, axis=0) + model.bias
    active = np.maximum(pooled, 0)
    error = (sigmoid(active @ model.output + model.constant) - truth) * balance / len(docs)
    back = error[:, None] * model.output * (pooled > 0)
    changes = np.zeros_like(model.filters)
    end = offsets[1:, None]
    touched, pushes = [], []
    for tap, (width, offset) in enumerate(TAPS):
        own = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
        where = at[:, own] + offset
        push = np.where(where < end, back[:, own], 0)
        where = np.minimum(where, end - 1)
        columns = slice(tap * FILTERS, (tap + 1) * FILTERS)
        changes[:, columns] = np.einsum("dfs,df->sf", words[where], push)
        touched.append(where.ravel())
        pushes.append((push[:, :, None] * model.filters[:, columns].T).reshape(-1, SIZE))
    hit = rows[np.concatenate(touched)]
    push = np.concatenate(pushes)
    unique, which = np.unique(hit, return_inverse=True)
    change = np.zeros((unique.size, SIZE), np.float32)
    for column in which.reshape(hit.shape).T:
        np.add.at(change, column, push)
    squares[0][unique] += change**2
    model.embedding[unique] -= rate * change / np.sqrt(squares[0][unique])
    for value, square, change in (
        (model.filters, squares[1], changes), (model.bias, squares[2], back.sum(axis=0)), (model.output, squares[3], error @ active)
    ):
        square += change**2
        value -= rate * change / np.sqrt(square)
    model.constant -= rate * float(error.sum())
    model._table = None


def fit(documents: DataFrame, labels: DataFrame, per_label: int = FITTED) -> Model:
    """Fit on at most ``per_label`` labelled documents of each class; all others that are not held out set the thresholds."""
    sample = labelled_sample(documents, labels, "toxic", per_label, ("lang", "doc_id"))
    model = train(sample)
    model.calibrate(*labelled_logits(documents, labels, "toxic", model.measure, sample))
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; texts without words score low."""
    return score_documents(documents, model.score, CUT)


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows that the model does not call toxic, with all their columns."""

    def run(batches):
        for batch in blocks(batches):
            yield batch.filter(pa.array(model.score(batch) < CUT))

    return documents.mapInArrow(run, documents.schema)
