"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and labels every
position with language probabilities. It starts afresh at each word (very long
words are read in pieces), so each distinct word of a block of documents is
read once, however often it occurs. A document's probabilities pool those of
all positions. Training is backpropagation through time, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.labels import held_out, labelled_sample, sigmoid
from pitwall.llm.words import ASCII_LETTERS, LETTERS, blocks, find_runs, hash_runs

#: Units in each direction, and the most bytes that are read in one go.
UNITS, LONGEST = 12, 16
#: Documents of each language that the model is fitted on, at most.
FITTED = 400
UNKNOWN = "und"


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words in pieces of at most LONGEST bytes: bytes, starts, lengths, first piece of each text."""
    runs = find_runs(column, LETTERS, lower=True)
    count = -(-runs.lengths // LONGEST)
    begins = np.append(0, np.cumsum(count))
    inner = np.arange(int(begins[-1])) - np.repeat(begins[:-1], count)
    starts = np.repeat(runs.starts, count) + inner * LONGEST
    lengths = np.minimum(np.repeat(runs.starts + runs.lengths, count) - starts, LONGEST)
    return runs.data, starts, lengths, begins[runs.offsets]


def letters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backwards: bool) -> np.ndarray:
    """One row of bytes for each step, one column for each piece."""
    step = np.arange(int(lengths.max()))[:, None]
    at = np.minimum(step, lengths - 1)
    return data[starts + (lengths - 1 - at if backwards else at)]


@dataclass
class Direction:
    """Gated recurrent units; the columns are update gate, reset gate and candidate."""

    of_byte: np.ndarray
    of_state: np.ndarray
    output: np.ndarray

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        state = np.zeros((codes.shape[1], UNITS), np.float32)
        states, kept = [], []
        for row in codes:
            given = self.of_byte[row]
            gates = sigmoid(given[:, : 2 * UNITS] + state @ self.of_state[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + (reset * state) @ self.of_state[:, 2 * UNITS :])
            kept.append((state, update, reset, new))
            state = state + update * (new - state)
            states.append(state)
        return np.stack(states), kept

    def back(self, codes: np.ndarray, kept: list, pushes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the byte and state weights, from those of the states."""
        of_byte, of_state = np.zeros_like(self.of_byte), np.zeros_like(self.of_state)
        later = np.zeros_like(pushes[0])
        for row, (state, update, reset, new), push in zip(codes[::-1], kept[::-1], pushes[::-1], strict=True):
            push = push + later
            d_new = push * update * (1 - new**2)
            d_held = d_new @ self.of_state[:, 2 * UNITS :].T
            d_gates = np.concatenate(
                [push * (new - state) * update * (1 - update), d_held * state * reset * (1 - reset)], axis=1
            )
            of_state[:, : 2 * UNITS] += state.T @ d_gates
            of_state[:, 2 * UNITS :] += (reset * state).T @ d_new
            np.add.at(of_byte, row, np.concatenate([d_gates, d_new], axis=1))
            later = push * (1 - update) + d_held * reset + d_gates @ self.of_state[:, : 2 * UNITS].T
        return of_byte, of_state


@dataclass
class Model:
    languages: list[str]
    forwards: Direction | None = None
    backwards: Direction | None = None
    constant: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages, summed over each piece's positions."""
        out = np.zeros((starts.size, len(self.languages)), np.float32)
        for size in np.unique(lengths):
            for own in np.array_split(np.flatnonzero(lengths == size), 1 + np.count_nonzero(lengths == size) // 8192):
                ahead, _ = self.forwards.run(letters(data, starts[own], lengths[own], False))
                behind, _ = self.backwards.run(letters(data, starts[own], lengths[own], True))
                scores = ahead @ self.forwards.output + behind[::-1] @ self.backwards.output + self.constant
                scores -= scores.max(axis=2, keepdims=True)
                out[own] = (scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))).sum(axis=0)
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Language probabilities of each text; all alike without words."""
        data, starts, lengths, offsets = pieces(column)
        pooled = np.zeros((len(column), len(self.languages)))
        some = np.flatnonzero(np.diff(offsets))
        if some.size:
            _, sample, which = np.unique(hash_runs(data, starts, lengths), return_index=True, return_inverse=True)
            read = self.read(data, starts[sample], lengths[sample])
            summed = np.add.reduceat(read[which].astype(np.float64), offsets[some], axis=0)
            # Neighbouring positions say much the same, so a word counts about as one observation.
            pooled[some] = summed / (np.add.reduceat(lengths, offsets[some]) / np.diff(offsets)[some])[:, None]
        pooled = np.exp(pooled - pooled.max(axis=1, keepdims=True))
        return pooled / pooled.sum(axis=1, keepdims=True)


def train(sample: pa.Table, steps: int = 500, batch: int = 192, rate: float = 0.01, seed: int = 7) -> Model:
    """Fit on ``text, label``: words of all languages in equal shares, by Adam."""
    rng = np.random.default_rng(seed)
    names = sorted(set(sample.column("label").to_pylist()))
    model = Model(names)
    if not names:
        return model
    columns = [sample.filter(np.array(sample.column("label").to_pylist()) == name).column("text") for name in names]
    words = [pieces(column.combine_chunks()) for column in columns]
    scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model.forwards, model.backwards = (
        Direction(scale(256, 3 * UNITS), scale(UNITS, 3 * UNITS), scale(UNITS, len(names))) for _ in range(2)
    )
    model.constant = np.zeros(len(names), np.float32)
    able = [i for i, w in enumerate(words) if w[1].size]
    if len(names) < 2 or not able:
        return model
    both = (model.forwards, model.backwards)
    values = [x for d in both for x in (d.of_byte, d.of_state, d.output)] + [model.constant]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        length = 0
        chosen = []
        for i in able:
            data, starts, lengths, _ = words[i]
            at = rng.integers(0, starts.size, batch // len(able) + 1)
            chosen.append((i, data, starts[at], lengths[at]))
            length = max(length, int(lengths[at].max()))
        truth = np.concatenate([np.full(s.size, i) for i, _, s, _ in chosen])
        sizes = np.concatenate([n for *_, n in chosen])
        codes = [
            np.concatenate(
                [np.pad(letters(d, s, n, way), ((0, length - int(n.max())), (0, 0))) for _, d, s, n in chosen], axis=1
            )
            for way in (False, True)
        ]
        runs = [d.run(c) for d, c in zip(both, codes, strict=True)]
        place = np.arange(length)[:, None]
        valid = place < sizes
        mirror = np.where(valid, sizes - 1 - place, 0)
        every = np.arange(truth.size)
        scores = runs[0][0] @ both[0].output + runs[1][0][mirror, every] @ both[1].output + model.constant
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        push = scores / scores.sum(axis=2, keepdims=True)
        push[:, every, truth] -= 1
        push = (push * valid[:, :, None] / valid.sum()).astype(np.float32)
        mirrored = push[mirror, every] * valid[:, :, None]
        changes = []
        for direction, code, (states, kept), own in zip(both, codes, runs, (push, mirrored), strict=True):
            changes += [*direction.back(code, kept, own @ direction.output.T), np.einsum("tbu,tbl->ul", states, own)]
        changes.append(push.sum(axis=(0, 1)))
        for value, mean, square, change in zip(values, means, squares, changes, strict=True):
            mean += 0.1 * (change - mean)
            square += 0.01 * (change**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit(documents: DataFrame, per_language: int = FITTED) -> Model:
    """Fit on at most ``per_language`` documents of each language in ``lang``, none of them held out."""
    return train(labelled_sample(documents, documents, "lang", per_language))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row.

    ``score`` is the probability of the predicted language. A text that is
    null or has no letter is ``und`` with score 0.
    """

    def run(batches):
        for batch in blocks(batches):
            column = batch.column("text")
            plain = np.diff(find_runs(column, LETTERS).offsets) > 0
            # Bytes beyond ASCII may all be signs; only those texts without a common letter are looked at.
            certain = np.diff(find_runs(column, ASCII_LETTERS).offsets) > 0
            for i in np.flatnonzero(plain & ~certain):
                plain[i] = any(map(str.isalpha, column[int(i)].as_py()))
            known = plain if model.languages else np.zeros(len(column), bool)
            chances = model.probabilities(column) if model.languages else np.zeros((len(column), 1))
            best = chances.argmax(axis=1)
            made = [
                pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], pa.string()),
                pa.array(np.where(known, chances.max(axis=1), 0.0)),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *made], ["doc_id", "held_out", "lang_pred", "score"]
            )

    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
