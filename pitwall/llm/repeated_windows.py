"""Removing word sequences that occur earlier in the corpus.

Every run of a fixed number of words gets a Rabin-Karp hash. Spark brings equal
hashes together; all but the earliest occurrence are repeats, and the repeated
windows of a document merge into maximal removal intervals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.keys import numbered
from pitwall.llm.repeats import KEY, repeated_places, with_repeats
from pitwall.llm.words import NOT_SPACE, Runs, find_runs, gather_runs, hash_runs, rolling, utf8, window_starts

WIDTH = 20


def find(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where windows of ``width`` words start that also start earlier, packed by ranges of ids."""

    def hashed(column):
        runs = find_runs(column, NOT_SPACE)
        places = window_starts(runs.offsets, width)
        return rolling(hash_runs(runs.data, runs.starts, runs.lengths), width)[places], places, runs.offsets

    return repeated_places(documents, hashed)


def covered(runs: Runs, places: list[np.ndarray], width: int) -> np.ndarray:
    """For each word whether a repeated window covers it."""
    starts = np.concatenate([np.zeros(0, np.int64), *(at + first for at, first in zip(places, runs.offsets, strict=False))])
    change = np.bincount(starts, minlength=runs.starts.size + 1) - np.bincount(
        starts + width, minlength=runs.starts.size + 1
    )
    return np.cumsum(change)[: runs.starts.size] > 0


def digests(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row.

    The digest is over the kept words joined by one space. Null and empty texts
    have no words; rows with the same id and text count as one document.
    """

    def finish(batch, places):
        runs = find_runs(batch.column("text"), NOT_SPACE)
        kept = ~covered(runs, places, width)
        lengths = runs.lengths[kept] + 1
        spaced = gather_runs(np.append(runs.data, np.uint8(0)), runs.starts[kept], lengths)
        ends = np.append(0, np.cumsum(lengths))
        spaced[ends[1:] - 1] = 0x20
        before = np.append(0, np.cumsum(kept))[runs.offsets]
        data, cuts = spaced.tobytes(), ends[before].tolist()
        made = {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(runs.offsets), pa.int64()),
            "n_removed": pa.array(np.diff(runs.offsets) - np.diff(before), pa.int64()),
            "kept_sha256": pa.array(
                [hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)], pa.string()
            ),
        }
        return pa.RecordBatch.from_pydict(made)

    rows, _ = numbered(documents.select("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string"
    return with_repeats(rows, find(rows, width), finish, schema)


def cut_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents without their repeated windows, with all their columns.

    A text that repeats nothing stays as it is. A document of which nothing is
    left goes; ``n_chars``, where there is such a column, follows the new text.
    """

    def finish(batch, places):
        batch = batch.drop_columns([KEY])
        column = batch.column("text")
        runs = find_runs(column, NOT_SPACE)
        removed = covered(runs, places, width)
        data, texts = utf8(column)
        # A word goes with the white space after it.
        until = np.append(runs.starts[1:], data.size)
        last = runs.offsets[1:][np.diff(runs.offsets) > 0] - 1
        until[last] = texts[1:][np.diff(runs.offsets) > 0]
        change = np.zeros(data.size + 1, np.int32)
        np.add.at(change, runs.starts[removed], 1)
        np.add.at(change, until[removed], -1)
        kept = np.cumsum(change)[:-1] == 0
        left, cuts = data[kept].tobytes(), np.append(0, np.cumsum(kept))[texts].tolist()
        new = [left[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)]
        touched = np.array([len(x) > 0 for x in places], bool)
        text = pc.if_else(pa.array(touched), pa.array(new, column.type), column)
        columns = {name: batch.column(name) for name in batch.schema.names} | {"text": text}
        if "n_chars" in columns:
            old = columns["n_chars"]
            columns["n_chars"] = pc.if_else(pa.array(touched), pc.utf8_length(text).cast(old.type), old)
        gone = np.array([bool(t) and not x.strip() for t, x in zip(touched, new, strict=True)], bool)
        return pa.RecordBatch.from_pydict(columns, batch.schema).filter(pa.array(~gone))

    rows, _ = numbered(documents)
    return with_repeats(rows, find(rows, width), finish, documents.schema)
