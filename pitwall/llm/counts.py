"""Corpus-wide counts of hashed items, kept in a distributed table.

The table has one row for each range of hashes, so what a task holds depends on
the number of ranges, and the table grows with the corpus. Tasks add up what
they count before they send it. Hashes are 64 bits long and in rising order, and
numbers are sent as compressed columns of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.repeats import pack, unpack, unstep
from pitwall.llm.words import blocks, equal_runs
from pitwall.store import materialize

#: Counted items that a task holds before it sends them, about.
HELD = 3 << 20
TABLE = "bucket int, n int, hashes binary, target binary, background binary"
ANSWERS = "block long, bucket int, n int, target binary, background binary"


def squeeze(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def restore(data: bytes, n: int, kind, read: Callable = unpack) -> np.ndarray:
    """``n`` numbers of which ``squeeze`` got the packed bytes."""
    return read(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind) if n else np.zeros(0, kind)


def squeeze_hashes(hashes: np.ndarray) -> bytes:
    """Rising hashes by their differences."""
    return squeeze(pack(np.diff(hashes, prepend=np.uint64(0))))


def hashes_of(data: bytes, n: int) -> np.ndarray:
    return restore(data, n, np.uint64, unstep).view(np.uint64)


def ranges(hashes: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Each range's number and its part of the rising hashes."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(*equal_runs(bucket), strict=True)]


def add_up(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all parts in rising order, and their summed counts."""
    hashes, counts = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts, strict=True))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    begins, _ = equal_runs(hashes)
    return hashes[begins], np.add.reduceat(counts[order], begins) if begins.size else counts


def partial_counts(table: DataFrame, hashed: Callable, buckets: int) -> DataFrame:
    """How often each item occurs in the texts that a task has held together: ``bucket, n, hashes, counts``."""

    def count(batches):
        def send():
            hashes, counts = add_up(held)
            rows = [(b, own.stop - own.start, squeeze_hashes(hashes[own]), squeeze(pack(counts[own]))) for b, own in ranges(hashes, buckets)]
            return pa.RecordBatch.from_pylist([dict(zip(sent.names, row, strict=True)) for row in rows], sent)

        held: list = []
        for batch in blocks(batches):
            held.append(np.unique(hashed(batch.column(0)), return_counts=True))
            if sum(hashes.size for hashes, _ in held) > HELD:
                yield send()
                held = []
        yield send()

    sent = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
    return table.select("text").mapInArrow(count, "bucket int, n int, hashes binary, counts binary")


def counted(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and counts that a row holds."""
    return hashes_of(row["hashes"], row["n"]), restore(row["counts"], row["n"], np.int64)


def count_items(target: DataFrame, background: DataFrame, hashed: Callable, buckets: int) -> DataFrame:
    """How often each item occurs in the texts of both tables: a row of TABLE for each range.

    ``hashed(column)`` returns the hashes of all items in a column of texts.
    """

    def total(table: pa.Table) -> pa.Table:
        parts: dict[bool, list] = {True: [], False: []}
        for row in table.to_pylist():
            parts[row["wanted"]].append(counted(row))
        both = add_up(parts[True]), add_up(parts[False])
        every = np.union1d(both[0][0], both[1][0])
        columns = [counts_at(every, *own) for own in both]
        made = {"bucket": table.column("bucket")[:1], "n": pa.array([every.size], pa.int32()), "hashes": [squeeze_hashes(every)]}
        return pa.table(made | {name: [squeeze(pack(x))] for name, x in zip(("target", "background"), columns, strict=True)})

    rows = [partial_counts(table, hashed, buckets).withColumn("wanted", F.lit(wanted)) for table, wanted in ((target, True), (background, False))]
    return materialize(rows[0].union(rows[1]).groupBy("bucket").applyInArrow(total, TABLE))


def counts_at(wanted: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of the wanted hashes, 0 for those that are not among the rising ``hashes``."""
    at = np.searchsorted(hashes, wanted)
    found = np.append(hashes, np.uint64(0))[at] == wanted
    return np.where(found & (at < hashes.size), np.append(counts, 0)[at], 0)


def look_up(texts: DataFrame, items: Callable, table: DataFrame, buckets: int) -> DataFrame:
    """The counts of the items of each block: ``block, bucket, n, target, background``.

    ``items(row)`` returns a block's distinct hashes in rising order. A block's
    counts, in order of ``bucket``, are in the same order.
    """

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = items(row)
                found = [(row["block"], b, own.stop - own.start, squeeze_hashes(hashes[own])) for b, own in ranges(hashes, buckets)]
                yield pa.RecordBatch.from_pylist([dict(zip(asked.names, x, strict=True)) for x in found], asked)

    def answer(questions: pa.Table, known: pa.Table) -> pa.Table:
        both = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
        for row in known.to_pylist():
            hashes = hashes_of(row["hashes"], row["n"])
            both = [(hashes, restore(row[name], row["n"], np.int64)) for name in ("target", "background")]
        return answers(questions.to_pylist(), both)

    asked = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary())])
    questions = texts.mapInArrow(ask, "block long, bucket int, n int, hashes binary")
    return questions.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(answer, ANSWERS)


def answers(questions: list[dict], both: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """A row of ANSWERS for each question, from the hashes and counts of the target and the background."""
    rows = []
    for row in questions:
        wanted = hashes_of(row["hashes"], row["n"])
        target, background = (squeeze(pack(counts_at(wanted, *own))) for own in both)
        rows.append({"block": row["block"], "bucket": row["bucket"], "n": row["n"], "target": target, "background": background})
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.Table.from_pylist(rows, pa.schema(list(zip(("block", "bucket", "n", "target", "background"), kinds, strict=True))))


def count_and_look_up(texts: DataFrame, items: Callable, target: DataFrame, hashed: Callable, buckets: int) -> DataFrame:
    """What ``look_up`` returns, where the background is the very texts that ask.

    A block sends its items once, with its own counts of them. They are added up
    and answered in the same place, so no table of all items is kept or sent.
    ``items(row)`` returns a block's distinct hashes in rising order and their
    counts, ``hashed(column)`` the hashes of all items in a column of texts.
    """

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = items(row)
                found = [
                    (b, own.stop - own.start, squeeze_hashes(hashes[own]), squeeze(pack(counts[own])), row["block"]) for b, own in ranges(hashes, buckets)
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(asked.names, x, strict=True)) for x in found], asked)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        questions = [row for row in rows if row["block"] is not None]
        return answers(questions, [add_up(map(counted, own)) for own in ([row for row in rows if row["block"] is None], questions)])

    asked = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary()), ("block", pa.int64())])
    questions = texts.mapInArrow(ask, "bucket int, n int, hashes binary, counts binary, block long")
    wanted = partial_counts(target, hashed, buckets).withColumn("block", F.lit(None).cast("long"))
    return questions.union(wanted).groupBy("bucket").applyInArrow(answer, ANSWERS)
