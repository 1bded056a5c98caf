"""Removing byte strings that also start in an earlier document.

The place to look is found first: every string of the wanted length contains an
anchor, the run of 24 bytes with the least hash in it, so strings can only be
equal where an anchor occurs again. The pieces of text around such anchors are
brought together by anchor. Each collection of pieces is put in suffix order
column by column: every round takes in one more symbol of each piece, from its
end to its start, by a stable sort on the symbol that precedes each suffix (the
collection's Burrows-Wheeler transform). Neighbours in that order that share a
long enough prefix are the equal strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.counts import restore, squeeze
from pitwall.llm.keys import numbered
from pitwall.llm.repeats import FOUND, KEY, id_numbers, pack, packed_repeats, repeated_places, unpack, with_repeats
from pitwall.llm.words import blocks, equal_runs, gather_runs, hash_runs, mix, rolling, utf8

WIDTH, ANCHOR = 50, 24
#: Pieces that are put in order together, about.
TOGETHER = 1000
_VALUES = mix(np.arange(256))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: values.size - rest], values[rest:]) if rest else values


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of every anchor, and where each text begins."""
    _, texts = utf8(column)
    hashes, places, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    # Few texts at a time, so that the arrays stay in a processor's cache.
    for part in blocks([pa.RecordBatch.from_arrays([column], ["text"])], limit=1 << 16):
        found, at, size = _anchors(part.column(0))
        hashes.append(found)
        places.append(at + done)
        done += size
    return np.concatenate(hashes), np.concatenate(places), texts


def _anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    data, texts = utf8(column)
    if data.size < WIDTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), data.size
    hashes = rolling(_VALUES[data], ANCHOR)
    around = WIDTH - ANCHOR + 1
    least = _extreme(hashes, around, np.minimum)
    # Strings that would reach into the next text do not count.
    ends = np.repeat(texts[1:], np.diff(texts))[: least.size]
    least[np.arange(least.size) + WIDTH > ends] = 0
    edge = np.zeros(around - 1, np.uint64)
    places = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), around, np.maximum) == hashes)
    return hashes[places], places, data.size


def suffix_order(pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All suffixes of the pieces in order, as places in ``pieces``.

    Before each piece there must be one byte that belongs to none.
    """
    wall = np.zeros(pieces.size, bool)
    wall[starts - 1] = True
    ends = (starts + lengths).astype(np.int32)
    order = ends
    for _ in range(int(lengths.max())):
        before = order - 1
        before = before[~wall[before]]
        order = np.concatenate([ends, before[np.argsort(pieces[before], kind="stable")]])
    return order


def _equal_strings(pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of WIDTH bytes, in order, and a number for each distinct one."""
    left = np.zeros(pieces.size + 1, np.int32)
    left[gather_runs(np.arange(pieces.size), starts, lengths)] = np.repeat(starts + lengths, lengths)
    order = suffix_order(pieces, starts, lengths)
    order = order[left[order] - order >= WIDTH].astype(np.int64)
    eight = np.ndarray((pieces.size - 7,), "<u8", np.ascontiguousarray(pieces), strides=(1,))
    same = np.ones(max(order.size - 1, 0), bool)
    for step in (*range(0, WIDTH - 8, 8), WIDTH - 8):
        part = eight[order + step]
        same &= part[1:] == part[:-1]
    return order, np.append(0, np.cumsum(~same)) if order.size else order


def find(documents: DataFrame) -> DataFrame:
    """Spans of bytes that also start in a document with a smaller id, packed by ranges of ids.

    A span is its start times 256 plus its length. The texts are dealt out with all
    columns of ``documents``, so that a later step on the same table can use that shuffle again.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batch, places):
        data, texts = utf8(batch.column("text"))
        places = [np.unique(x) for x in places]
        owner = np.repeat(np.arange(len(places)), [x.size for x in places])
        at = np.concatenate([np.zeros(0, np.int64), *places]) + texts[owner]
        starts = np.maximum(at - (WIDTH - ANCHOR), texts[owner])
        lengths = np.minimum(at + WIDTH, texts[owner + 1]) - starts
        hashes = hash_runs(data, at, np.full(at.size, ANCHOR))
        bucket, lot = (hashes % np.uint64(buckets)).astype(np.int32), (hashes >> np.uint64(56)).astype(np.uint8)
        order = np.argsort(bucket, kind="stable")
        ids, inner = id_numbers(batch.column(KEY))[owner], (starts - texts[owner]).astype(np.uint32)
        parts = [order[a:b] for a, b in zip(*equal_runs(bucket[order]), strict=True)]
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([int(bucket[x[0]]) for x in parts], pa.int32()),
            "pieces": pa.array([squeeze(gather_runs(data, starts[x], lengths[x]).tobytes()) for x in parts], pa.binary()),
            "lots": pa.array([lot[x].tobytes() for x in parts], pa.binary()),
            "lengths": pa.array([lengths[x].astype(np.uint8).tobytes() for x in parts], pa.binary()),
            "ids": pa.array([pack(ids[x]) for x in parts], pa.binary()),
            "starts": pa.array([pack(inner[x]) for x in parts], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        texts, lots, sizes, ids, inner = (table.column(i).to_pylist() for i in (1, 2, 3, 4, 5))
        data = np.concatenate([restore(text, int(np.frombuffer(size, np.uint8).sum(dtype=np.int64)), np.uint8) for text, size in zip(texts, sizes, strict=True)])
        lengths = np.frombuffer(b"".join(sizes), np.uint8).astype(np.int64)
        who, inner = np.concatenate([unpack(x, np.int64) for x in ids]), np.concatenate([unpack(x, np.uint32) for x in inner])
        starts = np.cumsum(lengths) - lengths
        # Equal pieces are compared once.
        _, sample, which = np.unique(hash_runs(data, starts, lengths), return_index=True, return_inverse=True)
        least = np.full(sample.size, np.iinfo(np.int64).max)
        np.minimum.at(least, which, who)
        padded = np.append(np.uint8(0), data)
        earliest = np.zeros((sample.size, 2 * WIDTH), np.int64)
        # Collections that fit a processor's cache are ordered much faster; an anchor's pieces stay together.
        lot = np.frombuffer(b"".join(lots), np.uint8)[sample].astype(np.int64) * (1 + sample.size // TOGETHER) >> 8
        by_lot = np.argsort(lot, kind="stable")
        for a, b in zip(*equal_runs(lot[by_lot]), strict=True):
            chosen = by_lot[a:b]
            own = lengths[sample[chosen]]
            begins = np.cumsum(own + 1) - own
            order, number = _equal_strings(gather_runs(padded, starts[sample[chosen]], own + 1), begins, own)
            if order.size:
                piece = np.searchsorted(begins, order, "right") - 1
                first, _ = equal_runs(number)
                earliest[chosen[piece], order - begins[piece]] = np.minimum.reduceat(least[chosen[piece]], first)[number]
        strings = np.maximum(lengths - WIDTH + 1, 0)
        occurrence = np.repeat(np.arange(who.size), strings)
        at = np.arange(occurrence.size) - np.repeat(np.cumsum(strings) - strings, strings)
        gone = who[occurrence] > earliest[which[occurrence], at]
        a, b = equal_runs(2 * occurrence + gone)
        a, b = a[gone[a]], b[gone[a]]
        found = who[occurrence[a]], (inner[occurrence[a]].astype(np.int64) + at[a]) << 8 | (b - a + WIDTH - 1)
        return pa.Table.from_batches([packed_repeats(*found, np.uint64)])

    again = repeated_places(documents, anchors, first_too=True)
    schema = "bucket int, pieces binary, lots binary, lengths binary, ids binary, starts binary"
    return with_repeats(documents, again, cut, schema).groupBy("bucket").applyInArrow(compare, FOUND)


def digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row.

    Texts count as UTF-8 bytes, null as empty; rows with the same id and text are one document.
    """

    def finish(batch, places):
        data, texts = utf8(batch.column("text"))
        spans = np.concatenate([np.zeros(0, np.int64), *places])
        starts = (spans >> 8) + np.repeat(texts[:-1], [x.size for x in places])
        change = np.bincount(starts, minlength=data.size + 1) - np.bincount(starts + (spans & 255), minlength=data.size + 1)
        gone = np.cumsum(change)[: data.size] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = texts[:-1][np.diff(texts) > 0]
        begins[first] = gone[first]
        removed, runs = (np.diff(np.append(0, np.cumsum(x))[texts]) for x in (gone, begins))
        kept, cuts = data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[texts].tolist()
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array(np.diff(texts), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)], pa.string()),
        })

    rows, _ = numbered(documents.select("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return with_repeats(rows, find(rows), finish, schema, np.uint64)
