"""Finding what occurs again in a corpus, by hashes that meet in the same task.

Tasks hash the places of their documents (word windows, say) and deal the
hashes out by their leading bits, packed as columns of bytes. Places that equal
an earlier one in the same block of documents are known to be repeats at once
and are not compared again, so a passage that a third of all documents share
sends one hash per block, not one per document. The repeats found come back to
the documents by ranges of ids, again packed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import blocks, equal_runs

#: Documents whose ids agree but for these low bits get their repeats together.
ID_BITS = 8
LAST = np.iinfo(np.int64).max
#: The column with the number that tells documents apart.
KEY = "_key"
FOUND = "id_range long, ids binary, places binary"
SENT = "bucket int, hashes binary, places binary, ids binary, offsets binary"


def pack(values: np.ndarray) -> bytes:
    """Fixed-width numbers as columns of bytes, which compress far better than rows."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def steps(values: np.ndarray, kind) -> bytes:
    """Rising numbers by their differences."""
    return pack(np.diff(values, prepend=0).astype(kind))


def unstep(data: bytes, kind) -> np.ndarray:
    return np.cumsum(unpack(data, kind).astype(np.int64))


def id_numbers(column: pa.Array) -> np.ndarray:
    """Document ids as numbers; a null id comes last."""
    return np.asarray(column.cast(pa.int64()).fill_null(LAST))


def packed_repeats(ids: np.ndarray, places: np.ndarray, kind=np.uint32) -> pa.RecordBatch:
    """Places in documents, as numbers of the given kind, in rows for each range of ids."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    ranges = ids >> ID_BITS
    rows = [
        (int(ranges[a]), steps(ids[a:b] - (ranges[a] << ID_BITS), np.uint8), pack(places[a:b].astype(kind)))
        for a, b in zip(*equal_runs(ranges), strict=True)
    ]
    numbers, who, where = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array(who, pa.binary()), pa.array(where, pa.binary())], ["id_range", "ids", "places"]
    )


def repeated_places(documents: DataFrame, hashed: Callable, first_too: bool = False) -> DataFrame:
    """Places whose hash also occurs earlier: in a document with a smaller KEY, or before it in the same document.

    With ``first_too``, the earliest place of each repeated hash is among them.

    ``hashed(column)`` gets texts and returns a hash for some of their places,
    the places in rising order over all texts, and the first place of each text.
    The result has packed rows for ranges of ids.
    """
    session = documents.sparkSession
    bits = max(4, int(session.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)

    def deal(batches):
        for number, batch in enumerate(blocks(batches)):
            ids = id_numbers(batch.column(0))
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            hashes, places, offsets = hashed(batch.column(1).take(pa.array(order)))
            if not hashes.size:
                continue
            document = np.searchsorted(offsets, places, "right") - 1
            who, where = ids[document], places - offsets[document]
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            first = first[which]
            # Rows with one KEY are one document; its equal places are not repeats of each other.
            known = (who != who[first]) | (where != where[first])
            if known.any():
                # These need no comparison; any task can pass them on.
                passed = known.copy()
                if first_too:
                    passed[first[known]] = True
                repeats = packed_repeats(who[passed], where[passed])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((np.arange(repeats.num_rows) + 7 * number) % (1 << bits), pa.int32()),
                        pa.array([b""] * repeats.num_rows, pa.binary()),
                        repeats.column("places"),
                        repeats.column("ids"),
                        pa.array([pack(np.array([r])) for r in repeats.column("id_range").to_pylist()], pa.binary()),
                    ],
                    ["bucket", "hashes", "places", "ids", "offsets"],
                )
            left = np.flatnonzero(~known)
            bucket = (hashes[left] >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            left, bucket = left[order], bucket[order]
            cuts, ends = equal_runs(bucket)
            parts = [left[a:b] for a, b in zip(cuts, ends, strict=True)]
            shared = steps(ids, np.int64), steps(offsets[:-1], np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[cuts], pa.int32()),
                    pa.array([pack(hashes[part]) for part in parts], pa.binary()),
                    pa.array([steps(places[part], np.uint32) for part in parts], pa.binary()),
                    pa.array([shared[0]] * len(parts), pa.binary()),
                    pa.array([shared[1]] * len(parts), pa.binary()),
                ],
                ["bucket", "hashes", "places", "ids", "offsets"],
            )

    def compare(table: pa.Table) -> pa.Table:
        hashes, who, where, done = [], [], [], []
        for batch in table.to_batches():
            for packed, places, ids, offsets in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3, 4)), strict=True):
                if not packed:
                    number = int(unpack(offsets, np.int64)[0])
                    done.append(pa.RecordBatch.from_pydict({"id_range": [number], "ids": [ids], "places": [places]}))
                    continue
                hashes.append(unpack(packed, np.uint64))
                at, begins = unstep(places, np.uint32), unstep(offsets, np.uint32)
                document = np.searchsorted(begins, at, "right") - 1
                who.append(unstep(ids, np.int64)[document])
                where.append((at - begins[document]).astype(np.uint32))
        if hashes:
            hashes, who, where = map(np.concatenate, (hashes, who, where))
            order = np.argsort(hashes)
            hashes = hashes[order]
            again = np.zeros(hashes.size + 1, bool)
            again[1:-1] = hashes[1:] == hashes[:-1]
            several = again[1:] | again[:-1]
            hashes, order = hashes[several], order[several]
            who, where = who[order], where[order]
            order = np.lexsort((where, who, hashes))
            hashes, who, where = hashes[order], who[order], where[order]
            begins, ends = equal_runs(hashes)
            first = np.repeat(begins, ends - begins)
            later = (who != who[first]) | (where != where[first]) | first_too
            done.append(packed_repeats(who[later], where[later]))
        kind = pa.schema([("id_range", pa.int64()), ("ids", pa.binary()), ("places", pa.binary())])
        return pa.Table.from_batches([batch.cast(kind) for batch in done], kind)

    sent = documents.select(KEY, "text").mapInArrow(deal, SENT)
    return sent.groupBy("bucket").applyInArrow(compare, FOUND)


def with_repeats(documents: DataFrame, found: DataFrame, finish: Callable, schema, kind=np.uint32) -> DataFrame:
    """Give documents to ``finish`` together with their repeated places.

    ``finish(batch, places)`` gets a record batch with the columns of
    ``documents`` and an array of places for each of its rows.
    """
    column = F.shiftright(KEY, ID_BITS)

    def join(own: pa.Table, repeats: pa.Table) -> pa.Table:
        # The lists of places are short against the texts of the same documents.
        rows = list(zip(repeats.column("ids").to_pylist(), repeats.column("places").to_pylist(), strict=True))
        base = own.column("_range")[0].as_py() << ID_BITS
        ids = np.concatenate([np.zeros(0, np.int64), *(unstep(a, np.uint8) + base for a, _ in rows)])
        places = np.concatenate([np.zeros(0, kind), *(unpack(b, kind) for _, b in rows)])
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        out = []
        for batch in blocks(own.drop_columns(["_range"]).combine_chunks().to_batches()):
            numbers = id_numbers(batch.column(KEY))
            cuts = zip(np.searchsorted(ids, numbers), np.searchsorted(ids, numbers, "right"), strict=True)
            out.append(finish(batch, [places[a:b].astype(np.int64) for a, b in cuts]))
        return pa.Table.from_batches(out)

    keyed = documents.select(column.alias("_range"), *documents.columns)
    return keyed.groupBy("_range").cogroup(found.groupBy("id_range")).applyInArrow(join, schema)
