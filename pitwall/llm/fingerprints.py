"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so the cuts
move along with the content when something is inserted before it. Chunk sizes
are normalised: up to the normal size a cut needs a rarer hash than beyond it.
A fingerprint is the set of a text's chunk digests with their lengths; how much
of one text another contains is the summed length of the shared chunks.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import blocks, hash_runs, mix, utf8

#: Chunk sizes in bytes; all but a text's last chunk lie between the first and the last.
SHORTEST, NORMAL, LONGEST = 16, 40, 160
#: Bits of the gear hash that must be 0 at a cut before and beyond the normal size.
STRICT, LOOSE = np.uint32(0b1111110 << 24), np.uint32(0b1111 << 27)

_GEAR = (mix(np.arange(256)) >> np.uint64(32)).astype(np.uint32)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' values, each shifted by its distance."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return hashes


def chunk_ends(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Ends of all chunks of the texts that lie in ``data`` between the offsets ``texts``."""
    hashes = _gear_hashes(data)
    never = np.iinfo(np.int64).max
    strict, loose = (np.append(np.flatnonzero((hashes & bits) == 0) + 1, never) for bits in (STRICT, LOOSE))
    at, end = texts[:-1], texts[1:]
    found = []
    while (open_ := at < end).any():
        at, end = at[open_], end[open_]
        cut = strict[np.searchsorted(strict, at + SHORTEST)]
        late = np.flatnonzero(cut > at + NORMAL)
        cut[late] = loose[np.searchsorted(loose, at[late] + NORMAL)]
        at = np.minimum(np.minimum(cut, at + LONGEST), end)
        found.append(at)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """For each text the sorted set of its chunks: 40 bits of digest, then 8 of length."""
    data, texts = utf8(column)
    ends = chunk_ends(data, texts)
    starts = np.append(0, ends)[:-1]
    lengths = ends - starts
    chunks = hash_runs(data, starts, lengths) >> np.uint64(24) << np.uint64(8) | lengths.astype(np.uint64)
    return [np.unique(x) for x in np.split(chunks, np.searchsorted(starts, texts[1:-1]))] if texts.size > 1 else []


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The share of the first text's distinct chunks, by length, that the second also has.

    An empty text is contained in an empty one only.
    """
    if not one.size:
        return float(not other.size)
    at = np.minimum(np.searchsorted(other, one), max(other.size - 1, 0))
    shared = other[at] == one if other.size else np.zeros(one.size, bool)
    weights = one & np.uint64(255)
    return float(weights[shared].sum() / weights.sum())


def write(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: six bytes for each chunk in base64."""
    return base64.b64encode(fingerprint.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row; a null text counts as empty."""

    def run(batches):
        for batch in blocks(batches):
            prints = [write(x) for x in fingerprints(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def with_successor(documents: DataFrame) -> DataFrame:
    """Deal documents out so that each can be read beside the one with the next smaller id.

    Returns ``part, borrowed, doc_id, text``: every row lies in the part of
    its id range, and each part also borrows the row that follows its last.
    Parts are ordered by ``borrowed``, then falling id; the smallest id is
    followed by the largest. Null ids come last. The text is shuffled once.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    parts = 3 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [])), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    bucket = Bucketizer(splits=splits, inputCol="_key", outputCol="_part")
    ids = bucket.transform(rows.select(key.alias("_key")))
    tops = {r["_part"]: r["top"] for r in ids.groupBy("_part").agg(F.max("_key").alias("top")).collect()}
    used = sorted(tops)
    # The part above each part reads on with that part's largest id.
    lends = {tops[part]: float(above) for part, above in zip(used, [*used[1:], *used[:1]], strict=True)}
    placed = bucket.transform(rows.withColumn("_key", key))
    borrower = F.lit(None).cast("double")
    if lends:
        table = F.create_map(*(F.lit(x) for pair in lends.items() for x in pair))
        borrower = F.when(F.col("_key").isin(list(lends)), table[F.col("_key")])
    places = F.array_compact(F.array(
        F.struct(F.col("_part").alias("part"), F.lit(False).alias("borrowed")),
        F.when(borrower.isNotNull(), F.struct(borrower.alias("part"), F.lit(True).alias("borrowed"))),
    ))
    dealt = placed.select(F.explode(places).alias("place"), "doc_id", "text")
    return dealt.select("place.part", "place.borrowed", "doc_id", "text").repartition("part").sortWithinPartitions(
        "part", "borrowed", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "text"
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and an edited text whose last third comes from the next document.

    The next document is the one with the next smaller ``doc_id`` (after the
    smallest: the largest). The last floor(n_chars / 3) characters give way to
    as many from the start of the next document, or all it has. Returns one row
    for each input row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint``, and how much of the text's fingerprint the edited
    text (``near_edited``) and the next document (``near_next``) contain. Rows
    with equal ids follow each other in the order of a hash of their texts.
    """

    def emit(ids, texts, kind):
        """Rows for all texts but the last, which is only read."""
        edited = []
        for text, following in zip(texts, texts[1:], strict=False):
            cut = len(text) // 3
            edited.append(text[: len(text) - cut] + following[:cut])
        own, new = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        columns = {
            "doc_id": pa.array(ids[:-1], kind),
            "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array([write(x) for x in own[:-1]], pa.string()),
            "edited_fingerprint": pa.array([write(x) for x in new], pa.string()),
            "near_edited": pa.array([containment(a, b) for a, b in zip(own, new, strict=False)], pa.float64()),
            "near_next": pa.array([containment(a, b) for a, b in zip(own, own[1:], strict=False)], pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches):
        waiting = None
        for batch in blocks(batches):
            borrowed, ids, texts = (batch.column(i).to_pylist() for i in (1, 2, 3))
            rows = list(zip(borrowed, ids, texts, strict=True))
            rows = [waiting, *rows] if waiting else rows
            begin = 0
            for i, row in enumerate(rows):
                if row[0]:
                    if i > begin:  # the first borrowed row ends its part; repeats of it are not needed
                        yield emit([r[1] for r in rows[begin : i + 1]], [r[2] for r in rows[begin : i + 1]], batch.column(2).type)
                    begin = i + 1
            waiting = None
            if begin < len(rows):
                if len(rows) - begin > 1:
                    yield emit([r[1] for r in rows[begin:]], [r[2] for r in rows[begin:]], batch.column(2).type)
                waiting = rows[-1]

    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_successor(documents).mapInArrow(
        run,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
