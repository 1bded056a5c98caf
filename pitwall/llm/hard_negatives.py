"""Hard negatives for contrastive training: rows of other labels almost as near as a positive.

Anchors are compared with all rows, exactly. Similar anchors form clusters, and
each cluster sorts the rows of a block once by the highest inner product that
any of its members can have with them, given the angles to the cluster's centre.
Every member walks down that shared list and stops where the bound shows that
nothing further can count for it.

Rows and anchors are packed into blocks of a fixed size. Each block of rows
meets each block of anchors in one task, so no task grows with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.store import materialize

#: Most rows and about as many anchors in a block, and rows of a list looked at in one go.
BLOCK_ROWS, BLOCK_ANCHORS, STRIDE = 8192, 4096, 1024
#: Blocks of anchors of up to so many bytes together are broadcast; more are shuffled.
BROADCAST_BYTES = 64 << 20
#: Parts that each block of anchors is copied to when it is shuffled.
SALTS = 64
SCALE = 256
#: Components are held to this size once scaled, so that scores fit 64 bits.
LARGEST = 1 << 23
#: Limits of a search without any.
LOWEST, HIGHEST = -(1 << 60), 1 << 60

PACKED = "ids binary, labels binary, vectors binary, width long"
SEARCHES = ("owner", "positive", "low", "high")
HITS = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def quantized(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (each component x as floor(256 x)) of the rows that take part.

    Rows with a null id, label or vector, or a null or non-finite component, do not.
    Shorter vectors are filled up with zeros.
    """
    vectors = batch.column("vector")
    whole = pc.and_(pc.and_(batch.column("id").is_valid(), batch.column("label").is_valid()), vectors.is_valid())
    batch = batch.filter(whole)
    vectors = batch.column("vector")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.zeros((len(sizes), int(sizes.max(initial=0))))
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    fine = np.isfinite(found).all(axis=1)
    ids, labels = (batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("id", "label"))
    return ids[fine], labels[fine], np.clip(np.floor(found[fine] * SCALE), -LARGEST, LARGEST).astype(np.int32)


def pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, **more: np.ndarray) -> dict:
    return {"ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": vectors.tobytes(), "width": vectors.shape[1]} | {
        name: array.tobytes() for name, array in more.items()
    }


def unpack(ids: bytes, labels: bytes, vectors: bytes, width: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays of a packed block; vectors are filled up with zeros to ``size`` components."""
    ids = np.frombuffer(ids, np.int64)
    narrow = np.frombuffer(vectors, np.int32).reshape(ids.size, width)
    return ids, np.frombuffer(labels, np.int64), np.pad(narrow, ((0, 0), (0, size - width)))


def pack_rows(rows: DataFrame) -> DataFrame:
    """Blocks of at most BLOCK_ROWS of the given ``id, label, vector`` rows."""

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                made = quantized(batch.slice(start, BLOCK_ROWS))
                if held and (count + made[0].size > BLOCK_ROWS or held[0][2].shape[1] != made[2].shape[1]):
                    yield _batch(held)
                    held, count = [], 0
                if made[0].size:
                    held.append(made)
                    count += made[0].size
        if held:
            yield _batch(held)

    def _batch(held):
        return pa.RecordBatch.from_pylist([pack(*map(np.concatenate, zip(*held, strict=True)))])

    return rows.mapInArrow(run, PACKED)


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions of cluster centres, and the cluster of each vector: a few rounds of spherical k-means."""
    count = max(1, int(np.sqrt(len(vectors)) / 2))
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors / np.maximum(lengths, 1)
    centres = units[np.linspace(0, len(units) - 1, count).astype(np.int64)]
    for _ in range(5):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)
    return centres, np.argmax(units @ centres.T, axis=1)


def shared_lists(anchors: np.ndarray, rows: np.ndarray):
    """For each cluster of anchors: its members, and the rows by falling bound with these bounds.

    A bound is the highest inner product of a row with any member of length 1:
    the row's length times the cosine of its angle to the centre, less the
    angle of the member furthest from it.
    """
    centres, own = clusters(anchors.astype(np.float64))
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
    sizes = np.linalg.norm(anchors.astype(np.float64), axis=1)
    angles = np.arccos(np.clip(rows @ centres.T / np.maximum(lengths, 1)[:, None], -1, 1))
    for cluster, centre in enumerate(centres):
        members = np.flatnonzero(own == cluster)
        if members.size:
            spread = np.arccos(np.clip(anchors[members] @ centre / np.maximum(sizes[members], 1), -1, 1)).max()
            # Rounding of angles must not hide a row.
            bounds = lengths * np.cos(np.maximum(angles[:, cluster] - spread - 1e-6, 0)) + 1e-6
            order = np.argsort(-bounds, kind="stable")
            yield members, order, bounds[order]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating-point multiplication is used where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def best(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of each key, ties by smaller id; equal hits count once."""
    order = np.lexsort((ids, -scores, keys))
    k, s, i = keys[order], scores[order], ids[order]
    new = np.ones(k.size, bool)
    new[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1]) | (i[1:] != i[:-1])
    order, k = order[new], k[new]
    starts = np.flatnonzero(np.append(True, k[1:] != k[:-1])) if k.size else np.zeros(0, np.int64)
    place = np.arange(k.size) - np.repeat(starts, np.diff(np.append(starts, k.size)))
    return order[place < most]


def walk(anchors: tuple, rows: tuple, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> tuple:
    """The best rows for each search: numbers of searches, scores and row ids.

    Search i belongs to anchor ``owner[i]`` and takes rows of the same label
    (``same``) or of other labels, with scores from ``low[i]`` to ``high[i]``.
    """
    anchor_ids, anchor_labels, anchor_vectors = anchors
    ids, labels, vectors = rows
    sizes = np.linalg.norm(anchor_vectors.astype(np.float64), axis=1)
    by_anchor = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[by_anchor], np.arange(anchor_ids.size + 1))
    least = low.copy()
    found = []
    for members, order, bounds in shared_lists(anchor_vectors, vectors):
        searches = np.concatenate([by_anchor[first[m] : first[m + 1]] for m in members])
        hits = (np.zeros(0, np.int64),) * 3
        for start in range(0, order.size, STRIDE):
            # From here on no row can score more than this, so searches for more have ended.
            most_left = sizes[owner[searches]] * bounds[start]
            searches = searches[most_left + np.abs(most_left) * 1e-9 + 1 >= least[searches]]
            if not searches.size:
                break
            listed = order[start : start + STRIDE]
            active, which = np.unique(owner[searches], return_inverse=True)
            scores = exact_products(anchor_vectors[active], vectors[listed])
            fits = (anchor_labels[active][:, None] == labels[listed]) == same
            fits = (fits & (ids[listed] != anchor_ids[active][:, None]))[which]
            scores = scores[which]
            fits &= (scores >= least[searches][:, None]) & (scores <= high[searches][:, None])
            at, row = np.nonzero(fits)
            hits = [np.concatenate(pair) for pair in zip(hits, (searches[at], scores[at, row], ids[listed][row]), strict=True)]
            kept = best(*hits, most)
            hits = [column[kept] for column in hits]
            # A search with enough hits goes on only for scores that reach its last one.
            starts = np.flatnonzero(np.append(True, hits[0][1:] != hits[0][:-1])) if kept.size else kept
            counts = np.diff(np.append(starts, kept.size))
            full = starts[counts == most]
            least[hits[0][full]] = hits[1][full + most - 1]
        found.append(hits)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def pack_searches(searches: DataFrame, blocks: int) -> DataFrame:
    """Blocks of anchors with what to search for: ``block``, PACKED and SEARCHES.

    ``searches`` has ``id, label, vector, positive, low, high``; an anchor may have several.
    """

    def run(group: pa.Table) -> pa.Table:
        block = group.column("block")[0].as_py()
        batch = group.combine_chunks().to_batches()[0]
        _, first, owner = np.unique(batch.column("id").to_numpy(), return_index=True, return_inverse=True)
        limits = {name: batch.column(name).to_numpy().astype(np.int64) for name in SEARCHES[1:]}
        anchors = quantized(batch.take(pa.array(first)))
        return pa.Table.from_pylist([{"block": block} | pack(*anchors, owner=owner.astype(np.int64), **limits)])

    cut = searches.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long"))
    return cut.groupBy("block").applyInArrow(run, f"block long, {PACKED}, " + ", ".join(f"{name} binary" for name in SEARCHES))


def search(packed: DataFrame, searches: DataFrame, blocks: int, size: int, same: bool, most: int) -> DataFrame:
    """The best rows of every block of rows for every search (HITS)."""
    theirs = pack_searches(searches, blocks)
    names = [f"a_{name}" if name in packed.columns else name for name in theirs.columns]
    theirs, ours = theirs.toDF(*names), packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    if size <= BROADCAST_BYTES:
        pairs = ours.join(F.broadcast(theirs), "block")
    else:
        ours = ours.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS)).cast("int"))
        theirs = theirs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        pairs = ours.join(theirs.hint("merge"), ["block", "salt"])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                width = max(pair["width"], pair["a_width"])
                rows = unpack(*(pair[name] for name in ("ids", "labels", "vectors", "width")), width)
                anchors = unpack(*(pair[f"a_{name}"] for name in ("ids", "labels", "vectors", "width")), width)
                owner, positive, low, high = (np.frombuffer(pair[name], np.int64) for name in SEARCHES)
                at, scores, found = walk(anchors, rows, owner, low, high, same, most)
                columns = [anchors[0][owner[at]], positive[at], high[at], found, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in HITS.split(", ")])

    return pairs.drop("block", "salt").mapInArrow(run, HITS)


def first_of(hits: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best ``most`` hits of each key as ``rank``; equal ones, from repeated rows, count once."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return hits.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= most).distinct()


def mine(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, vector: str = "embedding",
    label: str = "label", row_id: str = "vec_id",
) -> DataFrame:
    """Hard negatives of every row for which ``anchor`` holds.

    A row's score is the inner product of both vectors, each component x taken as
    floor(256 x) and held within 2^23. The best ``positives`` other rows of the
    anchor's label are its positives. For each, the best ``negatives`` rows of
    other labels follow that reach ``percent`` % of its score without exceeding
    it. Ties go to the smaller id. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part. Repeated rows count once; of an anchor's different rows with one id
    the smallest is used. Labels and ids are whole numbers. Shorter vectors count
    as filled up with zeros.
    """
    table = rows.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("anchor") & F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    anchors = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    count, width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-max(count, 1) // BLOCK_ANCHORS)
    packed = pack_rows(table.drop("anchor"))

    free = anchors.withColumns({"positive": F.lit(0), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    near = search(packed, free, blocks, count * (4 * width + 48), True, positives)
    chosen = materialize(first_of(near, ["anchor_id"], positives).select(F.col("anchor_id").alias("id"), F.col("found_id").alias("positive"), F.col("score").alias("high")))

    limits = anchors.join(chosen, "id").withColumn("low", F.ceil(F.col("high") * percent / F.lit(100)))
    limits = limits.where(F.col("high") >= 0)  # no share of a negative score lies below it
    hits = search(packed, limits, blocks, count * (4 * width + 16 + 32 * positives), False, negatives)
    found = first_of(hits, ["anchor_id", "positive_id", "positive_score"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
