"""Linking documents whose word n-grams overlap, and grouping them by links.

Sets that share enough of their union differ in few members. When the members
are dealt out over segments of about eight, some segments are the same in both
sets, so documents that may link meet by the hash of a segment. Sets are dealt
out anew until two that link fail to meet at most once in 10**9 times. Documents
that meet, directly or through others, are then compared with a signature tree.

Equal sets are linked at once within a block of documents, and each block sends
a segment hash only once, so large groups of copies stay cheap.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.keys import numbered, sent_to_all
from pitwall.llm.repeats import KEY, LAST, id_numbers, pack, unpack
from pitwall.llm.signature_tree import SignatureTree
from pitwall.llm.words import NOT_SPACE, blocks, equal_runs, find_runs, hash_runs, mix, rolling

#: The most documents that are compared in one task at a time.
TOGETHER = 2048
SEGMENT, MEETING, LINK, SIZE = range(4)


def shingles(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one run, the whole text; one without words has none.
    """
    runs = find_runs(column, NOT_SPACE, lower=True)
    words = hash_runs(runs.data, runs.starts, runs.lengths)
    rolled = rolling(words, width)
    out = []
    for a, b in zip(runs.offsets.tolist(), runs.offsets[1:].tolist(), strict=False):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        else:
            out.append(mix(rolling(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0])
    return out


def size_classes(percent: int) -> np.ndarray:
    """Lower ends of size ranges so wide that linked sets lie in one range or in neighbours."""
    ratio = max(1.4, 100 / percent)
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * ratio)))
    return np.array(ends)


@cache
def segments(high: int, percent: int) -> tuple[int, int, int]:
    """How to deal out sets of fewer than ``high`` members: segments, turns, and members that a segment needs."""
    differences = 2 * high * (100 - percent) // (100 + percent)
    count = max(high // 8, min(differences + 1, 4))
    same = 0.85 * (1 - 1 / count) ** differences if count > 1 else 1 - 1e-9
    return count, math.ceil(math.log(1e-9) / (count * math.log(1 - same))), min(3, max(1, high // 8))


def segment_hashes(members: np.ndarray, percent: int, ends: np.ndarray) -> np.ndarray:
    """Hashes of the segments of a set in which a linked set may be the same."""
    own = int(np.searchsorted(ends, members.size, "right"))
    found = []
    for level in (own, own + 1):
        if level > own and 100 * members.size < percent * ends[own]:
            break  # no linked set is so large
        count, turns, least = segments(int(ends[level]), percent)
        turn = np.arange(turns)[:, None]
        dealt = mix(members ^ mix(turn + (level << 16)))
        where = ((dealt % np.uint64(count)).astype(np.int64) + turn * count).ravel()
        sums = np.zeros(count * turns, np.uint64)
        with np.errstate(over="ignore"):
            np.add.at(sums, where, mix(dealt).ravel())
        used = np.flatnonzero(np.bincount(where, minlength=sums.size) >= least)
        found.append(mix(sums[used] ^ mix(used + (level << 32))))
    return np.concatenate(found)


def _meetings(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``kind, a, b``: documents that met, documents with equal sets, and every document's set size."""
    session = documents.sparkSession
    buckets = 2 * int(session.conf.get("spark.sql.shuffle.partitions"))
    ends = size_classes(percent)

    def deal(batches):
        for batch in blocks(batches):
            ids = id_numbers(batch.column(0))
            sets = shingles(batch.column(1), width)
            sizes = np.array([x.size for x in sets])
            first: dict[bytes, int] = {}
            links, hashes, who = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i in np.argsort(ids, kind="stable"):
                if not sizes[i]:
                    continue
                same = first.setdefault(sets[i].tobytes(), i)
                if same != i:
                    links.append((ids[i], ids[same]))
                    continue
                hashes.append(segment_hashes(sets[i], percent, ends))
                who.append(np.full(hashes[-1].size, ids[i]))
            hashes, who = np.concatenate(hashes), np.concatenate(who)
            hashes, place, which = np.unique(hashes, return_index=True, return_inverse=True)
            meet = np.unique(np.stack([who, who[place][which]], axis=1), axis=0)
            pairs = np.array(links, np.int64).reshape(-1, 2)
            rows = [(int(b), SEGMENT, hashes[own], who[place][own]) for b, own in _by(hashes % np.uint64(buckets))]
            for kind, (one, other) in ((MEETING, meet[meet[:, 0] != meet[:, 1]].T), (LINK, pairs.T), (SIZE, (ids, sizes))):
                rows += _dealt(kind, one, other, buckets)
            yield pa.RecordBatch.from_pydict(_columns(rows))

    def meet(table: pa.Table) -> pa.Table:
        rows = []
        for kind, (one, other) in _joined(table).items():
            if kind == SEGMENT:
                order = np.lexsort((other, one))
                hashes, who = one[order], other[order]
                begins, ends = equal_runs(hashes)
                least = np.repeat(who[begins], ends - begins)
                pairs = np.unique(np.stack([who, least], axis=1)[who != least], axis=0)
                kind, one, other = MEETING, pairs[:, 0], pairs[:, 1]
            rows += _dealt(kind, one.astype(np.int64), other, buckets)
        return pa.table(_columns(rows))

    def settle(table: pa.Table) -> pa.Table:
        """Documents that met by several segments did so once."""
        out = []
        for kind, (one, other) in _joined(table).items():
            pairs = np.stack([one.astype(np.int64), other], axis=1)
            pairs = np.unique(pairs, axis=0) if kind == MEETING else pairs
            out.append((np.full(len(pairs), kind, np.int32), pairs[:, 0], pairs[:, 1]))
        return pa.table(dict(zip(("kind", "a", "b"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    packed = "bucket int, kind int, one binary, other binary"
    sent = documents.select(KEY, "text").mapInArrow(deal, packed)
    met = sent.groupBy("bucket").applyInArrow(meet, packed)
    return met.groupBy("bucket").applyInArrow(settle, "kind int, a long, b long")


def _dealt(kind: int, one: np.ndarray, other: np.ndarray, buckets: int) -> list[tuple]:
    """Pairs in a row for each bucket of their first number."""
    return [(int(b), kind, one[own].astype(np.uint64), other[own]) for b, own in _by(one % buckets)]


def _columns(rows: list[tuple]) -> dict:
    return {
        "bucket": pa.array([r[0] for r in rows], pa.int32()),
        "kind": pa.array([r[1] for r in rows], pa.int32()),
        "one": pa.array([pack(r[2]) for r in rows], pa.binary()),
        "other": pa.array([pack(np.ascontiguousarray(r[3])) for r in rows], pa.binary()),
    }


def _joined(table: pa.Table) -> dict[int, list[np.ndarray]]:
    """The unpacked pairs of each kind."""
    parts: dict[int, list] = {}
    for kind, one, other in zip(*(table.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
        parts.setdefault(kind, []).append((unpack(one, np.uint64), unpack(other, np.int64)))
    return {kind: [np.concatenate(x) for x in zip(*own, strict=True)] for kind, own in parts.items()}


def _by(keys: np.ndarray):
    """The positions of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return [(keys[order[a]], order[a:b]) for a, b in zip(*equal_runs(keys[order]), strict=True)]


def _compare(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` among the documents with one ``task`` and ``component``."""

    def run(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        table = table.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        groups, ids = table.column("component").to_numpy(), id_numbers(table.column("doc_id").combine_chunks())
        sets = [x for part in blocks(table.select(["text"]).combine_chunks().to_batches()) for x in shingles(part.column(0), width)]
        for _, own in _by(groups):
            own = [i for i in own if sets[i].size]
            if len(own) > 1:
                # Near copies often have the same least hash, so they come to lie together.
                own.sort(key=lambda i: int(sets[i][0]))
                root = SignatureTree([sets[i] for i in own]).link(percent)
                numbers = ids[own]
                found.append(np.stack([numbers, numbers[root]], axis=1)[root != np.arange(root.size)])
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return texts.groupBy("task").applyInArrow(run, "a long, b long")


def link(documents: DataFrame, width: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Group documents that share at least ``percent`` of the union of their word n-grams.

    Documents are told apart by KEY. Returns the size of each row's set (``node, n_shingles``) and, for every
    document but the smallest of its group, the smallest one that links lead to
    (``node, component``).
    """
    met = _meetings(documents, width, percent).checkpoint()
    near = components(met.where(F.col("kind") == MEETING).select("a", "b"))
    members = near.union(near.select("component", "component").distinct())
    # Only groups that are cut have their size looked up, so none is brought together for it.
    cut = members.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("parts")).where("parts > 1")
    members = members.join(sent_to_all(cut), "component", "left").fillna(1, ["parts"])
    texts = documents.select(F.col(KEY).alias("node"), "text").join(members, "node").select(F.col("node").alias("doc_id"), "text", "component", "parts")
    tasks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Small groups share tasks. Large ones are cut, and every part also gets the same few documents.
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    shared = (F.col("parts") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts") * 16) == 0)
    places = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))
    name = lambda place: F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string")).otherwise(
        F.concat_ws(":", "component", place)
    )
    dealt = texts.select("doc_id", "text", "component", F.explode(places).alias("place"), "parts")
    links = _compare(dealt.select(name(F.col("place")).alias("task"), "doc_id", "text", "component"), width, percent)
    equal = met.where(F.col("kind") == LINK).select("a", "b")
    links = links.union(equal).checkpoint()
    grouped = components(links)
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = links.union(_compare_rest(texts.where("parts > 1"), large, grouped, width, percent))
        grouped = components(links)
    return met.where(F.col("kind") == SIZE).select(F.col("a").alias("node"), F.col("b").alias("n_shingles")), grouped


def _compare_rest(texts: DataFrame, large: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links in cut groups between documents outside the largest linked part and all others."""
    own = large.join(grouped.select("node", F.col("component").alias("linked")), "node", "left")
    own = own.select("node", "component", "parts", F.coalesce("linked", "node").alias("linked"))
    counts = own.groupBy("component", "linked").agg(F.count("*").alias("n"))
    main = sent_to_all(counts.groupBy("component").agg(F.max_by("linked", F.struct("n", "linked")).alias("main")))
    rest = own.join(main, "component").where("linked != main")
    blocks_of = sent_to_all(rest.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("rests")))
    texts = texts.join(blocks_of, "component").join(rest.select(F.col("node").alias("doc_id"), F.lit(True).alias("left")), "doc_id", "left")
    every = lambda column: F.sequence(F.lit(0).cast("long"), F.col(column) - 1)
    part, block = F.pmod(F.xxhash64("doc_id"), "parts"), F.pmod(F.xxhash64("doc_id"), "rests")
    as_member = F.transform(every("rests"), lambda r: F.concat_ws(":", "component", part, r))
    as_rest = F.when(F.col("left"), F.transform(every("parts"), lambda p: F.concat_ws(":", "component", p, block)))
    tasks = F.array_distinct(F.concat(as_member, F.coalesce(as_rest, F.array().cast("array<string>"))))
    return _compare(texts.select(F.explode(tasks).alias("task"), "doc_id", "text", "component"), width, percent)


def groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; an unlinked document is its own group."""
    rows, ids = numbered(documents.select("doc_id", "text"))
    sizes, grouped = link(rows, width, percent)
    found = sizes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if ids is None:
        doc_id = lambda name: F.when(F.col(name) != F.lit(int(LAST)), F.col(name))
        return found.select(doc_id("node").alias("doc_id"), "n_shingles", doc_id("component").alias("component_id"))
    for node, name in (("node", "doc_id"), ("component", "component_id")):
        found = found.join(ids.withColumnsRenamed({KEY: node, "_id": name}), node)
    return found.select("doc_id", "n_shingles", "component_id")


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest id of each group, with all their columns, whatever their names."""
    rows, _ = numbered(documents)
    copies = link(rows, width, percent)[1].select("node")
    return rows.join(copies, rows[KEY] == copies["node"], "left_anti").drop(KEY)
