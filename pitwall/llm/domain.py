"""Scoring documents by cross-entropy difference between two language models.

One bigram model counts the text of a target domain, the other all documents.
Both use the same vocabulary (words that the target has more than once; all
others count as one unknown word), order and smoothing, and the background's
counts are scaled to the target's size, so only what the texts say differs. A
document's score is its mean loss per word under the target model less that
under the background model: the lower, the closer it is to the target.

Every word and word pair has a count of its own, and the counts stay
distributed. Pairs are told apart by hashes that are longer the more text there is:
about one in a million shares its count with another one. Documents are scored in
blocks, which get the counts of their distinct words and pairs. ``fit`` keeps all
counts in a table, to ``score`` any documents with; ``score_corpus`` scores the
background's own documents while it counts them, which takes less disk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.counts import count_and_look_up, count_items, hashes_of, look_up, restore, squeeze, squeeze_hashes
from pitwall.llm.repeats import pack
from pitwall.llm.words import LETTERS, blocks, find_runs, hash_runs, mix
from pitwall.store import materialize

#: Bytes of text that are scored together; larger blocks repeat fewer word pairs.
TOGETHER = 1 << 22
#: Weight of a word's overall share against what follows the word before it.
SMOOTHING = 20.0


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The even hash of each word, and each text's first word."""
    runs = find_runs(column, LETTERS, lower=True)
    return hash_runs(runs.data, runs.starts, runs.lengths) & ~np.uint64(1), runs.offsets


def leading_bits(size: int) -> np.uint64:
    """A mask of the bytes of a pair's hash that matter in ``size`` bytes of text; the others need not be sent."""
    bits = min(64, -(-(size.bit_length() + 18) // 8) * 8)
    return np.uint64((1 << 64) - (1 << 64 - bits))


def pair_hashes(words: np.ndarray, offsets: np.ndarray, mask: np.uint64) -> np.ndarray:
    """The odd hash of each word with the one before; 1 for the first of a text."""
    pairs = np.ones(words.size, np.uint64)
    pairs[1:] = mix(words[:-1] * np.uint64(3) ^ words[1:]) & mask | np.uint64(1)
    pairs[offsets[:-1][np.diff(offsets) > 0]] = 1
    return pairs


@dataclass
class Counts:
    scale: float  # of the counts, to the target's size
    size: float  # words in all, once scaled
    known: int  # distinct words of the vocabulary
    unknown: float  # other words, once scaled

    def losses(self, words: np.ndarray, known: np.ndarray, pairs: np.ndarray, which: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Minus the log-probability of each word after the one before.

        ``words`` and ``known`` belong to distinct words, of which ``which``
        names each text's; ``pairs`` has the count of each word with the one before.
        """
        count = np.where(known, words * self.scale, 0)
        share = (np.where(known, count, self.unknown) + 1) / (self.size + self.known + 1)
        given = np.append(0, count[which[:-1]])
        given[first] = 0
        seen = np.where((given > 0) & known[which], pairs * self.scale, 0)
        return -np.log((seen + SMOOTHING * share[which]) / (given + SMOOTHING))


@dataclass
class Models:
    table: DataFrame  # of the counts of all words and pairs
    buckets: int
    mask: np.uint64  # of the pairs' hashes
    target: Counts
    background: Counts


def hash_size(background: DataFrame) -> np.uint64:
    """The mask for the pairs of these texts."""
    return leading_bits(background.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0])


def bucket_count(table: DataFrame) -> int:
    return 2 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def all_items(mask: np.uint64) -> Callable:
    """A function that returns the hashes of all words and pairs in a column of texts."""

    def hashed(column):
        words, offsets = word_hashes(column)
        pairs = pair_hashes(words, offsets, mask)
        return np.concatenate([words, pairs[pairs != 1]])

    return hashed


def totals(table: DataFrame) -> tuple[Counts, Counts]:
    """What the losses need to know of all words, for the target and the background."""

    def sums(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = hashes_of(row["hashes"], row["n"]) & np.uint64(1) == 0
                wanted, every = (restore(row[name], row["n"], np.int64)[words] for name in ("target", "background"))
                known = wanted > 1
                found = known.sum(), wanted.sum(), every.sum(), wanted[~known].sum(), every[~known].sum()
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in found], names)

    names = ["known", "target", "background", "rare", "other"]
    found = table.mapInArrow(sums, ", ".join(f"{name} long" for name in names)).agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in names))
    known, wanted, every, rare, other = found.first()
    size = max(1, wanted)
    target, background = (Counts(size / max(1, total), size, known, rest * size / max(1, total)) for total, rest in ((wanted, rare), (every, other)))
    return target, background


def fit(target: DataFrame, background: DataFrame) -> Models:
    """Count the texts of both tables, all of them."""
    buckets, mask = bucket_count(background), hash_size(background)
    table = count_items(target, background, all_items(mask), buckets)
    return Models(table, buckets, mask, *totals(table))


def _read(row: dict, mask: np.uint64) -> tuple[np.ndarray, ...]:
    """A block's distinct words, which of them each word is, and where its texts begin; then the same of its pairs."""
    words = hashes_of(row["words"], row["n_distinct"])
    offsets = np.append(0, np.cumsum(np.array(row["sizes"], np.int64)))
    which = restore(row["which"], int(offsets[-1]), np.uint32)
    return words, which, offsets, *np.unique(pair_hashes(words[which], offsets, mask), return_inverse=True)


def block_items(mask: np.uint64) -> Callable:
    """A function that returns a block's distinct words and pairs in rising order, and how often it has each."""

    def items(row):
        words, which, _, pairs, pair = _read(row, mask)
        hashes = np.concatenate([words, pairs])
        order = np.argsort(hashes, kind="stable")
        return hashes[order], np.concatenate([np.bincount(which, minlength=words.size), np.bincount(pair, minlength=pairs.size)])[order]

    return items


def hashed_blocks(documents: DataFrame) -> DataFrame:
    """The words of all documents, in numbered blocks of whole documents."""

    def read(batches):
        for batch in blocks(batches, limit=TOGETHER):
            hashes, offsets = word_hashes(batch.column(1))
            words, which = np.unique(hashes, return_inverse=True)
            made = {
                "ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                "sizes": pa.array([np.diff(offsets)], pa.list_(pa.int64())),
                "n_distinct": pa.array([words.size], pa.int32()),
                "words": [squeeze_hashes(words)],
                "which": [squeeze(pack(which.astype(np.uint32)))],
            }
            yield pa.RecordBatch.from_pydict(made)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(read, f"ids array<{kind}>, sizes array<long>, n_distinct int, words binary, which binary")
    # Stored, so that the counts come back to the very blocks that asked for them.
    return materialize(texts.select(F.monotonically_increasing_id().alias("block"), "*"))


def mean_losses(texts: DataFrame, counts: DataFrame, both: tuple[Counts, Counts], mask: np.uint64) -> DataFrame:
    """The result of ``score`` from blocks of documents and the counts of their words and pairs."""

    def join(own: pa.Table, found: pa.Table) -> pa.Table:
        words, which, offsets, pairs, pair = _read(own.drop_columns(["ids"]).to_pylist()[0], mask)
        order = np.argsort(np.concatenate([words, pairs]), kind="stable")
        rows = found.sort_by("bucket").to_pylist()
        counts = np.zeros((2, order.size), np.int64)
        for count, name in zip(counts, ("target", "background"), strict=True):
            count[order] = np.concatenate([np.zeros(0, np.int64), *(restore(row[name], row["n"], np.int64) for row in rows)])
        size = np.diff(offsets)
        some = offsets[:-1][size > 0]
        means = np.zeros((2, size.size))
        if some.size:
            known = counts[0][: words.size] > 1
            for mean, count, model in zip(means, counts, both, strict=True):
                losses = model.losses(count[: words.size], known, count[words.size :][pair], which, some)
                mean[size > 0] = np.add.reduceat(losses, some) / size[size > 0]
        ids = own.column("ids").combine_chunks().flatten()
        return pa.table([ids, *map(pa.array, (size, *means, means[0] - means[1]))], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    kind = texts.schema["ids"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(join, schema)


def score(documents: DataFrame, models: Models) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every row.

    Losses are means per word; a text without words has 0 for all.
    """
    items = block_items(models.mask)
    texts = hashed_blocks(documents)
    counts = look_up(texts.drop("ids"), lambda row: items(row)[0], models.table, models.buckets)
    return mean_losses(texts, counts, (models.target, models.background), models.mask)


def score_corpus(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``score`` of all documents by the models of ``target`` and of these documents themselves."""
    buckets, mask = bucket_count(documents), hash_size(documents)
    both = totals(count_items(target, documents, lambda column: word_hashes(column)[0], buckets))
    texts = hashed_blocks(documents)
    counts = count_and_look_up(texts.drop("ids"), block_items(mask), target, all_items(mask), buckets)
    return mean_losses(texts, counts, both, mask)
