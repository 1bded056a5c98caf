"""Labelled samples for fitting classifiers, and scoring tables with fitted ones.

A fifth of all documents, chosen by a checksum of the id, is held out: nothing
is ever learned from it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import blocks
from pitwall.store import materialize

#: Characters of text that a label's sample may have before its last document.
FITTED_CHARS = 1 << 24
SLICES = 256
#: Ids that may be sent to every task: some 50 MB.
BROADCAST_IDS = 2_000_000
#: Logits are counted in bins, so many for each unit.
BINS = 64


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the documents never learned from; those without an id are among them."""
    text = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(text.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of every labelled document that is not held out."""
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``.

    Up to BROADCAST_IDS ids go to every task; only beyond that are the texts shuffled.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return documents.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int, columns: tuple = ()) -> pa.Table:
    """Texts to learn from: at most ``per_label`` documents for each value of ``label``.

    Which documents are taken depends on a hash of their ids alone. A label's
    sample ends with the document that brings its texts to FITTED_CHARS
    characters, so documents of any length are learned from. Null labels, empty
    texts and held-out documents are left out. Returns ``text, label`` and the
    given further columns of ``documents``.
    """
    chosen = known_labels(labels, label).withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SLICES)))
    # Choosing within slices first bounds what one task sees of a label to SLICES * per_label rows.
    for group in (["label", "slice"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # At most per_label rows for each label, so this side always fits a task.
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id"), F.col("label").alias("_label"), F.col("place").alias("_place")))
    own = documents.select("text", *{"doc_id", *columns}).where(F.length("text") > 0)
    texts = materialize(own.join(chosen, F.col("doc_id") == F.col("_id")))
    before = Window.partitionBy("_label").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    sizes = texts.groupBy("_label", "_place").agg(F.sum(F.length("text")).alias("size"))
    fitting = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).where(F.col("before") < FITTED_CHARS)
    rows = texts.join(F.broadcast(fitting.select("_label", "_place")), ["_label", "_place"], "left_semi")
    rows = rows.select("text", F.col("_label").alias("label"), F.xxhash64("doc_id").alias("order"), *columns).toArrow()
    return rows.sort_by([("order", "ascending"), ("text", "ascending")]).drop_columns(["order"])


def fitted_rows(count: int) -> np.ndarray:
    """Which rows of a sample a model learns from: all but every fifth, or all of very few."""
    rows = np.arange(count)
    return rows[rows % 5 != 0] if count > 5 else rows


def labelled_logits(
    documents: DataFrame, labels: DataFrame, label: str, logits: Callable, sample: pa.Table, columns: tuple = ()
) -> tuple[np.ndarray, ...]:
    """What a model says of all labelled documents that are neither held out nor learned from.

    ``logits(batch)`` returns a group and a logit for each row; rows whose logit
    is not a number are left out. ``sample`` has the ``doc_id`` of the rows
    given to the model, which would score better than new documents. Returns
    groups, logits to the nearest 1 / BINS, labels, and how many documents have these.
    """
    learned = sample.column("doc_id").take(pa.array(fitted_rows(sample.num_rows))).combine_chunks()

    def run(batches):
        for batch in blocks(batches):
            group, found = logits(batch)
            bins = np.round(np.clip(np.nan_to_num(found), -60, 60) * BINS).astype(np.int32)
            made = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(group, pa.int32()), pa.array(bins)], ["doc_id", "group", "bin"])
            yield made.filter(pc.and_(pa.array(~np.isnan(found)), pc.invert(pc.is_in(made.column("doc_id"), learned))))

    rows = documents.where(~held_out() & (F.length("text") > 0)).select("doc_id", "text", *columns)
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Texts are scored where they are; only their bins are joined to the labels.
    scored = rows.mapInArrow(run, f"doc_id {kind}, group int, bin int").join(known_labels(labels, label), "doc_id")
    counts = scored.groupBy("group", "bin", "label").agg(F.count("*").alias("n")).toArrow()
    group, found, truth, count = (counts.column(name).to_numpy() for name in ("group", "bin", "label", "n"))
    return group, found / BINS, truth, count


def best_threshold(logits: np.ndarray, truth: np.ndarray, count: np.ndarray) -> float:
    """The threshold with the best mean of both classes' recalls; the middle of the range where ties reach it.

    Each logit and label stands for ``count`` documents.
    """
    values, which = np.unique(logits, return_inverse=True)
    positive, negative = (np.bincount(which, count * own, values.size) for own in (truth > 0, truth <= 0))
    if not positive.sum() or not negative.sum():
        return 0.0
    recalls = np.append(0, np.cumsum(negative)) / negative.sum() + 1 - np.append(0, np.cumsum(positive)) / positive.sum()
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    best = np.flatnonzero(recalls >= recalls.max() - 1e-9)
    return float((edges[best[0]] + edges[best[0] + 1]) / 2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def score_documents(documents: DataFrame, score: Callable, cut: float, columns: tuple = ()) -> DataFrame:
    """Score every row: ``doc_id, held_out, score, predicted``.

    ``score(batch)`` gets record batches with ``text`` and the given further
    columns and returns a number from 0 to 1 for each row; ``predicted`` is 1
    from ``cut`` on.
    """

    def run(batches):
        for batch in blocks(batches):
            scores = np.asarray(score(batch), np.float64)
            made = [pa.array(scores), pa.array((scores >= cut).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *made], ["doc_id", "held_out", "score", "predicted"]
            )

    rows = documents.select("doc_id", held_out().alias("held_out"), "text", *columns)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")
