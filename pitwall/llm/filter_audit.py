"""How text filters interact: what each removes, for every order of running them.

A filter's count depends on what ran before it. Documents that fail the same
filters are removed at the same step of an order, so they are counted together
once, and all orders are worked out from these counts: a document goes at the
least position of the filters that it fails.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Texts failing these are short, repetitive, shouting, or hold signs of markup.
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
MARKUP = "[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long,"
    " toxic_lost long, shapley long"
)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: A short, B repetitive, C many capitals, D markup signs."""
    words = F.array_remove(F.split(text, SPACES), "")
    count = F.size(words)
    return {
        "A": count < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * count,
        "C": 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang", filters: Mapping[str, Column] | None = None) -> DataFrame:
    """Documents by the filters they fail: ``part, failed, n, good, toxic``.

    Bit i of ``failed`` stands for the i-th filter; after the given filters comes
    one for copies: texts that a document with a smaller id also has, wherever
    that is. Null texts are empty texts, null parts are empty strings, and null
    ids follow all others. Of rows with equal ids and texts one counts as the first,
    the others as its copies. Documents without labels are neither good nor
    toxic; an id with several labels takes the highest.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filters = text_filters(text) if filters is None else filters
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = documents.select(
        F.col("doc_id").alias("_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    kind = [F.coalesce(F.col(name) == 1, F.lit(False)).alias(name) for name in ("good", "toxic")]
    # Equal texts are merged before they are shuffled, however many there are.
    alike = rows.join(known, "_id", "left").groupBy("digest", "failed", "part", *kind).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("_id").isNull().alias("last"), F.col("_id"))).alias("first")
    )
    # One row for each text names the group that holds its first document.
    group = F.struct("failed", "part", "good", "toxic")
    texts = alike.groupBy("digest").agg(
        F.min(F.struct("first", group.alias("group"))).alias("least"), F.collect_list(F.struct(group.alias("group"), "n")).alias("groups")
    )
    copies = 1 << len(filters)
    each = texts.select("least.group", F.explode("groups").alias("own")).select(
        F.col("own.group.*"), F.col("own.n").alias("all"), F.when(F.col("own.group") == F.col("group"), 1).otherwise(0).alias("first")
    )
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("first").cast("long").alias("n")), F.struct((F.col("failed") + copies).alias("failed"), (F.col("all") - F.col("first")).alias("n"))))
    return (
        each.select("part", "good", "toxic", split.alias("made")).select("part", "good", "toxic", "made.*").groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in ("good", "toxic")])
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step at which each set of failed ones removes a document.

    Steps are a min-plus product: the least, over all filters, of the filter's
    position in the order plus 0 if the document fails it, else infinity.
    Documents that fail none have the step ``filters``.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    costs = np.where(fails, 0, filters)
    return orders, np.minimum((positions[:, None, :] + costs[None, :, :]).min(axis=2), filters)


def interactions(counts: DataFrame, names: str) -> DataFrame:
    """What every filter removes in every order, for each part of ``counts``.

    ``names`` has one letter for each bit of ``failed``. The orders grow with the
    factorial of the filters, so more than eight make no sense. Columns: ``kept``
    after the step; ``removed`` by it; ``redundant``, failing its filter but
    removed earlier; ``unique_fails``, failing this filter alone; ``good_lost``
    and ``toxic_lost`` among the removed; ``shapley``, removed by the filter over all orders.
    """
    size = len(names)

    def audit(part: pa.Table) -> pa.Table:
        orders, steps = removal_steps(size)
        failed = part.column("failed").to_numpy()
        count = {name: part.column(name).to_numpy().astype(np.int64) for name in ("n", "good", "toxic")}
        at = steps[:, failed] + (size + 1) * np.arange(len(orders))[:, None]

        def removed(weights):
            found = np.zeros(len(orders) * (size + 1), np.int64)
            np.add.at(found, at, np.broadcast_to(weights, at.shape))
            return found.reshape(len(orders), size + 1)[:, :size]

        gone = removed(count["n"])
        fails = np.array([count["n"][failed >> f & 1 == 1].sum() for f in range(size)])
        alone = np.array([count["n"][failed == 1 << f].sum() for f in range(size)])
        shares = np.bincount(orders.ravel(), gone.ravel(), size).astype(np.int64)
        columns = [
            count["n"].sum() - np.cumsum(gone, axis=1), gone, fails[orders] - gone, alone[orders], removed(count["good"]),
            removed(count["toxic"]), shares[orders],
        ]
        labels = ["".join(names[f] for f in order) for order in orders]
        made = [
            pa.array([part.column("part")[0].as_py()] * gone.size), pa.array(np.repeat(labels, size)),
            pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))), *[pa.array(c.ravel()) for c in columns],
        ]
        return pa.table(made, names=[field.split()[0] for field in SCHEMA.split(", ")])

    # At most 2^filters rows for each part.
    return counts.groupBy("part").applyInArrow(audit, SCHEMA)


def audit_text_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The interactions of the four text filters and the one for copies (E) within each part."""
    return interactions(failure_counts(documents, labels, part), "ABCDE")
