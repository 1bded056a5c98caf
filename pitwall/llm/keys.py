"""Numbers for documents whose ids are missing or shared by different texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.repeats import KEY, LAST
from pitwall.operators.ordering import global_rank, quantile_bucket
from pitwall.store import materialize


#: Rows of a few numbers that may be sent to every task: some 50 MB.
FEW = 1_000_000


def sent_to_all(rows: DataFrame) -> DataFrame:
    """The same rows, stored, and marked for a join in every task if there are at most FEW."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= FEW else rows


def numbered(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add KEY, a number that only rows with the same id and text share.

    Numbers rise with ``doc_id``, null last, and then with a hash of the text.
    They are the ids themselves unless one id (or null) has different texts;
    then the second result names the id of each number: ``_key, _id``.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST)))
    text = F.xxhash64("text")
    several = documents.groupBy(number.alias("_id")).agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a != b")
    if several.isEmpty():
        return documents.withColumn(KEY, number), None
    rows = documents.select(number.alias("_number"), text.alias("_text")).distinct()
    missing = F.col("_number") == int(LAST)
    # Rows of one id, null above all, are spread by the leading bits of their hash.
    cut, place = quantile_bucket(rows.withColumn("_order", F.col("_number").cast("double")), "_order")
    bucket = F.struct(F.col(place), F.when(missing, F.shiftright("_text", 56)).otherwise(-129).alias("part"))
    keys = materialize(global_rank(cut, [F.col("_number"), F.col("_text")], bucket, KEY).select("_number", "_text", KEY))
    marked = documents.withColumns({"_number": number, "_text": text})
    return marked.join(keys, ["_number", "_text"]).select(*documents.columns, KEY), keys.select(KEY, F.when(~missing, F.col("_number")).alias("_id"))
