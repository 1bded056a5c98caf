"""Finding benchmark passages in training text, with Spark's own functions only.

Words are runs of letters and digits, lower-cased from A to Z. A benchmark
item's windows are all its runs of ten words; an item of fewer words is one
window. The windows form a hash table that every task holds.

A document's window of ten words contains a run of five that starts at a
multiple of six. Only those runs are looked up first, in a table of all runs of
five within benchmark windows; where one is found, the windows around it are
looked up and compared word by word. Shorter windows go by the same rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 10
#: ASCII characters that end a word: all but digits and, once lower-cased, letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The most windows that every task gets a copy of; beyond it, Spark joins as it sees fit.
HELD = 2_000_000


def words(text: Column) -> Column:
    """The normalised words of a text; null has none."""
    plain = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), BETWEEN), "")


def anchor(width: int) -> tuple[int, int]:
    """Length of the runs looked up first for windows of ``width`` words, and their distance."""
    length = -(-width // 2)
    return length, width - length + 1


def _at(place: Column, width: int, length: int, word: Column) -> Column:
    """A run's place and hash; ``width`` is that of the windows it is looked up for."""
    return F.struct(
        place.cast("int").alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(word, place + 1, length)).alias("hash")
    )


NOTHING = "array<struct<at:int,width:int,hash:bigint>>"


def anchors(word: Column, width: int) -> Column:
    """The runs of a document that are looked up first."""
    length, step = anchor(width)
    places = F.sequence(F.lit(0), F.size(word) - length, F.lit(step))
    found = F.transform(places, lambda place: _at(place, width, length, word))
    return F.when(F.size(word) >= width, found).otherwise(F.array().cast(NOTHING))


def windows_around(word: Column, place: Column, width: int) -> Column:
    """The windows whose first anchor starts at ``place``."""
    _, step = anchor(width)
    first, last = F.greatest(place - step + 1, F.lit(0)), F.least(place, F.size(word) - width)
    found = F.transform(F.sequence(first, last), lambda start: _at(start, width, width, word))
    return F.when(first <= last, found).otherwise(F.array().cast(NOTHING))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window once: ``hash, width, passage, items``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("word"))
    width = F.least(F.size("word"), F.lit(WIDTH))
    at = F.explode(F.sequence(F.lit(1), F.size("word") - width + 1))
    runs = items.where(F.size("word") > 0).select("item", "word", width.alias("width"), at.alias("at"))
    runs = runs.select("item", "width", F.slice("word", F.col("at"), F.col("width")).alias("passage"))
    return runs.groupBy("width", "passage").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("passage"))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark passages occur in each document.

    Returns for every row ``doc_id, n_words``, the hit ``spans`` (first word and
    the word after the last, sorted, possibly overlapping) and the sorted ids of
    the ``items`` that hit. Texts without words have neither.
    """
    table = benchmark_windows(benchmark).checkpoint()
    sizes = {row["width"]: row["n"] for row in table.groupBy("width").agg(F.count("*").alias("n")).collect()}
    runs = F.lit(None).cast("array<bigint>")
    for width in sizes:
        length, _ = anchor(width)
        slices = F.array(*(F.slice("passage", i, length) for i in range(1, width - length + 2)))
        part = F.transform(slices, lambda run: F.xxhash64(run))
        runs = F.when(F.col("width") == width, part).otherwise(runs)
    first = table.select(F.col("width").alias("run_width"), F.explode(runs).alias("run_hash")).distinct().withColumn("known", F.lit(True))
    table = table.withColumnsRenamed({"hash": "item_hash", "width": "item_width"})
    if sum(sizes.values()) <= HELD:
        table, first = F.broadcast(table), F.broadcast(first)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("word"))
    # One entry without a hash keeps every document, also one without hits.
    keep = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("width"), F.lit(None).cast("long").alias("hash")))
    near = rows.select("row", "doc_id", "word", F.explode(F.concat(keep, *(anchors(F.col("word"), w) for w in sizes))).alias("near"))
    near = near.join(first, (F.col("near.hash") == F.col("run_hash")) & (F.col("near.width") == F.col("run_width")), "left")
    near = near.where(F.col("near.hash").isNull() | F.col("known")).select("row", "doc_id", "word", "near")
    around = keep
    for width in sizes:
        around = F.when(F.col("near.width") == width, windows_around(F.col("word"), F.col("near.at"), width)).otherwise(around)
    found = near.select("row", "doc_id", "word", F.explode(around).alias("own")).join(
        table,
        (F.col("own.hash") == F.col("item_hash")) & (F.col("own.width") == F.col("item_width"))
        & (F.slice("word", F.col("own.at") + 1, F.col("own.width")) == F.col("passage")),
        "left",
    ).where(F.col("items").isNotNull() | F.col("own.hash").isNull())
    span = F.struct(F.col("own.at").alias("start"), (F.col("own.at") + F.col("own.width")).alias("end"))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("own.hash").isNull(), F.size("word"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("items").isNotNull(), span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("items"))))).alias("items"),
    ).drop("row")


def covered(spans: Column) -> Column:
    """How many words the sorted spans cover together."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    add = lambda done, span: F.struct(
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words"),
        F.greatest(done["end"], span["end"]).alias("end"),
    )
    return F.aggregate(spans, start, add, lambda done: done["words"]).cast("long")


def report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row."""
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows without any benchmark passage, with all their columns."""
    # An id can be missing, or shared by different texts.
    rows = documents.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    hit = find_passages(rows, benchmark).where(F.size("spans") > 0).select("doc_id.*").distinct()
    same = documents["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(documents["text"]) == hit["hash"])
    return documents.join(hit, same, "left_anti")
