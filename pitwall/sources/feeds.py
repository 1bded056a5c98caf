"""Stored results-API responses: validation, latest-fetch choice and flattening.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
validates the whole document and unescapes text, so '\\u00e9' and 'é' read
the same. Fields are then pulled out by path; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RACES_PATH = "$.MRData.RaceTable.Races"

# Race fields flattened by parse_race_feeds: output name and JSON path inside a race.
RACE_FIELDS = [
    ("season", "$.season"),
    ("round", "$.round"),
    ("url", "$.url"),
    ("raceName", "$.raceName"),
    ("date", "$.date"),
    ("time", "$.time"),
    ("Circuit_circuitId", "$.Circuit.circuitId"),
    ("Circuit_circuitName", "$.Circuit.circuitName"),
    ("Circuit_Location_locality", "$.Circuit.Location.locality"),
    ("Circuit_Location_country", "$.Circuit.Location.country"),
]

# Result fields flattened by feed_results: output name and JSON path inside a result.
RESULT_FIELDS = [
    ("number", "$.number"),
    ("position", "$.position"),
    ("positionText", "$.positionText"),
    ("points", "$.points"),
    ("Driver_driverId", "$.Driver.driverId"),
    ("Driver_givenName", "$.Driver.givenName"),
    ("Driver_familyName", "$.Driver.familyName"),
    ("Driver_code", "$.Driver.code"),
    ("Constructor_constructorId", "$.Constructor.constructorId"),
    ("grid", "$.grid"),
    ("laps", "$.laps"),
    ("status", "$.status"),
    ("Time_millis", "$.Time.millis"),
    ("Time_time", "$.Time.time"),
]


def _text(v: Column, path: str) -> Column:
    """Text of a leaf at ``path`` (NULL when missing)."""
    return F.try_variant_get(v, path, "string")


def with_validity(feeds: DataFrame) -> DataFrame:
    """Parse each body once and classify it: valid, invalid_json or missing_races."""
    doc = F.try_parse_json(F.col("body"))
    races = F.try_variant_get(F.col("_doc"), RACES_PATH, "array<variant>")
    return (
        feeds.withColumn("_doc", doc)
        .withColumn("_races", races)
        .withColumn(
            "reason",
            F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
            .when(F.col("_races").isNull(), F.lit("missing_races")),
        )
    )


def invalid_documents(feeds: DataFrame) -> DataFrame:
    """Stored responses that cannot be used, with the reason."""
    v = with_validity(feeds.select("doc_id", "url", "fetched_at", "body"))
    return v.where(F.col("reason").isNotNull()).select("doc_id", "url", "fetched_at", "reason")


def latest_valid(feeds: DataFrame) -> DataFrame:
    """Per url, the valid response fetched last (ties to the larger doc_id), with its races."""
    v = with_validity(feeds.select("doc_id", "url", "fetched_at", "body")).where(F.col("reason").isNull())
    # Choose on the small columns only; bodies are not shuffled for the choice.
    chosen = v.groupBy("url").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_k")).select(F.col("_k.doc_id").alias("doc_id"))
    return v.join(chosen, "doc_id", "left_semi").select("doc_id", "url", "fetched_at", "_races")


def race_rows(latest: DataFrame) -> DataFrame:
    """One row per race of the chosen responses, with the race variant kept as ``_race``."""
    return latest.select("doc_id", "url", "fetched_at", F.explode("_races").alias("_race"))


def parse_race_feeds(feeds: DataFrame) -> DataFrame:
    """One row per race of the latest valid response per url, nested fields joined by '_'."""
    r = race_rows(latest_valid(feeds))
    results = F.coalesce(F.size(F.try_variant_get(F.col("_race"), "$.Results", "array<variant>")), F.lit(0))
    return r.select(
        "doc_id",
        *[_text(F.col("_race"), p).alias(n) for n, p in RACE_FIELDS],
        results.cast("int").alias("results"),
    )


def feed_results(feeds: DataFrame) -> DataFrame:
    """One row per result of every race of the latest valid response per url."""
    r = race_rows(latest_valid(feeds))
    r = r.select(
        "doc_id", "url", "fetched_at",
        _text(F.col("_race"), "$.season").alias("season"),
        _text(F.col("_race"), "$.round").alias("round"),
        _text(F.col("_race"), "$.raceName").alias("raceName"),
        _text(F.col("_race"), "$.Circuit.circuitName").alias("Circuit_circuitName"),
        F.explode(F.try_variant_get(F.col("_race"), "$.Results", "array<variant>")).alias("_res"),
    )
    return r.select(
        "doc_id", "url", "fetched_at", "season", "round", "raceName", "Circuit_circuitName",
        *[_text(F.col("_res"), p).alias(n) for n, p in RESULT_FIELDS],
    )


FEED_RESULT_COLUMNS = ["doc_id", "season", "round", "raceName", "Circuit_circuitName"] + [n for n, _ in RESULT_FIELDS]

_VALID_CTE = """
WITH d AS (SELECT *, json_valid(body) AS ok FROM race_feeds),
v AS (SELECT * FROM d WHERE ok AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY'),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1),
r AS (SELECT doc_id, url, fetched_at, unnest(json_extract(body, '$.MRData.RaceTable.Races[*]')) AS race FROM l)
"""

PARSE_RACE_FEEDS_SQL = _VALID_CTE + """
SELECT doc_id, """ + ", ".join(f"race->>'{p}' AS {n}" for n, p in RACE_FIELDS) + """,
  coalesce(json_array_length(race, '$.Results'), 0)::INTEGER AS results
FROM r
"""

_RESULTS_CTE = _VALID_CTE + """,
x AS (SELECT doc_id, url, fetched_at, race->>'$.season' AS season, race->>'$.round' AS round,
  race->>'$.raceName' AS raceName, race->>'$.Circuit.circuitName' AS Circuit_circuitName,
  unnest(json_extract(race, '$.Results[*]')) AS res FROM r)
"""

FEED_RESULTS_SQL = _RESULTS_CTE + """
SELECT doc_id, season, round, raceName, Circuit_circuitName, """ + ", ".join(
    f"res->>'{p}' AS {n}" for n, p in RESULT_FIELDS
) + " FROM x"

INVALID_FEED_DOCUMENTS_SQL = """
SELECT doc_id, url, fetched_at,
  CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'missing_races' END AS reason
FROM race_feeds
WHERE NOT json_valid(body) OR coalesce(json_type(body, '$.MRData.RaceTable.Races'), '') <> 'ARRAY'
"""
