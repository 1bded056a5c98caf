"""Whole tables in, whole tables out: several files, odd text, unusable responses, and weather known too late."""

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import parse_double
from pitwall.plans import entries, ingest
from pitwall.sources.csv import csv_scan, write_csv
from pitwall.sources.tables import read_table
from pitwall.store import output_path
from pitwall.streaming import jobs
from tests.oracle import assert_same

STREAMS = {
    "laps": (jobs.stream_lap_board_job, jobs.STREAM_LAP_BOARD_SQL),
    "telemetry": (jobs.stream_telemetry_minute_job, jobs.STREAM_TELEMETRY_MINUTE_SQL),
    "weather": (jobs.stream_rain_onset_job, jobs.STREAM_RAIN_ONSET_SQL),
    "race_feeds": (jobs.stream_feed_upsert_job, jobs.STREAM_FEED_UPSERT_SQL),
}


@pytest.mark.parametrize("table", STREAMS)
def test_streams_read_tables_of_several_files(spark, odd, tmp_path, table):
    job, sql = STREAMS[table]
    spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same(job(spark, str(tmp_path), files_per_batch=2), odd, sql)


def test_csv_keeps_spaces_and_line_breaks_and_reads_empty_as_null(spark, tmp_path):
    rows = [(1, " a "), (2, 'b "c"\nd'), (3, ""), (4, None), (5, "\t")]
    table = spark.createDataFrame(rows, "id long, text string")
    write_csv(table, f"{tmp_path}/csv")
    back = csv_scan(spark, f"{tmp_path}/csv", table.schema, multiline=True)
    assert sorted(map(tuple, back.collect())) == [(1, " a "), (2, 'b "c"\nd'), (3, None), (4, None), (5, "\t")]


def test_numbers_may_have_white_space_around(spark):
    texts = ["\t2.5", "3\n", " 4 ", "5 6", ""]
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select(parse_double("x")).collect()
    assert [r[0] for r in rows] == [2.5, 3.0, 4.0, None, None]


def test_unusable_responses_are_set_aside(spark, odd, tmp_path):
    responses = read_table(spark, odd, "race_feeds").limit(4).withColumn("number", F.monotonically_increasing_id())
    # Two made-up faults: a body cut short, and one without races.
    body = F.when(F.col("number") == 0, '{"MRData": ').when(F.col("number") == 1, '{"MRData": {}}').otherwise(F.col("body"))
    responses.withColumn("body", body).drop("number").write.parquet(f"{tmp_path}/race_feeds.parquet")
    ingest.parse_race_feeds_job(spark, str(tmp_path))
    stored = spark.read.parquet(output_path(spark, str(tmp_path), "race_feeds_quarantine"))
    assert sorted(r.reason for r in stored.collect()) == ["invalid_json", "missing_races"]


def test_features_before_a_race_do_not_depend_on_its_weather(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in (*entries.ENTRY_TABLES, "circuits")}
    wet = tables["weather"].withColumn("Rainfall", F.when(F.col("session") == "R", True).otherwise(F.col("Rainfall")))
    wet = wet.withColumn("AirTemp", F.when(F.col("session") == "R", 99.0).otherwise(F.col("AirTemp")))

    def features(weather):
        known = entries.with_qualifying_weather(tables | {"weather": weather})
        return entries.pre_race_win_features(entries.processed_entries(known), tables["circuits"])

    assert sorted(map(str, features(wet).collect())) == sorted(map(str, features(tables["weather"]).collect()))


def test_season_winners_on_a_season_with_races(spark, odd):
    winners = entries.season_winners_job(spark, odd, 2018)
    assert winners.count() > 0
    assert_same(winners, odd, entries.SEASON_WINNERS_SQL.replace("2023", "2018"))
