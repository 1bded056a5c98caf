"""Ingest jobs: stored star schema, validated results, API responses and pages."""

import re

import pytest

from pitwall.operators.cleaning import MissingColumnsError
from pitwall.plans import ingest as I
from pitwall.sources.pages import page_cells, season_entry_list, table_grid
from tests.oracle import assert_same

CASES = [
    (I.load_race_tables_job, I.LOAD_RACE_TABLES_SQL),
    (I.clean_race_results_job, I.CLEAN_RACE_RESULTS_SQL),
    (I.parse_race_feeds_job, I.PARSE_RACE_FEEDS_SQL),
    (I.feed_results_job, I.FEED_RESULTS_SQL),
    (I.invalid_feed_documents_job, I.INVALID_FEED_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_missing_required_tables_named_together(spark, tmp_path):
    from pitwall.sources.tables import MissingTablesError

    with pytest.raises(MissingTablesError) as err:
        I.load_race_tables(spark, str(tmp_path / "empty"), str(tmp_path / "out"))
    assert set(err.value.missing) == {"circuits", "constructors", "drivers", "races", "race_results", "pit_stops"}
    assert not (tmp_path / "out").exists()


def test_load_rerun_is_stable(spark, sf0001):
    a = sorted(I.load_race_tables_job(spark, sf0001).collect())
    b = sorted(I.load_race_tables_job(spark, sf0001).collect())
    assert a == b


# A made-up season page for the test: infobox first, spans, <br> lists,
# footnote marks, entities, a footer row and a second wikitable after it.
PAGE = """<html><body>
<table class="infobox"><tr><th>Season</th><td>2099</td></tr></table>
<table class="sortable wikitable">
<tr><th rowspan="2">Entrant</th><th rowspan="2">Constructor</th><th colspan="2">Race drivers</th></tr>
<tr><th>No.</th><th>Driver&nbsp;name</th></tr>
<tr><td rowspan="2">Alpha &amp; Co[a]</td><td rowspan="2">Alpha</td><td>1</td><td>Ann  Able</td></tr>
<tr><td>2</td><td>Bo<br>Bee</td></tr>
<tr><td>Beta</td><td>Beta[12]</td><td>3<br/>4</td><td>Cy Cee<br>Di Dee</td></tr>
<tr><td colspan="4"><i>Sources:</i> lists</td></tr>
</table>
<table class="wikitable"><tr><th>x</th></tr><tr><th>y</th></tr><tr><td>z</td></tr></table>
</body></html>"""


def test_page_grid_resolves_spans_and_text():
    cells = page_cells(7, PAGE)
    got = {(r, c): (top, sub, v) for _, r, c, top, sub, v in cells}
    assert got[(0, 0)] == ("Entrant", "Entrant", "Alpha & Co[a]")
    assert got[(1, 0)][2] == "Alpha & Co[a]" and got[(1, 1)][2] == "Alpha"
    assert got[(1, 3)] == ("Race drivers", "Driver name", "Bo Bee")
    assert got[(2, 2)][2] == "3 4" and got[(2, 3)][2] == "Cy Cee Di Dee"
    assert [got[(3, c)][2] for c in range(4)] == ["Sources: lists"] * 4
    assert got[(0, 3)][2] == "Ann Able"
    assert len(cells) == 16


def test_page_without_wikitable_gives_nothing():
    assert page_cells(1, "<html><table class='infobox'><tr><td>a</td></tr></table></html>") == []
    assert table_grid("") == []


def test_season_page_lists_drivers(spark):
    """The made-up page, a page whose cells list unequal numbers of values, and pages without a table."""
    uneven = PAGE.replace("3<br/>4", "3").replace("Cy Cee<br>Di Dee", "Cy\u00a0 Cee [b]<br><br>É.  Dee[12]")
    rows = [(1, "https://x.example/wiki/2099_season", PAGE), (2, "2098", uneven), (3, "https://x.example/20991_season", None), (4, None, "<p>2097</p>")]
    listed = season_entry_list(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = sorted(map(tuple, listed.collect()), key=str)
    first = [
        (0, 1, 2099, "Alpha & Co", "Alpha", "1", "Ann Able", None), (1, 1, 2099, "Alpha & Co", "Alpha", "2", "Bo", None),
        (1, 2, 2099, "Alpha & Co", "Alpha", None, "Bee", None), (2, 1, 2099, "Beta", "Beta", "3", "Cy Cee", None), (2, 2, 2099, "Beta", "Beta", "4", "Di Dee", None),
    ]
    assert [f[1:] for f in found if f[0] == 1] == first
    assert [f[1:] for f in found if f[0] == 2][3:] == [
        (2, 1, 2098, "Beta", "Beta", "3", "Cy Cee", None), (2, 2, 2098, "Beta", "Beta", None, None, None), (2, 3, 2098, "Beta", "Beta", None, "É. Dee", None),
    ]
    assert {f[0] for f in found} == {1, 2}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_season_entry_list_agrees_with_the_cells(spark, request, which):
    """Every driver cell of the stored pages is listed in full, and nothing else."""
    root = request.getfixturevalue(which)
    listed = I.season_entry_list_job(spark, root).toPandas()
    cells = I.entry_table_cells_job(spark, root).where("header_sub = 'Driver name'").toPandas()
    joined = listed.dropna(subset=["driver"]).sort_values("item").groupby(["page_id", "row"])["driver"].agg(" ".join)
    assert len(joined) > 0 and not listed.duplicated(["page_id", "row", "item"]).any()
    for page, row, value in zip(cells["page_id"], cells["row"], cells["value"]):
        if (page, row) in joined.index:
            assert joined[page, row].replace(" ", "") == re.sub(r"\[\w+\]", "", value).replace(" ", "")
        else:
            assert ":" in value or "[" in value or len(value) > 30  # a footer


def test_entry_files_of_any_layout(spark, tmp_path):
    """Made-up files: columns in another order, under other names, missing, and with NULLs."""
    tables = {
        "a": spark.createDataFrame([(1, 5, 2, 1, None, None)], "race_id long, resultId long, grid long, positionOrder long, Precipitation double, IsRain int"),
        "b": spark.createDataFrame([(3, 1, 7, 6, 0.2)], "positionOrder long, grid int, resultId long, raceId long, RAINFALL double"),
        "c": spark.createDataFrame([(8, 6, "x")], "resultId long, raceId long, note string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    paths = [str(tmp_path / name) for name in "ab"]
    expected = [(5, 1, 2, 1, None, 20.0, None, 0), (7, 6, 1, 3, 0.2, 20.0, 1, 0)]
    for order in (paths, paths[::-1]):
        found = I.read_entry_files(spark, order)
        assert sorted(map(tuple, found.collect())) == expected
        assert [t for _, t in found.dtypes] == list(I.ENTRY_TYPES.values())
    with pytest.raises(MissingColumnsError, match="grid, positionOrder"):
        I.read_entry_files(spark, [*paths, str(tmp_path / "c")])


def test_entry_table_cells_job_runs(spark, sf001):
    df = I.entry_table_cells_job(spark, sf001)
    rows = df.collect()
    assert rows and all(0 <= r.col <= 6 for r in rows)
    assert {r.header_top for r in rows if r.col == 4} == {"Race drivers"}
