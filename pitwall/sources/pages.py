"""Entry tables of stored season pages, as one row per table cell.

Spark partitions the pages; inside each task a small standard-library HTML
parser reads the first table whose class list contains 'wikitable' and
resolves row and column spans into a grid. This is the one step that runs
Python per page, because Spark has no HTML reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "page_id long, row int, col int, header_top string, header_sub string, value string"

_SPACE = re.compile(r"\s+")


def _span(value: str | None) -> int:
    try:
        return max(1, int((value or "1").strip()))
    except ValueError:
        return 1


class _FirstWikiTable(HTMLParser):
    """Collects the rows and cells of the first table with class 'wikitable'."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[tuple[list[str], int, int]]] = []
        self._state = "before"  # before, inside, done
        self._depth = 0
        self._cell: dict | None = None

    def _close_cell(self) -> None:
        if self._cell is not None:
            if not self.rows:
                self.rows.append([])
            lines = [_SPACE.sub(" ", "".join(line)).strip() for line in self._cell["lines"]]
            self.rows[-1].append((lines, self._cell["rs"], self._cell["cs"]))
            self._cell = None

    def handle_starttag(self, tag, attrs):
        if self._state == "done":
            return
        a = dict(attrs)
        if tag == "table":
            if self._state == "before":
                if "wikitable" in (a.get("class") or "").split():
                    self._state, self._depth = "inside", 1
            else:
                self._depth += 1
            return
        if self._state != "inside":
            return
        if self._depth == 1 and tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif self._depth == 1 and tag in ("td", "th"):
            self._close_cell()
            self._cell = {"lines": [[]], "rs": _span(a.get("rowspan")), "cs": _span(a.get("colspan"))}
        elif tag == "br" and self._cell is not None:
            self._cell["lines"].append([])

    def handle_endtag(self, tag):
        if self._state != "inside":
            return
        if tag == "table":
            self._depth -= 1
            if self._depth == 0:
                self._close_cell()
                self._state = "done"
        elif self._depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self._depth == 1 and tag == "tr":
            self._close_cell()

    def handle_data(self, data):
        if self._state == "inside" and self._cell is not None:
            self._cell["lines"][-1].append(data)


def cell_grid(html: str) -> list[list[tuple[int, list[str]] | None]]:
    """The first wikitable of a page as a grid, spans repeated; [] when there is none.

    Each position holds the number of its cell and the cell's lines, which <br> separates.
    """
    p = _FirstWikiTable()
    p.feed(html or "")
    p.close()
    rows = p.rows
    grid: dict[tuple[int, int], tuple[int, list[str]]] = {}
    number = 0
    for r, cells in enumerate(rows):
        c = 0
        for lines, rs, cs in cells:
            while (r, c) in grid:
                c += 1
            for i in range(rs):
                for j in range(cs):
                    grid.setdefault((r + i, c + j), (number, lines))
            c += cs
            number += 1
    width = 1 + max((c for (_, c) in grid), default=-1)
    return [[grid.get((r, c)) for c in range(width)] for r in range(len(rows))]


def _text(lines: list[str]) -> str:
    return " ".join(line for line in lines if line)


def table_grid(html: str) -> list[list[str | None]]:
    """The texts of the first wikitable of a page, spans repeated; [] when there is none."""
    return [[None if cell is None else _text(cell[1]) for cell in row] for row in cell_grid(html)]


def page_cells(page_id: int, html: str) -> list[tuple]:
    """Data cells of a page's entry table with both header rows covering each column."""
    grid = table_grid(html)
    if len(grid) < 2:
        return []
    top, sub = grid[0], grid[1]
    out = []
    for r, row in enumerate(grid[2:]):
        for c, value in enumerate(row):
            if value is not None:
                out.append((page_id, r, c, top[c] if c < len(top) else None, sub[c] if c < len(sub) else None, value))
    return out


def _cells_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["page_id", "row", "col", "header_top", "header_sub", "value"]
    for b in batches:
        rows = []
        for pid, html in zip(b["page_id"], b["html"]):
            rows.extend(page_cells(int(pid), html))
        yield pd.DataFrame(rows, columns=cols).astype({"page_id": "int64", "row": "int32", "col": "int32"})


def entry_table_cells(pages: DataFrame) -> DataFrame:
    """One row per data cell of each page's entry table (pages without one give no rows)."""
    return pages.select("page_id", "html").mapInPandas(_cells_of_batches, CELL_SCHEMA)


# --------------------------------------------------------------------------
# Entry lists
# --------------------------------------------------------------------------

#: Headings of the cells that list one value per driver, and the names of their columns.
DRIVER_CELLS = {"No.": "number", "Driver name": "driver", "Rounds": "rounds"}
TEAM_CELLS = {"Entrant": "entrant", "Constructor": "constructor"}
FOOTNOTE = r"\[[\p{L}\p{N}]+\]"
_FOOTNOTE = re.compile(r"\[\w+\]")

_ENTRIES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("row", pa.int32()), ("cells", pa.map_(pa.string(), pa.list_(pa.string())))])


def page_entries(html: str) -> list[tuple[int, dict[str, list[str]]]]:
    """Data rows of a page's entry table: row number, and the lines of each cell by its heading.

    Rows that a single cell covers, such as the footer, are left out. Where a
    heading repeats, its first column counts.
    """
    grid = cell_grid(html)
    if len(grid) < 3:
        return []
    heads = [None if cell is None else _FOOTNOTE.sub("", _text(cell[1])).strip() for cell in grid[1]]
    entries = []
    for number, row in enumerate(grid[2:]):
        cells: dict[str, list[str]] = {}
        for head, cell in zip(heads, row, strict=True):
            if head is not None and cell is not None:
                cells.setdefault(head, cell[1])
        if len({cell and cell[0] for cell in row}) > 1:
            entries.append((number, cells))
    return entries


def season_entry_list(pages: DataFrame) -> DataFrame:
    """Who drove for which team: one row per driver listed in a season page's entry table.

    The n-th number, name and rounds of a team's cells belong together; a cell
    with fewer values leaves NULL. Footnote marks are removed, and empty text is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"page_id": page, "url": url, "row": number, "cells": list(cells.items())}
                for page, url, html in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for number, cells in page_entries(html)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=_ENTRIES)

    rows = pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, row int, cells map<string, array<string>>")

    def clean(text):
        return F.nullif(F.trim(F.regexp_replace(F.regexp_replace(text, FOOTNOTE, ""), r"\s+", " ")), F.lit(""))

    none = F.array().cast("array<string>")
    lists = F.arrays_zip(*[F.coalesce(F.col("cells")[head], none).alias(name) for head, name in DRIVER_CELLS.items()])
    listed = rows.select(
        "page_id", "row", F.regexp_extract("url", r"^(?:.*/)?([0-9]{4})(?![0-9])[^/]*$", 1).try_cast("long").alias("season"),
        *[clean(F.array_join(F.col("cells")[head], " ")).alias(name) for head, name in TEAM_CELLS.items()], F.posexplode(lists).alias("place", "own"),
    )
    return listed.select(
        "page_id", "row", (F.col("place") + 1).alias("item"), "season", *TEAM_CELLS.values(), *[clean(F.col("own")[name]).alias(name) for name in DRIVER_CELLS.values()]
    )
