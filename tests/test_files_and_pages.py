"""Delimited files of other programs, the published master file, page sections and streamed sheets, on made-up rows."""

from __future__ import annotations

import csv
import datetime

from pyspark.sql import functions as F

from polestat.operators import publish
from polestat.sources.delimited import read_with_rejects


def test_windows_file_with_quotes_line_breaks_and_a_long_line(spark, tmp_path):
    # Made-up file as a spreadsheet program writes it, with damaged lines.
    text = 'unit,age,grade,note\nK\xf6vra,1700–1740,A,"say ""hi""; there"\nTwo,1,B,"first\nsecond"\nToo,long,C,x,extra\nShort,1\n'
    (tmp_path / "poles.csv").write_bytes(text.encode("cp1252"))
    rows, rejected = read_with_rejects(spark, str(tmp_path / "poles.csv"))
    assert sorted(map(tuple, rows.collect())) == [("Köv" + "ra", "1700–1740", "A", 'say "hi"; there'), ("Short", "1", None, None),
                                                  ("Two", "1", "B", "first\nsecond")]
    assert [(r["line"].strip(), r["reason"]) for r in rejected.collect()] == [("Too,long,C,x,extra", "more fields than the header")]


def test_new_section_takes_the_place_of_heading_and_placeholder(spark):
    # Made-up pages.
    pages = spark.createDataFrame([
        ("card", "<main>\n<div class='card'><h2>Site-level data</h2><p>Table pending.</p></div>\n<section id='notes'>N</section>\n</main>"),
        ("bare", "<main><h2>Site-level data</h2>\n<p>Table pending.</p><p>Kept.</p></main>"),
        ("old", "<main><section id='site-level-data'>x</section><section id=\"site-level-psv-deenen\">old</section></main>"),
    ], "page string, html string")
    section = F.lit("<section id=\"site-level-data\">new</section>")
    figures = F.lit("<section id=\"site-level-figures\">f</section>")
    once = publish.upsert_section(pages, section, figures)
    html = {r["page"]: r["html"] for r in once.collect()}
    assert all("pending" not in h and h.count("site-level-data") == 1 and h.count("site-level-figures") == 1 for h in html.values())
    assert "<section id='notes'>N</section>" in html["card"] and "div" not in html["card"]
    assert "<p>Kept.</p>" in html["bare"] and "deenen" not in html["old"]
    assert {r["page"]: r["html"] for r in publish.upsert_section(once, section, figures).collect()} == html
