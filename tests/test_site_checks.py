"""Site directions, VGPs and headers, and published texts, on small made-up tables."""

from __future__ import annotations

import csv
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from polestat.operators import fisher, publish, scatter, sites
from polestat.operators.polarity import unified_vectors

CELL = "sheet string, row_idx long, col_pos int, header string, value string"


def vectors(lon_lat):
    lon, lat = np.radians(np.array(lon_lat, float)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def degrees_between(a, b):
    return np.degrees(np.arccos(np.clip(a @ b / np.linalg.norm(b), -1, 1)))


def test_reversal_test_grades_antipodal_groups(spark):
    tight = [(0, 50), (2, 51), (358, 49), (1, 50)]
    rows = [("good", *d) for d in tight] + [("good", dec + 180, -inc) for dec, inc in tight]
    rows += [("bad", *d) for d in tight] + [("bad", dec + 140, -inc) for dec, inc in tight]
    rows += [("same", 10, 0), ("same", 10, 0), ("same", 190, -1e-9), ("same", 190, -1e-9), ("one side", 1, 1), ("one side", 1, 1), ("one side", 1, -1)]
    rows += [("no mean", 0, 0), ("no mean", 180, 0), ("no mean", 5, -5), ("no mean", 5, -5)]
    found = {r["sheet"]: r for r in fisher.reversal_test(spark.createDataFrame([(s, float(d), float(i)) for s, d, i in rows], "sheet string, dir_dec double, dir_inc double")).collect()}
    assert {s: (r["n_down"], r["n_up"], r["result"]) for s, r in found.items()} == {
        "good": (4, 4, "A"), "bad": (4, 4, "negative"), "same": (2, 2, "A"), "no mean": (2, 2, "indeterminate")}
    assert found["good"]["angle"] == found["same"]["angle"] == found["same"]["critical"] == 0
    assert found["no mean"]["angle"] is None
    down, up = (vectors([r[1:] for r in rows if r[0] == "bad" and (r[2] >= 0) == side]).sum(0) for side in (True, False))
    assert found["bad"]["angle"] == pytest.approx(degrees_between(down / np.linalg.norm(down), -up))
    r1, r2 = np.linalg.norm(down), np.linalg.norm(up)
    assert found["bad"]["critical"] == pytest.approx(math.degrees(math.acos(1 - (8 - r1 - r2) * (r1 + r2) / (r1 * r2) * (20 ** (1 / 6) - 1))))


def test_scatter_cutoff_against_a_loop(spark):
    rng = random.Random(3)
    vgps = {s: [(rng.gauss(40, spread), rng.gauss(60, spread)) for _ in range(n)] + far
            for s, n, spread, far in (("a", 30, 5, [(200, 10), (90, 20), (80, 45)]), ("b", 9, 12, [(150, -20)]), ("few", 3, 1, [(120, 0)]), ("one", 1, 1, []))}
    # Some on the other polarity.
    table = [(s, *((lon + 180, -lat) if i % 4 == 1 else (lon, lat))) for s, points in vgps.items() for i, (lon, lat) in enumerate(points)]
    table += [("same", 10.0, 20.0)] * 2
    found = {r["sheet"]: r for r in scatter.scatter_cutoff(unified_vectors(
        spark.createDataFrame([(s, float(x), float(y)) for s, x, y in table], "sheet string, vgp_lon double, vgp_lat double"))).collect()}
    assert set(found) == {"a", "b", "few", "same"}
    assert (found["same"]["dispersion"], found["same"]["n_cut"], found["few"]["n_cut"]) == (0, 0, 0)
    for sheet in ("a", "b", "few"):
        kept = vectors([(x, y) for s, x, y in table if s == sheet])
        side = kept.sum(0)
        for _ in range(20):
            kept[kept @ side < 0] *= -1
            side = kept.sum(0)
        while True:
            apart = degrees_between(kept, kept.sum(0))
            spread = math.sqrt((apart ** 2).sum() / (len(kept) - 1))
            if (apart <= 1.8 * spread + 5).all():
                break
            kept = kept[apart <= 1.8 * spread + 5]
        row = found[sheet]
        assert (row["n_all"], row["n_cut"]) == (len(vgps[sheet]), len(vgps[sheet]) - len(kept))
        assert row["dispersion"] == pytest.approx(spread)
        assert row["mean_lat"] == pytest.approx(math.degrees(math.asin(kept.sum(0)[2] / np.linalg.norm(kept.sum(0)))))
    assert found["a"]["n_cut"] >= 2


def test_lost_columns_name_what_they_lose(spark):
    rows = [("a", 1, 0, "Dec", "1"), ("a", 1, 1, "D", "2"), ("a", 2, 1, "D", "2"), ("a", 2, 1, "D", "2"), ("a", 1, 2, "Slat", "7"), ("a", 2, 2, "Slat", " "),
            ("b", 1, 3, "SLAT ", "7"), ("b", 1, 4, "Unnamed: 4", "x"), ("b", 1, 5, "empty", None), ("b", 1, 6, "??", "z")]
    found = {tuple(r) for r in sites.lost_site_columns(spark.createDataFrame(rows, CELL)).collect()}
    assert found == {("d", "repeated column", "dir_dec", 1, 2), ("slat", "unknown header", None, 2, 2), ("", "unknown header", None, 1, 1)}


def test_assessment_sections_join_their_texts(spark):
    links = spark.createDataFrame([("p",), ("p",), ("q",), (None,)], "pole_id string")
    notes = spark.createDataFrame([("p", " b & c ", None), ("p", "b & c", " "), ("p", "a'", "late"), ("r", "x", "x")], "pole_id string, geological_context string, psv_variation string")
    for column in set(publish.ASSESSMENT_SECTIONS) - set(notes.columns):
        notes = notes.withColumn(column, F.lit(None).cast("string"))
    found = {(r["pole_id"], r["section"]): (r["filled"], r["body"]) for r in publish.assessment_sections(links, notes).collect()}
    empty = (False, "<p>Not yet entered.</p>")
    assert found == {(p, s): empty for p in "pq" for s in (1, 2, 3, 5, 6, 7)} | {
        ("p", 1): (True, "<p>a&#x27;</p>\n<p>b &amp; c</p>"), ("p", 5): (True, "<p>late</p>")}


def test_compilation_lines_of_a_terrane(spark):
    numbers = ["age_ma", "age_min", "age_max", "s_lat", "s_long", "p_lat", "p_long", "a95"]
    poles = spark.createDataFrame([(1, "T&", "U<", "b", "R", *[1.5] * 8), (2, "T&", None, None, None, *[None] * 8)],
                                  "master_row long, terrane string, unit string, rating string, reference string, " + ", ".join(f"{c} double" for c in numbers))
    rows = publish.compilation_cells(poles).withColumns({"group": F.lit("T&"), "pos": F.col("master_row"), "page": F.when(F.col("master_row") == 1, "a&b.html").otherwise("")})
    lines = [r["line"] for r in publish.compilation_lines(rows).orderBy("pos").collect()]
    assert lines[0].startswith("<table><thead><tr><th>Terrane</th><th>Unit</th><th>Age Ma</th>") and lines[0].endswith("<th>Reference</th></tr></thead><tbody>")
    assert lines[1:] == [
        '<tr><td>T&amp;</td><td class="unit"><a href="../pole_assessments/a&amp;b.html">U&lt;</a></td><td>2</td><td>2</td><td>2</td>'
        '<td><span class="badge grade-b">b</span></td><td>1.50</td><td>1.50</td><td>1.50</td><td>1.50</td><td>1.5</td><td class="ref">R</td></tr>',
        '<tr><td>T&amp;</td><td class="unit"></td><td></td><td></td><td></td><td><span class="badge grade-c"></span></td><td></td><td></td><td></td><td></td><td></td><td class="ref"></td></tr>',
        '</tbody></table><p class="count">Showing 2 of 2 poles.</p>']


def test_site_table_takes_the_first_column_of_a_repeated_name(spark):
    cells = spark.createDataFrame([
        ("a", 1, 0, "Dec", "10"), ("a", 1, 3, "dec_ti", "20"), ("a", 1, 4, "VGP lat", "5"),
        # No cell in the first column of declinations, and a blank one.
        ("a", 2, 3, "dec_ti", "21"), ("a", 2, 4, "VGP lat", "6"),
        ("a", 3, 0, "Dec", " "), ("a", 3, 3, "dec_ti", "22"),
        ("b", 1, 3, "dec_ti", "30"), ("b", 2, 5, "other", "x"), ("b", 3, 3, "dec_ti", " ")], CELL)
    rows = sites.canonical_site_rows(cells)
    assert {(r.sheet, r.row_idx): (r.dir_dec, r.vgp_lat) for r in rows.collect()} == {
        ("a", 1): (10.0, 5.0), ("a", 2): (None, 6.0), ("a", 3): (None, None), ("b", 1): (30.0, None), ("b", 2): (None, None)}
    # Cells are far more than rows: they are summed up to rows before any join.
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    join = min(d for d, line in zip(depth, plan) if "Join " in line)
    assert not any("Aggregate" in line and d < join for d, line in zip(depth, plan))


def test_polarity_with_few_and_many_open_sheets(spark, monkeypatch):
    from polestat.operators import polarity

    vgps = spark.createDataFrame([("one way", 80.0, 10.0), ("one way", 82.0, 20.0), ("one way", 78.0, 15.0), ("two ways", 80.0, 10.0),
                                  ("two ways", 82.0, 20.0), ("two ways", 78.0, 15.0), ("two ways", -79.0, 190.0)], "sheet string, vgp_lat double, vgp_lon double")
    for sent in (0, 10):
        monkeypatch.setattr(polarity, "SENT_SHEETS", sent)
        found = {r.sheet: r for r in polarity.unify_polarity(vgps).collect()}
        assert {s: (r.n, r.n_flipped) for s, r in found.items()} == {"one way": (3, 0), "two ways": (4, 1)}
        assert all(79 < r.mean_lat < 81 for r in found.values())
