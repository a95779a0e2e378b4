"""Loading hand-kept files, pages against the master table, links and mean poles, on small made-up tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from polestat.operators import linking, poles, publish
from polestat.sources.master_files import MissingColumnError, load_master_files

POLE = ("master_row long, terrane string, unit string, age_ma double, age_min double, age_max double, rating string, s_long double, s_lat double, "
        "p_long double, p_lat double, a95 double, reference string")


def pole(row, unit="Unit", age=1000.0, rating="A", p_long=10.0, p_lat=20.0, a95=5.0, reference=None, terrane="Main"):
    return row, terrane, unit, age, None, None, rating, 1.0, 2.0, p_long, p_lat, a95, reference


def test_master_files_of_three_programs(spark, tmp_path):
    # Made-up files.
    (tmp_path / "a.csv").write_text("\ufeffTerrane;Unit;Age_Ma;Rating;S_LONG;S_LAT;P_LONG;P_LAT;A95\nMain;\" Blank; unit \";1,7e1;b;1;2;3;4;5\n"
                                    "x;x;x;x;x;x;x;x;x;too long\n", encoding="utf-8")
    (tmp_path / "b.csv").write_bytes('Row,craton,ROCKNAME,age,grade,site lon,SITE-LAT,Plon,Plat,Alpha95,authors\n7,Main,Möre,1700–1740,A,1,2,3,4,,"Ö ""B"""\n'.encode("cp1252"))
    (tmp_path / "c.csv").write_text("terrane\tname\tage_ma\tGrade\tlon\tlat\tpole_lon\tpole_lat\ta95\nMain\t\"two\nlines\"\t5\t\t\t\t-3\t4\t5\n")
    rows, rejected = load_master_files(spark, [str(tmp_path / f"{n}.csv") for n in "abc"])
    found = {r["unit"]: (r["master_row"], r["age_ma"], r["rating"], r["p_long"], r["a95"], r["reference"]) for r in rows.collect()}
    assert found == {" Blank; unit ": (None, 17.0, "b", 3.0, 5.0, None),
                     "Möre": (7, 1720.0, "A", 3.0, None, 'Ö "B"'), "two\nlines": (None, 5.0, None, -3.0, 5.0, None)}
    assert [(r["path"][-5:], r["line"].strip()[-8:]) for r in rejected.collect()] == [("a.csv", "too long")]
    (tmp_path / "d.csv").write_text("terrane,name,age_ma,lon,lat,pole_lon,a95\n")
    with pytest.raises(MissingColumnError, match="rating, p_lat"):
        load_master_files(spark, [str(tmp_path / "d.csv")])


def test_figures_replaced_once_and_for_all(spark):
    old, data = "<section class='card' id=\"site-level-psv-deenen\">\nold</section>", "<SECTION id='site-level-data'>table</SECTION>"
    pages = spark.createDataFrame([("a", f"😀 x {old}y{data}z{old}</main>"), ("b", f"{old}text</MAIN> and </Main>\nend"), ("c", "no place"), ("d", "")],
                                  "page string, html string")
    new = F.concat(F.lit("<section id='site-level-vgp-globe'>"), "page", F.lit(" $1 \\1</section>"))
    once = publish.replace_figures(pages, new)
    section = "<section id='site-level-vgp-globe'>{} $1 \\1</section>"
    assert {r["page"]: tuple(r)[1:] for r in once.collect()} == {
        "a": (2, "section", f"😀 x y{data}{section.format('a')}z</main>"), "b": (1, "main", f"text</MAIN> and {section.format('b')}</Main>\nend"),
        "c": (0, "none", "no place"), "d": (0, "none", "")}
    assert {r["page"]: r["html"] for r in publish.replace_figures(once, new).collect()} == {r["page"]: r["html"] for r in once.collect()}


def test_old_card_with_nested_table_is_replaced_whole(spark):
    card = "<div class='card'><h2>Site-level data</h2><div class='table-wrap'><div><table><tr><td>old</td></tr></table></div></div></div>"
    page = spark.createDataFrame([("a", f"<main>{card}<div>kept</div></main>")], "page string, html string")
    html = publish.upsert_section(page, F.lit("<section id='site-level-data'>new</section>")).first()["html"]
    assert "old" not in html and "<div>kept</div>" in html and html.count("site-level-data") == 1


def test_unique_links_need_one_match_on_both_sides(spark):
    links = spark.createDataFrame([("P 1", "Alpha dyke"), ("P 1", "Alpha dyke"), ("P 2", "Beta"), ("P 3", "beta"), ("P 4", "Gamma"), ("P 5", "!"), (None, "Alpha dyke"),
                                   ("delta_9", "Alpha dyke")], "pole_id string, unit string")
    pages = spark.createDataFrame([("x_alpha_dyke_1.html",), ("beta.html",), ("gamma_1.html",), ("gamma_2.html",), ("my_delta_9.html",)], "page string")
    rows = {r["pole_id"]: tuple(r)[1:] for r in linking.unique_page_links(links, pages).collect()}
    assert rows == {"P 1": (1, "linked", "x_alpha_dyke_1.html"), "P 2": (1, "shared page", None), "P 3": (1, "shared page", None),
                    "P 4": (2, "several pages", None), "P 5": (0, "no page", None), "delta_9": (1, "linked", "my_delta_9.html")}


def test_pages_that_disagree_with_the_master_table(spark):
    master = spark.createDataFrame([pole(1, "Alpha", 100.05, "b", -10.0, 20.0, 5.0), pole(2, "Beta", 7.0, "A", 1.0, 2.0, None), pole(3, "Gamma")], POLE)
    links = spark.createDataFrame([(1, "p1", "Alpha"), (2, "p1", "Beta"), (3, None, "Gamma"), (3, None, "None such"), (9, "p1", "Alpha")],
                                  "master_row long, pole_id string, unit string")
    summary = "Age 100.1 Ma; grade B+; pole 20.0 / 350; A95 5.1."
    pages = spark.createDataFrame([("p1.html", f"<p>{summary}</p>{summary.replace('100', '200')}"), ("gamma.html", "Age unknown")], "page string, html string")
    rows = {(r["master_row"], r["page"]): (r["has_summary"], r["differs"]) for r in publish.stale_pages(master, links, pages).collect()}
    assert rows == {(1, "p1.html"): (True, ["a95"]), (2, "p1.html"): (True, ["age_ma", "rating", "p_lat", "p_long", "a95"]), (3, "gamma.html"): (False, [])}


def test_mean_poles_of_overlapping_windows(spark):
    refs = spark.createDataFrame([("Main", 60.0, 20.0), ("East", 50.0, 30.0)], "terrane string, ref_lat double, ref_lon double")
    rows = [pole(1, age=1700.0, p_long=10.0), pole(2, age=1710.0, p_long=370.0), pole(3, age=1700.0, rating="C"), pole(4, age=None), pole(5, age=3.0, terrane="Main-East")]
    found = {(r["component"], r["centre"]): r for r in poles.wander_path(spark.createDataFrame(rows, POLE), refs, "Main").collect()}
    assert set(found) == {("Main", 1675), ("Main", 1700), ("Main", 1725), ("East", 0), ("East", 25)}
    assert [found["Main", c]["n"] for c in (1675, 1700, 1725)] == [1, 2, 2] and found["Main", 1700]["mean_age"] == 1705
    assert found["Main", 1700]["mean_lon"] == pytest.approx(10) and found["Main", 1700]["mean_lat"] == pytest.approx(20)
    a, b, d = (math.radians(x) for x in (20, 50, 20))
    distance = math.degrees(math.acos(math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(d)))
    assert found["East", 0]["paleolatitude"] == pytest.approx(90 - distance)


def test_changes_between_two_master_tables(spark):
    old = spark.createDataFrame([pole(1, " Same  unit"), pole(2, "Moved", p_long=-10.0, reference="A  b"), pole(3, "Gone"), pole(4, "Twice"), pole(5, "Twice"),
                                 pole(6, "Changed", rating="b", age=None)], POLE)
    new = spark.createDataFrame([pole(1, "same unit"), pole(2, "Moved", p_long=350.0, reference="A b"), pole(4, "Twice"), pole(6, "Changed", rating="A", a95=5.1),
                                 pole(7, "New")], POLE)
    rows = {r["unit"]: tuple(r)[2:] for r in poles.master_changes(old, new).collect()}
    assert rows == {"same unit": (1, 1, "same", []), "moved": (1, 1, "same", []), "gone": (1, 0, "removed", []), "twice": (2, 1, "repeated", []),
                    "changed": (1, 1, "changed", ["age_ma", "rating", "a95"]), "new": (0, 1, "added", [])}


def test_references_repaired_where_damaged(spark):
    texts = ["Ã–berg 1999; Li  2000", "Öberg 1999;Öberg 1999; ", "Ã–berg 1999; Öberg 1999", "Köln ü; â€œQuoteâ€\x9d", None, "Ελ Ã–", "nan"]
    rows = poles.reference_list(spark.createDataFrame([pole(i, reference=t) for i, t in enumerate(texts)], POLE)).collect()
    assert {r["entry"]: (r["n_poles"], r["n_repaired"]) for r in rows} == {"Öberg 1999": (3, 2), "Li 2000": (1, 0), "Köln ü": (1, 0), "“Quote”": (1, 1), "Ελ Ã–": (1, 0)}


def test_units_with_a_sheet_of_their_name_are_not_compared_by_words(spark, monkeypatch):
    from polestat.operators import linking

    compared = []
    search = linking.similar_slugs
    monkeypatch.setattr(linking, "similar_slugs", lambda left, right: compared.extend(r.left for r in left.collect()) or search(left, right))
    poles = spark.createDataFrame([(1, "North Dyke", "x"), (2, "Big North Dyke", "x"), (3, "Other", "x")], "master_row long, unit string, reference string")
    sheets = spark.createDataFrame([("North dyke",)], "sheet string")
    found = {r.master_row: (r.sheet, r.match_status) for r in linking.draft_sheet_links(poles, sheets, sheets).collect()}
    assert found == {1: ("North dyke", "exact"), 2: ("North dyke", "uncertain"), 3: (None, "missing")}
    assert sorted(compared) == ["big_north_dyke", "other"]
