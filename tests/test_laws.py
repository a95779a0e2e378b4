"""Jobs without a plain SQL statement, checked against brute-force Python or against their laws."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from polestat.plans import pages, poles, sites
from tests.conftest import duckdb_query


def _by_key(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


# --- text and number forms ------------------------------------------------------

def _clean_text(x):
    if x is None:
        return ""
    t = re.sub(r"\s+", " ", x).strip()
    return "" if t.lower() in ("nan", "none", "<na>") else t


def test_clean_text_units_matches_python(spark, sf001):
    got = _by_key(poles.clean_text_units(spark, sf001), ["master_row"])
    src = spark.read.parquet(f"{sf001}/pole_master.parquet").collect()
    assert len(got) == len(src)
    for r in src:
        g = got[(r["master_row"],)]
        assert g["unit_clean"] == _clean_text(r["unit"])
        assert g["terrane_clean"] == _clean_text(r["terrane"])
        assert g["reference_clean"] == _clean_text(r["reference"])
        assert _clean_text(g["unit_clean"]) == g["unit_clean"]


def _round(x: float, places: int) -> str:
    """Half away from zero on the shortest decimal form of ``x``."""
    q = Decimal(1).scaleb(-places)
    return str(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def _int_text(x: float) -> str:
    return str(int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP)))


def _sig(x: float, digits: int) -> str:
    exp = math.floor(math.log10(abs(x)))
    t = _round(x, max(0, digits - 1 - exp))
    return t.rstrip("0").rstrip(".") if "." in t else t


def _formats(x):
    if x is None or math.isnan(x):
        return {"compact": "", "fixed2": "", "dash2": "—", "sig6": ""}
    near = lambda tol: abs(x - round(x)) < tol
    return {"compact": _int_text(x) if near(1e-10) else _sig(x, 10),
            "fixed2": _int_text(x) if near(1e-9) else _round(x, 2),
            "dash2": _round(x, 2),
            "sig6": _int_text(x) if near(1e-9) else _sig(x, 6)}


def test_format_numbers_matches_python(spark, sf001):
    got = _by_key(poles.format_numbers(spark, sf001), ["master_row"])
    src = spark.read.parquet(f"{sf001}/pole_master.parquet").select("master_row", "p_lat").collect()
    for r in src:
        g = got[(r["master_row"],)]
        want = _formats(r["p_lat"])
        for c, v in want.items():
            assert g[c] == v, (r["p_lat"], c, g[c], v)


# --- map centre ---------------------------------------------------------------------

def test_map_center_approx_rank_within_one_percent(spark, sf001):
    got = poles.map_center_approx(spark, sf001).first()
    df = duckdb_query(sf001, "select s_lat, s_long from pole_master where s_lat is not null and s_long is not null")
    n = len(df)
    assert got["n"] == n
    for col, v in (("s_lat", got["lat"]), ("s_long", got["lon"])):
        vals = np.sort(df[col].to_numpy())
        lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
        mid = (n - 1) / 2
        assert min(abs(r - mid) for r in range(lo, max(hi, lo + 1))) <= 0.01 * n + 1


# --- common polarity ----------------------------------------------------------------

def _unify(lat, lon, max_passes=20):
    p, lam = np.radians(lat), np.radians(lon)
    v = np.stack([np.cos(p) * np.cos(lam), np.cos(p) * np.sin(lam), np.sin(p)], axis=1)
    m = v.sum(axis=0)
    if np.linalg.norm(m) < 1e-12 * len(v):
        return None
    side = None
    for _ in range(max_passes):
        new_side = v @ m < 0
        m = (v * np.where(new_side, -1.0, 1.0)[:, None]).sum(axis=0)
        if side is not None and (new_side == side).all():
            side = new_side
            break
        side = new_side
    n, r = len(v), np.linalg.norm(m)
    return {"n": n, "n_flipped": int(side.sum()), "mean_lon": math.degrees(math.atan2(m[1], m[0])) % 360,
            "mean_lat": math.degrees(math.atan2(m[2], math.hypot(m[0], m[1])))}


def test_unify_polarity_matches_numpy(spark, sf0001):
    got = _by_key(sites.unify_polarity(spark, sf0001), ["sheet"])
    canon = duckdb_query(sf0001, sites.CANONICAL_SITE_ROWS_SQL)
    canon = canon[canon.vgp_lat.notna() & canon.vgp_lon.notna()]
    want = {}
    for sheet, g in canon.groupby("sheet"):
        w = _unify(g.vgp_lat.to_numpy(float), g.vgp_lon.to_numpy(float))
        if w is not None:
            want[(sheet,)] = w
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k]["n"] == w["n"] and got[k]["n_flipped"] == w["n_flipped"], k
        assert math.isclose(got[k]["mean_lat"], w["mean_lat"], abs_tol=1e-7)
        d = abs(got[k]["mean_lon"] - w["mean_lon"]) % 360
        assert min(d, 360 - d) < 1e-7 or abs(w["mean_lat"]) > 89.9999


# --- grid to master -------------------------------------------------------------------


# --- pages ------------------------------------------------------------------------------

def test_replace_section_is_idempotent(spark, sf001):
    from polestat.operators import publish as PU
    once = pages.replace_section(spark, sf001)
    twice = PU.replace_section(once.select("page", "html"), PU.stand_in_section(F.col("page")))
    diff = once.select("page", "html").exceptAll(twice.select("page", "html"))
    assert diff.count() == 0


def test_replace_section_keeps_dollar_and_backslash(spark):
    from polestat.operators import publish as PU
    # Made-up pages for the test: one with a section in upper case across lines, one without.
    df = spark.createDataFrame([("a.html", "<p>x</p><SECTION class='c' ID=\"site-level-data\">old\nrows</Section>"
                                           "<section id='site-level-data'>keep</section>"),
                                ("b.html", "<main>no section</main>")], "page string, html string")
    out = {r["page"]: r for r in PU.replace_section(df, PU.stand_in_section(F.col("page"))).collect()}
    assert out["a.html"]["replaced"] is True
    assert out["a.html"]["html"] == ("<p>x</p><section id='site-level-data'>a.html $1 \\0</section>"
                                     "<section id='site-level-data'>keep</section>")
    assert out["b.html"]["replaced"] is False and out["b.html"]["html"] == "<main>no section</main>"


def test_changed_pages_run_on_own_output_is_empty(spark, sf001):
    from polestat.operators import publish as PU
    stored = spark.read.parquet(f"{sf001}/pole_pages.parquet")
    new = PU.replace_section(stored, PU.stand_in_section(F.col("page"))).select("page", "html")
    changed = PU.changed_pages(stored, new)
    assert changed.count() > 0
    written = stored.join(changed.select("page", F.col("html").alias("_n")), "page", "left").select(
        "page", F.coalesce("_n", "html").alias("html"))
    again = PU.replace_section(written, PU.stand_in_section(F.col("page"))).select("page", "html")
    assert PU.changed_pages(written, again).count() == 0


@pytest.mark.parametrize("q", ["dyke", "", "GRANITE"])
def test_search_rows_matches_python(spark, sf001, q):
    from polestat.functions.text import html_unescape
    rows = pages.compilation_rows(spark, sf001)
    cells = ["terrane", "unit", "age_ma", "age_min", "age_max", "rating", "s_lat", "s_long", "p_lat", "p_long",
             "a95", "reference"]
    vis = rows.select("master_row", F.concat_ws("\t", *[html_unescape(F.col(c)) for c in cells]).alias("t"))
    want = {r["master_row"] for r in vis.collect() if q.lower() in r["t"].lower()}
    got = pages.search_rows(spark, sf001, q).collect()
    assert {r["master_row"] for r in got} == want
    total = rows.count()
    assert all(r["shown"] == len(want) and r["total"] == total for r in got)
