"""Golden paleolatitudes, invariants of the Fisher mean, the blocked substring join and plan shapes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from polestat.functions import geo
from polestat.operators import fisher as FI

# Rows of the published paleolatitude table at the reference location 64°N, 28°E:
# (pole longitude, pole latitude, paleolatitude, predicted declination, predicted inclination).
GOLDEN_64N_28E = [
    (299.7, 41.9, 37.58397653153573, 290.14432729094244, 56.990676098827876),
    (308.1, 19.7, 22.046282313783237, 269.96164921781605, 39.00513173055605),
    (142.1, -22.8, -30.88459153588188, 78.68017669899653, -50.10608937483194),
]


def test_golden_paleolatitude_and_direction(spark):
    df = spark.createDataFrame([(g[0], g[1]) for g in GOLDEN_64N_28E], "p_long double, p_lat double")
    plat = geo.paleolatitude("p_lat", "p_long", 64.0, 28.0)
    out = df.select(plat.alias("plat"), geo.predicted_declination("p_lat", "p_long", 64.0, 28.0).alias("dec"),
                    geo.predicted_inclination(plat).alias("inc")).collect()
    for r, g in zip(out, GOLDEN_64N_28E):
        assert math.isclose(r["plat"], g[2], abs_tol=1e-12)
        assert math.isclose(r["dec"], g[3], abs_tol=1e-12)
        assert math.isclose(r["inc"], g[4], abs_tol=1e-12)


def test_fisher_mean_rotates_with_longitude(spark):
    rnd = random.Random(7)
    rows = [(f"s{g}", rnd.uniform(-80, 80) if g % 3 else rnd.uniform(40, 60), rnd.uniform(0, 360))
            for g in range(6) for _ in range(rnd.randint(2, 25))]
    df = spark.createDataFrame(rows, "sheet string, vgp_lat double, vgp_lon double")
    delta = 123.4
    base = {r["sheet"]: r for r in FI.fisher_mean(df).collect()}
    moved = FI.fisher_mean(df.withColumn("vgp_lon", F.col("vgp_lon") + delta))
    for r in moved.collect():
        b = base[r["sheet"]]
        assert r["n"] == b["n"]
        for c in ("r", "k", "a95", "mean_lat"):
            assert math.isclose(r[c], b[c], rel_tol=1e-9, abs_tol=1e-9), c
        d = (r["mean_lon"] - b["mean_lon"] - delta) % 360
        assert min(d, 360 - d) < 1e-7


def test_fisher_mean_of_identical_vgps_has_no_scatter(spark):
    df = spark.createDataFrame([("a", 45.0, 10.0)] * 5 + [("b", 12.0, 200.0)], "sheet string, vgp_lat double, vgp_lon double")
    out = {r["sheet"]: r for r in FI.fisher_mean(df).collect()}
    assert out["a"]["n"] == 5 and out["a"]["k"] is None and out["a"]["a95"] is None
    assert math.isclose(out["a"]["mean_lat"], 45.0) and math.isclose(out["a"]["mean_lon"], 10.0)
    assert out["b"]["n"] == 1 and out["b"]["k"] is None
BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
