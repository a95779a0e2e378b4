"""Rows that a job multiplies are joined by shuffles: broadcast, they would have to fit into the driver's memory."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.operators import linking


def broadcasts_multiplied_rows(df: DataFrame) -> bool:
    """Whether a broadcast in the physical plan sends rows that come out of a generator."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            if any("Generate explode" in inner for inner in lines[i:end]):
                return True
    return False


@pytest.fixture(scope="module")
def poles(spark) -> DataFrame:
    return spark.range(50).select(
        F.col("id").alias("master_row"), F.format_string("Unit %d dykes", "id").alias("unit"), F.lit("A").alias("rating"),
        *((F.col("id") * 1.0).alias(c) for c in ("age_ma", "age_min", "age_max", "p_lat", "p_long", "a95")))


@pytest.fixture(scope="module")
def links(poles) -> DataFrame:
    return poles.select("master_row", F.format_string("unit_%d", "master_row").alias("pole_id"), "unit")


@pytest.fixture(scope="module")
def pages(spark) -> DataFrame:
    return spark.range(50).select(F.format_string("unit_%d_dykes.html", "id").alias("page"))


def test_pages_of_the_compilation(poles, pages):
    found = linking.link_pages_compilation(poles, pages)
    assert not broadcasts_multiplied_rows(linking.texts_containing(
        poles.select(F.array(F.lower("unit")).alias("need")), linking.page_stems(pages), "need", "page", "stem"))
    assert {r.master_row: r.page for r in found.collect()} == {i: f"unit_{i}_dykes.html" for i in range(50)}


def test_unique_page_links(links, pages):
    found = {r.pole_id: (r.n_pages, r.status) for r in linking.unique_page_links(links, pages).collect()}
    assert found["unit_7"] == (1, "linked")
    # unit_4 is also part of unit_40 to unit_49.
    assert found["unit_4"] == (11, "several pages")
