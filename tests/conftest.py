"""Shared fixtures: one local Spark session, the test table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import re
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["pole_master", "source_grid", "site_cells", "sheet_links", "assessment_notes", "attention_items",
          "site_exclusions", "pole_alternates", "pole_pages", "terrane_refs"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="polestat-test-ckpt-")
    s = (SparkSession.builder.master("local[*]").appName("polestat-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    d = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    if not d.exists():
        pytest.skip("no odd tables next to the test data")
    return str(d)


def duckdb_query(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def rows_of(pdf):
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return cols, out


_NUMBER = re.compile(r"-?\d+(?:\.\d+)?")


def same_text_numbers(x: str | None, y: str | None, tol: float = 0.051) -> bool:
    """Texts equal once their numbers are compared within ``tol`` (rounded figures may break ties apart)."""
    if x is None or y is None:
        return x is None and y is None
    if _NUMBER.sub("#", x) != _NUMBER.sub("#", y):
        return False
    a, b = _NUMBER.findall(x), _NUMBER.findall(y)
    return all(abs(float(p) - float(q)) <= tol for p, q in zip(a, b))


def assert_same_rows(left_pdf, right_pdf, key: list[str] | None = None, tol: float = 1e-6,
                     numeric_text: tuple[str, ...] = ()):
    """Equal as multisets of rows: matched on key columns (or all non-float columns), floats within tol.

    Columns named in ``numeric_text`` are texts holding rounded numbers, compared by ``same_text_numbers``.
    """
    lc, lr = rows_of(left_pdf)
    rc, rr = rows_of(right_pdf)
    assert lc == rc, f"columns differ: {lc} vs {rc}"
    assert len(lr) == len(rr), f"row counts differ: {len(lr)} vs {len(rr)}"
    if not lr:
        return

    def sort_key(row):
        if key:
            idx = [lc.index(k) for k in key]
            return tuple((row[i] is None, str(row[i])) for i in idx)
        return tuple((x is None, f"{float(x):.3f}" if _is_num(x) else str(x)) for x in row)

    lr.sort(key=sort_key)
    rr.sort(key=sort_key)
    bad = []
    for a, b in zip(lr, rr):
        for name, x, y in zip(lc, a, b):
            if name in numeric_text:
                ok = same_text_numbers(x, y)
            elif _is_num(x) or _is_num(y) or x is None or y is None:
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=tol)
            else:
                ok = x == y
            if not ok:
                bad.append((name, x, y, a))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ rows differ, first: {bad[:5]}"
