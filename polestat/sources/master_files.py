"""Hand-kept master files, each with its own encoding, separator and headers, as one typed pole table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.functions.text import clean_number, whole_number
from polestat.sources.delimited import read_with_rejects

# Names of each column in hand-kept files. Case, blanks and punctuation do not matter.
MASTER_HEADERS: dict[str, list[str]] = {
    "master_row": ["master_row", "row"],
    "terrane": ["terrane", "craton", "block"],
    "unit": ["unit", "rockname", "name"],
    "age_ma": ["age_ma", "age", "nominal age"],
    "age_min": ["age_min", "lomagage", "lowmagage", "low age", "young age"],
    "age_max": ["age_max", "himagage", "highmagage", "high age", "old age"],
    "rating": ["rating", "grade"],
    "s_long": ["s_long", "site lon", "site longitude", "lon"],
    "s_lat": ["s_lat", "site lat", "site latitude", "lat"],
    "p_long": ["p_long", "pole lon", "pole longitude", "p lon"],
    "p_lat": ["p_lat", "pole lat", "pole latitude"],
    "a95": ["a95", "alpha95"],
    "reference": ["reference", "references", "pole ref", "authors"],
}
OPTIONAL = {"master_row", "age_min", "age_max", "reference"}
TEXTS = {"terrane", "unit", "rating", "reference"}


class MissingColumnError(ValueError):
    """A file lacks a required column."""


def header_key(name: str) -> str:
    """A header's letters and digits in lower case."""
    return "".join(c for c in name.lower() if c.isalnum())


def master_columns(names: Sequence[str], path: str) -> dict[str, str | None]:
    """The file's own name of every master column, by the first alternative that it has; None for an optional column that it lacks."""
    own = {header_key(name): name for name in reversed(names)}
    found = {column: next((own[header_key(n)] for n in known if header_key(n) in own), None) for column, known in MASTER_HEADERS.items()}
    missing = [column for column, name in found.items() if name is None and column not in OPTIONAL]
    if missing:
        raise MissingColumnError(f"{path} has no column for {', '.join(missing)}; its columns are {', '.join(names)}")
    return found


def typed(column: str, name: str | None) -> Column:
    """A text column of a file as its master column: texts as they are, "" as null, numbers as people write them."""
    if name is None:
        value = F.lit(None).cast("string")
    else:
        value = F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit(""))
    if column == "master_row":
        return whole_number(value).alias(column)
    return (value if column in TEXTS else clean_number(value)).alias(column)


def load_master_files(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """All rows of the files as one typed table, and the lines that fit no header as (path, line, reason).

    Encoding, separator and columns are found for each file. A file without a
    required column is an error that names both.
    """
    rows, rejected = [], []
    for path in paths:
        table, rest = read_with_rejects(spark, path)
        rows.append(table.select(*(typed(column, name) for column, name in master_columns(table.columns, path).items())))
        rejected.append(rest.select(F.lit(path).alias("path"), "line", "reason"))
    return reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, rejected)
