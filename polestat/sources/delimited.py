"""Hand-kept delimited files of unknown encoding and separator, read with an all-text schema.

The file is read by Spark's CSV reader once the dialect is known. The dialect
comes from the data: the encoding is UTF-8 unless some line is not valid
UTF-8 (an aggregate over all lines, computed on the executors), and the
separator is the first candidate that splits the header line into enough
fields. A quote inside a quoted cell is written twice, and a cell may hold line
breaks. Shorter lines are padded with nulls. Lines with more fields than the
header cannot be placed; ``read_with_rejects`` returns them with the reason.

The parsed text, with Spark's corrupt-record column that marks short and long
lines, is written once as Parquet to a new folder under the shared folder
(``spark.checkpoint.dir``) and the result is read from there: the CSV source
cannot be queried for the corrupt-record column alone (as a ``count()`` would
after column pruning), and later jobs read typed columnar data instead of
re-parsing the text.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.functions.text import LATIN_CONTROLS, WINDOWS_CHARACTERS
from polestat.session import new_run_dir

# Candidate separators in order of preference, and the encodings tried.
DEFAULT_SEPARATORS = (";", ",", "\t")
FALLBACK_ENCODING = "ISO-8859-1"
BOM = "﻿"
_CORRUPT = "_corrupt_record"


class DialectError(ValueError):
    """No candidate separator splits the header into enough columns."""


def detect_encoding(spark: SparkSession, path: str) -> str:
    """'UTF-8' when every line decodes cleanly, else the single-byte fallback."""
    lines = spark.read.text(path)
    bad = lines.agg(F.max((~F.is_valid_utf8(F.col("value"))).cast("int"))).first()[0]
    return FALLBACK_ENCODING if bad else "UTF-8"


def header_line(spark: SparkSession, path: str, encoding: str) -> str:
    first = spark.read.option("encoding", encoding).text(path).limit(1).collect()
    if not first:
        raise DialectError(f"{path}: empty file")
    return first[0][0].lstrip(BOM)


def choose_separator(header: str, separators=DEFAULT_SEPARATORS, min_cols: int = 4) -> tuple[str, list[str]]:
    """First separator giving at least ``min_cols`` header fields, with the field names."""
    for sep in separators:
        names = next(csv.reader(io.StringIO(header), delimiter=sep))
        if len(names) >= min_cols:
            return sep, [n.strip() for n in names]
    raise DialectError(f"no separator of {list(separators)} gives {min_cols} columns in: {header[:200]!r}")


def _field_count(line: F.Column, sep: str) -> F.Column:
    """Fields of a raw line, counting separators outside double quotes."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1))


def _breaks_inside_quotes(spark: SparkSession, path: str, encoding: str) -> bool:
    """Whether a line has an odd number of quotes, so that a quoted cell goes on in the next line."""
    lines = spark.read.option("encoding", encoding).text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.filter(quotes % 2 == 1).isEmpty()


def read_with_rejects(spark: SparkSession, path: str, separators=DEFAULT_SEPARATORS, min_cols: int = 4,
                      encoding: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All-text rows of a delimited file (or folder of files), and its rejected lines as (line, reason)."""
    enc = encoding or detect_encoding(spark, path)
    sep, names = choose_separator(header_line(spark, path, enc), separators, min_cols)
    cols = [n if n else f"_c{i}" for i, n in enumerate(names)]
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in cols) + f", {_CORRUPT} string"
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", enc)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
          .option("quote", '"').option("escape", '"').option("multiLine", _breaks_inside_quotes(spark, path, enc))
          .schema(schema).csv(path))
    if enc == FALLBACK_ENCODING:  # mostly files from Windows
        df = df.select(*[F.translate(F.col(f"`{c}`"), LATIN_CONTROLS, WINDOWS_CHARACTERS).alias(c) for c in df.columns])
    staged = new_run_dir(spark, "delimited")
    df.write.parquet(staged)
    df = spark.read.parquet(staged)
    too_long = F.col(_CORRUPT).isNotNull() & (_field_count(F.col(_CORRUPT), sep) > len(cols))
    rejected = df.filter(too_long).select(F.col(_CORRUPT).alias("line"), F.lit("more fields than the header").alias("reason"))
    return df.filter(~too_long).drop(_CORRUPT), rejected


def read_delimited(spark: SparkSession, path: str, separators=DEFAULT_SEPARATORS, min_cols: int = 4,
                   encoding: str | None = None) -> DataFrame:
    """The rows of ``read_with_rejects``."""
    return read_with_rejects(spark, path, separators, min_cols, encoding)[0]
