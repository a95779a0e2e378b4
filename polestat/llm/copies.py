"""Edited copies of documents, found by the runs of words that they share. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.graph import connected_components

RUN_WORDS = 5
# Texts that share 80 % of their runs have a key in common in 99.99 % of cases, at 50 % in 72 % and at 10 % in 0.2 %.
KEYS, MINIMA_PER_KEY = 20, 4


def copy_keys(text: Column) -> Column:
    """Keys of a text, of which edited copies share at least one and unrelated texts none.

    Each key combines a few minima of the hashed runs of words, every time in
    another order (MinHash). A text shorter than a run is one run.
    """

    def runs_of(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(RUN_WORDS))))

    def minima_of(runs: Column) -> Column:
        orders = F.transform(F.sequence(F.lit(1), F.lit(KEYS * MINIMA_PER_KEY)), lambda n: F.xxhash64(n))
        return F.transform(orders, lambda order: F.array_min(F.transform(runs, lambda run: run.bitwiseXOR(order))))

    def joined(minima: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(KEYS - 1)),
                           lambda key: F.xxhash64(key, *(F.get(minima, key * MINIMA_PER_KEY + n) for n in range(MINIMA_PER_KEY))))

    # As lambda variables the steps are computed once for a text, not once for each element.
    out = F.array(F.split(F.trim(F.lower(text)), r"\s+"))
    for step in (runs_of, minima_of, joined):
        out = F.transform(out, step)
    return out[0]


def copy_groups(keys: DataFrame) -> DataFrame:
    """(document, component) for the documents of ``keys`` (document, copy_keys) that are copies of others.

    Documents are linked to the first one that has the same key, so a group of
    n gives no more than n links for each key.
    """
    listed = keys.select("document", F.explode("copy_keys").alias("key")).distinct()
    first = listed.groupBy("key").agg(F.min("document").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(listed.join(first, "key").select("src", F.col("document").alias("dst"))).withColumnRenamed("node", "document")
