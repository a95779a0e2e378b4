"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.graph import connected_components
from polestat.llm.tables import stored

SEED = 42
# The eight bits of every byte value.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
# Posting lists up to this length are compared pair by pair.
SHORT_LIST = 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: each of the 64 bits is set if over half of the shingles' hashes set it.

    Only A-Z are lower-cased, and words end at ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)], np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_in = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * set_in.ravel() > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """``text_fingerprint`` of a text column, as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def links_of_list(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join, directly or in steps, all fingerprints of a list that differ by ``max_bits`` bits or fewer.

    A short list is compared pair by pair. In a long one each fingerprint looks
    up those with up to ``max_bits`` of the list's varying bits flipped, and is
    linked to the first of its group only: a dense group of n gives n - 1 links.
    """
    values = np.unique(fingerprints)
    if len(values) <= SHORT_LIST:
        return [(a, b) for a, b in combinations(values.tolist(), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    varying = int(np.bitwise_or.reduce(values ^ values[0])) & (1 << 64) - 1
    flips = [1 << b for b in range(64) if varying >> b & 1]
    first = np.arange(len(values))
    near = []
    for n in range(1, max_bits + 1):
        for flipped in combinations(flips, n):
            wanted = values ^ np.array(sum(flipped), np.uint64).view(np.int64)
            at = np.searchsorted(values, wanted).clip(max=len(values) - 1)
            found = np.flatnonzero(values[at] == wanted)
            near.append((found, at[found]))
    while True:
        before = first.copy()
        for found, at in near:
            first[found] = np.minimum(first[found], first[at])
        first = first[first]
        if (first == before).all():
            return [(a, b) for a, b in zip(values.tolist(), values[first].tolist()) if a != b]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect all different values of ``fingerprint`` within ``max_bits`` bits of each other.

    The inverted index lists fingerprints by the bytes they hold and the bytes'
    positions. Two fingerprints that differ in ``max_bits`` bits share at least
    8 - ``max_bits`` of 8 positional bytes. A list for each single byte would hold
    1/256 of all fingerprints and tallying would meet nearly every pair; so an
    entry names as many positional bytes as the guaranteed minimum, and the
    pairs that reach the count are exactly those that share an entry. A list
    holds at most 256 ** ``max_bits`` fingerprints, however large the corpus
    is. The pairs in it are then verified by their differing bits.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = (fingerprints.where("fingerprint is not null").select("fingerprint").distinct()
               .select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask"))
               .groupBy("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
               .agg(F.collect_list("fingerprint").alias("listed")))

    def verified(batches):
        for batch in batches:
            yield pd.DataFrame([link for listed in batch["listed"] for link in links_of_list(listed, max_bits)],
                               columns=["src", "dst"], dtype="int64")

    return entries.where(F.size("listed") > 1).select("listed").mapInPandas(verified, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    A group holds all documents that links of ``max_bits`` or fewer differing
    bits connect, so a document alone is its own group. Texts that are null or
    have no words share the fingerprint 0. Repeated rows stay, each with its
    group; ids that are null take part and name a group only if it has no other.
    Exact copies meet as one fingerprint before any comparison.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    smallest = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    groups = connected_components(near_links(smallest, max_bits)).withColumnRenamed("node", "fingerprint")
    named = smallest.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(named, "groups")
    component = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_fingerprint = stored(named.join(component, "component").select("fingerprint", "component_id"), "groups")
    return marked.join(of_fingerprint, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Ids are meant to be unique; rows that repeat the kept id all stay, as do
    rows with a null id.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
