"""Removing training documents that hold passages of benchmark items, found in suffix arrays of the training text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import stored

# Lower-cases A-Z and blanks all ASCII characters that are no letter or digit.
WORD_BYTES = bytes(ord(c.lower()) if (c := chr(i)).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
# A shard of training text gets a suffix array of its own.
SHARD_WORDS = 2_000_000
MATCH = pa.struct([("item_id", pa.int64()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])
MATCHES = "array<struct<item_id:bigint,item_word:int,doc_word:int,n_words:int>>"


class TestSuffixes(NamedTuple):
    """Suffixes of benchmark items, cut to the window's length, as sorted keys with the item, place and length of each."""

    numbers: dict[bytes, int]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    lengths: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Words: runs of ASCII letters, digits and all other characters, with A-Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the rows' order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def test_suffixes(items: list[tuple[int, str | None]], window: int) -> TestSuffixes:
    """All suffixes of ``window`` words or more, and the whole of a shorter item that has words."""
    numbers: dict[bytes, int] = {}
    rows, found = [], []
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            row = words[at:at + window]
            rows.append(row + [0] * (window - len(row)))
            found.append((item, at, len(row)))
    items_, places, lengths = np.array(found, np.int64).reshape(-1, 3).T
    return TestSuffixes(numbers, np.array(rows, np.uint32).reshape(-1, window), items_, places, lengths)


def suffix_array(numbers: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of a shard's suffixes, in the keys' order.

    A suffix is sorted by its first ``window`` words. Those that begin with
    fewer than ``shortest`` words known from the benchmark can match no test
    suffix and are left out. Number 0 stands for all other words and for the ends of
    documents.
    """
    ends = np.append(np.flatnonzero(numbers == 0), len(numbers))
    run = ends[np.searchsorted(ends, np.arange(len(numbers)))] - np.arange(len(numbers))
    places = np.flatnonzero(run >= shortest)
    padded = np.append(numbers, np.zeros(window, np.uint32))
    rows = padded[places[:, None] + np.arange(window)]
    rows[np.arange(window) >= run[places][:, None]] = 0
    keys = as_keys(rows)
    order = np.argsort(keys, kind="stable")
    return places[order], keys[order]


def shard_matches(documents: list[np.ndarray], tests: TestSuffixes) -> pd.DataFrame:
    """Longest verbatim matches between a shard's documents and the test suffixes, found by binary search.

    A passage longer than the window matches with several suffixes in a row;
    they are joined into one match (doc, item_id, item_word, doc_word, n_words).
    """
    window = tests.keys.shape[1]
    starts = np.cumsum([0, *(len(d) + 1 for d in documents)])
    numbers = np.concatenate([part for d in documents for part in (d, np.zeros(1, np.uint32))])
    places, keys = suffix_array(numbers, window, int(tests.lengths.min()))
    beyond = np.where(np.arange(window) < tests.lengths[:, None], tests.keys, np.uint32(0xFFFFFFFF))
    low, high = np.searchsorted(keys, as_keys(tests.keys), "left"), np.searchsorted(keys, as_keys(beyond), "right")
    n = high - low
    test = np.repeat(np.arange(len(n)), n)
    at = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
    doc = np.searchsorted(starts, at, "right") - 1
    hits = pd.DataFrame({"doc": doc, "item_id": tests.items[test], "item_word": tests.places[test], "doc_word": at - starts[doc],
                         "n_words": tests.lengths[test]})
    hits["diagonal"] = hits["doc_word"] - hits["item_word"]
    hits = hits.sort_values(["doc", "item_id", "diagonal", "doc_word"])
    same = (hits[["doc", "item_id", "diagonal"]].diff() == 0).all(axis=1) & (hits["doc_word"].diff() <= 1)
    hits["match"] = (~same).cumsum()
    hits["end"] = hits["doc_word"] + hits["n_words"]
    joined = hits.groupby("match").agg(doc=("doc", "first"), item_id=("item_id", "first"), item_word=("item_word", "first"),
                                       doc_word=("doc_word", "first"), end=("end", "max"))
    return joined.assign(n_words=joined["end"] - joined["doc_word"])


def shards(texts: Iterator[str | None], known: dict[bytes, int]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Documents in shards of about ``SHARD_WORDS`` words: their lengths in words, and their words' numbers."""
    sizes: list[int] = []
    documents: list[np.ndarray] = []
    total = 0
    for text in texts:
        words = words_of(text)
        documents.append(np.fromiter(map(known.get, words, repeat(0)), np.uint32, len(words)))
        sizes.append(len(words))
        total += len(words)
        if total >= SHARD_WORDS:
            yield sizes, documents
            sizes, documents, total = [], [], 0
    if documents:
        yield sizes, documents


def find_matches(text: Column | str, tests: TestSuffixes) -> Column:
    """(n_words, matches) of a text column: its length in words and its longest matches with the test suffixes."""

    @F.arrow_udf(f"struct<n_words:int,matches:{MATCHES}>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, parts, counts = [], [], []
        for lengths, documents in shards((t.as_py() for t in texts), tests.numbers):
            sizes += lengths
            matches = shard_matches(documents, tests) if len(tests.lengths) else pd.DataFrame(columns=["doc", *MATCH.names], dtype="int64")
            counts.append(np.bincount(matches["doc"].astype("int64"), minlength=len(documents)))
            parts.append(matches)
        every = pd.concat(parts) if parts else pd.DataFrame(columns=MATCH.names, dtype="int64")
        rows = pa.StructArray.from_arrays([pa.array(every[f.name].to_numpy(), f.type, safe=False) for f in MATCH], fields=list(MATCH))
        offsets = pa.array(np.cumsum(np.concatenate([[0], *counts])), pa.int32())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, rows)], ["n_words", "matches"])

    return found(text)


def blocks_of(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_chars`` characters; one empty block if there are none."""
    block: list[tuple[int, str]] = []
    size = 0
    for item, text in benchmark.toLocalIterator():
        if size and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 4_000_000, text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``matches`` and ``n_hit``.

    ``matches`` lists the longest verbatim matches with benchmark items of
    ``window`` words or more, and of whole items that are shorter: (item_id,
    item_word, doc_word, n_words), places counted in words from 0. ``n_hit`` is
    the number of the document's words inside any match. Each task builds suffix
    arrays of its documents and looks every test suffix up in them; documents are not
    shuffled. The benchmark is sent to the tasks in blocks of bounded size, one
    pass over the documents for each. Null texts have no words; items without an id
    or text are left out; copies of an item match alike.
    """
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(item_col, item_text_col)
    out = docs.withColumn("matches", F.array().cast(MATCHES))
    for i, block in enumerate(blocks_of(items, block_chars)):
        out = stored(out, "matches") if i else out
        out = (out.withColumn("_found", find_matches(text_col, test_suffixes(block, window)))
               .withColumns({"n_words": F.col("_found.n_words"), "matches": F.concat("matches", "_found.matches")}).drop("_found"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    hit = F.aggregate(spans, start, lambda d, s: F.struct(
        F.greatest(d["end"], s["end"]).alias("end"),
        (d["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(d["end"], s["start"]))).alias("n")), lambda d: d["n"])
    return out.withColumn("n_hit", hit)
