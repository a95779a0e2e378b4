"""Byte-level BPE encoding by way of the corpus's distinct words, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import release_memory
from polestat.llm.vocabulary import encode_plain, pre_tokens, ranges, read_ranks

# Longer words are never kept as frequent ones, which bounds the bytes that are sent to every task.
FREQUENT_LENGTH = 64
# Texts among which repeated words are counted, and texts that are cut into words at a time.
COUNTED_TEXTS = 3000
CUT_TEXTS = 1000


def frequent_words(texts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent pre-tokens, counted over all texts. A word counts where it stands twice or more among ``COUNTED_TEXTS``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"].slice(at, COUNTED_TEXTS) for batch in batches for at in range(0, len(batch), COUNTED_TEXTS)):
            words, places, _ = pre_tokens(texts)
            counts = np.bincount(places, minlength=len(words))
            repeated = pa.array(counts > 1)
            yield pa.record_batch({"word": words.filter(repeated).cast(pa.string()), "n": pa.array(counts[counts > 1], pa.int64())})
            release_memory()

    found = texts.mapInArrow(counted, "word string, n long").where(F.length("word") <= FREQUENT_LENGTH)
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n).select("word")


def encode_words(words: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """``words`` with ``ids``, the raw four-byte ids of ``word``. Neighbouring rows of the same word are encoded once."""

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = {w: np.array(encode_plain(encoding, w), "<u4").tobytes() for w in batch["word"].unique()}
            yield batch.assign(ids=batch["word"].map(ids))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInPandas(coded, f"{fields}, ids binary")


def packed(numbers: np.ndarray) -> bytes:
    """Word numbers as compressed bytes: all lowest bytes first, then the next higher ones."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(content: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(content, 4 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, n).T).view("<u4").ravel()


def joined_ids(numbers: np.ndarray, known: tuple[np.ndarray, np.ndarray], own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of words in a row. A table is (ids, ends): its word i has the ids from ``ends[i - 1]`` to ``ends[i]``.

    Positive numbers are words of the known table, negative ones of the text's own.
    """
    is_own = numbers < 0
    first, last = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    for mask, (_, ends) in ((~is_own, known), (is_own, own)):
        at = np.abs(numbers[mask])
        first[mask], last[mask] = ends[at - 1], ends[at]
    places = ranges(first, last)
    from_own = np.repeat(is_own, last - first)
    found = np.empty(len(places), "<u4")
    for mask, (ids, _) in ((~from_own, known), (from_own, own)):
        found[mask] = ids[places[mask]]
    return found


def encode(docs: DataFrame, rank_file: str, frequent: int = 400_000, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) in place of the text, which ``decode`` gives back.

    Texts are encoded whole, pre-token by pre-token, without special tokens;
    null texts are empty. The ``frequent`` most frequent words of the corpus are
    encoded once and sent to every task, so that no common word gathers its
    occurrences in one place. All other words travel with their places in the
    text to the task that owns the word, which encodes it once; the ids return to
    the text and are put in at their places. Copies of a text, known by a hash,
    share one set of places.
    """
    encoding = read_ranks(rank_file)
    rows = docs.withColumn("_text", F.coalesce(text_col, F.lit(""))).withColumn("_key", F.xxhash64("_text")).drop(text_col)
    common = encode_words(frequent_words(rows.select(F.col("_text").alias("text")), frequent), encoding).toArrow()
    words = docs.sparkSession.sparkContext.broadcast(pa.concat_arrays([pa.array([], pa.large_string()), *common["word"].cast(pa.large_string()).chunks]))
    coded = common["ids"].to_pylist()
    table = docs.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(coded), "<u4"), np.cumsum([0, *map(len, coded)]) // 4))

    def numbers_of(found: pa.Array) -> np.ndarray:
        """The words' places in the list of frequent ones, from 1; 0 for others."""
        at = pc.index_in(found, value_set=words.value)
        return pc.fill_null(pc.add(at, 1), 0).to_numpy(zero_copy_only=False).astype("<u4")

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, CUT_TEXTS) for batch in batches for at in range(0, len(batch), CUT_TEXTS)):
            found, places, sizes = pre_tokens(batch["_text"])
            unknown = np.flatnonzero(numbers_of(found)[places] == 0)
            ends = np.cumsum(sizes)
            text = np.searchsorted(ends, unknown, "right")
            yield pa.record_batch({"_key": batch["_key"].take(pa.array(text)), "word": found.take(pa.array(places[unknown])).cast(pa.string()),
                                   "place": pa.array(unknown - (ends - sizes)[text], pa.int32())})
            release_memory()

    @F.arrow_udf("struct<words:binary,n:int>")
    def numbered(texts: pa.Array) -> pa.Array:
        contents, counts = [], []
        for at in range(0, len(texts), CUT_TEXTS):
            found, places, sizes = pre_tokens(texts.slice(at, CUT_TEXTS))
            contents += map(packed, np.split(numbers_of(found)[places], np.cumsum(sizes)[:-1]))
            counts.append(sizes)
            release_memory()
        return pa.StructArray.from_arrays([pa.array(contents, pa.binary()), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int32())],
                                          ["words", "n"])

    @F.arrow_udf("array<int>")
    def assembled(contents: pa.Array, sizes: pa.Array, places: pa.Array, ids: pa.Array) -> pa.Array:
        known, ends = table.value
        out = [np.zeros(0, "<u4")]
        for content, n, at, own in zip(contents, sizes, places, ids):
            numbers = unpacked(content.as_py(), n.as_py()).astype(np.int64)
            own_ids, own_ends = known[:0], ends[:1]
            if at.is_valid:
                spelled = own.as_py()
                numbers[at.values.to_numpy()] = -np.arange(1, len(spelled) + 1)
                own_ids, own_ends = np.frombuffer(b"".join(spelled), "<u4"), np.cumsum([0, *map(len, spelled)]) // 4
            out.append(joined_ids(numbers, (known, ends), (own_ids, own_ends)))
        starts = pa.array(np.cumsum([len(x) for x in out]), pa.int32())
        flat = pa.array(np.concatenate(out).view("<i4"))
        release_memory()
        return pa.ListArray.from_arrays(starts, flat)

    owned = rows.select("_key", "_text").mapInArrow(others, "_key long, word string, place int")
    owned = owned.repartition("word").dropDuplicates(["word", "_key", "place"]).sortWithinPartitions("word")
    # Dealt out before they are grouped: lists that are begun on either side of a shuffle take more room than the rows.
    rare = (encode_words(owned, encoding).select("_key", "place", "ids").repartition("_key")
            .groupBy("_key").agg(F.collect_list(F.struct("place", "ids")).alias("_rare")))
    return (rows.withColumn("_words", numbered("_text")).drop("_text").join(rare, "_key", "left")
            .withColumn("token_ids", assembled("_words.words", "_words.n", "_rare.place", "_rare.ids")).drop("_key", "_words", "_rare"))


def decode(docs: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes of each row's ids: every id is looked up in the table of token bytes.

    Null rows decode to no bytes. An id outside the vocabulary is an error.
    """
    encoding = read_ranks(rank_file)
    table = np.full(encoding.n_vocab, b"", object)
    for token in encoding.token_byte_values():
        table[encoding.encode_single_token(token)] = token

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        found = pa.array([b"".join(table[ids.values.to_numpy()].tolist()) if ids.is_valid else b"" for ids in rows], pa.binary())
        release_memory()
        return found

    return docs.withColumn("decoded", joined(ids_col))
