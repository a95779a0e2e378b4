"""Token ids in raw binary files, with an index that finds a document's ids in constant time."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polestat.llm.tables import stored
from polestat.llm.vocabulary import encoded, read_tokenizer

SHARD_BYTES = 64_000_000
SHARDS = "path string, task int, number int, documents long, tokens long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of integer keys, other ones for each seed (the finishing steps of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash(NamedTuple):
    """A minimal perfect hash of n keys: it maps them to 0..n-1, each to a number of its own.

    On each level the keys left over are hashed to twice as many places. A key
    alone at its place sets the place's bit and is done. A key's number is the
    count of bits set before its own, over all levels. ``bits`` holds 64 of them in each
    element and ``before`` the count up to each element, so a lookup takes the same time in any index.
    """

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of different integer keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            at = mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at.astype(np.int64)]]
        sizes = np.array([len(x) for x in levels], np.int64)
        bits = np.packbits(np.concatenate([*levels, np.zeros(-sizes.sum() % 64, bool)]), bitorder="little").view("<u8")
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(sizes, bits, np.cumsum(counts) - counts)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that was not among the hashed ones gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        start = 0
        for level, size in enumerate(self.sizes):
            at = start + (mixed(keys, level) % np.uint64(size)).astype(np.int64)
            element, own = self.bits[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (found < 0) & (element & own != 0)
            found[hit] = self.before[at[hit] >> 6] + np.bitwise_count(element[hit] & own[hit] - np.uint64(1))
            start += size
        return found


class Shard(NamedTuple):
    """The index of a file of raw ids.

    ``starts`` has the place of each document's first id in the file, in the file's order, and the end.
    ``slots`` has, by a key's number under the perfect hash, a fingerprint of the key, the first document with
    the key and how many have it. ``keys`` and ``keyed`` list the documents' keys; those without one are found in order only.
    """

    dtype: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    keyed: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: list[int | None], lengths: list[int], dtype: str) -> Shard:
        keyed = np.array([k is not None for k in keys], bool)
        known = np.array([k or 0 for k in keys], np.int64)
        distinct, first, count = np.unique(known[keyed], return_index=True, return_counts=True)
        hashed = PerfectHash.of(distinct)
        slots = np.zeros((len(distinct), 3), np.uint32)
        slots[hashed.numbers(distinct)] = np.column_stack([mixed(distinct, 99) >> np.uint64(32), np.flatnonzero(keyed)[first], count])
        return cls(np.array(dtype), np.cumsum([0, *lengths]), known, keyed, *hashed, slots)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document and the number of documents of each key; 0 documents for unknown keys.

        A key that is not in the file passes the fingerprint once in 2**32 times.
        """
        numbers = PerfectHash(self.sizes, self.bits, self.before).numbers(keys)
        slots = self.slots[numbers] if len(self.slots) else np.zeros((len(keys), 3), np.uint32)
        known = (numbers >= 0) & (slots[:, 0] == mixed(keys, 99) >> np.uint64(32))
        return slots[:, 1].astype(np.int64), np.where(known, slots[:, 2], 0).astype(np.int64)


def write_file(path: str, content: bytes) -> None:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name, compression=None) as out:
        out.write(content)


def read_file(path: str) -> bytes:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        return source.read()


def read_index(path: str) -> Shard:
    with np.load(io.BytesIO(read_file(f"{path}.index"))) as found:
        return Shard(**found)


def documents_with_key(path: str, key: int, index: Shard | None = None) -> list[np.ndarray]:
    """The ids of the documents with a key, read from their places in one file; a reader's view without Spark.

    For many keys, read the file's ``index`` once and hand it over.
    """
    index = index or read_index(path)
    (first,), (count,) = index.find(np.array([key]))
    kind = np.dtype(str(index.dtype))
    store, name = fs.FileSystem.from_uri(f"{path}.ids")
    with store.open_input_file(name) as source:
        return [np.frombuffer(source.read_at(int(b - a) * kind.itemsize, int(a) * kind.itemsize), kind)
                for a, b in zip(index.starts[first:first + count], index.starts[first + 1:first + count + 1])]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts, write the ids in ascending order of the documents' ids, and return the table of shards.

    Each shard is a pair of files in ``folder``, which all executors reach: ``.ids``, the raw little-endian ids
    (two bytes each if the vocabulary allows) with ``end_id`` after every document, and ``.index``, a ``Shard``.
    Null texts are empty. Documents without an id come first. Repeated ids are kept, side by side. A task that
    runs again writes files under new names; only those in the returned table (path, task, number, documents,
    tokens) count.
    """
    encoding = read_tokenizer(tokenizer_file)
    dtype = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list[int | None] = []
        parts: list[bytes] = []
        size = number = 0

        def shard() -> pd.DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            lengths = [len(p) // np.dtype(dtype).itemsize for p in parts]
            index = io.BytesIO()
            np.savez(index, **Shard.of(keys, lengths, dtype)._asdict())
            write_file(f"{path}.ids", b"".join(parts))
            write_file(f"{path}.index", index.getvalue())
            return pd.DataFrame([(path, TaskContext.get().partitionId(), number, len(keys), sum(lengths))],
                                columns=["path", "task", "number", "documents", "tokens"])

        for batch in batches:
            for missing, key, text in zip(batch["id"].isna(), batch["key"], batch["text"]):
                keys.append(None if missing else int(key))
                parts.append(np.array([*encoded(encoding, text), end_id], dtype).tobytes())
                size += len(parts[-1])
                if size >= SHARD_BYTES:
                    yield shard()
                    keys, parts, size, number = [], [], 0, number + 1
        if keys:
            yield shard()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(id_col, F.lit(0)).cast("long").alias("key"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(written, SHARDS), "shards")


def read_token_files(spark: SparkSession, shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the files of ``shards``.

    ``ids`` holds the document's ids, its end id included, as little-endian
    four-byte integers. ``start`` counts the ids of all documents before it.
    Documents are looked up by their key in the shard's index; those without a
    key are read in order.
    """
    before = F.sum("tokens").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    files = max(1, min(shards.count(), spark.sparkContext.defaultParallelism * 64))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for batch in batches for row in batch.itertuples(index=False)):
            index, ids = read_index(path), np.frombuffer(read_file(f"{path}.ids"), dtype=np.uint8)
            ids = ids.view(str(index.dtype))
            distinct = np.unique(index.keys[index.keyed])
            first, count = index.find(distinct)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            rows = np.concatenate([np.flatnonzero(~index.keyed), np.repeat(first, count) + nth])
            keys = pd.array(np.concatenate([np.zeros((~index.keyed).sum(), np.int64), np.repeat(distinct, count)]), "Int64")
            keys[:(~index.keyed).sum()] = pd.NA
            for at in range(0, len(rows), 1000):
                some = rows[at:at + 1000]
                yield pd.DataFrame({id_col: keys[at:at + 1000], "start": start + index.starts[some],
                                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(index.starts[some], index.starts[some + 1])]})

    return placed.repartition(files, "path").mapInPandas(documents, f"`{id_col}` long, start long, ids binary")
