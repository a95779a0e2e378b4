"""Exact search for the largest inner products, pruned by vector lengths and directions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polestat.llm.tables import stored
from polestat.session import new_run_dir

BUCKET = 2048
QUERY_BLOCK = 4096
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Components as floor(scale * x), or null for a vector that is null or holds a null or non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


class Bucket(NamedTuple):
    """Vectors of similar length: ids, components, lengths in falling order, and unit vectors sorted by each coordinate."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    ordered: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Bucket:
        lengths = np.linalg.norm(vectors, axis=1)
        by_length = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[by_length], vectors[by_length], lengths[by_length]
        units = vectors / np.maximum(lengths, 1e-12)[:, None]
        order = np.argsort(units, axis=0)
        return cls(ids, vectors, lengths, order, np.take_along_axis(units, order, axis=0))

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Positions of the vectors whose product with the query can reach ``least``.

        The bucket's local threshold is the least cosine that its longest vector
        needs. Length pruning keeps the vectors that are long enough at a cosine
        of one. Coordinate pruning keeps those whose share of the query's main
        direction lies in the range that the threshold leaves. The one that
        keeps fewer is used.
        """
        if least <= 0 or not length:
            return slice(None)
        long_enough = int(np.searchsorted(-self.lengths, -least / length * (1 - 1e-9), "right"))
        cosine = least / (length * self.lengths[0]) if long_enough else 2.0
        if cosine > 1 + 1e-9:
            return slice(0)
        main = int(np.abs(query).argmax())
        # Within an angle of the query, a vector's angle to the axis differs from the query's by no more.
        axis, apart = np.arccos(np.clip(query[main] / length, -1, 1)), np.arccos(min(cosine, 1))
        first, last = np.searchsorted(self.ordered[:, main], [np.cos(min(np.pi, axis + apart)) - 1e-9, np.cos(max(0, axis - apart)) + 1e-9])
        return slice(0, long_enough) if long_enough <= last - first else self.order[first:last, main]


def products(vectors: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers; ``largest`` bounds their size. Floating point is faster and exact up to 2**53."""
    return (vectors @ query).astype(np.int64) if largest < 2 ** 53 else vectors.astype(np.int64) @ query.astype(np.int64)


class Best:
    """The k best products of each query of a block so far, above a score that k other vectors are known to reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def add(self, bucket: Bucket) -> None:
        """Compare every query with the vectors of a bucket that pruning leaves."""
        for i, (own, query, length) in enumerate(zip(self.ids, self.vectors, self.lengths)):
            some = bucket.candidates(query, length, self.least[i])
            ids, scores = bucket.ids[some], products(bucket.vectors[some], query, length * bucket.lengths[0])
            keep = (scores >= self.least[i]) & (ids != own)
            if not keep.any():
                continue
            ids, scores = (np.concatenate(x) for x in zip(self.found[i], (ids[keep], scores[keep])))
            top = np.lexsort((ids, -scores))[:self.k]
            self.found[i] = ids[top], scores[top]
            if len(top) == self.k:
                self.least[i] = max(self.least[i], scores[top[-1]])

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": np.repeat(self.ids, [len(ids) for ids, _ in self.found]),
                             "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in self.found)]),
                             "score": np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in self.found)])})


def buckets(batches: Iterator[pd.DataFrame], size: int) -> Iterator[Bucket]:
    """Vectors of ``size`` components, which arrive in falling order of length, in buckets of bounded size."""
    for batch in batches:
        batch = batch[batch["vector"].map(len) == size]
        for at in range(0, len(batch), BUCKET):
            part = batch.iloc[at:at + BUCKET]
            yield Bucket.of(part["id"].to_numpy(np.int64), np.array(part["vector"].tolist(), np.float64).reshape(len(part), size))


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in blocks of bounded size that hold vectors of one number of components."""
    waiting: dict[int, list[tuple[int, list[int]]]] = {}
    for query, vector in queries.toLocalIterator():
        block = waiting.setdefault(len(vector), [])
        block.append((query, vector))
        if len(block) == QUERY_BLOCK:
            yield np.array([q for q, _ in block]), np.array([v for _, v in waiting.pop(len(vector))], np.float64)
    for block in waiting.values():
        yield np.array([q for q, _ in block]), np.array([v for _, v in block], np.float64)


def top_products(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the largest inner products, ties to the smaller id.

    Components count as floor(``scale`` * x). Vectors that are null or hold a
    null or non-finite component, and rows without an id, take no part. Only
    vectors of as many components are compared, a query never with its own id. Queries, the
    rows for which ``is_query`` holds, go to all vectors in blocks. Vectors are
    dealt out by length and searched in buckets from the longest on. The products
    with the longest vectors of all give each query a first score to beat, so
    tasks return little more than the result. What a block finds is written
    before the next one is fetched, so blocks do not pile up in the driver.
    """
    ready = (embeddings.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), is_query.alias("is_query"))
             .where("vector is not null")
             .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x))))
    longest_first = [F.desc("length"), F.asc("id")]
    vectors = stored(ready.repartitionByRange(*longest_first).sortWithinPartitions(*longest_first), "vectors")
    longest = vectors.orderBy(*longest_first).limit(BUCKET).select("id", "vector").toPandas()
    spark = embeddings.sparkSession
    path = new_run_dir(spark, "products")
    spark.createDataFrame([], FOUND).write.parquet(path)
    for ids, queries in query_blocks(vectors.where("is_query").select("id", "vector").dropDuplicates(["id"])):
        first = Best(ids, queries, k)
        for bucket in buckets(iter([longest]), queries.shape[1]):
            first.add(bucket)

        def search(batches: Iterator[pd.DataFrame], block: Best = Best(ids, queries, k, first.least)) -> Iterator[pd.DataFrame]:
            for bucket in buckets(batches, block.vectors.shape[1]):
                block.add(bucket)
            yield block.rows()

        vectors.select("id", "vector").mapInPandas(search, FOUND).write.mode("append").parquet(path)
    found = spark.read.schema(FOUND).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
