"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every ASCII character that is no letter counts as a blank.
BLANKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
UNKNOWN = "und"
BLOCK = 256
# Lengths at which texts left out of the fit are also cut, so that short texts are compared with short ones.
CUTS = (8, 16, 32, 64, 128, 256, 512)


class LanguageModel(NamedTuple):
    """Inverse document frequencies of the n-gram features and the unit-length centroids with their languages.

    ``least`` has, for each centroid and size of a text, the similarity below which the text is in another language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def ngram_counts(text: str, features: int) -> np.ndarray:
    """Counts of three-byte n-grams of the whole lower-cased text, hashed to ``features`` places (a power of two)."""
    b = np.frombuffer(f" {text.lower()} ".encode().translate(BLANKS), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(33 - features.bit_length()), minlength=features)


def vectors(texts: Iterable[str | None], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length, a row for each text; rows of texts without features are zero."""
    counts = np.array([ngram_counts(t or "", len(idf)) for t in texts], np.float32).reshape(-1, len(idf))
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def cluster_centroids(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosines, started from rows that are far from those chosen before."""
    centroids = rows.mean(axis=0, keepdims=True)
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def text_sizes(rows: np.ndarray) -> np.ndarray:
    """Sizes of texts by their vectors: how often the number of different n-grams can be halved, and one; 0 for none."""
    return np.frexp(np.count_nonzero(rows, axis=1))[1]


def least_similarities(texts: list[str], idf: np.ndarray, clusters: int) -> np.ndarray:
    """For each size, a third of the similarity that 99 % of a language's texts reach when they are left out of the fit.

    About a quarter of the texts is left out, copies together. A text has few
    n-grams in common with a centroid if it has few at all, so every size has
    its own limit. A size without texts takes that of the size below. A third
    leaves room for texts that quote licenses, code or other languages.
    """
    least = np.zeros(len(idf).bit_length() + 1)
    left_out = [t for t in texts if crc32(t.encode()) % 4 == 0]
    fitted = [t for t in texts if crc32(t.encode()) % 4]
    if not left_out or not fitted:
        return least
    centroids = cluster_centroids(vectors(fitted, idf), clusters)
    rows = vectors([*left_out, *(t[:cut] for t in left_out for cut in CUTS if cut < len(t))], idf)
    sizes, similarities = text_sizes(rows), (rows @ centroids.T).max(axis=1)
    for size in range(1, len(least)):
        some = similarities[sizes == size]
        least[size] = np.quantile(some, 0.01) / 3 if len(some) else least[size - 1]
    return least


def fit_languages(docs: DataFrame, features: int = 4096, clusters: int = 4, sample_per_language: int = 1000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from the rows of ``docs`` that have a text and a language.

    Document frequencies count all of these rows. The centroids are fitted on
    about ``sample_per_language`` rows of each language, chosen by a hash of
    the id; this bounds what one task and the driver hold. The same rows show
    how similar a text of the language is at least.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def documents_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(features, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += ngram_counts(text, features) > 0
        yield pd.DataFrame({"feature": np.arange(features), "n": total})

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    seen = rows.select("text").mapInPandas(documents_with, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(features)
    for feature, n in seen:
        frequency[feature] = n
    idf = (np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1).astype(np.float32)

    def centroids_of(sample: pd.DataFrame) -> pd.DataFrame:
        found = cluster_centroids(vectors(sample["text"], idf), clusters)
        least = least_similarities(sample["text"].tolist(), idf, clusters)
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": list(found), "least": [least] * len(found)})

    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(sample_per_language / n)) for lang, n in sizes.items()), F.lit(0.0))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    fitted = sample.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid array<float>, least array<double>").orderBy("lang", "centroid").collect()
    return LanguageModel(idf, np.array([r["centroid"] for r in fitted], np.float32).reshape(-1, features), [r["lang"] for r in fitted],
                         np.array([r["least"] for r in fitted]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``.

    ``lang_pred`` is the language of the nearest centroid. A text that is null
    or has no letter gets ``und``, score 0 and is rejected, and so do all texts
    if no language was learned. A text that is less similar to the nearest
    centroid than texts of that language and size are is in none of the
    languages: it keeps its nearest language and score, and is rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), BLOCK):
            block = texts.iloc[at:at + BLOCK]
            rows = vectors(block, model.idf)
            for text, size, row in zip(block, text_sizes(rows), rows @ model.centroids.T):
                if len(row) and any(map(str.isalpha, text or "")):
                    at = row.argmax()
                    out.append((model.languages[at], float(row[at].clip(0, 1)), bool(row[at] < model.least[at, size])))
                else:
                    out.append((UNKNOWN, 0.0, True))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    return (docs.withColumn("_nearest", nearest(text_col))
            .withColumns({c: F.col(f"_nearest.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_nearest"))
