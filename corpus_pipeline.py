"""From raw documents to token ids: the steps that prepare a corpus for training, each on what the one before it kept.

STAGES names the steps in order. A stage takes (spark, docs, base_dir) and
returns documents of the same columns; the last one returns their token ids.
``run`` applies all of them to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.llm import byte_bpe, decontamination, language_id, near_duplicates, secrets
from polestat.llm.queries import table, tokenizer
from polestat.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or far from all languages go."""
    model = language_id.fit_languages(docs)
    return language_id.identify_languages(docs, model).where("not rejected").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=2).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.with_benchmark_matches(docs, table(spark, base_dir, "benchmark"), window=10)
    return found.where("n_hit = 0").select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials that look live masked in their texts."""
    found = secrets.with_secrets(secrets.with_candidates(docs))
    clean = found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with ``token_ids`` in place of the text."""
    return byte_bpe.encode(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_live_secrets),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored before the next stage reads it."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
