"""Jobs over the corpus tables: each applies one operator to a whole table of a folder and returns one row per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.llm import byte_bpe, decontamination, language_id, language_model, near_duplicates, secrets, token_counts, token_files, top_products, toxicity
from polestat.llm.url_filter import Rule, judge_urls
from polestat.llm.whitening import whiten
from polestat.session import new_run_dir

URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate documents: three-word SimHash fingerprints linked at two or fewer differing bits."""
    groups = near_duplicates.near_duplicate_groups(table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text encoded with the multilingual byte-level vocabulary and decoded again, as counts and digests."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = byte_bpe.decode(byte_bpe.encode(table(spark, base_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url judged by host and path rules, and by those of its aliases."""
    return judge_urls(table(spark, base_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token counts of every text, and where a budget of 512 tokens cuts it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer("byte_bpe_50k.json"), budget=512)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"), "chars_in_budget")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every text, learned from two of three folds of the labelled documents."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    model = language_id.fit_languages(docs.where("not held_out"))
    found = language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every text stands verbatim in benchmark items, by windows of ten words."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, table(spark, base_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every text, learned from three of four folds of the labelled documents."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"))
    labels = table(spark, base_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, labels)).select("doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth vector."""
    return top_products.top_products(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text written to token files and read back by key: place, length and checksum of its ids."""
    shards = token_files.write_token_files(table(spark, base_dir, "documents"), new_run_dir(spark, "token-files"), tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def count_kind(name: str) -> Column:
    """How many of a row's secrets are of a kind."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every text, with those that their owners' number gives away."""
    found = secrets.with_secrets(secrets.with_candidates(table(spark, base_dir, "documents")).drop("text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.KINDS))
    return found.select("doc_id", *(count_kind(k.name) for k in secrets.KINDS), F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every text under a language model learned from six of seven folds of the documents."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"))
    model = language_model.fit_language_model(docs.where("not held_out"))
    return language_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the eight principal components of all vectors, scaled to unit variance."""
    whole = top_products.whole_numbers(F.col("embedding"), 1024)
    vectors = table(spark, base_dir, "embeddings").select("vec_id", F.transform(whole, lambda x: x + 100_000).alias("vector"))
    return whiten(vectors, components=8).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
