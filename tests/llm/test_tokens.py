"""Token operators against the tokenizer libraries, on made-up odd texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from polestat.llm import byte_bpe, token_counts, token_files
from polestat.llm.vocabulary import PRE_TOKENS, encoded, read_ranks, read_tokenizer

PARTS = ["the", " ", "  ", "\n", "'re", "'ll", "'s", "é", "ß", "don't", "12", "!!", "<|endoftext|>", "\t", "a", "Wh", "ing", "\xa0", "日本", "\x1c", "😀", "'r"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(500)]


def test_prefix_counts_equal_encoding_every_prefix(tokenizer_dir, texts):
    file = str(tokenizer_dir / "byte_bpe_50k.json")
    library, encoding = Tokenizer.from_file(file), read_tokenizer(file)
    counts = token_counts.PrefixCounts(encoding)
    for text in texts:
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counts.of_text(text).tolist() == wanted
        assert counts.total_and_cut(text, 3) == (wanted[-1], max(i for i, n in enumerate(wanted) if n <= 3))
        assert encoded(encoding, text) == library.encode(text, add_special_tokens=False).ids


def test_token_counts_of_odd_rows(tokenizer_dir, odd_docs):
    file = str(tokenizer_dir / "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = token_counts.with_prefix_counts(token_counts.with_token_counts(odd_docs, file, budget=5), file).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row["n_tokens"] == row["prefix_tokens"][-1] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
        assert row["prefix_tokens"][row["chars_in_budget"]] <= 5


@pytest.mark.parametrize("frequent", [3, 400_000])
def test_byte_bpe_gives_the_library_ids_and_the_text_back(spark, tokenizer_dir, odd_docs, texts, frequent):
    file = str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, file, frequent=frequent), file).collect()
    library = read_ranks(file)
    wanted = Counter((r["doc_id"], (r["text"] or "").encode(), tuple(library.encode_ordinary(r["text"] or ""))) for r in docs.collect())
    assert Counter((r["doc_id"], bytes(r["decoded"]), tuple(r["token_ids"])) for r in rows) == wanted


def test_byte_bpe_of_an_empty_table(tokenizer_dir, odd_docs):
    file = str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.encode(odd_docs.limit(0), file).count() == 0


def test_token_files_round_trip(spark, tokenizer_dir, odd_docs, tmp_path):
    file = str(tokenizer_dir / "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    shards = token_files.write_token_files(odd_docs, str(tmp_path / "tokens"), file)
    rows = token_files.read_token_files(spark, shards).orderBy("start").collect()
    wanted = Counter((r["doc_id"], (*library.encode(r["text"] or "", add_special_tokens=False).ids, 0)) for r in odd_docs.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == wanted
    sizes = [len(r["ids"]) // 4 for r in rows]
    assert [r["start"] for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
    keys = [r["doc_id"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    found = [ids for s in shards.collect() for ids in token_files.documents_with_key(s["path"], 3, token_files.read_index(s["path"]))]
    assert len(found) == 2 and not any(len(token_files.documents_with_key(s["path"], 10 ** 12)) for s in shards.collect())
    assert token_files.read_token_files(spark, token_files.write_token_files(odd_docs.limit(0), str(tmp_path / "none"), file)).count() == 0


def test_perfect_hash_is_minimal():
    for n in (0, 1, 64, 5000):
        keys = np.random.default_rng(1).choice(10 ** 9, n, replace=False)
        assert sorted(token_files.PerfectHash.of(keys).numbers(keys).tolist()) == list(range(n))


def test_blanks_by_the_million(spark, tokenizer_dir):
    text = f"a{' ' * 1_500_000}b<|endoftext|>{chr(10) * 200_000}"
    file, ranks = str(tokenizer_dir / "byte_bpe_50k.json"), str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    encoding = read_tokenizer(file)
    ids = encoded(encoding, text)
    assert encoding.decode(ids) == text and ids.count(encoding.encode_single_token("<|endoftext|>")) == 1
    assert ids[-3:] == encoded(encoding, "\n" * 200_000)[-3:]
    docs = spark.createDataFrame([(1, text), (2, "a  b")], "doc_id long, text string")
    (row,) = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).where("doc_id = 1").collect()
    assert bytes(row["decoded"]).decode() == text
    assert token_counts.PrefixCounts(encoding)[text[:1_500_002]] == len(encoded(encoding, text[:1_500_002]))
    assert PRE_TOKENS.findall("a   b") == ["a", "  ", " b"]
