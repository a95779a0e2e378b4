"""The corpus jobs over small folders of tables, against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from polestat.llm import queries

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = [f"{a}{b}" for a in ("kal", "Mor", "tév", "sun", "9x") for b in ("a", "ent", "ix", "OR", "ul", "es")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with copies, benchmark passages, credentials and odd rows; pages; benchmark items."""
    rng = random.Random(11)
    items = [(1, prose(rng, 25)), (2, prose(rng, 10)), (3, "Only four short words"), (4, ""), (5, None), (10, prose(rng, 12))]
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [t.upper() for t in texts[:5]] + [f"{t} tail" for t in texts[:20]] + [texts[7].replace(" ", "\t")]
    texts += [f"start {items[0][1].lower()[5:]} end", f"{items[1][1]}, {items[1][1]}", "x only FOUR, short words. y", " ".join(items[0][1].split()[:9]), f"- {items[5][1]}"]
    # Made-up credentials.
    texts += ['é Password = "abcd1234" and token:short', f"AKIA{'B7' * 7} AKIASHORT {'0f' * 20}zz api-key=no apikey: {'a1b2' * 10}", "secret=secret=abcdefgh password  =  ========="]
    texts += [None, "", " \n\t", "x" * 30_000, "a b " * 6000, "\x1c\x85 \xa0", "日本語 のテキスト"]
    rows = [(i, t, rng.choice(["en", "de", None]), f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    urls = ["http://example.org/es/x", "https://a.Example.org/en/12", "http://example.org/en/2?q=/es/", "ftp://shop.com/fr/#a", "http://x.com/de/", "http://xcom/de/",
            "http://com/de/a", "http://notexample.org/es/", "HTTP://EXAMPLE.ORG", "http://b.example?x=://c.com/de/", "", "no url", None, "a://b://c.com/de/"]
    base = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, u, None) for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return str(base)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    base = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, folder, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in marks}
    links = [pair for pair in combinations(marks, 2) if (marks[pair[0]] ^ marks[pair[1]]).bit_count() <= 2]
    while any(component[a] != component[b] for a, b in links):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_components(spark, folder).collect()}
    assert found == {i: (f"{marks[i]:016x}", component[i]) for i in marks} and len(set(component.values())) < len(marks)


def test_url_verdicts(spark, folder):
    def judged(url):
        _, scheme, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if scheme else ("", "")
        host = lower(host)
        fitting = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        return (host, path, best and best.host + best.path, best.verdict if best else "allow")

    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = {r["page_id"]: tuple(r)[1:] for r in queries.url_verdicts(spark, folder).collect()}
    assert found == {p["page_id"]: judged(p["url"]) for p in pages} and {v[3] for v in found.values()} == {"allow", "block"}


def test_benchmark_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))

    def contamination(text):
        own = words(text)
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        return len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)

    found = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
    assert found == {i: contamination(t) for i, t in texts.items()} and sum(v[-1] for v in found.values()) == 4


def test_secrets(spark, folder, texts):
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}

    def base(text):
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        counts = Counter(kind for *_, kind in spans)
        return *(counts[k] for k in kinds), digest(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))

    found = {r["doc_id"]: tuple(r)[1:5] for r in queries.document_secrets(spark, folder).collect()}
    assert found == {i: base(t) for i, t in texts.items()} and np.sum([v[:3] for v in found.values()], axis=0).min() > 0


@pytest.mark.parametrize("job", [queries.near_duplicate_components, queries.url_verdicts, queries.benchmark_contamination, queries.document_secrets])
def test_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder, empty_folder, tokenizer_dir):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.where("doc_id in (0, 80)"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        rows = found.select("doc_id").collect()
        kept[name] = {r["doc_id"] for r in rows}
        assert len(rows) >= len(kept[name])
        if name != corpus_pipeline.STAGES[-1][0]:
            assert found.columns == docs.columns
        assert stage(spark, docs.limit(0), empty_folder).count() == 0
    everyone = {r["doc_id"] for r in docs.collect()}
    assert kept["secret scans"] == kept["byte-level BPE encoding"] == everyone
    assert len(everyone - kept["benchmark decontamination"]) == 4
    assert 7 in kept["SimHash near-dedup"] and 85 not in kept["SimHash near-dedup"]
