"""Document, page and vector operators against brute force or held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from polestat.llm import decontamination, language_id, near_duplicates, secrets, top_products, toxicity
from polestat.llm.graph import connected_components
from polestat.llm.url_filter import Rule, judge_urls


def test_components_of_chains_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (1, 0), (0, 1)]
    rows = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_links_of_a_long_list_join_all_near_fingerprints():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(-2 ** 63, 2 ** 63 - 1, dtype=np.int64) ^ rng.integers(0, 1 << 16, 300))
    parent = {v: v for v in values.tolist()}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    def groups(links):
        parent.update({v: v for v in parent})
        for a, b in links:
            parent[root(a)] = root(b)
        return {frozenset(v for v in parent if root(v) == r) for r in map(root, list(parent))}

    near = [(a, b) for a, b in combinations(values.tolist(), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups(near) == groups(near_duplicates.links_of_list(values, 2))


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] not in (None, 3)}
    assert len(rows) == odd_docs.count() and group[1] == group[2] == 0 and group[4] == 3
    kept = near_duplicates.without_near_duplicates(odd_docs).select("doc_id").collect()
    assert {0, 3} <= {r["doc_id"] for r in kept} and not {1, 2, 4} & {r["doc_id"] for r in kept}
    assert near_duplicates.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_url_verdicts_follow_aliases(spark):
    # Made-up pages.
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://bad.example/x", ""), (2, "http://a.example/1", canonical.format("http://bad.example/x")),
        (3, "https://b.example/2#top", '<meta http-equiv="refresh" content="0; url=http://a.example/1">'),
        (4, "http://bad.example/good/1", canonical.format("/y")), (5, "http://c.example/", canonical.format("http://bad.example/good/1")),
        (6, None, None), (7, "no url", ""), (8, "HTTP://SUB.Bad.Example", None),
        (9, "http://d.example/", '<meta http-equiv="refresh" content="0; url=/go?u=http://bad.example/x">')], "page_id long, url string, html string")
    rules = [Rule("bad.example", "/", "block"), Rule("bad.example", "/good/", "allow")]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert {k: v[2] for k, v in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert got[8] == ("sub.bad.example", None, "allow") and got[1][1] == "bad.example/" and got[6][0] == ""


def test_secrets_tell_live_ones_from_examples(spark):
    # Made-up credentials.
    example, live = "token = abcdefgh12345678", 'é password: "Zx81Zx81Zx81"'
    examples = [(100 + i, f"{example} as {i} of the guides says", f"guide {i}") for i in range(secrets.LIVE_OWNERS + 1)]
    docs = spark.createDataFrame([*examples, (3, live, "a"), (3, live, "a"), (4, None, None),
                                  (5, f"x {'ab1' * 10}Z AKIA{'A1' * 8} secret=short", "c")], "doc_id long, text string, source string")
    found = secrets.with_secrets(secrets.with_candidates(docs))
    rows = found.withColumns({"masked": secrets.masked(F.col("text"), F.col("secrets")), "spans": secrets.span_text(F.col("secrets"))}).collect()
    assert Counter((r["doc_id"], r["masked"], r["spans"]) for r in rows) == Counter([
        *((i, text, "assign:0:24") for i, text, _ in examples), (3, 'é [secret]"', "assign:2:25"), (3, 'é [secret]"', "assign:2:25"),
        (4, None, ""), (5, "x [secret] [secret] secret=short", "unnamed:2:33,access:34:54")])


def test_secrets_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([(1, "token = abcdefgh12345678", "a", "old")], "doc_id long, text string, source string, secrets string")  # made up
    (row,) = secrets.with_secrets(secrets.with_candidates(docs)).collect()
    assert [s["kind"] for s in row["secrets"]] == ["assign"]


def test_secrets_in_copies_of_a_document_stay_live(spark):
    # Made-up credentials: one in edited copies of a document, one in two documents of their own.
    words = [f"w{i}" for i in range(120)]
    copies = [(i, " ".join([*words[:5 * i], "edited", *words[5 * i:], "token = abcdefgh12345678"]), f"site {i}") for i in range(20)]
    docs = spark.createDataFrame([*copies, (50, "one api_key=Zx81Zx81Zx81 here", "a"), (51, "another text: api_key=Zx81Zx81Zx81", "b")],
                                 "doc_id long, text string, source string")
    found = secrets.with_secrets(secrets.with_candidates(docs)).select("doc_id", F.explode("secrets").alias("s")).select("doc_id", "s.*").collect()
    assert {r["doc_id"]: (r["owners"], r["repositories"], r["live"]) for r in found} == {i: (1, 20, True) for i in range(20)} | {50: (2, 2, True), 51: (2, 2, True)}


def test_languages_and_unknown_texts(spark):
    words = {"en": "the of and that with from this", "de": "der und nicht mit eine auch für"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 8)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame([*rows, (None, None, "en"), (1, "", None), (2, "12 34 !", "de")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id % 3 <> 1"))
    found = language_id.identify_languages(docs.withColumn("score", F.lit("old")), model).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in found if re.search("[a-z]", r["text"] or ""))
    assert [r["lang_pred"] for r in found[-3:]] == ["und"] * 3 and all(r["rejected"] for r in found[-3:])
    assert language_id.identify_languages(docs, language_id.fit_languages(docs.limit(0))).where("not rejected").count() == 0


def test_texts_in_languages_not_learned_are_rejected(spark):
    words = {"en": "yesterday evening we went to the cinema with friends and saw a new film then talked for long about weather work house children",
             "de": "gestern abend gingen wir mit freunden ins kino und sahen einen neuen film danach sprachen lange über das wetter die arbeit kinder"}
    rng = np.random.default_rng(5)
    known = [(i, " ".join(rng.choice(words[lang].split(), 20)), lang) for i in range(200) for lang in words]
    other = ["Wczoraj wieczorem poszliśmy z przyjaciółmi na spacer do parku. Potem długo rozmawialiśmy o pogodzie i o pracy.",
             "Eilen illalla kävimme ystävien kanssa kävelyllä puistossa. Sen jälkeen puhuimme pitkään säästä ja työstä.",
             "Вчера вечером мы с друзьями гуляли в парке. Потом мы долго говорили о погоде и о работе.",
             "昨日の夜、友達と一緒に公園を散歩しました。その後、天気や仕事について長い間話しました。"]
    docs = spark.createDataFrame([*known, *((1000 + i, t, None) for i, t in enumerate(other))], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where("doc_id % 3 <> 1"))).collect()
    assert all(r["rejected"] == (r["lang"] is None) and r["lang"] in (None, r["lang_pred"]) for r in found)


def test_toxicity_sees_through_disguises(spark):
    # Made-up insults and labels.
    rng = np.random.default_rng(2)
    plain = [f"w{i:03d}ord" for i in range(200)]
    rows = [(i, " ".join([*rng.choice(plain, 20), "grumblehead"][i % 2 == 0:]) if i % 2 else " ".join(rng.choice(plain, 20)), i % 2) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(labelled.drop("toxic"), labelled.drop("text"))
    tests = ["You GRUMBLEHEAD there", "you grumb1eh3ad", "you grumblеhеad", "w001ord w002ord", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "doc_id long, text string")
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, lexicon).orderBy("doc_id").collect()] == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("block_chars", [4_000_000, 30])
def test_benchmark_passages_of_any_block(spark, block_chars):
    item = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([(1, item), (1, item), (2, "Short One"), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"a {item.upper()} b"), (2, "w1 w2 w3 short, one! short one"), (3, None), (4, " ".join(item.split()[3:12]))],
                                 "doc_id long, text string")
    found = decontamination.with_benchmark_matches(docs, items, block_chars=block_chars)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], {tuple(m) for m in r["matches"]}) for r in found.collect()}
    assert got == {1: (17, 15, {(1, 0, 1, 15)}), 2: (7, 4, {(2, 0, 3, 2), (2, 0, 5, 2)}), 3: (0, 0, set()), 4: (9, 0, set())}


def test_items_that_share_an_id(spark):
    words = [f"w{i}" for i in range(12)]
    items = spark.createDataFrame([(1, " ".join(words[:10])), (1, " ".join(words[:5]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert decontamination.with_benchmark_matches(docs, items).first()["n_hit"] == 10


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist()) for i in range(400)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (None, [1.0] * 6), (1003, [0.0] * 6), (1020, [2.0, 1.0])]
    found = top_products.top_products(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in [*vectors, (1003, [0.0] * 6)]}
    wanted = {(q, n + 1, i, -s) for q in range(0, 400, 20)
              for n, (s, i) in enumerate(sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in found.collect()} == wanted


def test_top_products_keep_no_block_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(100)], "vec_id long, embedding array<double>")
    whole = top_products.top_products(vectors, F.col("vec_id") % 5 == 0, k=3)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 7)
    found = top_products.top_products(vectors, F.col("vec_id") % 5 == 0, k=3)
    assert "MapInPandas" not in found._jdf.queryExecution().toString()
    assert sorted(found.collect()) == sorted(whole.collect()) and found.count() == 60
