"""Toxicity scores from a weighted lexicon of word beginnings, learned from labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones, with the letter that they stand for.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
}
FULL_WIDTH = {chr(0xFEE0 + ord(c)): c for c in "abcdefghijklmnopqrstuvwxyz0123456789"}
LOOKALIKES = str.maketrans(HOMOGLYPHS | FULL_WIDTH)
FOREIGN = re.compile("[Ͱ-ԯ＀-～]")
# Digits written for letters. l, i and 1 are written for each other and fold to i.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i"}
FOLDED = bytes(ord(DIGITS.get(c, c)) if (c := chr(i).lower()).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
STEMS = range(3, 9)
# The score at which a text counts as toxic.
CUT = 0.3


class Lexicon(NamedTuple):
    """Weights of word beginnings, phrases in which they are harmless, and the weight per word at which a text is toxic."""

    weights: dict[str, float]
    exceptions: list[str]
    toxic_density: float


def folded(text: str | None) -> str:
    """The text in lower case with disguises undone, other characters than letters and digits blank, and a blank at either end."""
    text = (text or "").lower()
    if FOREIGN.search(text):
        text = text.translate(LOOKALIKES)
    return f" {' '.join(text.encode().translate(FOLDED).decode().split())} "


def stems(text: str | None) -> set[str]:
    """The different word beginnings of a text."""
    return {word[:n] for word in set(folded(text).split()) for n in STEMS if len(word) >= n}


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        found.add_word(f" {stem}", (len(stem), weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, None))
    found.make_automaton()
    return found


def matched(text: str, words: ahocorasick.Automaton) -> dict[int, float]:
    """The weight of each word of a folded text that begins like a lexicon entry, by its place, unless an exception covers it."""
    best: dict[int, float] = {}
    harmless = set()
    for end, (length, weight) in words.iter(text) if len(words) else ():
        if weight is None:
            harmless.add(end - length)
        else:
            best[end - length] = max(weight, best.get(end - length, 0.0))
    return {at: weight for at, weight in best.items() if at not in harmless}


def density(text: str | None, words: ahocorasick.Automaton) -> float:
    """Matched weight per word of the whole text."""
    text = folded(text)
    return sum(matched(text, words).values()) / max(1, text.count(" ") - 1)


def count_stems(docs: DataFrame, wanted: set[str] | None = None) -> dict[str, int]:
    """In how many texts of ``docs`` each stem occurs; only those ``wanted``, or else those in five or more."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(s for text in batch["text"] for s in (stems(text) if wanted is None else stems(text) & wanted))
            yield pd.DataFrame(found.items(), columns=["stem", "n"])

    rows = docs.select("text").mapInPandas(counted, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return dict((rows if wanted else rows.where("n >= 5")).toPandas().itertuples(index=False))


def best_cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The density that separates toxic from clean texts with the fewest errors, midway between its neighbours."""
    cuts = np.unique(toxic[toxic > 0])
    if not len(cuts):
        return 1.0
    errors = np.searchsorted(np.sort(toxic), cuts) + len(clean) - np.searchsorted(np.sort(clean), cuts)
    at = cuts[errors.argmin()]
    below = max((d for d in (*clean, *toxic) if d < at), default=0.0)
    return float(np.sqrt(at * max(below, at / 10)))


def find_exceptions(texts: Iterable[tuple[str, int]], words: ahocorasick.Automaton, least: int = 5) -> list[str]:
    """Words, and pairs with the next word, that hold a match in ``least`` or more clean texts and in hardly any toxic one."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for text, toxic in texts:
        text = folded(text)
        phrases = set()
        for at in matched(text, words):
            word, _, rest = text[at + 1:].partition(" ")
            phrases |= {word, f"{word} {rest.split(' ', 1)[0]}".strip()}
        seen[toxic].update(phrases)
    return sorted(p for p, n in seen[0].items() if n >= least and seen[1][p] <= n / 20)


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, toxic_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Learn a lexicon from the texts of ``docs`` that have a label (1 toxic, 0 not) in ``labels``, by id.

    It is fitted on about ``sample_rows`` rows, chosen by a hash of the id, a
    quarter of them toxic if there are so many. Exact copies count once. Two
    thirds give the weights: the log odds that a text with the stem is toxic,
    drawn towards zero where few texts hold it. The rest gives the exceptions and the
    density that separates the labels.
    """
    rows = labels.where(F.col(toxic_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(toxic_col).alias("toxic"), F.xxhash64(F.col(id_col), F.lit("sample")).alias("at"))
    n = Counter({r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()})
    if not n[0] or not n[1]:
        return Lexicon({}, [], 1.0)
    share = F.when(F.col("toxic") == 1, sample_rows / 4 / n[1]).otherwise(sample_rows * 3 / 4 / n[0])
    chosen = F.broadcast(rows.where(F.pmod("at", F.lit(1 << 20)) < share * (1 << 20)).select("id", "toxic"))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(chosen, "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3))).persist()
    sizes = {(r["part"] > 0, r["toxic"]): r["count"] for r in sample.groupBy((F.col("part") > 0).alias("part"), "toxic").count().collect()}
    toxic = count_stems(sample.where("part > 0 and toxic = 1"))
    clean = count_stems(sample.where("part > 0 and toxic = 0"), set(toxic)) if toxic else {}
    ratio = sizes.get((True, 0), 1) / max(1, sizes.get((True, 1), 1))
    weights = {s: float(np.log((k + 0.5) / (clean.get(s, 0) + 2) * ratio)) for s, k in toxic.items()}
    weights = {s: w for s, w in weights.items() if w > 2}
    # A stem adds nothing to a shorter one that weighs about as much.
    weights = {s: w for s, w in weights.items() if not any(weights.get(s[:n], 0) > w - 0.5 for n in range(STEMS[0], len(s)))}
    held = [tuple(r) for r in sample.where("part = 0").select("text", "toxic").toLocalIterator()]
    sample.unpersist()
    exceptions = find_exceptions(held, automaton(Lexicon(weights, [], 1.0)))
    words = automaton(Lexicon(weights, exceptions, 1.0))
    found = np.array([(density(text, words), label) for text, label in held]).reshape(-1, 2)
    return Lexicon(weights, exceptions, best_cut(found[found[:, 1] == 1, 0], found[found[:, 1] == 0, 0]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score reaches 0.3, else 0).

    The score grows with the matched weight per word of the whole text and is
    0.3 at the lexicon's toxic density. Null and empty texts score 0.
    """
    half = lexicon.toxic_density * (1 - CUT) / CUT

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = automaton(lexicon)
        for texts in batches:
            found = np.array([density(text, words) for text in texts], float)
            yield pd.Series(found / (found + half))

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
