"""A hashed maximum-entropy language model, learned from all words of a corpus, and the probabilities that it gives to texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import stored
from polestat.llm.vocabulary import ranges

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# The token after a text's last word. No word is empty.
END = b""
# Words with a place of their own in the classes; all others share one.
FREQUENT = 65_535
CLASSES = 16
# Rows of weights that features are hashed to, as a power of two.
ROW_BITS = 18
# Different words that a task counts before it reports them; tokens that a training task takes at least.
COUNTED, TASK_TOKENS = 500_000, 4_000_000
BLOCK_TOKENS, STEP_TOKENS = 100_000, 4096
RATE, LARGEST = 0.3, 20.0
WEIGHT_BLOCK = 4096
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class Classes(NamedTuple):
    """Words in nested classes. Each class has up to ``CLASSES`` members, which are words or classes again.

    Word i is reached by the choices from ``starts[i]`` to ``starts[i + 1]``: in class ``nodes`` member ``members``.
    ``priors`` holds the logarithm of each member's share of its class.
    """

    starts: np.ndarray
    nodes: np.ndarray
    members: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Classes:
        """Classes whose members are about equally frequent, so frequent words need few choices."""
        order = np.argsort(-counts, kind="stable")
        before = np.concatenate([[0], np.cumsum(counts[order])])
        choices, priors, waiting = [], [], [(0, len(counts))]
        for node, (first, last) in enumerate(waiting):
            shares = before[first] + (before[last] - before[first]) * np.arange(1, CLASSES) / CLASSES
            inner = np.clip(np.searchsorted(before, shares), first + 1, last - 1) if last - first > CLASSES else np.arange(first + 1, last)
            cuts = np.unique([first, *inner, last])
            mass = np.full(CLASSES, -np.inf)
            mass[:len(cuts) - 1] = np.log(np.diff(before[cuts]) / (before[last] - before[first]))
            priors.append(mass)
            for member, (a, b) in enumerate(zip(cuts, cuts[1:])):
                choices.append(np.column_stack([order[a:b], np.full(b - a, node), np.full(b - a, member)]))
                if b - a > 1:
                    waiting.append((a, b))
        words, nodes, members = np.concatenate(choices).T
        by_word = np.argsort(words, kind="stable")
        starts = np.searchsorted(words[by_word], np.arange(len(counts) + 1))
        return cls(starts, nodes[by_word], members[by_word], np.array(priors, np.float32))


class Choices(NamedTuple):
    """The choices that lead to some tokens: the token of each, its class, the member chosen and, for each feature, its row."""

    tokens: np.ndarray
    nodes: np.ndarray
    members: np.ndarray
    rows: np.ndarray


def whole_rows(table: np.ndarray) -> np.ndarray:
    """The rows of a table as one item each, which are written to scattered places faster than their members."""
    return table.view(np.dtype((np.void, table.itemsize * table.shape[1]))).ravel()


def places_of(choices: Choices) -> np.ndarray:
    """The place of each chosen member in a table with a row of members for each choice."""
    return np.arange(len(choices.members)) * CLASSES + choices.members


class Weights:
    """Weights of hashed features. A choice's features are its class with the last word, with the last two, and with the second last alone."""

    def __init__(self, classes: Classes, values: np.ndarray, seen: np.ndarray) -> None:
        self.classes, self.values, self.seen = classes, values, seen

    @classmethod
    def zero(cls, classes: Classes) -> Weights:
        return cls(classes, np.zeros((1 << ROW_BITS, CLASSES), np.float32), np.zeros(1 << ROW_BITS, np.float32))

    def choices(self, sequence: np.ndarray, at: np.ndarray) -> Choices:
        """The choices for the tokens ``at`` some places of a sequence of word numbers that has two more before each."""
        a, b = (sequence[at - n].astype(np.uint64) + np.uint64(1) for n in (1, 2))
        one, two, three, four = MULTIPLIERS
        features = np.stack([a * one, a * one + b * two, b * three])
        features ^= features >> np.uint64(29)
        words = sequence[at]
        first, last = self.classes.starts[words], self.classes.starts[words + 1]
        tokens, places = np.repeat(np.arange(len(at)), last - first), ranges(first, last)
        nodes = self.classes.nodes[places]
        rows = features.take(tokens, axis=1)
        rows += nodes.astype(np.uint64) * four
        rows *= one
        rows >>= np.uint64(64 - ROW_BITS)
        return Choices(tokens, nodes, self.classes.members[places], rows.astype(np.int64))

    def odds(self, choices: Choices) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The odds of all members for each choice, their sum, and the logarithm of the chosen member's odds."""
        out = self.classes.priors.take(choices.nodes, axis=0)
        for rows in choices.rows:
            out += self.values.take(rows, axis=0)
        chosen = out.ravel().take(places_of(choices))
        np.exp(out, out=out)
        return out, out @ np.ones(CLASSES, np.float32), chosen

    def chances(self, choices: Choices) -> np.ndarray:
        """The probabilities of all members for each choice."""
        out, total, _ = self.odds(choices)
        out /= total[:, None]
        return out

    def log_chances(self, choices: Choices) -> np.ndarray:
        """The logarithm of each choice's probability."""
        _, total, chosen = self.odds(choices)
        return chosen - np.log(total)

    def learn(self, choices: Choices) -> None:
        """One gradient step on the probability of some choices; a row's steps get shorter the more it has been moved."""
        if not len(choices.tokens):
            return
        error = self.chances(choices)
        np.negative(error, out=error)
        error.ravel()[places_of(choices)] += 1
        # Sorted by row; the lower bits tell the choice.
        keys = np.sort(((choices.rows << 32) + np.arange(len(error))).ravel())
        rows, source = keys >> 32, keys & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        sizes = np.diff(first, append=len(rows))
        # Most rows occur once or twice in a step; only the others need longer sums.
        gradient = error.take(source[first], axis=0)
        twice = np.flatnonzero(sizes == 2)
        whole_rows(gradient)[twice] = whole_rows(gradient.take(twice, axis=0) + error.take(source[first[twice] + 1], axis=0))
        shared = np.flatnonzero(sizes > 2)
        if len(shared):
            parts = error.take(source[ranges(first[shared], first[shared] + sizes[shared])], axis=0)
            whole_rows(gradient)[shared] = whole_rows(np.add.reduceat(parts, np.cumsum(sizes[shared]) - sizes[shared], axis=0))
        rows = rows[first]
        seen = self.seen[rows] + np.einsum("ij,ij->i", gradient, gradient)
        self.seen[rows] = seen
        gradient *= (RATE / np.sqrt(seen + np.float32(1e-6)))[:, None]
        gradient += self.values.take(rows, axis=0)
        whole_rows(self.values)[rows] = whole_rows(np.clip(gradient, -LARGEST, LARGEST, out=gradient))


class LanguageModel(NamedTuple):
    """``counts`` (word, n) covers all words of the training texts: ``tokens`` in all, ``types`` different ones.

    ``numbers`` gives the frequent words their numbers from 1 on, and ``frequent`` their counts; 0 stands for all
    others, ``rare`` tokens and types together.
    """

    counts: DataFrame
    tokens: int
    types: int
    numbers: dict[bytes, int]
    frequent: np.ndarray
    rare: int
    weights: Weights


def tokens_of(text: str | None) -> list[bytes]:
    """A text's words, cut at ASCII blanks, with A-Z lower-cased, and its end."""
    return [*(text or "").encode().translate(ASCII_LOWER).split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all tokens of a table with the one column ``text``; every task adds up its own words first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def report() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

        for text in (text.as_py() for batch in batches for text in batch["text"]):
            seen.update(tokens_of(text))
            if len(seen) > COUNTED:
                yield report()
                seen.clear()
        yield report()

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sequence_of(texts: list[list[bytes]], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as one sequence of numbers with two blanks before each text, and the places of the words in it."""
    blank = len(numbers) + 1
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 2) - sizes
    at = ranges(starts, starts + sizes)
    sequence = np.full(int((sizes + 2).sum()), blank, np.int64)
    sequence[at] = np.fromiter(map(numbers.get, chain.from_iterable(texts), repeat(0)), np.int64, len(at))
    return sequence, at


def blocks_of(texts: Iterator[str | None], size: int) -> Iterator[list[list[bytes]]]:
    """Texts as tokens, in blocks of about ``size`` tokens; a text is never cut."""
    block: list[list[bytes]] = []
    n = 0
    for text in texts:
        block.append(tokens_of(text))
        n += len(block[-1])
        if n >= size:
            yield block
            block, n = [], 0
    if block:
        yield block


def updated(texts: DataFrame, numbers: dict[bytes, int], weights: Weights) -> Weights:
    """The weights after every task has learned from its texts; a row moves by the mean of the tasks' steps, weighted by their gradients."""
    context = texts.sparkSession.sparkContext
    start = context.broadcast((numbers, weights))
    blocks = len(weights.values) // WEIGHT_BLOCK

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        numbers, old = start.value
        own = Weights(old.classes, old.values.copy(), old.seen.copy())
        for block in blocks_of((text.as_py() for batch in batches for text in batch["text"]), BLOCK_TOKENS):
            sequence, at = sequence_of(block, numbers)
            for first in range(0, len(at), STEP_TOKENS):
                own.learn(own.choices(sequence, at[first:first + STEP_TOKENS]))
        seen, moved = own.seen - old.seen, own.values - old.values
        for i, (n, step) in enumerate(zip(np.split(seen, blocks), np.split(moved, blocks))):
            if n.any():
                rows = np.flatnonzero(n)
                yield pa.record_batch({"block": pa.array([i], pa.int32()), "rows": [rows.astype("<u2").tobytes()], "seen": [n[rows].tobytes()],
                                       "moved": [step[rows].astype("<f2").tobytes()]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for block, rows, seen, moved in (row for batch in batches for row in batch.itertuples(index=False)):
            total = sums.setdefault(block, np.zeros((WEIGHT_BLOCK, CLASSES + 2)))
            n = np.frombuffer(seen, np.float32).astype(float)[:, None]
            total[np.frombuffer(rows, "<u2")] += n * np.column_stack([np.frombuffer(moved, "<f2").reshape(len(n), CLASSES), n, np.ones(len(n))])
        for block, total in sums.items():
            yield pd.DataFrame({"block": [block], "mean": [(total[:, :-1] / np.maximum(total[:, -1:], 1e-30)).astype("<f4").tobytes()]})

    found = (texts.mapInArrow(steps, "block int, rows binary, seen binary, moved binary").repartition("block")
             .mapInPandas(merged, "block int, mean binary").collect())
    start.destroy()
    values, seen = weights.values.copy(), weights.seen.copy()
    for block, mean in found:
        step = np.frombuffer(mean, "<f4").reshape(WEIGHT_BLOCK, CLASSES + 1)
        values[block * WEIGHT_BLOCK:(block + 1) * WEIGHT_BLOCK] += step[:, :-1]
        seen[block * WEIGHT_BLOCK:(block + 1) * WEIGHT_BLOCK] += step[:, -1]
    return Weights(weights.classes, values, seen)


def fit_language_model(docs: DataFrame, text_col: str = "text", rounds: int = 2) -> LanguageModel:
    """A model of the texts of ``docs``, learned from every one of them.

    A word's probability is a product of choices in nested classes. Each choice
    is a softmax whose weights belong to hashed features: n-grams before the word,
    and one that skips a word. Tasks learn from their own texts by gradient
    steps, and their steps are averaged after each of the ``rounds``; a round takes
    its share of the texts. Null texts are empty, and copies count each time. Without
    any texts all words are unknown.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = np.concatenate([[0], top["n"].to_numpy()]).astype(np.int64)
    numbers = {word: i for i, word in enumerate(top["word"].to_pylist(), 1)}
    rare = int(total[0] - frequent.sum() + total[1] - len(numbers)) + 1
    weights = Weights.zero(Classes.of(np.concatenate([[rare], frequent[1:]])))
    tasks = max(1, int(total[0]) // (TASK_TOKENS * rounds))
    for i in range(rounds):
        weights = updated(texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i).coalesce(tasks), numbers, weights)
    return LanguageModel(counts, int(total[0]), int(total[1]), numbers, frequent, rare, weights)


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` in place of the text.

    ``score`` is the base-10 logarithm of the model's probability for the whole
    text and its end, ``base_score`` that of counts alone, with one added to each
    and one unknown word. ``n_known`` counts the tokens that the training texts
    hold. Null texts are empty. Frequent words are looked up in a table sent to every
    task; the counts of all others are joined.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((model.numbers, np.log10(model.frequent + 1.0), model.weights))
    kept = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_known", "base_score", "score")]

    @F.arrow_udf("struct<n_tokens:bigint,n_rare:bigint,log_count:double,log_model:double,rare:array<binary>>")
    def scored(texts: pa.Array) -> pa.Array:
        numbers, log_counts, weights = sent.value
        parts = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
        rare: list[bytes] = []
        for block in blocks_of((text.as_py() for text in texts), BLOCK_TOKENS):
            sequence, at = sequence_of(block, numbers)
            sizes = np.array([len(t) for t in block])
            text = np.repeat(np.arange(len(block)), sizes)
            logs = np.zeros(len(at))
            for first in range(0, len(at), STEP_TOKENS):
                choices = weights.choices(sequence, at[first:first + STEP_TOKENS])
                some = logs[first:first + STEP_TOKENS]
                some += np.bincount(choices.tokens, weights.log_chances(choices), len(some))
            unknown = sequence[at] == 0
            found = (sizes, np.bincount(text, unknown, len(block)).astype(np.int64), np.bincount(text, log_counts[sequence[at]], len(block)),
                     np.bincount(text, logs, len(block)) / np.log(10))
            for part, values in zip(parts, found):
                part.append(values)
            words = [word for t in block for word in t]
            rare += [words[i] for i in np.flatnonzero(unknown)]
        sizes, n_rare, log_count, log_model = map(np.concatenate, parts)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_rare]), pa.int32()), pa.array(rare, pa.binary()))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(n_rare), pa.array(log_count), pa.array(log_model), lists],
                                          ["n_tokens", "n_rare", "log_count", "log_model", "rare"])

    rows = stored(docs.select(F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("row"), scored(text_col).alias("s")), "scored")
    own = F.coalesce("n", F.lit(0))
    rare = (rows.select("row", F.explode("s.rare").alias("word")).join(model.counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(own + 1)).alias("log_rare"), F.count_if(own > 0).alias("known")))
    joined = rows.join(rare, "row", "left").withColumn("log_rare", F.coalesce("log_rare", F.lit(0.0)))
    base = F.col("s.log_count") + F.col("log_rare") - F.col("s.n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))
    return joined.select("kept.*", "s.n_tokens", (F.col("s.n_tokens") - F.col("s.n_rare") + F.coalesce("known", F.lit(0))).alias("n_known"),
                         base.alias("base_score"),
                         (F.col("s.log_model") + F.col("log_rare") - F.col("s.n_rare") * F.log10(F.lit(float(model.rare)))).alias("score"))
