"""Spelling variants: words of a corpus that are one edit away from a far more frequent word."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import stored
from polestat.llm.url_filter import ascii_lower

LETTERS = "[A-Za-zÀ-ÿ]+"
# Words that are compared in one list. Longer lists are compared part by part.
LIST_WORDS = 100_000
FAR = 9
AFTER_ALL = "\U0010ffff"


def words_of(text: Column) -> Column:
    """A text's runs of Latin letters, with A-Z lower-cased."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTERS), F.lit(0))


def next_row(row: tuple[int, int, int], letter: str, place: int, query: str) -> tuple[int, int, int]:
    """The next row of the edit matrix, kept to the three cells round its diagonal.

    After ``place`` letters of a word, the cells hold the edits that turn them into the first
    ``place`` - 1, ``place`` and ``place`` + 1 letters of the query.
    """
    before, same, after = row
    left = min(before + (query[place - 2] != letter), same + 1) if 2 <= place <= len(query) + 1 else same + 1 if place == 1 else FAR
    middle = min(same + (query[place - 1] != letter), after + 1, left + 1) if place <= len(query) else FAR
    right = min(after + (query[place] != letter), middle + 1) if place < len(query) else FAR
    return left, middle, right


def one_edit_away(words: list[str], shared: list[int], query: str) -> Iterator[int]:
    """Places of the words that differ from ``query`` by one inserted, deleted or replaced letter.

    ``words`` are sorted, and ``shared`` holds how many first letters each has in
    common with the word before it. The rows for those letters are used again.
    Once all cells of a row are beyond one edit, the words that begin alike are skipped.
    """
    rows = [(FAR, 0, 1)]
    at = 0
    while at < len(words):
        word = words[at]
        del rows[shared[at] + 1:]
        for place in range(len(rows), len(word) + 1):
            rows.append(next_row(rows[-1], word[place - 1], place, query))
            if min(rows[-1]) > 1:
                at = bisect_left(words, word[:place] + AFTER_ALL, at + 1)
                break
        else:
            cell = len(query) - len(word) + 1
            if 0 <= cell <= 2 and rows[-1][cell] == 1:
                yield at
            at += 1


def near_pairs(words: DataFrame, least_length: int) -> DataFrame:
    """(word, near, near_n) for all words of ``words`` (word, n) that are one edit apart, both ways.

    Such words share the first or the last half of the shorter one. So they are looked for in the lists of words that
    begin alike, and of those that, read from the end, begin alike, each with words of one length and the next.
    """
    half = F.expr("int(length / 2)")
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    listed = (words.select("word", "n", lengths).where(F.col("length") >= least_length)
              .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
              .withColumn("text", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
              .withColumn("list", F.concat_ws(" ", "backward", "length", F.substring("text", F.lit(1), half))))
    listed = stored(listed, "word-lists")
    parts = listed.groupBy("list").count().where(F.col("count") > LIST_WORDS).select("list", F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("parts"))
    listed = listed.join(parts, "list", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    asked = listed.where(F.length("word") == F.col("length")).select("*", own.alias("asking"), F.explode(every).alias("part"), F.lit(True).alias("asks"))
    told = listed.select("*", F.explode(every).alias("asking"), own.alias("part"), F.lit(False).alias("asks"))
    order = ["list", "asking", "part"]
    rows = asked.unionByName(told).select(*order, "asks", "text", "n", "backward", F.expr("int(length / 2)").alias("half"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in [*order, "asks", "text", "n", "backward", "half"])))
        found: list[tuple[str, str, int]] = []
        for _, group in groupby(stream, itemgetter(0, 1, 2)):
            queries, words, counts = [], [], []
            for _, _, _, asks, text, n, backward, half in group:
                if asks:
                    queries.append((text, n))
                else:
                    words.append(text)
                    counts.append(n)
            shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
            for query, n in queries:
                for at in one_edit_away(words, shared, query):
                    word = words[at]
                    if backward and query[::-1][:half] == word[::-1][:half]:
                        continue  # found among the words that begin alike
                    pair = (query[::-1], word[::-1]) if backward else (query, word)
                    found.append((*pair, counts[at]))
                    if len(word) > len(query):
                        found.append((*pair[::-1], n))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    return rows.repartition(*order).sortWithinPartitions(*order, "text").mapInArrow(compared, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the form that a word leads to when forms are followed to the last.

    Each round doubles the way that is followed. Forms get more frequent at every step, so there are no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 6, least_n: int = 5, ratio: int = 5, word_col: str = "word") -> DataFrame:
    """Words with their counts ``n`` and, for variants, the ``form`` that they are a variant of.

    ``words`` has one row for each occurrence of a word. Words of ``least_length`` letters or more that occur
    ``least_n`` times or more are compared. ``n_near`` counts the words one edit away. The most frequent of
    them, the first in code-point order of several, is the form if it is at least
    ``ratio`` times as frequent; ``form_n`` is its count. ``root`` is the form's form, and so on to the last, or the
    word itself. Null words are left out.
    """
    counted = (words.where(F.length(word_col) >= least_length).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_n))
    counted = stored(counted, "words")
    near = near_pairs(counted, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
