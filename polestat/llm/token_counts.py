"""Exact token counts of texts and of all their prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.llm.vocabulary import PRE_TOKENS, encode_plain, pieces, read_tokenizer

LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
BLANKS = regex.compile(r"\s{2,}(?=\S)")


class PrefixCounts(dict):
    """Token counts of the prefixes of texts. As a dict it holds the count of each piece of text met so far.

    The encoding of a prefix ends in one token, and what stands before it is
    encoded as it would be alone. So a prefix has one token more than the prefix
    without its last token, and the last token is the one that stays apart from
    the token before it when both are encoded together. Counts at the ends of
    pieces add up over the text; those inside a piece follow from the piece alone.
    """

    def __init__(self, encoding: tiktoken.Encoding, limit: int = 500_000) -> None:
        super().__init__()
        self.encoding, self.limit = encoding, limit
        self.tokens = {t: encoding.encode_single_token(t) for t in encoding.token_byte_values()}
        self.longest = max(map(len, self.tokens))
        special = sorted(encoding.special_tokens_set)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.apart = lru_cache(maxsize=1_000_000)(self.apart)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[piece] = n = len(encode_plain(self.encoding, piece))
        return n

    def apart(self, *tokens: bytes) -> bool:
        """Whether the bytes of the tokens, in one pre-token, are encoded as just these tokens."""
        parts = [bytes([b]) for b in b"".join(tokens)]
        while len(parts) > 1:
            rank, at = min((self.tokens.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == list(tokens)

    def of_word(self, word: str) -> np.ndarray:
        """Counts of the prefixes of one pre-token, by characters."""
        spelled = word.encode()
        last, counts = [b""], [0]
        for end in range(1, len(spelled) + 1):
            for start in range(max(0, end - self.longest), end):
                token = spelled[start:end]
                if token in self.tokens and (self.apart(last[start], token) if start else self.apart(token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return np.array(counts)[np.cumsum([len(c.encode()) for c in word])]

    def of_piece(self, piece: str) -> np.ndarray:
        """Counts of the prefixes of a piece, by characters."""
        parts, total = [np.zeros(0, np.int64)], 0
        for word in PRE_TOKENS.findall(piece):
            counts = self.of_word(word)
            if word in LONG_CONTRACTIONS:  # cut short, it is an apostrophe and a letter
                counts[1] = 2
            parts.append(total + counts)
            total += counts[-1]
        counts = np.concatenate(parts)
        for run in BLANKS.finditer(piece):  # at a prefix's end, all blanks of a run are one pre-token
            counts[run.end() - 1] = (counts[run.start() - 1] if run.start() else 0) + self.of_word(run[0])[-1]
        return counts

    def of_text(self, text: str | None) -> np.ndarray:
        """The exact number of tokens of every prefix of a text, the empty one first and the whole text last."""
        text = text or ""
        parts, total, at = [np.zeros(1, np.int64)], 0, 0

        def plain(text: str) -> np.ndarray:
            cut = pieces(text)
            before = accumulate(map(self.__getitem__, cut), initial=0)
            return np.concatenate([n + self.of_piece(piece) for n, piece in zip(before, cut)])

        for special in self.special.finditer(text) if self.special else ():
            counts = plain(text[at:special.end() - 1])
            before = int(counts[special.start() - at - 1]) if special.start() > at else 0
            parts += [total + counts, np.array([total + before + 1])]
            total, at = total + before + 1, special.end()
        return np.concatenate([*parts, total + plain(text[at:])])

    def total_and_cut(self, text: str | None, budget: int) -> tuple[int, int]:
        """The number of tokens of a text, and the length of its longest prefix of ``budget`` tokens or fewer.

        Of the table of prefixes only the ends of pieces are filled in, and the
        piece in which the budget runs out.
        """
        text = text or ""
        if self.special and self.special.search(text):
            counts = self.of_text(text)
            return int(counts[-1]), int(np.flatnonzero(counts <= budget)[-1])
        cut = pieces(text)
        ends = list(accumulate(map(self.__getitem__, cut), initial=0))
        if ends[-1] <= budget:
            return ends[-1], len(text)
        full = int(np.searchsorted(ends, budget, "right")) - 1
        inside = np.flatnonzero(ends[full] + self.of_piece(cut[full]) <= budget)
        return ends[-1], sum(map(len, cut[:full])) + (int(inside[-1]) + 1 if len(inside) else 0)


def with_token_counts(docs: DataFrame, tokenizer_file: str, budget: int = 512, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``chars_in_budget``, the length of the longest prefix of ``budget`` tokens or fewer.

    Special tokens in a text count as one; none are added. Null texts are empty.
    """
    encoding = read_tokenizer(tokenizer_file)

    @F.pandas_udf("n_tokens long, chars_in_budget long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = PrefixCounts(encoding)
        for texts in batches:
            yield pd.DataFrame([counts.total_and_cut(t, budget) for t in texts], columns=["n_tokens", "chars_in_budget"])

    return (docs.withColumn("_counted", counted(text_col))
            .withColumns({c: F.col(f"_counted.{c}") for c in ("n_tokens", "chars_in_budget")}).drop("_counted"))


def with_prefix_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``prefix_tokens``: the exact token count of every prefix of the text, the empty one first.

    Any budget or cut can be answered from the table without encoding again.
    """
    encoding = read_tokenizer(tokenizer_file)

    @F.pandas_udf("array<int>")
    def tables(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PrefixCounts(encoding)
        for texts in batches:
            yield pd.Series([counts.of_text(t) for t in texts])

    return docs.withColumn("prefix_tokens", tables(text_col))
