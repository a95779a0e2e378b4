"""Byte-level token vocabularies, and cutting texts into pieces that are encoded one by one."""

from __future__ import annotations

import base64
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# The split pattern of byte-level tokenizers of the GPT-2 family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRE_TOKENS = regex.compile(PATTERN)
# A blank beside a space, or a space at the end. Texts are cut at no space that touches another blank.
BLANK_RUN = re.compile(r"\s | (?!\S)")
BLANK = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
ARROW_BLANK_RUN = f"{BLANK} | {BLANK}| $"
# Letters up to U+024F with or without a space before them: a pre-token as it stands.
LATIN_WORD = r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}]+\z"
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
# The tokenizer library runs out of stack on blanks by the million.
LONG = 100_000
LONG_BLANKS = re.compile(r"\s{%d}" % LONG)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in JSON vocabularies: printable bytes as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks, without special tokens."""
    rows = map(str.split, Path(rank_file).read_text().splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in rows}, special_tokens={})


def read_tokenizer(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer kept as JSON, with its special tokens.

    It gives the ids that the tokenizers library gives, several times as fast. This
    needs merges in the order of the ids that they make, which is checked.
    """
    told = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocabulary, merges = told["model"]["vocab"], told["model"]["merges"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if told["pre_tokenizer"]["type"] != "ByteLevel" or told["pre_tokenizer"]["add_prefix_space"] or told["normalizer"] or made != sorted(made):
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer with merges in the order of their ids")
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("tokenizer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_plain(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text without special tokens. One with a very long run of blanks is cut into pre-tokens here."""
    if len(text) < LONG or not LONG_BLANKS.search(text):
        return encoding.encode_ordinary(text)
    return [i for word in PRE_TOKENS.findall(text) for i in encoding._encode_single_piece(word)]


def encoded(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a whole text. Special tokens in it get their own ids, none are added; null is empty."""
    text = text or ""
    if len(text) < LONG or not LONG_BLANKS.search(text):
        return encoding.encode(text, allowed_special="all", disallowed_special=())
    special = sorted(encoding.special_tokens_set)
    parts = re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]
    return [i for part in parts for i in ([encoding.encode_single_token(part)] if part in special else encode_plain(encoding, part))]


def pieces(text: str) -> list[str]:
    """The text cut before every space that stands between two other characters that are not blank.

    ``PATTERN`` starts a new pre-token at such a space and looks no further
    back, so encoding the pieces gives the ids of the whole text.
    """
    if BLANK_RUN.search(text):
        return BETWEEN_WORDS.split(text)
    first, *rest = text.split(" ")
    return [first, *[f" {word}" for word in rest]]


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokens of many texts: an array that holds them, the places in it of all texts' pre-tokens in order, and each text's number of them.

    The texts are cut at spaces. Of the different pieces, only those that are
    more than a Latin word are split by ``PATTERN``, each once. Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    odd = pc.match_substring_regex(texts, ARROW_BLANK_RUN).to_numpy(zero_copy_only=False).astype(bool)
    # Texts with runs of blanks follow the others.
    own = [pieces(text) for text in texts.filter(pa.array(odd)).to_pylist()]
    cut = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    words, starts = cut.flatten(), cut.offsets.to_numpy()
    starts = starts - starts[0]
    later, first = words.dictionary_encode(), words.take(pa.array(starts[:-1])).dictionary_encode()
    more = pa.array([piece for cut_text in own for piece in cut_text], pa.large_string())
    space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    distinct = pa.concat_arrays([pc.binary_join_element_wise(space, later.dictionary, nothing), first.dictionary, more])
    codes = later.indices.to_numpy().astype(np.int64)
    codes[starts[:-1]] = len(later.dictionary) + first.indices.to_numpy()
    codes = np.concatenate([codes, np.arange(len(distinct) - len(more), len(distinct))])

    whole = pc.match_substring_regex(distinct, LATIN_WORD)
    is_whole = whole.to_numpy(zero_copy_only=False).astype(bool)
    split = [PRE_TOKENS.findall(piece) for piece in distinct.filter(pc.invert(whole)).to_pylist()]
    found = pa.concat_arrays([distinct.filter(whole), pa.array([word for words in split for word in words], pa.large_string())])
    sizes = np.ones(len(distinct), np.int64)
    sizes[~is_whole] = [*map(len, split)]
    order = np.concatenate([np.flatnonzero(is_whole), np.flatnonzero(~is_whole)])
    begin = np.empty(len(distinct), np.int64)
    begin[order] = np.cumsum(sizes[order]) - sizes[order]

    ends = np.cumsum([0, *np.diff(starts), *map(len, own)])
    before = np.concatenate([[0], np.cumsum(sizes[codes])])[ends]
    places = ranges(begin[codes], begin[codes] + sizes[codes])
    if not odd.any():
        return found, places, np.diff(before)
    position = np.argsort(np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)]))
    return found, places[ranges(before[:-1][position], before[1:][position])], np.diff(before)[position]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
