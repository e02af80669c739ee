"""Exact byte-level BPE by dynamic programming over prefixes.

Replaying merges touches a word once per merge. Here every prefix of a word
gets the one token that ends its encoding: among the vocabulary entries that
end at that position, it is the entry which BPE would leave standing next to
the last token of the prefix before it. Following these tokens back from the
end of the word gives the same ids as the merges do.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from struct import pack

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, types as T

from emporia.llm.batches import append_columns

#: Text is first cut into these pieces; merges never cross them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always opens a piece, so text can be cut there.
BEFORE_WORD = regex.compile(r" (?=\S)")
SPACE_RUN = regex.compile(r" \s")
PUNCTUATION = frozenset(".,;:!?|")
NEVER = 1 << 40
#: Encoded words, and tested pairs of tokens, that a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(spark: SparkSession, path: str) -> dict:
    """Tokens, merges and added tokens of a byte-level BPE file, in plain types.

    The file is read through Spark, so it may lie in any store. Its size is
    that of a vocabulary and does not depend on the corpus.
    """
    file = json.loads(spark.read.text(path, wholetext=True).first()[0])
    letters = byte_letters()
    as_bytes = {t: bytes(letters[c] for c in t) for t in file["model"]["vocab"]}
    vocab = file["model"]["vocab"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
    return {
        "tokens": {vocab[t]: b for t, b in as_bytes.items()},
        "merges": [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
        "added": {t["content"]: t["id"] for t in file.get("added_tokens", [])},
    }


class Encoder:
    """Encodes and decodes text with one vocabulary; holds the words that it has met."""

    def __init__(self, vocabulary: dict) -> None:
        self.tokens: dict[int, bytes] = vocabulary["tokens"] | {i: t.encode() for t, i in vocabulary["added"].items()}
        self.added = {t: np.uint32(i).tobytes() for t, i in vocabulary["added"].items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary["merges"])}
        self.made = {c: (rank, a, b) for rank, (a, b, c) in reversed([*enumerate(vocabulary["merges"])])}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, content in sorted(vocabulary["tokens"].items(), key=lambda x: len(x[1])):
            # A token that its own merges do not lead to never appears in an encoding.
            if token not in self.made or self.fit(*self.made[token][1:], self.made[token][0]):
                self.automaton.add_word(content.decode("latin-1"), (token, len(content)))
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        # All tokens' bytes in a row, with the start and length of each by id.
        ids = sorted(self.tokens)
        self.lengths = np.zeros(ids[-1] + 1, np.int64)
        self.lengths[ids] = [len(self.tokens[i]) for i in ids]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(map(self.tokens.__getitem__, ids)), np.uint8)

    def fit(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether BPE leaves two tokens side by side until the merge of rank ``before``.

        The merges that made both tokens are undone, latest first. The tokens
        do not fit if the two parts then facing each other would have merged
        before they became parts of something larger. Of equal merges the
        left one comes first.
        """
        left_end = right_end = before
        while True:
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_end and (rank < right_end or rank == right_end != before):
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                left_end, left = made_left[0], made_left[2]
            else:
                right_end, right = made_right[0], made_right[1]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece: the last token of every prefix, then the way back from the end."""
        content = piece.encode().decode("latin-1")
        last, start = [-1] * (len(content) + 1), [0] * (len(content) + 1)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(content):
            end += 1
            if last[end] < 0:
                before = end - length
                if before:
                    pair = last[before] << 32 | token
                    fits = compatible.get(pair)
                    if fits is None:
                        if len(compatible) > REMEMBERED_WORDS:
                            compatible.clear()
                        fits = compatible[pair] = self.fit(last[before], token)
                    if not fits:
                        continue
                last[end] = token
                start[end] = before
        ids, at = [], len(content)
        while at:
            ids.append(last[at])
            at = start[at]
        ids.reverse()
        return pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> bytes:
        """Packed ids of a word and the space before it."""
        if word.isalpha():
            ids = self.encode_piece(" " + word)
        elif word[-1:] in PUNCTUATION and word[:-1].isalpha():
            ids = (self.words.get(word[:-1]) or self.encode_word(word[:-1])) + self.encode_piece(word[-1])
        else:
            ids = b"".join(map(self.encode_piece, PIECES.findall(" " + word)))
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode_plain(self, text: str) -> bytes:
        """Packed ids of text without added tokens."""
        first, *words = BEFORE_WORD.split(text) if text[-1:] == " " or SPACE_RUN.search(text) else text.split(" ")
        known, new = self.words.get, self.encode_word
        return b"".join([*map(self.encode_piece, PIECES.findall(first)), *[known(w) or new(w) for w in words]])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.split_added is None or not self.split_added.search(text):
            return self.encode_plain(text)
        return b"".join(self.added.get(part) or self.encode_plain(part) for part in self.split_added.split(text) if part)

    def decode(self, packed: bytes | None) -> str:
        """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed or b"", "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.content[places].tobytes().decode(errors="replace")


def _each(method: str, vocabulary) -> Callable:
    one = getattr(Encoder(vocabulary.value), method)
    return lambda values: [[one(v) for v in values]]


def _digests(vocabulary) -> Callable:
    encoder = Encoder(vocabulary.value)

    def digests(texts: list) -> list:
        rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()) for ids in map(encoder.encode, texts)]
        return [*zip(*rows, strict=True)] or [[], [], []]

    return digests


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the packed token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file. Ids are little-endian
    unsigned 32-bit integers. Null and empty texts have no ids, and the text
    of an added token becomes that token. Columns to ``drop`` are left out.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(df.sparkSession, tokenizer))
    return append_columns(df, [text], {ids: T.BinaryType()}, partial(_each, "encode", vocabulary), drop)


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that packed token ids stand for; null ids give an empty text."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(df.sparkSession, tokenizer))
    return append_columns(df, [ids], {text: T.StringType()}, partial(_each, "decode", vocabulary))


def round_trip_digests(df: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them.

    Texts are encoded and decoded in the same pass, so no ids travel.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(df.sparkSession, tokenizer))
    columns = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return append_columns(df.select("doc_id", "text"), ["text"], columns, partial(_digests, vocabulary), drop=("text",))
