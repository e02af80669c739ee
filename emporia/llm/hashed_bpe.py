"""Byte-level BPE with a perfect hash for whole words and merging for the rest.

Most words of a text are tokens of the vocabulary as they stand. A minimal
perfect hash gives every token its own slot in a table without gaps, so all new
words of a batch are looked up together with a few array operations. Only words
that are no token are built up from their bytes: these form a linked list, and
a heap names the pair of neighbours to merge next.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Sequence
from functools import partial
from hashlib import sha256
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
from pyspark.sql import DataFrame, SparkSession, types as T
from xxhash import xxh3_64_intdigest

from emporia.llm.batches import append_columns
from emporia.llm.bpe import BEFORE_WORD, PIECES, SPACE_RUN

U = np.uint64
#: Odd constants of common 64-bit hash functions.
STEP, MIX = U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9)
BUCKET_KEYS = 4
#: Displacements that are tried at once.
TRIES = np.arange(2048, dtype=np.int64)
#: Pieces that a task remembers before it keeps only those of the last block, and their greatest length.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 400_000, 64
#: Characters of text whose new words are looked up together.
BLOCK_CHARS = 1 << 20


def hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), U)


class PerfectHash:
    """A numbering of n keys from 0 to n - 1 that needs one small number per four keys.

    Keys fall into buckets. Each bucket, largest first, takes the first
    displacement that sends all its keys to free slots. A bucket of one key
    names its slot outright, as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        self.size = len(keys)
        self.displacements = np.zeros(-(-self.size // BUCKET_KEYS), np.int64)
        of_keys = hashes(keys)
        buckets = (of_keys % U(len(self.displacements))).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(self.displacements))
        members = np.split(of_keys[np.argsort(buckets, kind="stable")], np.cumsum(sizes)[:-1])
        free = np.ones(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            tries = TRIES
            while True:
                slots = self.displaced(members[bucket][:, None], tries)
                ordered = np.sort(slots, axis=0)
                fits = free[slots].all(0) & (ordered[1:] != ordered[:-1]).all(0)
                if fits.any():
                    break
                tries = tries + len(TRIES)
            first = int(np.argmax(fits))
            self.displacements[bucket] = tries[first]
            free[slots[:, first]] = False
        self.displacements[sizes == 1] = -1 - np.flatnonzero(free)

    def displaced(self, of_keys: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        mixed = of_keys + displacements.astype(U) * STEP
        mixed = (mixed ^ (mixed >> U(32))) * MIX
        return ((mixed ^ (mixed >> U(29))) % U(self.size)).astype(np.int64)

    def slots(self, keys: Iterable[bytes]) -> np.ndarray:
        """The slot of each key; a string that is no key gets the slot of some key."""
        of_keys = hashes(keys)
        displacements = self.displacements[(of_keys % U(len(self.displacements))).astype(np.int64)]
        return np.where(displacements < 0, -1 - displacements, self.displaced(of_keys, displacements))


class Vocabulary:
    """Tokens by rank, and the tables that encode and decode with them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.hash = PerfectHash([*ranks])
        slots = self.hash.slots(ranks)
        self.tokens: list[bytes] = [b""] * len(ranks)
        self.packed: list[bytes] = [b""] * len(ranks)
        for slot, (token, rank) in zip(slots.tolist(), ranks.items(), strict=True):
            self.tokens[slot], self.packed[slot] = token, pack("<I", rank)
        # All tokens' bytes in a row, with the start and length of each by rank.
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[*ranks.values()]] = [len(t) for t in ranks]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def merge(self, piece: bytes) -> bytes:
        """Packed ids of a piece by merging neighbours, lowest rank first and of equal ranks the left one."""
        n, rank_of = len(piece), self.ranks.get
        follows, before = [*range(1, n + 1)], [*range(-1, n)]
        pairs = [rank_of(piece[at:at + 2]) for at in range(n - 1)] + [None]
        heap = [rank << 32 | at for at, rank in enumerate(pairs) if rank is not None]
        heapify(heap)
        while heap:
            first = heappop(heap)
            start = first & 0xFFFFFFFF
            if pairs[start] != first >> 32:
                continue  # one of the two parts has merged with another since
            middle = follows[start]
            end = follows[start] = follows[middle]
            before[end], pairs[middle], pairs[start] = start, None, None
            if end < n and (rank := rank_of(piece[start:follows[end]])) is not None:
                pairs[start] = rank
                heappush(heap, rank << 32 | start)
            left = before[start]
            if left >= 0:
                rank = pairs[left] = rank_of(piece[left:end])
                if rank is not None:
                    heappush(heap, rank << 32 | left)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:follows[at]]])
            at = follows[at]
        return pack(f"<{len(ids)}I", *ids)

    def encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """Packed ids of each piece: one slot lookup for all, merges for those that are no token."""
        contents = [p.encode() for p in pieces]
        return [self.packed[slot] if self.tokens[slot] == content else self.merge(content)
                for slot, content in zip(self.hash.slots(contents).tolist(), contents, strict=True)]

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed or b"", "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.content[places].tobytes()


class Encoder:
    """Encodes texts with a vocabulary and remembers the pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces: dict[str, bytes] = {}

    def encode_block(self, texts: Sequence[str]) -> list[bytes]:
        # A space before a visible character opens a piece, so texts can be cut there.
        cut = [BEFORE_WORD.split(t) if t[-1:] == " " or SPACE_RUN.search(t) else t.split(" ") for t in texts]
        firsts = [PIECES.findall(words[0]) for words in cut]
        parts = {w: [" " + w] if w.isalpha() else PIECES.findall(" " + w) for w in {w for words in cut for w in words[1:]}}
        used = {p for some in (firsts, parts.values()) for pieces in some for p in pieces}
        new = [p for p in used if p not in self.pieces]
        if len(self.pieces) + len(new) > REMEMBERED_PIECES:
            self.pieces = {p: self.pieces[p] for p in used if p in self.pieces}
        self.pieces.update(zip(new, self.vocabulary.encode_pieces(new), strict=True))
        known = self.pieces.__getitem__
        ids = {w: known(p[0]) if len(p) == 1 else b"".join(map(known, p)) for w, p in parts.items()}
        packed = [b"".join([*map(known, first), *map(ids.__getitem__, words[1:])]) for first, words in zip(firsts, cut, strict=True)]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.pieces[piece]
        return packed

    def encode(self, texts: Sequence[str | None]) -> Iterable[bytes]:
        """Packed ids of each text, block by block; null counts as empty."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self.encode_block(block)
                block, size = [], 0
        yield from self.encode_block(block)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file (a token in base64 and its rank per line), read through Spark.

    The driver holds the vocabulary, whose size does not depend on the corpus.
    """
    lines = (row[0].split() for row in spark.read.text(path).collect())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _encode(vocabulary):
    encoder = Encoder(vocabulary.value)
    return lambda texts: [[*encoder.encode(texts)]]


def _decode(vocabulary):
    return lambda packed: [[vocabulary.value.decode(p) for p in packed]]


def _digests(vocabulary):
    encoder, decode = Encoder(vocabulary.value), vocabulary.value.decode

    def digests(texts: list) -> list:
        rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(decode(ids)).hexdigest()) for ids in encoder.encode(texts)]
        return [*zip(*rows, strict=True)] or [[], [], []]

    return digests


def _shared(df: DataFrame, ranks: str):
    return df.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(df.sparkSession, ranks)))


def encode(df: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the packed token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a vocabulary file. Null and empty texts have no
    ids. Special tokens are ordinary text. Rows stay where they are, and
    columns to ``drop`` are left out.
    """
    return append_columns(df, [text], {ids: T.BinaryType()}, partial(_encode, _shared(df, ranks)), drop)


def decode(df: DataFrame, ranks: str, ids: str = "token_ids", content: str = "decoded") -> DataFrame:
    """``df`` with the bytes that packed token ids stand for; null ids give none."""
    return append_columns(df, [ids], {content: T.BinaryType()}, partial(_decode, _shared(df, ranks)))


def round_trip_digests(df: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the bytes decoded from them.

    Texts are encoded and decoded in the same pass, so no ids travel. Repeated
    rows and null ids are rows like any other.
    """
    columns = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return append_columns(df.select("doc_id", "text"), ["text"], columns, partial(_digests, _shared(df, ranks)), drop=("text",))
