"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint of its word shingles. Documents are
linked if their fingerprints differ in few bits, and a group is everything
that links connect.

The links come from an index over the distinct fingerprints. Cut into
``max_distance + 2`` blocks, two fingerprints within the distance agree on at
least two blocks, so each fingerprint is dealt out once per pair of blocks,
keyed by the bits of that pair. This shared masked pattern is the upper node
of a tree. Below it, fingerprints are sorted by Gray rank, which puts
neighbours with the same leading bits side by side; each level of nodes fixes
16 more bits. The search compares nodes with nodes from the top, adds up the
bits in which they differ, and drops whole groups once the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.batches import append_columns, releasing
from emporia.llm.components import connected_components
from emporia.llm.storage import written

BITS = 64
SEED = 42
#: Hashes whose bits are counted at a time, and pairs of nodes compared at a time.
HASH_BLOCK = 1 << 15
PAIR_BLOCK = 1 << 20
#: Leading bits that nodes of each tree level share.
LEVELS = (16, 32, 48, 64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeated shingles counted each time.

    A-Z are lower-cased and words are cut at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint 0. A bit is set if more than half of the shingle hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0) + 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [hashed(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)], "<u8", last)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, HASH_BLOCK):
        bits = np.unpackbits(hashes[at:at + HASH_BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in the order in which neighbours differ by one bit."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _root(parents: np.ndarray, x: int) -> int:
    while parents[x] != x:
        parents[x] = parents[parents[x]]
        x = parents[x]
    return x


class HierarchicalIndex:
    """Fingerprints under shared patterns, searched for neighbours node by node."""

    def __init__(self, patterns: np.ndarray, prints: np.ndarray) -> None:
        order = np.lexsort((gray_rank(prints), patterns))
        patterns, self.prints = patterns[order], prints[order]
        n = len(prints)
        fresh = np.ones(n, bool)
        fresh[1:] = patterns[1:] != patterns[:-1]
        #: For each level, from the shared patterns down: where its nodes start, and n.
        self.nodes = [np.append(np.flatnonzero(fresh), n)]
        for bits in LEVELS:
            leading = self.prints >> np.uint64(BITS - bits)
            fresh[1:] |= leading[1:] != leading[:-1]
            self.nodes.append(np.append(np.flatnonzero(fresh), n))
        self.groups = np.arange(n)

    def link(self, max_distance: int) -> None:
        """Put fingerprints that links connect into one group.

        Close neighbours are linked first. After that, pairs of nodes that lie
        wholly in one group are skipped, so a dense group is not compared
        with itself again and again.
        """
        for distance in range(1, max_distance + 1):
            top = np.flatnonzero(np.diff(self.nodes[0]) > 1)
            self._descend(0, top, top, np.zeros(len(top), np.int64), distance)
            self.groups = np.array([_root(self.groups, x) for x in range(len(self.groups))])

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, spent: np.ndarray, distance: int) -> None:
        """Compare the children of nodes ``a`` with those of ``b``, given the differing bits so far."""
        here, below = self.nodes[level], self.nodes[level + 1]
        first, end = np.searchsorted(below, here[:-1]), np.searchsorted(below, here[1:])
        lows = np.minimum.reduceat(self.groups, below[:-1])
        highs = np.maximum.reduceat(self.groups, below[:-1])
        sizes = (end - first)[a] * (end - first)[b]
        totals = np.cumsum(sizes)
        at = 0
        while at < len(a):
            to = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + PAIR_BLOCK, "right")))
            size, width = sizes[at:to], (end - first)[b[at:to]]
            pair = np.repeat(np.arange(at, to), size)
            offset = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(width, size)
            x, y = first[a[pair]] + offset // width, first[b[pair]] + offset % width
            keep = (x <= y) & ~((lows[x] == highs[x]) & (lows[x] == lows[y]) & (lows[y] == highs[y]))
            x, y, pair = x[keep], y[keep], pair[keep]
            high, low = (np.uint64(LEVELS[level] - 16), np.uint64(BITS - LEVELS[level]))
            differ = ((self.prints[below[x]] ^ self.prints[below[y]]) << high) >> (high + low)
            sums = spent[pair] + np.bitwise_count(differ)
            near = sums <= distance
            if level + 1 < len(LEVELS):
                self._descend(level + 1, x[near], y[near], sums[near], distance)
            else:
                for i, j in zip(below[x[near]].tolist(), below[y[near]].tolist(), strict=True):
                    i, j = _root(self.groups, i), _root(self.groups, j)
                    self.groups[max(i, j)] = min(i, j)
            at = to


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """From all fingerprints of a partition, those linked to others and the first of their group."""
    rows = [(b.column("pattern").to_numpy(), b.column("print").to_numpy()) for b in batches if b.num_rows]
    if rows:
        patterns, prints = (np.concatenate(x) for x in zip(*rows, strict=True))
        index = HierarchicalIndex(patterns, prints.view(np.uint64))
        index.link(max_distance)
        linked = np.flatnonzero(index.groups != np.arange(len(index.groups)))
        prints = index.prints.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[index.groups[linked]])], names=["a", "b"])


def block_masks(max_distance: int) -> list[int]:
    """Signed masks of every pair of blocks; close fingerprints agree under at least one of them."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``simhash`` and ``simhash_group``.

    Rows of equal ``simhash_group`` are connected by links of at most
    ``max_distance`` differing bits. The group is named by one fingerprint in
    it. Null and empty texts have fingerprint 0 and are linked like others.
    Only distinct fingerprints are compared, so exact copies add no work.
    """
    prints = written(
        append_columns(docs, [text], {"simhash": T.LongType()}, partial(_fingerprints, shingle_words), drop=[text]), "simhash")
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(block_masks(max_distance))])
    dealt = (
        prints.select(F.col("simhash").alias("print")).distinct()
        .select("print", F.explode(masks).alias("m"))
        .select("print", F.xxhash64("m.i", F.col("print").bitwiseAND(F.col("m.mask"))).alias("pattern"))
        .repartition("pattern")
    )
    edges = dealt.mapInArrow(releasing(partial(_links, max_distance=max_distance)), "a long, b long")
    groups = connected_components(edges).select(F.col("node").alias("simhash"), F.col("component").alias("simhash_group"))
    return prints.join(groups, "simhash", "left").select(
        *prints.columns, F.coalesce("simhash_group", "simhash").alias("simhash_group"))


def _fingerprints(shingle_words: int):
    return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Null ids come last, and of documents with equal ids the one with the
    smaller text hash stays. Of repeated rows one stays.
    """
    text_hash = F.xxhash64("text")
    groups = near_duplicate_groups(docs.select("doc_id", "text", text_hash.alias("text_hash")), shingle_words, max_distance)
    rows = groups.groupBy("simhash_group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.groupBy("simhash_group").agg(F.min(order).alias("first"))
    rows = written(rows.join(first, "simhash_group").select("doc_id", "text_hash", "n", (order == F.col("first")).alias("kept")), "kept")
    same = docs["doc_id"].eqNullSafe(rows["doc_id"]) & (text_hash == rows["text_hash"])
    once = docs.join(rows.where("not kept or n > 1"), same, "left_anti")
    repeated = docs.join(rows.where("kept and n > 1"), same, "left_semi")
    key = "__text_hash"
    return once.union(repeated.withColumn(key, text_hash).dropDuplicates(["doc_id", key]).drop(key))


def document_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest ``doc_id`` of its group."""
    groups = written(near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_distance), "simhash-groups")
    first = groups.groupBy("simhash_group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(first, "simhash_group").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
