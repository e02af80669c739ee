"""Hard negatives for contrastive training, scored by the method of the Four Russians.

The inner product of a whole-number vector with an anchor is a sum over bits:
each bit plane of eight dimensions is a byte, and the anchor's components at the
byte's set bits have a sum that can be looked up. So every anchor gets a table
of its 256 subset sums per eight dimensions, candidates are stored as bytes of
bit planes, and an exact score takes only lookups, shifts and additions.

Candidates lie in shards that every block of anchors visits, once to find the
anchors' positives and once for the negatives within reach of each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.storage import written

#: Dimensions of a table, and its subsets.
GROUP, SUBSETS = 8, 256
#: Vectors in a shard at most, and at least where that gives more tasks.
SHARD_ROWS, LEAST_SHARD_ROWS = 100_000, 2_000
#: Anchors that travel together, anchors whose scores are held at once, and rows that are scored at once.
ANCHOR_BLOCK, ANCHORS_AT_A_TIME, ROWS_AT_A_TIME = 256, 16, 8_192
#: Greatest magnitude of a component in whole numbers; larger ones count as this, which keeps scores below 2^63.
LIMIT = 1 << 25
NEVER = np.iinfo(np.int64).min
SCHEMA = "shard int, is_anchor boolean, ids binary, labels binary, vectors binary, low long, planes int, wanted binary"


def whole_numbers(vectors: list, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, with zeros after the end of shorter vectors."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return np.clip(np.floor(rows * scale), -LIMIT, LIMIT).astype(np.int64)


def bit_planes(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Bytes of bit planes, as planes x groups x rows, and the smallest component, which is taken off first."""
    low = int(vectors.min())
    above = (vectors - low).astype(np.uint32)
    planes = max(int(above.max()).bit_length(), 1)
    return np.stack([np.packbits((above >> b & 1).astype(bool), axis=1, bitorder="little").T for b in range(planes)]), low


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of dimensions and subset of it, the sum of each anchor's components there."""
    filled = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    sums = np.zeros((filled.shape[1] // GROUP, SUBSETS, len(anchors)), np.int64)
    for bit in range(GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + filled[:, bit::GROUP].T[:, None]
    return sums


def scores(planes: np.ndarray, low: int, anchors: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row of packed bit planes."""
    tables, n = subset_sums(anchors), planes.shape[2]
    result = np.empty((len(anchors), n), np.int64)
    for start in range(0, n, ROWS_AT_A_TIME):
        part = planes[:, :, start:start + ROWS_AT_A_TIME]
        total = np.zeros((part.shape[2], len(anchors)), np.int64)
        for plane in part[::-1]:  # highest bit first
            total <<= 1
            for table, subsets in zip(tables, plane, strict=True):
                total += table[subsets]
        result[:, start:start + ROWS_AT_A_TIME] = total.T
    return result + low * anchors.sum(1)[:, None]


def best_within(found: np.ndarray, ordered: np.ndarray, lowest: int, highest: int, k: int) -> np.ndarray:
    """Places of the ``k`` largest of ``found`` from ``lowest`` to ``highest``, ties in order; ``ordered`` is ``found`` sorted."""
    end = int(np.searchsorted(ordered, highest, "right"))
    if end == 0:
        return np.zeros(0, np.int64)
    least = max(lowest, int(ordered[max(end - k, 0)]))
    places = np.flatnonzero((found >= least) & (found <= highest))
    return places[np.argsort(-found[places], kind="stable")[:k]]


def _packed(is_anchor: bool, shards: list[int], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: int = 0, planes: int = 0,
            wanted: np.ndarray | None = None) -> pa.RecordBatch:
    n = len(shards)
    values = [x.tobytes() for x in (ids, labels, vectors, np.zeros(0) if wanted is None else wanted)]
    ids_, labels_, vectors_, wanted_ = [pa.array([v] * n, pa.binary()) for v in values]
    return pa.RecordBatch.from_arrays(
        [pa.array(shards, pa.int32()), pa.array([is_anchor] * n, pa.bool_()), ids_, labels_, vectors_,
         pa.array([low] * n, pa.int64()), pa.array([planes] * n, pa.int32()), wanted_],
        names=["shard", "is_anchor", "ids", "labels", "vectors", "low", "planes", "wanted"])


def _pack_candidates(batches: Iterator[pa.RecordBatch], shards: int, scale: int, width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of candidates as bit planes, dealt to shards by id."""
    for batch in batches:
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors, shard = whole_numbers(batch.column(2).to_pylist(), scale, width), (ids % shards).astype(np.int32)
        for s in np.unique(shard).tolist():
            here = shard == s
            planes, low = bit_planes(vectors[here])
            yield _packed(False, [s], ids[here], labels[here], planes, low, len(planes))


def _pack_anchors(batches: Iterator[pa.RecordBatch], shards: int, scale: int, width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of anchors with the scores of their positives, one copy for each shard."""
    for batch in batches:
        for start in range(0, batch.num_rows, ANCHOR_BLOCK):
            part = batch.slice(start, ANCHOR_BLOCK)
            wanted = part.column(3).to_pylist()
            filled = np.full((len(wanted), max(map(len, wanted)) + 1), NEVER)
            for row, positives in zip(filled, wanted, strict=True):
                row[:len(positives)] = positives
            for s in range(shards):
                yield _packed(True, [s], part.column(0).to_numpy(), part.column(1).to_numpy(),
                              whole_numbers(part.column(2).to_pylist(), scale, width), wanted=filled)


def _scan(batches: Iterator[pa.RecordBatch], width: int, choose: Callable) -> Iterator[pa.RecordBatch]:
    """Let every block of anchors choose among the candidates of its shard, which come before the anchors."""
    shard, blocks, order = None, [], None
    for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        if row["shard"] != shard:
            shard, blocks, order = row["shard"], [], None
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        if not row["is_anchor"]:
            blocks.append((ids, labels, np.frombuffer(row["vectors"], np.uint8).reshape(row["planes"], -1, len(ids)), row["low"]))
            continue
        if not blocks:
            continue
        if order is None:
            all_ids = np.concatenate([b[0] for b in blocks])
            order = np.argsort(all_ids, kind="stable")
            all_ids, all_labels = all_ids[order], np.concatenate([b[1] for b in blocks])[order]
        anchors, wanted = np.frombuffer(row["vectors"], np.int64).reshape(-1, width), np.frombuffer(row["wanted"], np.int64).reshape(len(ids), -1)
        chosen = []
        for start in range(0, len(ids), ANCHORS_AT_A_TIME):
            some = slice(start, start + ANCHORS_AT_A_TIME)
            found = np.concatenate([scores(planes, low, anchors[some]) for _, _, planes, low in blocks], axis=1)[:, order]
            for anchor, label, positives, of_anchor in zip(ids[some].tolist(), labels[some].tolist(), wanted[some], found, strict=True):
                for positive, places in choose(anchor, label, positives[positives != NEVER].tolist(), of_anchor, all_ids, all_labels):
                    chosen.append((np.full(len(places), anchor), np.full(len(places), positive), all_ids[places], of_anchor[places]))
        if chosen:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*chosen, strict=True)], names=["anchor_id", "positive_score", "vec_id", "score"])


def _positives(anchor: int, label: int, _: list, found: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """The best ``k`` rows of the anchor's label."""
    same = np.flatnonzero((labels == label) & (ids != anchor))
    yield 0, same[best_within(found[same], np.sort(found[same]), NEVER, -NEVER - 1, k)]


def _negatives(anchor: int, label: int, positives: list, found: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, low: int, high: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each score of a positive, the best ``k`` rows of other labels from ``low`` to ``high`` percent of it."""
    other = np.flatnonzero((labels != label) & (ids != anchor))
    others = found[other]
    ordered = np.sort(others)
    for positive in positives:
        yield positive, other[best_within(others, ordered, -(-low * positive // 100), high * positive // 100, k)]


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, low: int = 30, high: int = 90, scale: int = 256,
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """Negatives that are hard but not too close, for each row that ``is_anchor`` marks and each of its positives.

    Positives are the ``positives`` best other rows of the anchor's label,
    negatives the ``k`` best rows of other labels whose score lies between
    ``low`` and ``high`` percent of the positive's. The score is the inner
    product of ``floor(scale * x)`` over all components. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores; ties go
    to the smaller ``vec_id``.

    Rows with a null id, label or vector and those with null or non-finite
    components take no part; shorter vectors are filled up with zeros.
    Repeated ids are rows of their own, but none is paired with its own id,
    and only the smallest of them is an anchor. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    shards = max(1, -(-n // SHARD_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // LEAST_SHARD_ROWS)))
    pack = {"shards": shards, "scale": scale, "width": width}
    candidates = written(rows.select("vec_id", "label", "vector").mapInArrow(partial(_pack_candidates, **pack), SCHEMA), "bit-planes")
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.label", "own.vector")

    def scan(asking: DataFrame, choose: Callable) -> DataFrame:
        dealt = candidates.union(asking.mapInArrow(partial(_pack_anchors, **pack), SCHEMA)).repartition(shards, "shard")
        return dealt.sortWithinPartitions("shard", "is_anchor").mapInArrow(
            partial(_scan, width=width, choose=choose), "anchor_id long, positive_score long, vec_id long, score long")

    closest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    none = F.array().cast("array<long>")
    paired = written(
        scan(anchors.withColumn("wanted", none), partial(_positives, k=positives)).withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= positives).select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = paired.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    hardest = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    found = scan(anchors.join(wanted, "vec_id").select("vec_id", "label", "vector", "wanted"), partial(_negatives, k=k, low=low, high=high))
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= k)
    return ranked.join(paired, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
