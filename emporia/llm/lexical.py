"""Ranked lexical search with an index that is stratified by document length.

The score of a term in a document depends on how often it occurs there and on
the document's normaliser, a whole number that grows with its length. Documents
of equal normaliser form a stratum. Within it each term lists its documents by
frequency, so the term's share of a score (its impact) is computed once per
frequency. The largest impacts of a stratum bound every score in it: strata are
visited from the highest bound on, until none can reach the best ``k``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from emporia.llm.storage import written

#: Bytes of terms keep their place, with A-Z in lower case; all other ASCII separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))
#: Items that are searched together. Their terms are what the driver and each task hold of them.
ITEMS_AT_A_TIME = 5_000
#: Documents in a part of the index, and in the sample that gives first bounds.
PART_ROWS, SAMPLE_ROWS = 20_000, 2_000
#: Normaliser of a document of average length, and the part of it that grows with length.
NORMAL, BY_LENGTH = 100, 25


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, in order; none for null."""
    return (text or "").encode().translate(TERM_BYTES).split()


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term adds to a score per unit of weight; rises with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1_000 * tf + 12 * m)


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Per document its length, and the numbers and frequencies of the terms that queries use."""
    number_of = vocabulary.value
    for batch in batches:
        lengths, numbers, frequencies = [], [], []
        for text in batch.column(1).to_pylist():
            found = terms(text)
            counts = Counter(filter(number_of.__contains__, found))
            lengths.append(len(found))
            numbers.append(np.fromiter(map(number_of.__getitem__, counts), np.int32, len(counts)).tobytes())
            frequencies.append(np.fromiter(counts.values(), np.int32, len(counts)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.binary()), pa.array(frequencies, pa.binary())],
            names=["doc_id", "n", "terms", "frequencies"])


def _document_frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "df"])


class Stratum:
    """Documents of one normaliser, with postings per term in order of frequency."""

    def __init__(self, m: int, ids: np.ndarray, document: np.ndarray, term: np.ndarray, tf: np.ndarray, size: int) -> None:
        order = np.lexsort((-tf, term))
        self.ids, self.document = ids, document[order]
        term, tf = term[order], tf[order]
        self.ends = np.cumsum(np.bincount(term, minlength=size))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        distinct, place = np.unique(tf, return_inverse=True)
        self.impacts = impact(distinct, m)[place]
        # The first posting of a term has its highest frequency.
        self.highest = np.zeros(size, np.int64)
        held = self.ends > self.starts
        self.highest[held] = self.impacts[self.starts[held]]

    def scores(self, item: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every document for the distinct terms of an item; whole numbers below 2^53 add up exactly."""
        spans = [slice(a, b) for a, b in zip(self.starts[item].tolist(), self.ends[item].tolist(), strict=True)]
        shares = [self.impacts[s] * w for s, w in zip(spans, weights.tolist(), strict=True)]
        return np.bincount(np.concatenate([self.document[s] for s in spans]), np.concatenate(shares), len(self.ids))


def _strata(batches: Iterator[pa.RecordBatch], size: int) -> list[Stratum]:
    """The strata of a part of the index."""
    columns = [np.concatenate(c) for c in zip(*[(
        b.column(0).to_numpy(), b.column(1).to_numpy(),
        np.array([len(x) // 4 for x in b.column(2).to_pylist()], np.int64),
        np.frombuffer(b"".join(b.column(2).to_pylist()), np.int32), np.frombuffer(b"".join(b.column(3).to_pylist()), np.int32),
    ) for b in batches if b.num_rows], strict=True)]
    if not columns:
        return []
    ids, m, held, term, tf = columns
    document = np.repeat(np.arange(len(ids)), held)
    order = np.argsort(m[document], kind="stable")
    values, starts = np.unique(m[document][order], return_index=True)
    strata = []
    for value, postings in zip(values.tolist(), np.split(order, starts[1:]), strict=True):
        members, place = np.unique(document[postings], return_inverse=True)
        strata.append(Stratum(value, ids[members], place, term[postings], tf[postings].astype(np.int64), size))
    return strata


def _search(batches: Iterator[pa.RecordBatch], queries, size: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a part of the index for every item, less those below the item's first bound."""
    items, weights, bounds = queries.value
    strata = _strata(batches, size)
    highest = np.array([s.highest for s in strata]).reshape(-1, size)
    for number, ((item, repeats), bound) in enumerate(zip(items, bounds, strict=True)):
        weight = weights[item] * repeats
        reach = highest[:, item] @ weight
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in np.argsort(-reach, kind="stable"):
            if reach[at] < bound:
                break
            found = strata[at].scores(item, weight)
            good = np.flatnonzero(found >= bound)
            ids, scores = np.concatenate([ids, strata[at].ids[good]]), np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                bound = max(bound, scores[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores.astype(np.int64))], names=["item", "doc_id", "score"])


def _rank_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``item`` (its place in ``queries``), ``doc_id`` and ``score`` of the best documents of every part of the index."""
    spark = docs.sparkSession
    counted = [Counter(terms(text)) for text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted({t for c in counted for t in c}))}
    size = max(len(vocabulary), 1)
    documents = written(docs.mapInArrow(
        partial(_count_terms, vocabulary=spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, terms binary, frequencies binary").where("n > 0"), "terms")
    n_documents, n_terms = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequencies = np.zeros(size)
    for term, df in documents.select("terms").mapInArrow(partial(_document_frequencies, size=size), "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        frequencies[term] = df
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequencies + 1))).astype(np.int64)
    items = [(np.array([vocabulary[t] for t in c], np.int64), np.array([*c.values()], np.int64)) for c in counted]

    normaliser = F.expr(f"{NORMAL - BY_LENGTH} + ({BY_LENGTH} * cast(n as decimal(20, 0)) * {n_documents}) div {n_terms}")
    index = documents.where("doc_id is not null").select("doc_id", normaliser.cast("long").alias("m"), "terms", "frequencies")

    def search(part: DataFrame, bounds: list) -> DataFrame:
        shared = spark.sparkContext.broadcast((items, weights, bounds))
        return part.mapInArrow(partial(_search, queries=shared, size=size, k=k), "item long, doc_id long, score long")

    # The k-th best score within a sample is one that the k-th best of all documents reaches.
    first = search(index.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS).coalesce(1), [1] * len(items))
    reached = first.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
    bounds = {r["item"]: r["score"] for r in reached.collect()}
    parts = max(-(-n_documents // PART_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_documents // SAMPLE_ROWS)), 1)
    return search(index.repartitionByRange(parts, "m", "doc_id"), [bounds.get(i, 1) for i in range(len(items))])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``items`` (``item_id``, ``text``) the ``k`` best of all ``docs`` (``doc_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0);
    ties go to the smaller id. Rare terms weigh more, and repeated terms of an
    item count each time. Null and empty texts have no terms, so such items
    and documents have no rows. Documents without an id count in the
    statistics but are not returned. Equal rows of ``items`` count once; of
    different texts under one ``item_id`` each document keeps its best score.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-wanted.count() // ITEMS_AT_A_TIME)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
        best = _rank_block(docs.select("doc_id", "text"), [r["text"] for r in rows], k)
        found = found.union(best.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    found = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
