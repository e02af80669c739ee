"""Removal of long passages that an earlier document already holds.

As in prefix doubling, a position is named by the bytes that follow it, and
the name for twice as many bytes is made of two names at a growing offset.
Prefix doubling sorts all positions in every step. Here tasks double the names
on their own, and only positions that are still shared are compared:

1. Every window of ``min_bytes`` bytes is filed under the smallest 24-byte
   name in it. Equal windows have equal smallest names, so Spark compares
   those names first, and windows whose name no other document has are done.
2. Neighbouring windows under one name form a segment. Spark compares whole
   segments. Where an earlier document has the same segment, all its windows
   are repeats.
3. The other windows are compared one by one under their full-length names.

In each step a batch of documents sends each name once, with its smallest
document id, and gets back one bit per name. A passage that a third of all
documents share thus costs one entry per batch, not one per document or pair.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.batches import releasing
from emporia.llm.storage import written

U = np.uint64
FILE_BYTES = 24
#: Text whose names are computed at a time.
BLOCK_BYTES = 1 << 18
#: A mixing constant of common 64-bit hash functions.
MIX = U(0xBF58476D1CE4E5B9)
LETTERS = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=U)
FACTORS = np.random.default_rng(8).integers(0, 1 << 63, 64, dtype=U) * U(2) + U(1)
LAST_ID = (1 << 63) - 1
#: Text that is packed together, and packs of a task that can lie in different buckets.
PACK_BYTES, SPREAD = 1 << 22, 4
SEGMENTS_AT_A_TIME = 1 << 13
#: Text whose names one task compares.
SLOT_TEXT_BYTES = 100_000_000
ANSWERS = "array<struct<number int, step int, slot int, bits binary>>"


def mixed(names: np.ndarray) -> np.ndarray:
    """The names with their bits spread evenly, for comparing by size and dealing out."""
    names = names ^ (names >> U(31))
    names *= MIX
    names ^= names >> U(29)
    return names


def pair_names(first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit name for each pair of names; every level has a factor of its own."""
    return first * FACTORS[level] + second


def names_of(content: np.ndarray, length: int) -> np.ndarray:
    """Names of all substrings of ``length`` bytes, by doubling."""
    names, size, level = LETTERS[content], 1, 0
    while size < length:
        offset = min(size, length - size)
        names, size, level = pair_names(names[:len(names) - offset], names[offset:], level), size + offset, level + 1
    return mixed(names)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        offset = min(size, width - size)
        values, size = np.minimum(values[:len(values) - offset], values[offset:]), size + offset
    return values


def sorted_groups(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, the smallest document id that has each, and where each given name stands among them."""
    if not len(names):
        return names, ids, np.zeros(0, np.int64)
    order = np.argsort(names)
    names = names[order]
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    where = np.empty(len(names), np.int64)
    where[order] = np.cumsum(fresh) - 1
    return names[fresh], np.minimum.reduceat(ids[order], np.flatnonzero(fresh)), where


class Batch:
    """The windows of a batch of documents, taken through the three steps with the answers known so far."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, min_bytes: int, slots: int) -> None:
        self.min_bytes, self.slots = min_bytes, slots
        self.content = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.ids = ids
        #: Of each segment: document, first window (as a position in the content), number of windows, smallest name.
        parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, U),)]
        first = 0
        while first < len(texts):
            start = int(self.ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, start + BLOCK_BYTES, "right")))
            if self.ends[last - 1] - start >= min_bytes:
                parts.append(self._segments(first, last, start))
            first = last
        self.doc, self.start, self.windows, self.file = (np.concatenate(x) for x in zip(*parts, strict=True))

    def _segments(self, first: int, last: int, start: int) -> tuple[np.ndarray, ...]:
        """Segments of the documents from ``first`` to before ``last``, whose text begins at ``start``."""
        content, ends = self.content[start:self.ends[last - 1]], self.ends[first:last] - start
        files = sliding_minimum(names_of(content, FILE_BYTES), self.min_bytes - FILE_BYTES + 1)
        fresh = np.ones(len(files), bool)
        fresh[1:] = files[1:] != files[:-1]
        # Windows that begin near the end of a document reach into the next one; they get segments of their own.
        breaks = np.concatenate([ends, ends - self.min_bytes + 1])
        fresh[breaks[(breaks >= 0) & (breaks < len(files))]] = True
        at = np.flatnonzero(fresh)
        windows = np.diff(np.append(at, len(files)))
        doc = np.searchsorted(ends, at, "right")
        inside = at + self.min_bytes <= ends[doc]
        at, windows, doc = at[inside], windows[inside], doc[inside]
        # The first and last window must cover a segment, so long ones are cut.
        parts = -(-windows // self.min_bytes)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at, doc = np.repeat(at, parts) + place * self.min_bytes, np.repeat(doc, parts)
        windows = np.minimum(np.repeat(windows, parts) - place * self.min_bytes, self.min_bytes)
        return doc + first, at + start, windows, files[at]

    def segment_names(self, chosen: np.ndarray) -> np.ndarray:
        """Names of the chosen segments: of their first and last window, and of their length."""
        if not len(chosen):
            return np.zeros(0, U)
        starts, ends = self.start[chosen], self.start[chosen] + self.windows[chosen] - 1
        names = np.empty(len(chosen), U)
        blocks = np.flatnonzero(np.append(True, np.diff(starts // BLOCK_BYTES) > 0))
        for a, b in zip(blocks.tolist(), [*blocks[1:].tolist(), len(chosen)], strict=True):
            low, high = int(starts[a]), int(ends[b - 1]) + self.min_bytes
            windows = names_of(self.content[low:high], self.min_bytes)
            names[a:b] = pair_names(windows[starts[a:b] - low], windows[ends[a:b] - low], -1)
        return mixed(pair_names(names, self.windows[chosen].astype(U), -2))

    def window_positions(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and document of every window of the chosen segments."""
        windows = self.windows[chosen]
        place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        return np.repeat(self.start[chosen], windows) + place, np.repeat(self.doc[chosen], windows)

    def window_names(self, chosen: np.ndarray) -> np.ndarray:
        """Full-length names of the windows of the chosen segments."""
        starts, windows = self.start[chosen], self.windows[chosen]
        names = [np.zeros(0, U)]
        for a in range(0, len(starts), SEGMENTS_AT_A_TIME):
            start, count = starts[a:a + SEGMENTS_AT_A_TIME], windows[a:a + SEGMENTS_AT_A_TIME]
            sizes = count + self.min_bytes - 1
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            inside = place < np.repeat(count, sizes)
            content = self.content[np.repeat(start, sizes) + place]
            names.append(names_of(content, self.min_bytes)[inside[:len(content) - self.min_bytes + 1]])
        return np.concatenate(names)

    def advance(self, answers: dict[int, dict[int, bytes]]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray] | np.ndarray:
        """The next question, as step, slots, names and ids; after three answers the removed bytes."""
        names, ids, where = sorted_groups(self.file & U(0xFFFFFFFF) | (self.file >> U(32)) % U(self.slots) << U(32), self.ids[self.doc])
        order = np.arange(len(names))
        if 1 not in answers:
            return 1, (names >> U(32)).astype(np.int64), names, ids
        shared = self._answer(answers[1], (names >> U(32)).astype(np.int64), order)
        shared[where[self.ids[self.doc] > ids[where]]] = True
        alive = np.flatnonzero(shared[where])

        names, ids, where = sorted_groups(self.segment_names(alive), self.ids[self.doc[alive]])
        slots, order = self._deal(names, ids)
        if 2 not in answers:
            return 2, slots, names[order], ids[order]
        repeated = self._answer(answers[2], slots, order)[where] | (self.ids[self.doc[alive]] > ids[where])
        open_, closed = np.zeros(len(self.doc), bool), np.zeros(len(self.doc), bool)
        open_[alive[~repeated]] = closed[alive[repeated]] = True

        at, doc = self.window_positions(open_)
        names, ids, where = sorted_groups(self.window_names(open_), self.ids[doc])
        slots, order = self._deal(names, ids)
        if 3 not in answers:
            return 3, slots, names[order], ids[order]
        found = at[self._answer(answers[3], slots, order)[where] | (self.ids[doc] > ids[where])]
        change = np.zeros(len(self.content) + 1, np.int32)
        np.add.at(change, self.start[closed], 1)
        np.add.at(change, (self.start + self.windows)[closed] + self.min_bytes - 1, -1)
        np.add.at(change, found, 1)
        np.add.at(change, found + self.min_bytes, -1)
        return np.cumsum(change[:-1]) > 0

    def _deal(self, names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots in ascending order, and the order of names that puts them so, by id within a slot."""
        slots = (names % U(self.slots)).astype(np.int64)
        order = np.lexsort((ids, slots))
        return slots[order], order

    def _answer(self, bits: dict[int, bytes], slots: np.ndarray, order: np.ndarray) -> np.ndarray:
        """One truth value per name, from the bits that each slot returned."""
        values = np.zeros(len(order), bool)
        found, starts = np.unique(slots, return_index=True)
        ends = np.append(starts[1:], len(slots))[:len(found)]
        for slot, a, b in zip(found.tolist(), starts.tolist(), ends.tolist(), strict=True):
            values[order[a:b]] = np.unpackbits(np.frombuffer(bits[slot], np.uint8), count=b - a).astype(bool)
        return values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed packs, each with its number in the task and one for its bucket."""
    task, number = TaskContext.get().partitionId(), 0
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("__text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            before = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PACK_BYTES, "right")))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(first, last - first))
            yield pa.RecordBatch.from_arrays(
                [pa.array([task * SPREAD + number % SPREAD], pa.int32()), pa.array([number], pa.int32()), pa.array([int(ends[last - 1]) - before]),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["part", "number", "bytes", "rows"])
            first, number = last, number + 1


def _opened(batches: Iterator[pa.RecordBatch], min_bytes: int, slots: int) -> Iterator[tuple]:
    """Each packed batch with its documents, its windows and the answers that it has got."""
    for packed in batches:
        for row in (r for i in range(packed.num_rows) for r in packed.slice(i, 1).to_pylist()):
            docs = pa.ipc.open_stream(row["rows"]).read_next_batch()
            order = pc.array_sort_indices(docs.column("__id"))
            docs = docs.take(order)
            texts = [t or b"" for t in docs.column("__text").cast(pa.binary()).to_pylist()]
            answers: dict[int, dict[int, bytes]] = {a["step"]: {} for a in row["answers"] or []}
            for a in row["answers"] or []:
                answers[a["step"]][a["slot"]] = a["bits"]
            batch = Batch(texts, docs.column("__id").to_numpy(), min_bytes, slots)
            yield row, docs, batch, batch.advance({s: answers.get(s, {}) for s in range(1, row["step"] + 1)})


def _ask(batches: Iterator[pa.RecordBatch], min_bytes: int, slots: int) -> Iterator[pa.RecordBatch]:
    for row, _, _, (step, dealt, names, ids) in _opened(batches, min_bytes, slots):
        found, starts = np.unique(dealt, return_index=True)
        cuts = [*zip(starts.tolist(), [*starts[1:].tolist(), len(dealt)], strict=True)] if len(found) else []
        if cuts:
            yield pa.RecordBatch.from_arrays([
                pa.array(found.astype(np.int32)), pa.array([row["part"]] * len(cuts), pa.int32()), pa.array([row["number"]] * len(cuts), pa.int32()),
                # Names of the first step only sort out what is unique, so half of their bits are enough.
                pa.array([(names[a:b].astype(np.uint32) if step == 1 else names[a:b]).tobytes() for a, b in cuts], pa.binary()),
                pa.array([b"" if step == 1 else ids[a:b].tobytes() for a, b in cuts], pa.binary()),
            ], names=["slot", "part", "number", "names", "ids"])


def _reply(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """For each name a bit: another batch has it (step 1), or has it in a document with a smaller id."""
    asked = [r for b in batches for r in b.to_pylist()]
    if not asked:
        return
    names = [np.frombuffer(r["names"], np.uint32 if step == 1 else U) for r in asked]
    sizes = [len(n) for n in names]
    if step == 1:
        values = np.concatenate([n.astype(U) | U(r["slot"]) << U(32) for n, r in zip(names, asked, strict=True)])
        order = np.argsort(values)
        values = values[order]
        same = values[1:] == values[:-1]
        bits = np.zeros(len(values), bool)
        bits[order[1:]] = same
        bits[order[:-1]] |= same
    else:
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in asked])
        _, least, where = sorted_groups(np.concatenate(names), ids)
        bits = least[where] < ids
    ends = np.cumsum(sizes).tolist()
    yield pa.RecordBatch.from_arrays([
        pa.array([r["part"] for r in asked], pa.int32()), pa.array([r["number"] for r in asked], pa.int32()),
        pa.array([step] * len(asked), pa.int32()), pa.array([r["slot"] for r in asked], pa.int32()),
        pa.array([np.packbits(bits[b - n:b]).tobytes() for b, n in zip(ends, sizes, strict=True)], pa.binary()),
    ], names=["part", "number", "step", "slot", "bits"])


def remove_repeats(docs: DataFrame, min_bytes: int = 50, text: str = "text", table: str | None = None) -> DataFrame:
    """``docs`` without the bytes of passages that an earlier document holds.

    A byte goes if it lies in any string of ``min_bytes`` bytes that also
    starts in a document with a smaller ``doc_id``; strings are judged on the
    texts as given. Column ``text`` keeps the whole characters of what is
    left, and ``kept`` all of its bytes. ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes) come last. Null texts count as empty
    and come back empty; null ids count as larger than all others, and
    documents with equal ids do not remove each other's text.

    The packed documents are a bucketed table, so the four passes over them
    shuffle names and bits, never texts. The result reads this ``table``, so
    drop it only when the result has been used.
    """
    if min_bytes < FILE_BYTES:
        raise ValueError(f"min_bytes must be at least {FILE_BYTES}")
    spark = docs.sparkSession
    added = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    others = [c for c in docs.columns if c not in added]
    source = docs.select(*others, F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("__id"), F.col(text).cast("binary").alias("__text"))
    source = source.drop(text)
    table = table or f"packed_{uuid.uuid4().hex}"
    source.mapInArrow(releasing(_pack), "part int, number int, bytes long, rows binary").write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "part").format("parquet").saveAsTable(table)
    packed = spark.table(table)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (packed.agg(F.sum("bytes")).first()[0] or 0) // SLOT_TEXT_BYTES)
    slots = 4 * partitions
    answers: DataFrame | None = None

    def with_answers(step: int) -> DataFrame:
        if answers is None:
            return packed.select("*", F.lit(None).cast(ANSWERS).alias("answers"), F.lit(step).alias("step"))
        by_part = answers.groupBy("part").agg(F.collect_list(F.struct("number", "step", "slot", "bits")).alias("all"))
        own = F.filter("all", lambda a: a["number"] == F.col("number"))
        return packed.join(by_part.hint("shuffle_hash"), "part", "left").select(*packed.columns, own.cast(ANSWERS).alias("answers"), F.lit(step).alias("step"))

    for step in (1, 2, 3):
        asked = with_answers(step - 1).mapInArrow(releasing(partial(_ask, min_bytes=min_bytes, slots=slots)), "slot int, part int, number int, names binary, ids binary")
        replies = written(asked.repartition(partitions, "slot").mapInArrow(releasing(partial(_reply, step=step)), "part int, number int, step int, slot int, bits binary"), "repeats")
        answers = replies if answers is None else answers.union(replies)

    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.select(*others).schema.fields]
                          + [T.StructField(n, t) for n, t in added.items()])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, batch, removed in _opened(batches, min_bytes, slots):
            ends = batch.ends
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(removed)])
            opens = removed.copy()
            opens[1:] &= ~removed[:-1]
            opens[starts[starts < len(removed)]] = removed[starts[starts < len(removed)]]
            spans = np.concatenate([[0], np.cumsum(opens)])
            n_removed = sums[ends] - sums[starts]
            left = [batch.content[a:b][~removed[a:b]].tobytes() if n else batch.content[a:b].tobytes()
                    for a, b, n in zip(starts.tolist(), ends.tolist(), n_removed.tolist(), strict=True)]
            results = {"kept": pa.array(left, pa.binary()), "n_bytes": pa.array(ends - starts), "n_removed": pa.array(n_removed.astype(np.int64)),
                       "n_spans": pa.array((spans[ends] - spans[starts]).astype(np.int64)),
                       text: pa.array([x.decode(errors="ignore") for x in left], pa.string())}
            yield pa.RecordBatch.from_arrays([results[c] if c in results else rows.column(c) for c in schema.names], names=schema.names)

    return with_answers(3).mapInArrow(releasing(finish), schema)


def kept_digests(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text"), min_bytes).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
