"""Toxicity of texts after a noisy-channel decoder has undone disguised spelling.

Insults are often written with digits for letters, with spaces or dots
between letters, or with letters repeated. Each such spelling is a lattice: a
character may stand for several letters or for none, and a space between
single letters may end a word or not. The most likely path
under a character language model of the corpus is the restored word. Weights
of words and word beginnings, learned from labelled documents, then score the
restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.batches import append_columns, releasing
from emporia.llm.labelled import fit_logistic, sample_labelled
from emporia.llm.storage import written

#: Score from which a text counts as toxic.
TOXIC_FROM = 0.3
#: Letters that a character may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
#: Characters that may stand between letters without a meaning.
FILLERS = frozenset("-_.*~'`^·")
OUTER = ".,;:!?*#%&|\"'()[]{}<>$-_+=~"
#: Outer characters that stand for no letter, and those that often end a sentence or a quotation.
SILENT = "".join(c for c in OUTER if c not in LOOKS_LIKE)
ENDINGS = SILENT + "!"
#: A word may be disguised if it holds anything but letters, or a letter twice in a row.
DISGUISED = re.compile(r"[\W\d_]|(\w)\1")
REPEATED, REPEATS = re.compile(r"(.)\1"), re.compile(r"(.)\1+")
NO_LETTER = re.compile(r"[^a-z]")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
#: 0 stands for everything that is no letter from a to z.
ALPHABET = 27
CLASSES = bytes(c - 96 if 97 <= c <= 122 else 0 for c in range(256))
REMEMBERED_WORDS = 200_000
PREFIXES = (4, 5, 6)
#: A beginning is shorter in outline where letters repeat or are none.
BEGINNINGS = [slice(n) for n in range(max(PREFIXES) + 1)]
#: Cost of reading a repeated letter once, of reading a character as another letter, and of ending a word between single letters.
DROP_REPEAT, REPLACE, BREAK = 1.0, 0.5, 1.5


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three characters follow each other in all texts, as an array of 27 x 27 x 27."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ALPHABET**3, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                c = np.frombuffer(b"\0" + (value or "").lower().encode().translate(CLASSES) + b"\0", np.uint8).astype(np.int32)
                counts += np.bincount((c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:], minlength=ALPHABET**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["gram", "n"])

    grams = docs.select(text).mapInArrow(releasing(run), "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(ALPHABET**3)
    for gram, n in grams.collect():  # at most 27^3 rows
        counts[gram] = n
    return counts.reshape(ALPHABET, ALPHABET, ALPHABET)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a character after two others, smoothed by shorter contexts."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + ALPHABET)
    pairs = counts.sum(0)
    double = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    return -np.log((counts + 5 * double) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, costs: list, drop_repeats: bool = True) -> str:
    """The most likely reading of a disguised word (lower case) under the character costs.

    Viterbi search over the last two letters. Characters that stand for no
    letter add nothing. A space is read as the end of a word or as nothing.
    """
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in word:
        readings = [(ord(c) - 96, 0.0)] if "a" <= c <= "z" else [(ord(x) - 96, REPLACE) for x in LOOKS_LIKE.get(c, "")]
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (before, last), (cost, path) in states.items():
            moves = [((last, x), cost + extra + costs[before][last][x], (x, path)) for x, extra in readings]
            if not readings or c in FILLERS:
                moves.append(((before, last), cost, path))
            if c == " " and last:
                moves.append(((last, 0), cost + BREAK + costs[before][last][0], (0, path)))
            if drop_repeats and any(x == last for x, _ in readings):
                moves.append(((before, last), cost + DROP_REPEAT, path))
            for state, total, way in moves:
                if state not in following or total < following[state][0]:
                    following[state] = total, way
        states = following
    _, path = min(((cost + costs[b][a][0], path) for (b, a), (cost, path) in states.items()), key=lambda x: x[0])
    letters = []
    while path:
        letters.append(chr(path[0] + 96) if path[0] else " ")
        path = path[1]
    return "".join(reversed(letters))


#: Letters that share a sign are alike, so that a disguised word and all its readings have one outline.
ALIKE = str.maketrans({sign: letters[0] for sign, letters in LOOKS_LIKE.items()} | {"l": "i"})


def outline(word: str) -> str:
    """What a word and each of its readings have in common: letters by likeness, none twice in a row."""
    return REPEATS.sub(r"\1", NO_LETTER.sub("", word.translate(ALIKE)))


@dataclass
class Reader:
    """Reads texts as words, with disguised spellings restored, and remembers the words it has met.

    With ``weights``, only words whose outline fits a weighted term are restored; no other reading can have a weight.
    """

    costs: list
    weights: dict[str, float] | None = None
    readings: dict[str, float] = field(default_factory=dict)
    restored: dict[str, set[str]] = field(default_factory=dict)
    outlines: set[str] = field(default_factory=set)
    beginnings: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        for term in self.weights or ():
            (self.beginnings if term[-1:] == "~" else self.outlines).add(outline(term))

    def may_weigh(self, word: str) -> bool:
        """Whether a word or one of its readings may be or begin like a weighted term."""
        if self.weights is None:
            return True
        found = outline(word)
        return found in self.outlines or not self.beginnings.isdisjoint(map(found.__getitem__, BEGINNINGS))

    def restorations(self, word: str) -> set[str]:
        """What a word may stand for, with its outer characters read as letters or as punctuation."""
        if word not in self.restored:
            if len(self.restored) >= REMEMBERED_WORDS:
                self.restored.clear()
            starts = {word.lstrip(SILENT), word.lstrip(OUTER)}
            spellings = {w for s in starts for w in (s.rstrip(SILENT), s.rstrip(ENDINGS), s.rstrip(OUTER)) if DISGUISED.search(w) and self.may_weigh(w)}
            # A letter or sign that stands twice may be meant twice.
            self.restored[word] = {restore(w, self.costs) for w in spellings} | {restore(w, self.costs, False) for w in spellings if REPEATED.search(w)}
        return self.restored[word]

    def terms(self, word: str) -> set[str]:
        """A lower-case word without outer punctuation, its restored form, and the beginnings of both."""
        forms = {word.strip(OUTER)}
        if DISGUISED.search(word):
            forms |= self.restorations(word)
        return {f for f in forms if f} | {f"{f[:n]}~" for f in forms for n in PREFIXES if len(f) > n}

    def spaced(self, text: str) -> list[str]:
        """Words whose letters stand apart, as the decoder divides them."""
        return [w for m in SPACED.finditer(text) for drop in (True, False) for w in restore(m.group(), self.costs, drop).split()]

    def weigh(self, word: str) -> float:
        """The largest weight of a word's terms; 0 if none has one."""
        core = word.strip(OUTER)
        if core == word.strip(SILENT) and not self.may_weigh(core):
            weight = 0.0
        else:
            weight = max(((self.weights or {}).get(t, 0.0) for t in self.terms(word)), default=0.0)
        if len(self.readings) >= REMEMBERED_WORDS:
            self.readings.clear()
        self.readings[word] = weight
        return weight

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Sum and maximum of the weights of a text's distinct words, their number, and the text's log length."""
        text = (text or "").lower()
        words = text.split()
        distinct = {*words, *self.spaced(text)}
        known = list(map(self.readings.get, distinct))
        weights = [w for w in known if w]
        if None in known:
            weights += [w for x, y in zip(distinct, known, strict=True) if y is None and (w := self.weigh(x))]
        return min(sum(weights), 60.0), max(weights, default=0.0), min(len(weights), 12.0), log(len(words) + 1)


def term_counts(sample: DataFrame, costs: list) -> DataFrame:
    """How many toxic and clean documents of each half of the sample hold a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(costs)
        for batch in batches:
            counts: dict[tuple[int, int], Counter] = {(h, y): Counter() for h in (0, 1) for y in (0, 1)}
            for text, label, half in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                text = (text or "").lower()
                counts[half, label].update({t for w in {*text.split(), *reader.spaced(text)} for t in reader.terms(w)})
            for half in (0, 1):
                terms = [*(counts[half, 0] | counts[half, 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), pa.array([half] * len(terms), pa.int32()),
                     *[pa.array([counts[half, y][t] for t in terms], pa.int64()) for y in (1, 0)]],
                    names=["term", "half", "toxic", "clean"])

    return (sample.select("text", F.col("label").cast("int"), "half").mapInArrow(releasing(run), "term string, half int, toxic long, clean long")
            .groupBy("term", "half").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def term_weights(counts: DataFrame, totals: dict[int, int]) -> dict[str, float]:
    """Log odds of the terms that toxic documents surely use more than clean ones.

    Two standard errors are taken off before a term's odds are judged, so words
    that two toxic documents share by chance are left out. The labelled sample
    bounds the number of terms.
    """
    toxic, clean = F.col("toxic") + 0.1, F.col("clean") + 0.5
    odds = F.log(toxic / (totals.get(1, 0) + 1)) - F.log(clean / (totals.get(0, 0) + 1))
    rows = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 2").withColumn("odds", odds).where(odds - 2 * F.sqrt(1 / toxic + 1 / clean) > 1.0)
    )
    return {r["term"]: r["odds"] for r in rows.collect()}


@dataclass
class ToxicityModel:
    costs: list
    weights: dict[str, float]
    logistic: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents; the character model counts all of ``docs``.

    Each half of the sample is read with term weights from the other half,
    which shows how far to trust such weights; the final ones come from both.
    Without labelled documents of both kinds every score is near the share of
    toxic labels.
    """
    costs = character_costs(character_counts(docs)).tolist()
    sample = written(sample_labelled(docs, labels, label, rows).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), "labelled")
    totals = {(r["half"], r["label"]): r["n"] for r in sample.groupBy("half", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = written(term_counts(sample, costs), "terms")
    shown = []
    for half in (0, 1):
        weights = term_weights(counts.where(F.col("half") != half), {y: totals.get((1 - half, y), 0) for y in (0, 1)})
        # At most `rows` rows of five numbers reach the driver.
        shown += with_features(sample.where(F.col("half") == half), costs, weights, ("text",)).select("label", "features").collect()
    weights = term_weights(counts, {y: totals.get((0, y), 0) + totals.get((1, y), 0) for y in (0, 1)})
    x = np.array([r["features"] for r in shown], float).reshape(-1, 4)
    return ToxicityModel(costs, weights, fit_logistic(x, np.array([r["label"] for r in shown], float)))


def with_features(docs: DataFrame, costs: list, weights: dict[str, float], drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the features of each whole text; the tables sent to tasks are bounded by the labelled sample."""
    model = docs.sparkSession.sparkContext.broadcast((costs, weights))

    def make():
        reader = Reader(*model.value)
        return lambda texts: [[reader.features(t) for t in texts]]

    return append_columns(docs, ["text"], {"features": T.ArrayType(T.DoubleType())}, make, drop)


def score(docs: DataFrame, model: ToxicityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; null and empty texts score as texts without words.

    Columns to ``drop`` are left out.
    """
    scored = with_features(docs, model.costs, model.weights, drop)
    *weights, intercept = model.logistic.tolist()
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(intercept))
    return scored.withColumn("score", 1 / (1 + F.exp(-total))).drop("features")
