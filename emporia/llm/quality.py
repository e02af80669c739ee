"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a score, so that the probability
of preferring one of two documents is the logistic function of the difference
of their scores. It is trained on pairs of a good and a poor document, by
logistic loss on the differences of their features. Scores have no natural
zero; the quantile that matches the share of poor documents separates the two
kinds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.batches import append_columns
from emporia.llm.labelled import logistic_sums, newton, with_labels
from emporia.llm.storage import written
from emporia.operators.quantiles import exact_quantiles

LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: Kinds of characters whose share of a text is a feature.
KINDS = (bytes(range(65, 91)), b"0123456789", b"#*$%&@^~", b"|", b"!?", b".,;:", b"<>{}[]()=\\/_+", b"\n")
FEATURES = len(KINDS) + 9
#: Good documents that each poor one is compared with.
RIVALS = 20
#: Labelled documents, on average, among which a task looks for rivals.
GROUP = 20_000


def features(text: str | None) -> list[float]:
    """Shares of character kinds, word lengths, and how much words and lines repeat; zeros for a text without words."""
    content = (text or "").encode()
    words = content.split()
    if not words:
        return [0.0] * FEATURES
    n = len(words)
    counts = [len(content) - len(content.translate(None, kind)) for kind in KINDS]
    letters = len(content) - len(content.translate(None, LETTERS))
    lines = [x for x in content.split(b"\n") if x]
    size = sum(map(len, words))
    shares = [np.sqrt(c / size) for c in counts]
    follows = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *shares,
        letters / size,
        min(size / n, 40.0) / 10,
        min(max(map(len, words)), 100) / 100,
        len({*words}) / n,
        len({*words}) / n**0.8,
        follows / n,
        1 - len({*lines}) / max(len(lines), 1),
        np.log(n + 1) / 5,
        1.0,
    ]


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float


def _expand(x: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, clipped, with their squares."""
    z = np.clip((x - center) / scale, -6, 6)
    return np.hstack([z, z * z / 6])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Train on all labelled documents: each poor one is paired with ``RIVALS`` good ones of its group.

    Tasks add up the loss of their groups' pairs, and the driver gets only the
    totals. Without labelled documents of both kinds there are no pairs, and
    all documents get the same score.
    """
    shown = written(with_labels(with_features(docs.select("doc_id", "text"), ("text",)), labels, label), "quality_features")
    columns = [F.col("features")[i] for i in range(FEATURES)]
    n, good, *stats = shown.agg(F.count(F.lit(1)), F.sum("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not n or good in (0, n):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(2 * FEATURES), 0.0)
    center, scale = np.array(stats[:FEATURES]), np.array(stats[FEATURES:]) + 1e-3
    groups = shown.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n // GROUP))).alias("part"))

    def pair_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = groups.applyInPandas(lambda group: _pair_sums(group, center, scale, weights), "place int, value double")
        total = np.zeros(len(weights) * (len(weights) + 1))
        for place, value in sums.groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        return total[:len(weights)], total[len(weights):].reshape(len(weights), -1)

    weights = newton(pair_sums, np.full(2 * FEATURES, RIVALS / 10))
    model = QualityModel(center, scale, weights, 0.0)
    above = written(append_columns(shown.select("features"), ["features"], {"above": T.DoubleType()}, lambda: lambda x: [_above(x, model).tolist()], ("features",)), "quality_order")
    model.cut = exact_quantiles(above, ["above"], [1 - good / n])["above"][0]
    return model


def _pair_sums(group: pd.DataFrame, center: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> pd.DataFrame:
    """Gradient and curvature of the loss over the pairs of a group, one number a row; the pairs are the same on every call."""
    group = group.assign(features=group["features"].map(tuple)).sort_values(["doc_id", "features"])
    z = _expand(np.array(group["features"].tolist(), float), center, scale)
    good = group["label"].to_numpy() == 1
    if good.all() or not good.any():
        return pd.DataFrame({"place": [], "value": []})
    poor = np.repeat(np.flatnonzero(~good), RIVALS)
    differences = z[np.random.default_rng(0).choice(np.flatnonzero(good), len(poor))] - z[poor]
    gradient, curvature = logistic_sums(differences, np.ones(len(poor)), weights)
    values = np.concatenate([gradient, curvature.ravel()])
    return pd.DataFrame({"place": np.arange(len(values)), "value": values})


def _above(rows: list, model: QualityModel) -> np.ndarray:
    """How far the documents with these features lie above the model's cut."""
    return _expand(np.array(rows, float).reshape(-1, FEATURES), model.center, model.scale) @ model.weights - model.cut


def with_features(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    return append_columns(docs, ["text"], {"features": T.ArrayType(T.DoubleType())}, lambda: lambda texts: [[features(t) for t in texts]], drop)


def score(docs: DataFrame, model: QualityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, at least 0.5 for documents above the cut; null texts count as empty."""

    def make():
        def scores(texts: list) -> list:
            above = _above([features(t) for t in texts], model)
            return [(1 / (1 + np.exp(-np.clip(above, -30, 30)))).tolist()]

        return scores

    return append_columns(docs, ["text"], {"score": T.DoubleType()}, make, drop)
