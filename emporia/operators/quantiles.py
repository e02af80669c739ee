"""Exact quantiles of large columns, without holding their values in one task.

The value at a given rank is found by narrowing a range around it. A sketch of
the values in the range names two that should lie just below and above the
rank; exact counts then show between which of them the rank is. Both steps
combine within each partition first. Once few values are left they are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that are sorted in one task at most, and the precision of the sketches.
FEW_VALUES, ACCURACY = 200_000, 10_000


@dataclass
class Range:
    """Ranks of a column that lie between two values, both left out; None is no bound."""

    column: str
    ranks: list[int]
    low: float | None
    high: float | None
    before: int  # values up to the lower bound
    size: int  # values between the bounds

    def values(self) -> Column:
        x = F.col(self.column).cast("double")
        within = F.lit(True)
        if self.low is not None:
            within = within & (x > self.low)
        if self.high is not None:
            within = within & (x < self.high)
        return F.when(within, x)


def _sort_few(df: DataFrame, ranges: list[Range]) -> dict[tuple[str, int], float]:
    lists = [F.sort_array(F.collect_list(r.values())) for r in ranges]
    row = df.agg(*[F.array(*[values[rank - r.before] for rank in r.ranks]) for r, values in zip(ranges, lists, strict=True)]).first()
    return {(r.column, rank): v for r, found in zip(ranges, row, strict=True) for rank, v in zip(r.ranks, found, strict=True)}


def _narrow(df: DataFrame, ranges: list[Range], found: dict[tuple[str, int], float]) -> list[Range]:
    """Split each range at values close to its ranks; ranks that fall on such a value are ``found``."""
    around = []
    for r in ranges:
        shares = {(rank - r.before) / r.size + side * 2 / ACCURACY for rank in r.ranks for side in (-1, 1)}
        around.append(F.percentile_approx(r.values(), sorted(min(max(s, 0.0), 1.0) for s in shares), ACCURACY))
    splits = [sorted(set(values)) for values in df.agg(*around).first()]
    counts = df.agg(*[
        F.array(*[F.count_if(c) for v in values for c in (F.col(r.column).cast("double") < v, F.col(r.column).cast("double") <= v)])
        for r, values in zip(ranges, splits, strict=True)]).first()
    narrower = []
    for r, values, n in zip(ranges, splits, counts, strict=True):
        low, before = r.low, r.before
        for value, below, to in [*zip(values, n[::2], n[1::2], strict=True), (r.high, r.before + r.size, 0)]:
            ranks = [rank for rank in r.ranks if before <= rank < below]
            if ranks:
                narrower.append(Range(r.column, ranks, low, value, before, below - before))
            found.update({(r.column, rank): value for rank in r.ranks if below <= rank < to})
            low, before = value, to
    return narrower


def values_at_ranks(df: DataFrame, ranks: dict[str, Sequence[int]], sizes: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of each column in ascending order; ``sizes`` counts the columns' non-null values."""
    found: dict[tuple[str, int], float] = {}
    open_ = [Range(c, sorted(set(r)), None, None, 0, sizes[c]) for c, r in ranks.items() if r]
    while open_:
        few = [r for r in open_ if r.size <= FEW_VALUES]
        if few:
            found.update(_sort_few(df, few))
        many = [r for r in open_ if r.size > FEW_VALUES]
        open_ = _narrow(df, many, found) if many else []
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float], interpolation: str = "linear") -> dict[str, list[float | None]]:
    """Quantiles of each column's non-null values as DOUBLE; null for a column without values.

    With ``linear`` a quantile lies between the two ranks nearest to
    ``q * (count - 1)``; with ``nearest`` it is the first value whose share of
    smaller or equal values reaches ``q``.
    """
    if interpolation not in ("linear", "nearest"):
        raise ValueError(f"unknown interpolation {interpolation!r}")
    if not columns:
        return {}
    sizes = dict(zip(columns, df.agg(*[F.count(c) for c in columns]).first(), strict=True))

    def places(n: int, q: float) -> tuple[int, int, float]:
        if interpolation == "nearest":
            rank = max(math.ceil(q * n) - 1, 0)
            return rank, rank, rank
        at = q * (n - 1)
        return math.floor(at), math.ceil(at), at

    filled = {c: [places(n, q) for q in quantiles] for c, n in sizes.items() if n}
    found = values_at_ranks(df, {c: [rank for low, high, _ in p for rank in (low, high)] for c, p in filled.items()}, sizes)

    def value(c: str, low: int, high: int, at: float) -> float:
        a, b = found[c, low], found[c, high]
        return a if a == b or low == high else (high - at) * a + (at - low) * b

    return {c: [value(c, *p) for p in filled[c]] if c in filled else [None] * len(quantiles) for c in columns}
