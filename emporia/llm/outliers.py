"""Quality rules for texts, and rejection of multivariate outliers.

Statistics of a text are compared with those of its own language and source,
or of a wider group where that one is too small to tell what is usual.
One odd document among many would shift and stretch an ordinary mean and
covariance, so these come from the part of a group with the smallest
covariance determinant: starting from the documents nearest to the medians,
estimates and nearest part are renewed in turn, which never raises the
determinant. Documents at a large Mahalanobis distance are rejected.

Everything is expressed in SQL functions and runs inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from emporia.llm.licenses import let
from emporia.llm.storage import written

WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: Share of a group that the estimates rest on, and how often they are renewed.
CORE_SHARE, STEPS = 0.6, 3
#: Documents that a group needs for estimates of its own; those of smaller groups are judged by a wider one.
LEAST_GROUP = 30
#: Squared distance from which a document is rejected. For five normal variables one in ten million lies beyond 42.
REJECT_FROM = 60.0
#: Spread, in each variable's own unit, that is always allowed for.
RIDGE = 0.05


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that the text holds at least twice.

    Each window is a number that starts with bits of its hash and ends with
    its position, so that one sort brings equal windows together in order.
    """

    def of_hashes(hashes: Column) -> Column:
        n = F.size(hashes)

        def repeats(sorted_keys: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.get(hashes, F.pmod(F.get(sorted_keys, i), n).cast("int")) == F.get(hashes, F.pmod(F.get(sorted_keys, j), n).cast("int"))

            return F.filter(sorted_keys, lambda key, i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce((i > 0) & same(i, F.greatest(i - 1, F.lit(0))), F.lit(False)))

        room = F.expr("9223372036854775807L").cast("long")
        keys = F.transform(hashes, lambda h, i: F.pmod(h, F.floor(room / n).cast("long") - 1) * n + i)
        places = let(F.sort_array(keys), lambda k: F.sort_array(F.transform(repeats(k), lambda key: F.pmod(key, n))))
        covered = let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b))
        # Most texts have no window twice, which the number of distinct hashes tells quickly.
        return F.when(F.size(F.array_distinct(hashes)) < n, covered).otherwise(F.lit(0).cast("long"))

    def windows(all_words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(all_words) - WINDOW), lambda i: F.xxhash64(*[F.get(all_words, i + j) for j in range(WINDOW)]))

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > WINDOW, let(hashed, of_hashes)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    gaps = F.regexp_replace(text, WORD_GAPS, " ")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c != "text"]
    listed = docs.select(*kept, "text", F.filter(F.split(gaps, " "), lambda w: w != "").alias("words"))
    return listed.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, WORD_GAPS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def transformed() -> dict[str, Column]:
    """The statistics as five variables of about the same spread, less skewed than the counts."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "x0": F.log(words) / 2,
        "x1": F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))) * 4,
        "x2": F.sqrt(F.col("n_symbols") / words) * 3,
        "x3": F.sqrt(F.col("n_dup_lines") / words) * 3,
        "x4": F.sqrt(F.col("n_repeat_words") / words) * 3,
    }


def squared_distance(x: Sequence[Column], center: Sequence[Column], root: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky root of the covariance."""
    z: list[Column] = []
    for i in range(len(x)):
        z.append((x[i] - center[i] - reduce(Column.__add__, [root[i, j] * z[j] for j in range(i)], F.lit(0.0))) / root[i, i])
    return reduce(Column.__add__, [v * v for v in z])


def with_cholesky(groups: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``l_i_j``, the lower triangular root of the covariances ``s_i_j``, one column after the other."""
    for j in range(len(names)):
        done = [F.col(f"l_{j}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)]
        groups = groups.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(reduce(Column.__sub__, done, F.col(f"s_{j}_{j}")), F.lit(1e-9))))
        groups = groups.withColumns({
            f"l_{i}_{j}": reduce(Column.__sub__, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.col(f"s_{i}_{j}")) / F.col(f"l_{j}_{j}")
            for i in range(j + 1, len(names))})
    return groups


def robust_distances(rows: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``rows`` with ``distance``, squared, from the minimum-covariance-determinant estimates of their group.

    Groups are aggregated before they are shuffled, so their size does not
    matter. The distance is null in groups of fewer than ``LEAST_GROUP`` rows
    and where a variable is null. Null group values are values of their own.
    """
    n, x = len(names), [F.col(c) for c in names]
    cells = [(i, j) for i in range(n) for j in range(i + 1)]

    def joined(estimates: DataFrame) -> DataFrame:
        other = estimates.select(*[F.col(c).alias(f"_{c}") for c in group], *[c for c in estimates.columns if c not in group])
        return rows.join(other, [rows[c].eqNullSafe(other[f"_{c}"]) for c in group], "left").drop(*[f"_{c}" for c in group])

    medians = rows.groupBy(*group).agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"m_{i}") for i, c in enumerate(names)], F.count(F.lit(1)).alias("size"))
    medians = medians.where(F.col("size") >= LEAST_GROUP).drop("size")
    measured = joined(written(medians, "medians")).withColumn(
        "distance", reduce(Column.__add__, [(x[i] - F.col(f"m_{i}")) ** 2 for i in range(n)])).select(*rows.columns, "distance")
    for _ in range(STEPS):
        limits = written(measured.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "limits")
        limits = limits.select(*[F.col(c).alias(f"_{c}") for c in group], "limit")
        core = measured.join(limits, [measured[c].eqNullSafe(limits[f"_{c}"]) for c in group]).where("distance <= limit")
        moments = core.groupBy(*group).agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"s_{i}_{j}") for i, j in cells])
        # The core of a normal sample is narrower than the sample; doubling its covariance makes up for that.
        moments = moments.withColumns({f"s_{i}_{j}": F.col(f"s_{i}_{j}") * 2 + (RIDGE if i == j else 0.0) for i, j in cells})
        estimates = written(with_cholesky(moments, names).drop(*[f"s_{i}_{j}" for i, j in cells]), "estimates")
        distance = squared_distance(x, [F.col(f"m_{i}") for i in range(n)], {c: F.col(f"l_{c[0]}_{c[1]}") for c in cells})
        measured = joined(estimates).select(*[F.col(c) for c in rows.columns], distance.alias("distance"))
    return measured


def nested_distances(rows: DataFrame, groups: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """``rows`` with ``distance`` from the estimates of the first of ``groups`` that is large enough, narrowest first.

    Estimates of a wider group rest on all its rows, also on those that are
    judged by a narrower one. The distance is null only where even the widest
    group has fewer than ``LEAST_GROUP`` rows.
    """
    judged = robust_distances(rows, groups[0], names)
    for group in groups[1:]:
        if judged.where("distance is null").isEmpty():
            break
        wider = robust_distances(judged.withColumnRenamed("distance", "narrower"), group, names)
        judged = wider.withColumn("distance", F.coalesce("narrower", "distance")).drop("narrower")
    return judged


def apply_rules(docs: DataFrame) -> DataFrame:
    """Per document its statistics, whether it fails the base rules, and whether it is kept.

    A document fails with fewer than 20 words, or if more than 30 % of its
    words lie in repeated windows. Others are kept unless they are outliers
    among the documents of their language and source that pass the rules, or,
    where these are fewer than ``LEAST_GROUP``, among those of their language
    or else of the whole corpus. Null texts have no words.
    """
    counts = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = written(counts.withColumn("base_failed", failed).withColumns(transformed()), "statistics")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passing = rows.where(~F.col("base_failed")).withColumn("corpus", F.lit(1))
    judged = nested_distances(passing, [["lang", "source"], ["lang"], ["corpus"]], [*transformed()])
    passed = judged.select(*columns, F.coalesce(F.col("distance") < REJECT_FROM, F.lit(True)).alias("kept"), "distance")
    return passed.union(rows.where("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double")))
