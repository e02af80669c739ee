"""Mix documents from a tree of sources to target weights.

The token budget flows from the root of a tree (domain, language, source) to
its leaves in proportion to the weights. A node that holds fewer tokens than
its share gets all it has; the rest goes to its siblings, and only what they
cannot take goes up to the siblings of their parent. Each leaf then gives the
first documents of a seeded order until its budget is used, after as many
full epochs as the budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.storage import written

#: Leading bits of the order key that documents of a leaf are first counted by.
CUT_BITS = 16
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``leaves`` (levels, ``capacity``) with the ``budget`` of each.

    ``weights`` gives, for each level, the weight of its values; values
    without one have weight 1. With siblings sorted by capacity per weight,
    the level to which all of them can be filled follows from running sums.
    """
    nodes, parents = leaves.withColumn("budget", F.lit(float(total))), []
    for level in levels:
        path = [*parents, level]
        table = F.create_map(*[F.lit(x) for pair in weights.get(level, {}).items() for x in pair]) if weights.get(level) else None
        weight = F.lit(1.0) if table is None else F.coalesce(F.try_element_at(table, F.col(level)).cast("double"), F.lit(1.0))
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("held"), F.first("budget").alias("budget")).withColumn("weight", weight)
        ratio = F.when(F.col("weight") > 0, F.col("held") / F.col("weight"))
        siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        ordered = siblings.orderBy(ratio.asc_nulls_last(), F.col(level).asc_nulls_first())
        before = F.coalesce(F.sum("held").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        weight_left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("fill", F.when(weight_left > 0, (F.col("budget") - before) / weight_left))
        children = children.withColumn("fill", F.max("fill").over(siblings))
        children = children.select(
            *[F.col(c).alias(f"__{c}") for c in path], F.coalesce(F.least("held", F.col("fill") * F.col("weight")), F.lit(0.0)).alias("given"))
        same = [nodes[c].eqNullSafe(children[f"__{c}"]) for c in path]
        nodes = nodes.join(children, same).select(*leaves.columns, F.col("given").alias("budget"))
        parents = path
    return nodes


def mix(
    docs: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], share: float = 1.0,
    max_epochs: int = 1, seed: int = 0, tokens: Column | None = None,
) -> DataFrame:
    """The documents that fill the budgets, with ``n_tokens`` and ``epoch`` (from 1).

    The total budget is ``share`` times the tokens of ``docs``; no document
    appears more than ``max_epochs`` times. A leaf's last epoch ends before
    the document that would exceed its budget. The order depends on the seed,
    the id and the text; repeated rows come together and are taken or left
    together. Null levels are values of their own, and documents without
    tokens follow their place in the order.

    Only ids and counts are sorted. A leaf's documents are counted by the
    leading bits of their order key, so just the few around the cut meet in
    one task, however large the leaf is.
    """
    tokens = word_count() if tokens is None else tokens
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    path = [f"__level_{i}" for i in range(len(levels))]
    rows = written(docs.select(*[F.col(c).alias(p) for c, p in zip(levels, path, strict=True)], tokens.alias("n"), key.alias("key")), "mixture")
    leaves = rows.groupBy(*path).agg(F.sum("n").alias("tokens"))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    named = {p: weights.get(c, {}) for c, p in zip(levels, path, strict=True)}
    budgets = leaf_budgets(leaves.withColumn("capacity", F.col("tokens") * float(max_epochs)), path, named, total)
    full = F.when(F.col("tokens") > 0, F.floor(F.round("budget", 3) / F.col("tokens"))).otherwise(1).cast("int")
    budgets = written(
        budgets.withColumn("epochs", full).withColumn("rest", F.round(F.col("budget") - F.col("epochs") * F.col("tokens"), 3))
        .select(*path, "epochs", "rest"), "budgets")

    def per_leaf(frame: DataFrame, table: DataFrame) -> DataFrame:
        other = table.select(*[F.col(c).alias(f"_{c}") for c in path], *[c for c in table.columns if c not in path])
        return frame.join(other, [frame[c].eqNullSafe(other[f"_{c}"]) for c in path], "left").drop(*[f"_{c}" for c in path])

    counted = rows.groupBy(*path, F.shiftright("key", 64 - CUT_BITS).alias("slice")).agg(F.sum("n").alias("n"))
    running = F.sum("n").over(Window.partitionBy(*path).orderBy("slice"))
    cut = per_leaf(counted.withColumn("through", running), budgets).where("through > rest").groupBy(*path).agg(
        F.min_by(F.struct("slice", (F.col("through") - F.col("n")).alias("before")), "slice").alias("cut"))
    around = per_leaf(per_leaf(rows, cut), budgets).where(F.shiftright("key", 64 - CUT_BITS) == F.col("cut.slice"))
    through = F.col("cut.before") + F.sum("n").over(Window.partitionBy(*path).orderBy("key"))
    stop = around.withColumn("through", through).where("through > rest").groupBy(*path).agg(F.min("key").alias("stop"))
    limits = written(per_leaf(budgets, stop), "limits")

    picked = per_leaf(docs.withColumns({p: F.col(c) for c, p in zip(levels, path, strict=True)}).withColumn("__key", key), limits)
    part = F.when((F.col("rest") > 0) & (F.col("stop").isNull() | (F.col("__key") < F.col("stop"))), 1).otherwise(0)
    copies = F.when(F.col("epochs") + part > 0, F.sequence(F.lit(1), F.col("epochs") + part))
    kept = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    return picked.select(*kept, tokens.alias("n_tokens"), F.explode(copies).alias("epoch"))
