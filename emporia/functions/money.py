"""Money arithmetic and tiering.

Amounts are computed as exact decimals and converted to DOUBLE only at the
edge of a job, so rounding, tier bounds and rank ties never depend on binary
floating point or on the order in which partial sums are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact type for sums of line amounts.
SUM_DECIMAL = DecimalType(38, 6)
# Exact type used to add up unrounded DOUBLE amounts in a repeatable way.
WIDE_DECIMAL = DecimalType(38, 12)

# Customer tiers: (lower bound, label), highest first; a bound value belongs to its tier.
STRICT_TIERS = ((100000, "PLATINUM"), (50000, "GOLD"), (10000, "SILVER"))
STRICT_DEFAULT_TIER = "REGULAR"
REPAIR_TIERS = ((10000, "Premium"), (5000, "Gold"), (1000, "Silver"))
REPAIR_DEFAULT_TIER = "Regular"


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(c, places)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Banker's rounding (Spark's ``bround``)."""
    return F.bround(c, places)


def exact_sum(c: Column, dtype: DecimalType = SUM_DECIMAL) -> Column:
    """Sum as an exact decimal, so the result does not depend on merge order."""
    return F.sum(c.cast(dtype))


def exact_mean(c: Column, dtype: DecimalType = WIDE_DECIMAL) -> Column:
    """Mean of the non-NULL values from an exact decimal sum, as DOUBLE (NULL on no values).

    Spark's ``avg`` of doubles depends on how partial sums are merged, so a
    re-partitioned or recomputed input can change its last bits; a mean
    that decides which rows pass a filter must not.
    """
    return F.try_divide(F.sum(c.cast(dtype)).cast("double"), F.count(c))


def tier(c: Column, bounds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first bound that ``c`` reaches (``>=``); NULL and values below all bounds take ``default``."""
    expr = None
    for bound, label in bounds:
        expr = F.when(c >= bound, label) if expr is None else expr.when(c >= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
