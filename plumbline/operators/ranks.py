"""Running counts and exact percentiles over counted values, without sorting a group in one task.

The distinct values are cut into ranges of about equal number, wherever they cluster. What lies
below a value is then the sum over lower ranges, one small row each, and a running sum within its own
range. A percentile needs the second step only for the range that holds its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A power of two.
RANGES = 1024


def _ranged(counted: DataFrame, value: str) -> DataFrame:
    """Add ``_range``: how many of the ascending edges between ranges lie below the value, by binary search."""
    shares = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    edges = counted.agg(F.percentile_approx(F.col(value).cast("double"), shares, 10 * RANGES)).scalar()
    step, out = RANGES // 2, counted.withColumn("_range", F.lit(0))
    while step:
        above = F.try_element_at(edges, F.col("_range") + step) < F.col(value).cast("double")
        out = out.withColumn("_range", F.col("_range") + F.when(above, step).otherwise(0))
        step //= 2
    return out


def counts_below(counted: DataFrame, groups: Sequence[str], value: str, counts: Sequence[str], following: str | None = None) -> DataFrame:
    """Add ``{count}_below``: the count's sum over smaller values of the group.

    ``following`` names a column for the group's next larger value, null for its largest.
    ``counted`` has one row for each group and value.
    """
    g = list(groups)
    ranged = _ranged(counted, value)
    lower = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*g, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    in_order = Window.partitionBy(*g).orderBy("_range")
    sums = ranged.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in counts], F.min(value).alias("_least"))
    sums = sums.select(*g, "_range", *[zero(F.sum(f"_{c}").over(lower)).alias(f"_{c}") for c in counts], F.lead("_least").over(in_order).alias("_next"))
    below = [(F.col(f"_{c}") + zero(F.sum(c).over(inside))).alias(f"{c}_below") for c in counts]
    if following:
        below.append(F.coalesce(F.lead(value).over(Window.partitionBy(*g, "_range").orderBy(value)), F.col("_next")).alias(following))
    return ranged.join(sums, [*g, "_range"]).select(*counted.columns, *below)


def percentiles(counted: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Exact percentiles of each group, with linear interpolation: groups, n_values and q, an array.

    ``counted`` has one row for each group and value, and its number of rows in ``n``.
    """
    g = list(groups)
    ranged = _ranged(counted, value)
    lower = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*g, "_range").agg(F.sum("n").alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(lower), F.lit(0))).withColumn("_all", F.sum("_n").over(Window.partitionBy(*g)))
    place = [F.lit(p) * (F.col("_all") - 1) for p in shares]
    ranks = [r for p in place for r in (F.floor(p), F.ceil(p))]
    holds = F.lit(False)
    for r in ranks:
        holds |= (r >= F.col("_before")) & (r < F.col("_before") + F.col("_n"))
    inside = Window.partitionBy(*g, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    near = ranged.join(sizes.filter(holds).drop("_n"), [*g, "_range"]).withColumn("_until", F.col("_before") + F.sum("n").over(inside))
    at = lambda r: F.max(F.when((r < F.col("_until")) & (r >= F.col("_until") - F.col("n")), F.col(value).cast("double")))
    found = near.groupBy(*g).agg(F.max("_all").alias("n_values"), *[at(r).alias(f"_v{i}") for i, r in enumerate(ranks)])
    part = lambda p: F.lit(p) * (F.col("n_values") - 1) - F.floor(F.lit(p) * (F.col("n_values") - 1))
    return found.select(*g, "n_values", F.array(*[F.col(f"_v{2 * i}") + part(p) * (F.col(f"_v{2 * i + 1}") - F.col(f"_v{2 * i}")) for i, p in enumerate(shares)]).alias("q"))
