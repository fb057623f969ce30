"""Population stability index (PSI) between a reference and compared value sets.

Bins come from the distinct 10%..90% deciles (linear interpolation) of the reference values:
(-inf, e1], (e1, e2], ..., (ek, +inf). Shares are over non-null values, a zero share becomes
0.0001, and PSI = sum over bins of (b - a) ln(b / a).

Edges are at most nine numbers per column, collected once and inlined as literals; binning
is then a projection and the counting one grouped aggregate over (column, group, bin), which
combines map-side however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.profile import percentiles

DECILES = [i / 10 for i in range(1, 10)]
FLOOR_SHARE = 0.0001


def decile_edges(reference: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Distinct interpolated deciles of each column over the reference rows."""
    found = {r["column_name"]: r["q"] for r in percentiles(reference, columns, DECILES).collect()}
    return {c: sorted(set(found.get(c, []))) for c in columns}


def bin_index(c: Column, edges: list[float]) -> Column:
    """0 for x <= e1, i for e_i < x <= e_(i+1), k for x > e_k."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(c > F.lit(e), 1).otherwise(0)
    return expr


def psi(
    rows: DataFrame,
    columns: Sequence[str],
    edges: dict[str, list[float]],
    side: Column,
    group: Column | None = None,
) -> DataFrame:
    """PSI per (column[, group]) where ``side`` is 'ref' or 'cmp' for each row.

    With a ``group``, every group's compared rows are measured against the reference rows,
    which carry a null group. Returns column_name, [group,] n_bins, n_values (compared
    non-null values) and psi.
    """
    g = group if group is not None else F.lit("")
    long = rows.select(
        side.alias("_side"),
        g.alias("_group"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.when(F.col(c).isNotNull(), bin_index(F.col(c).cast("double"), edges[c])).alias("_bin"),
                    )
                    for c in columns
                ]
            )
        ),
    ).filter(F.col("_bin").isNotNull())
    counts = long.groupBy("column_name", "_side", "_group", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    spark = rows.sparkSession
    bins = spark.createDataFrame(
        [(c, i, len(edges[c]) + 1) for c in columns for i in range(len(edges[c]) + 1)],
        "column_name string, _bin int, n_bins int",
    )
    ref = counts.filter(F.col("_side") == "ref").select("column_name", "_bin", F.col("_n").alias("_a"))
    ref_tot = ref.groupBy("column_name").agg(F.sum("_a").alias("_at"))
    cmp = counts.filter(F.col("_side") == "cmp").select("column_name", "_group", "_bin", F.col("_n").alias("_b"))
    cmp_tot = cmp.groupBy("column_name", "_group").agg(F.sum("_b").alias("_bt"))
    # Every (column, group) gets every bin, so empty bins take the floor share.
    grid = cmp_tot.join(bins, "column_name")
    full = (
        grid.join(cmp, ["column_name", "_group", "_bin"], "left")
        .join(ref, ["column_name", "_bin"], "left")
        .join(ref_tot, "column_name", "left")
    )
    a = F.coalesce(F.col("_a") / F.col("_at"), F.lit(0.0))
    b = F.coalesce(F.col("_b") / F.col("_bt"), F.lit(0.0))
    a = F.when(a == 0, F.lit(FLOOR_SHARE)).otherwise(a)
    b = F.when(b == 0, F.lit(FLOOR_SHARE)).otherwise(b)
    terms = full.select("column_name", "_group", "n_bins", "_bt", ((b - a) * F.log(b / a)).alias("_t"))
    out = terms.groupBy("column_name", "_group").agg(
        F.first("n_bins").alias("n_bins"),
        F.first("_bt").cast("bigint").alias("n_values"),
        F.sum("_t").alias("psi"),
    )
    return out
