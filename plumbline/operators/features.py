"""The fitted feature transform: imputers, scaler, log transform, ordinal and target encoders.

Fitting reads the train rows twice in total: one global aggregate for the numeric statistics
and one grouped aggregate of (column, category) counts that serves the modes, the ordinal
codes and the target rates at once. Only scalar statistics (means, deviations, modes, the
prior) reach the driver; per-category lookups stay distributed and are joined back, broadcast
only when their row count is below a checked limit.

Formulas:

* numeric fill: mean of the non-null train values (as doubles);
* z-score: ``(x - mean) / sd`` with the population deviation of the filled train values,
  a zero deviation counting as 1;
* log: ``ln(1 + x)`` after filling, null for ``x <= -1``;
* categorical fill: most frequent non-null train value, ties to the smallest (code point order);
* ordinal code: rank of the filled value among the sorted distinct train values, -1 if unseen;
* target rate: ``w m + (1 - w) p`` with prior ``p``, category size ``n``, category rate ``m``
  and ``w = n p(1-p) / (n p(1-p) + m(1-m))``; unseen values and 0/0 give ``p``. Train rows are
  encoded with statistics that include themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.schema import LOGGED, ORDINAL, POSITIVE, SCALED, TARGET_ENCODED

PARAMS_SCHEMA = "param string, column_name string, category string, value double"
# Lookups with more rows than this are joined with a shuffle instead of a broadcast.
BROADCAST_LOOKUP_ROWS = 1_000_000


class FitError(ValueError):
    pass


@dataclass
class FeatureSpec:
    scaled: Sequence[str] = tuple(SCALED)
    logged: Sequence[str] = tuple(LOGGED)
    ordinal: Sequence[str] = tuple(ORDINAL)
    target: Sequence[str] = tuple(TARGET_ENCODED)
    label: str = "income"
    positive: str = POSITIVE

    @property
    def numeric(self) -> list[str]:
        return list(self.scaled) + list(self.logged)

    @property
    def categorical(self) -> list[str]:
        return list(self.ordinal) + list(self.target)

    @property
    def encoded(self) -> list[str]:
        return list(self.scaled) + list(self.logged) + list(self.ordinal) + list(self.target)


@dataclass
class FittedTransform:
    """Fitted statistics: scalars on the driver, per-category lookups as a DataFrame."""

    spec: FeatureSpec
    fill_mean: dict[str, float]
    scale_mean: dict[str, float]
    scale_sd: dict[str, float]
    fill_mode: dict[str, str]
    prior: float
    lookups: DataFrame  # param ('code' | 'target_rate'), column_name, category, value
    lookup_rows: int = field(default=0)
    counts: DataFrame | None = None  # category counts that the lookups come from, cached until saved

    # ----------------------------------------------------------------- fitted state as rows

    def params(self) -> DataFrame:
        """Every fitted statistic as (param, column_name, category, value) rows."""
        spark = self.lookups.sparkSession
        rows = []
        rows += [("fill_mean", c, None, float(v)) for c, v in self.fill_mean.items()]
        rows += [("scale_mean", c, None, float(v)) for c, v in self.scale_mean.items()]
        rows += [("scale_sd", c, None, float(v)) for c, v in self.scale_sd.items()]
        rows += [("fill_mode", c, v, None) for c, v in self.fill_mode.items()]
        rows += [("prior", t, None, float(self.prior)) for t in self.spec.target]
        scalars = spark.createDataFrame(rows, PARAMS_SCHEMA)
        return scalars.unionByName(self.lookups.select("param", "column_name", "category", "value"))

    def save(self, path: str) -> None:
        """Write the statistics, then let go of the category counts kept since fitting."""
        self.params().write.parquet(f"{path}/params")
        if self.counts is not None:
            self.counts.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FeatureSpec | None = None) -> FittedTransform:
        spec = spec or FeatureSpec()
        params = spark.read.parquet(f"{path}/params")
        scalar_rows = params.filter(~F.col("param").isin("code", "target_rate")).collect()
        by = {}
        for r in scalar_rows:
            by.setdefault(r["param"], {})[r["column_name"]] = r["category"] if r["param"] == "fill_mode" else r["value"]
        lookups = params.filter(F.col("param").isin("code", "target_rate"))
        prior = next(iter(by.get("prior", {0: 0.0}).values()))
        return cls(
            spec,
            by.get("fill_mean", {}),
            by.get("scale_mean", {}),
            by.get("scale_sd", {}),
            by.get("fill_mode", {}),
            prior,
            lookups,
            lookups.count(),
        )

    # ----------------------------------------------------------------- applying

    def filled_numeric(self, c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(self.fill_mean[c]))

    def scaled(self, c: str):
        sd = self.scale_sd[c] or 1.0
        return (self.filled_numeric(c) - F.lit(self.scale_mean[c])) / F.lit(sd)

    def logged(self, c: str):
        x = self.filled_numeric(c)
        return F.when(x > F.lit(-1.0), F.log1p(x))

    def filled_category(self, c: str):
        return F.coalesce(F.col(c), F.lit(self.fill_mode[c]))

    def _lookup(self, param: str, column: str) -> DataFrame:
        return self.lookups.filter((F.col("param") == param) & (F.col("column_name") == column)).select(
            F.col("category").alias(f"_k_{column}"), F.col("value").alias(f"_v_{column}")
        )

    def _join(self, df: DataFrame, param: str, column: str, filled_col: str) -> DataFrame:
        lk = self._lookup(param, column)
        if self.lookup_rows <= BROADCAST_LOOKUP_ROWS:
            lk = F.broadcast(lk)
        return df.join(lk, df[filled_col] == lk[f"_k_{column}"], "left").drop(f"_k_{column}")

    def with_categories(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus, per categorical column, its filled value, code or rate."""
        out = df.select(*keep, *[self.filled_category(c).alias(f"_f_{c}") for c in self.spec.categorical])
        for c in self.spec.ordinal:
            out = self._join(out, "code", c, f"_f_{c}")
        for c in self.spec.target:
            out = self._join(out, "target_rate", c, f"_f_{c}")
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = ("record_id", "split")) -> DataFrame:
        """``keep`` columns and the encoded doubles in the spec's fixed order."""
        keep = [k for k in keep if k in df.columns]
        base = df.select(
            *keep,
            *[self.scaled(c).alias(f"_n_{c}") for c in self.spec.scaled],
            *[self.logged(c).alias(f"_n_{c}") for c in self.spec.logged],
            *[F.col(c) for c in self.spec.categorical],
        )
        joined = self.with_categories(base, keep + [f"_n_{c}" for c in self.spec.numeric])
        cols = []
        for c in self.spec.encoded:
            if c in self.spec.numeric:
                cols.append(F.col(f"_n_{c}").alias(c))
            elif c in self.spec.ordinal:
                cols.append(F.coalesce(F.col(f"_v_{c}"), F.lit(-1.0)).alias(c))
            else:
                cols.append(F.coalesce(F.col(f"_v_{c}"), F.lit(self.prior)).alias(c))
        return joined.select(*keep, *cols)


def fit_transform(train: DataFrame, spec: FeatureSpec | None = None) -> FittedTransform:
    """Fit every statistic on ``train`` (rows with the label column)."""
    spec = spec or FeatureSpec()
    pos = (F.col(spec.label) == F.lit(spec.positive)).cast("long")

    aggs = [F.count(F.lit(1)).alias("_rows"), F.sum(pos).alias("_pos")]
    for i, c in enumerate(spec.numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.var_pop(x).alias(f"_v{i}")]
    stats = train.agg(*aggs).first()
    n_rows = int(stats["_rows"])
    if n_rows == 0:
        raise FitError("no train rows to fit on")
    fill_mean, scale_mean, scale_sd = {}, {}, {}
    for i, c in enumerate(spec.numeric):
        if stats[f"_c{i}"] == 0:
            raise FitError(f"column {c!r} is entirely null in the train rows")
        fill_mean[c] = float(stats[f"_m{i}"])
        if c in spec.scaled:
            # Filling with the mean keeps the mean; filled rows add no squared deviation.
            var_filled = float(stats[f"_v{i}"]) * stats[f"_c{i}"] / n_rows
            scale_mean[c] = fill_mean[c]
            scale_sd[c] = math.sqrt(max(var_filled, 0.0))
    prior = float(stats["_pos"]) / n_rows

    cats = spec.categorical
    spark = train.sparkSession
    if not cats:
        empty = spark.createDataFrame([], PARAMS_SCHEMA)
        return FittedTransform(spec, fill_mean, scale_mean, scale_sd, {}, prior, empty, 0)
    long = train.select(
        pos.alias("_p"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cats])),
    )
    counts = long.groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_p").alias("n_pos")
    )
    counts = counts.cache()
    modes = (
        counts.filter(F.col("category").isNotNull())
        .groupBy("column_name")
        .agg(F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("mode"))
        .collect()
    )
    fill_mode = {r["column_name"]: r["mode"] for r in modes}
    for c in cats:
        if c not in fill_mode:
            counts.unpersist()
            raise FitError(f"column {c!r} is entirely null in the train rows")

    mode_df = spark.createDataFrame(list(fill_mode.items()), "column_name string, mode string")
    # Null rows join their column's mode; a partial re-aggregation merges them.
    filled = (
        counts.join(F.broadcast(mode_df), "column_name")
        .select(
            "column_name",
            F.coalesce(F.col("category"), F.col("mode")).alias("category"),
            "n",
            "n_pos",
        )
        .groupBy("column_name", "category")
        .agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos"))
    )
    w = Window.partitionBy("column_name").orderBy("category")
    codes = filled.filter(F.col("column_name").isin(*spec.ordinal)).select(
        F.lit("code").alias("param"),
        "column_name",
        "category",
        (F.row_number().over(w) - 1).cast("double").alias("value"),
    )
    p = F.lit(prior)
    m = F.col("n_pos") / F.col("n")
    num = F.col("n") * p * (1 - p)
    den = num + m * (1 - m)
    wgt = F.try_divide(num, den)
    rate = F.coalesce(wgt * m + (1 - wgt) * p, p)
    rates = filled.filter(F.col("column_name").isin(*spec.target)).select(
        F.lit("target_rate").alias("param"), "column_name", "category", rate.alias("value")
    )
    lookups = codes.unionByName(rates)
    return FittedTransform(spec, fill_mean, scale_mean, scale_sd, fill_mode, prior, lookups, lookups.count(), counts)
