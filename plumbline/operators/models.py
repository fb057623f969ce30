"""Model training and scoring with MLlib, one pipeline per catalogued model.

Each model is a ``Pipeline`` of a ``VectorAssembler`` over its encoded columns and one MLlib
classifier; fitted pipelines are saved and loaded with MLlib's own persistence. MLlib keeps its
own compact copy of the rows while it fits, so training frames aren't cached besides. Scoring is a
narrow transformation: no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.schema import ENCODED, LABEL, NEGATIVE, POSITIVE


#: Rounds, depth and rate of the boosted trees. `plans/tuning.py` compares them with others by
#: cross-validation on train rows.
BOOSTING = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.4}
#: Training rows that one task works on at most.
ROWS_A_TASK = 1_000_000


class MissingColumnsError(ValueError):
    pass


@dataclass(frozen=True)
class ModelSpec:
    model_name: str
    estimator: str
    feature_columns: tuple[str, ...]
    #: Settings of the boosted trees that differ from BOOSTING, by name.
    settings: tuple[tuple[str, float], ...] = ()

    @property
    def has_probability(self) -> bool:
        return self.estimator != "linear_classifier"


def load_catalog(catalog: DataFrame, active_only: bool = True) -> list[ModelSpec]:
    """Read the model catalog (a small configuration table); a null column list means all."""
    rows = catalog.collect()
    specs = []
    for r in rows:
        if active_only and not r["active"]:
            continue
        cols = tuple(r["feature_columns"]) if r["feature_columns"] is not None else tuple(ENCODED)
        specs.append(ModelSpec(r["model_name"], r["estimator"], cols))
    return sorted(specs, key=lambda s: s.model_name)


def check_columns(specs: ModelSpec | Sequence[ModelSpec], columns: Sequence[str]) -> None:
    """Fail with the missing columns of every model that lacks any."""
    specs = [specs] if isinstance(specs, ModelSpec) else specs
    missing = {s.model_name: [c for c in s.feature_columns if c not in columns] for s in specs}
    if any(missing.values()):
        raise MissingColumnsError("; ".join(f"model {m!r} needs missing columns: {', '.join(c)}" for m, c in missing.items() if c))


def estimator_for(spec: ModelSpec, n_train: int):
    """The MLlib classifier for a catalogued estimator name."""
    kind = spec.estimator
    if kind == "gradient_boosted_trees":
        return GBTClassifier(seed=42, maxBins=64, **{**BOOSTING, **dict(spec.settings)})
    if kind == "logistic_regression":
        # The objective of an L2 penalty with C = 1 on the summed loss.
        return LogisticRegression(maxIter=100, regParam=1.0 / max(n_train, 1), standardization=False)
    if kind == "linear_classifier":
        # A linear decision function w.x + b fitted with the logistic loss; its raw margin is
        # the score and its sign the class.
        return LogisticRegression(maxIter=100, regParam=1.0 / max(n_train, 1), standardization=False)
    # any binary classifier
    return LogisticRegression(maxIter=100, regParam=1.0 / max(n_train, 1), standardization=False)


def training_frame(encoded: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """Encoded rows with their income as a 0/1 label; a null encoded value counts as 0.

    A fit passes over the rows hundreds of times, and each time every task reports to the driver. So
    more than ROWS_A_TASK rows are dealt evenly over the fewest whole waves of tasks. Fewer stay as they
    were read.
    """
    rows = encoded.select(
        "record_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns],
        (F.col(LABEL) == F.lit(POSITIVE)).cast("double").alias("label"),
    )
    if n_rows <= ROWS_A_TASK:
        return rows
    slots = max(encoded.sparkSession.sparkContext.defaultParallelism, 1)
    return rows.repartition(slots * math.ceil(n_rows / (slots * ROWS_A_TASK)), "record_id")


def fit_model(spec: ModelSpec, train: DataFrame, n_train: int) -> PipelineModel:
    check_columns(spec, train.columns)
    assembler = VectorAssembler(inputCols=list(spec.feature_columns), outputCol="features")
    est = estimator_for(spec, n_train)
    return Pipeline(stages=[assembler, est]).fit(train)


def fit_on(spec: ModelSpec, encoded: DataFrame) -> PipelineModel:
    """The model fitted on encoded rows that carry their label."""
    check_columns(spec, encoded.columns)
    n_train = encoded.count()
    return fit_model(spec, training_frame(encoded, spec.feature_columns, n_train), n_train)


def score(spec: ModelSpec, model: PipelineModel, encoded: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """``keep`` columns, predicted ('<=50K' / '>50K') and score (higher means more likely '>50K')."""
    check_columns(spec, encoded.columns)
    rows = encoded.select(*keep, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in spec.feature_columns])
    out = model.transform(rows)
    if spec.has_probability:
        s = vector_to_array("probability")[1]
        positive = F.col("prediction") == 1.0
    else:
        s = vector_to_array("rawPrediction")[1]
        positive = s > 0
    return out.select(
        *keep,
        F.when(positive, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("predicted"),
        s.alias("score"),
    )


def score_with_first_trees(spec: ModelSpec, model: PipelineModel, encoded: DataFrame, n_trees: int, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """As :func:`score`, by the first ``n_trees`` trees of a boosted model alone.

    Trees are fitted one after another, so these are the very trees of a fit that ends after as many rounds.
    """
    check_columns(spec, encoded.columns)
    assembler, boosted = model.stages
    out = assembler.transform(encoded.select(*keep, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in spec.feature_columns]))
    margin = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(boosted.trees[:n_trees], boosted.treeWeights)):
        out = tree.setFeaturesCol("features").setPredictionCol(f"_tree_{i}").transform(out)
        margin = margin + F.lit(weight) * F.col(f"_tree_{i}")
    return out.select(
        *keep,
        F.when(margin > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("predicted"),
        (1 / (1 + F.exp(-2 * margin))).alias("score"),
    )
