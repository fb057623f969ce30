"""Folds, tuning, backtest and shuffled columns: what must not influence a model doesn't."""

from __future__ import annotations

import datetime
import threading
import time
from collections import Counter

from pyspark.sql import functions as F

from plumbline.operators import models as ML
from plumbline.operators.split import stratified_folds

SMALL = ({"maxIter": 2, "maxDepth": 3}, {"maxIter": 2, "maxDepth": 3, "stepSize": 0.3})


def test_folds_are_even_within_each_class(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 7 == 0]) for i in range(500)], "record_id long, income string")
    folds = stratified_folds(rows, "income").collect()
    sizes = Counter((r.income, r.fold) for r in folds)
    assert len({r.record_id for r in folds}) == 500 and len(sizes) == 6
    for label in "ab":
        assert max(sizes[label, f] for f in range(3)) - min(sizes[label, f] for f in range(3)) <= 1


def test_a_fit_has_few_even_tasks_and_no_join(spark, monkeypatch):
    monkeypatch.setattr(ML, "ROWS_A_TASK", 100)
    slots = spark.sparkContext.defaultParallelism
    rows = lambda n: spark.range(0, n, 1, 50).select(F.col("id").alias("record_id"), F.lit(None).cast("double").alias("age"), F.when(F.col("id") % 2 == 0, ">50K").otherwise("<=50K").alias("income"))
    tasks = lambda n: ML.training_frame(rows(n), ["age"], n).rdd.getNumPartitions()
    assert (tasks(100), tasks(101), tasks(slots * 100 + 1)) == (50, slots if slots > 1 else 2, 2 * slots)
    frame = ML.training_frame(rows(20), ["age"], 20)
    assert {(r.age, r.label) for r in frame.collect()} == {(0.0, 1.0), (0.0, 0.0)} and frame.count() == 20
