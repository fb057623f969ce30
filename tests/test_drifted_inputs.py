"""Checks that must notice inputs unlike the declared ones, and numbers that are hard to order."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F

from plumbline.operators import metrics, models
from plumbline.workspace import files_fingerprint, reuse_or_run


@pytest.fixture
def drifted(spark, sf_small, tmp_path):
    """Tables without workclass, with age as text, a further numeric column and labels in lists."""
    rec = spark.read.parquet(f"{sf_small}/census_records.parquet")
    rec.drop("workclass").withColumn("age", F.col("age").cast("string")).withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "census_records.parquet"))
    lab = spark.read.parquet(f"{sf_small}/census_labels.parquet")
    lab.withColumn("income", F.array("income")).write.parquet(str(tmp_path / "census_labels.parquet"))
    shutil.copy(f"{sf_small}/feature_contract.parquet", tmp_path / "feature_contract.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(("centre", "width"), [(-1e6, 50.0), (-1e7, 50.0), (-1e9, 500.0), (0.0, 1e-9)])
def test_auc_of_scores_anywhere(spark, centre, width):
    rng = random.Random(int(width))
    rows = [("m", centre + rng.random() * width, rng.choice([">50K", "<=50K"])) for _ in range(600)]
    pos, neg = ([s for _, s, y in rows if (y == ">50K") == side] for side in (True, False))
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    found = metrics.roc_auc(spark.createDataFrame(rows, "model string, score double, label string"), ["model"]).first()
    assert found.roc_auc == pytest.approx(want, abs=1e-12)


def test_missing_columns_of_all_models_are_named():
    specs = [models.ModelSpec("one", "logistic_regression", ["a", "x"]), models.ModelSpec("two", "logistic_regression", ["y", "z"])]
    with pytest.raises(models.MissingColumnsError, match="x.*y, z"):
        models.check_columns(specs, ["a"])


def test_outputs_are_reused_only_while_inputs_and_folder_stay(spark, tmp_path):
    import os

    source = tmp_path / "in"
    source.mkdir()
    for name, when in (("a", 1_000_000), ("b", 2_000_000)):
        (source / name).write_text("old")
        os.utime(source / name, (when, when))
    before = files_fingerprint(spark, str(source))
    (source / "a").write_text("new")
    os.utime(source / "a", (1_500_000, 1_500_000))
    assert files_fingerprint(spark, str(source)) != before

    runs = []

    def run(out):
        runs.append(out)
        spark.range(1).write.parquet(out)

    first = reuse_or_run(spark, str(tmp_path / "job"), "key", run)
    assert reuse_or_run(spark, str(tmp_path / "job"), "key", run) == first
    os.rename(first, tmp_path / "moved")
    assert reuse_or_run(spark, str(tmp_path / "job"), "key", run) != first and len(runs) == 2
