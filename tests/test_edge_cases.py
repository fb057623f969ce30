"""Small hand-built inputs for the rules that the obvious Spark call gets wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plumbline import functions as fx
from plumbline.operators import clean as C
from plumbline.operators import metrics as M
from plumbline.operators.features import FeatureSpec, FitError, FittedTransform, fit_transform
from plumbline.operators.split import SplitError, split_quotas, stratified_split


def test_sentinel_only_exact_question_mark(spark):
    df = spark.createDataFrame([("?",), (" ?",), ("a?",), (None,)], "w string")
    out = [r.w for r in C.null_sentinels(df).collect()]
    assert out == [None, " ?", "a?", None]


def test_dedupe_keeps_smallest_key_after_sentinels(spark):
    df = spark.createDataFrame([(5, "?", "x"), (3, None, "y"), (9, "a", "z")], "record_id long, w string, lab string")
    out = C.dedupe_keep_first(C.null_sentinels(df, ["w"]), ["w"], "record_id").orderBy("record_id").collect()
    assert [(r.record_id, r.lab) for r in out] == [(3, "y"), (9, "z")]


def test_dedupe_is_idempotent(spark):
    df = spark.createDataFrame([(i, i % 3, None) for i in range(30)], "record_id long, a long, b string")
    once = C.dedupe_keep_first(df, ["a", "b"])
    twice = C.dedupe_keep_first(once, ["a", "b"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_label_normalisation(spark):
    df = spark.createDataFrame([(">5.0K. \t",), (" <=50K.",), (None,), ("a b",)], "x string")
    out = [r[0] for r in df.select(fx.normalize_label("x")).collect()]
    assert out == [">50K", "<=50K", None, "a b"]


def test_quotas_follow_largest_remainder():
    assert split_quotas({"<=50K": 7, ">50K": 4}, 0.2) == {"<=50K": 5, ">50K": 3}
    with pytest.raises(SplitError):
        split_quotas({"a": 1, "b": 5}, 0.2)


def test_split_sizes_and_repeatability(spark):
    rows = [(i, "<=50K") for i in range(7)] + [(100 + i, ">50K") for i in range(4)]
    df = spark.createDataFrame(rows, "record_id long, income string")
    a = stratified_split(df, "income").collect()
    counts = {}
    for r in a:
        counts[(r.split, r.income)] = counts.get((r.split, r.income), 0) + 1
    assert counts == {("train", "<=50K"): 5, ("train", ">50K"): 3, ("test", "<=50K"): 2, ("test", ">50K"): 1}
    b = stratified_split(df.repartition(5).orderBy(F.rand(7)), "income").collect()
    assert sorted(a) == sorted(b)


def _fit(spark, rows, schema, spec):
    return fit_transform(spark.createDataFrame(rows, schema), spec)


def test_mean_fill_is_fractional(spark):
    spec = FeatureSpec(scaled=["x"], logged=[], ordinal=[], target=[], label="y")
    t = _fit(spark, [(1, "a"), (2, "a"), (None, "a")], "x long, y string", spec)
    assert t.fill_mean["x"] == 1.5


def test_mode_ties_go_to_smallest(spark):
    spec = FeatureSpec(scaled=[], logged=[], ordinal=["c"], target=[], label="y")
    vals = ["b", "b", "a", "a", "c", None, None, None]
    t = _fit(spark, [(v, "n") for v in vals], "c string, y string", spec)
    assert t.fill_mode["c"] == "a"


def test_zscore_uses_population_deviation(spark):
    spec = FeatureSpec(scaled=["x", "k"], logged=[], ordinal=[], target=[], label="y")
    t = _fit(spark, [(v, 5, "n") for v in [1, 2, 3, 10]], "x long, k long, y string", spec)
    assert t.scale_mean["x"] == 4 and abs(t.scale_sd["x"] - 3.535534) < 1e-6
    df = spark.createDataFrame([(0, 5, 5)], "record_id long, x long, k long")
    out = df.select(t.scaled("k").alias("k")).first()
    assert out.k == 0.0


def test_ordinal_codes_unseen_minus_one(spark):
    spec = FeatureSpec(scaled=[], logged=[], ordinal=["c"], target=[], label="y")
    t = _fit(spark, [("b", "n"), ("a", "n"), ("c", "n")], "c string, y string", spec)
    df = spark.createDataFrame([(1, "a"), (2, "z")], "record_id long, c string")
    out = sorted(t.transform(df, keep=["record_id"]).collect())
    assert [r.c for r in out] == [0.0, -1.0]


def test_target_rates(spark):
    spec = FeatureSpec(scaled=[], logged=[], ordinal=[], target=["e"], label="y")
    rows = [("a", ">50K"), ("a", "<=50K"), ("a", ">50K"), ("b", "<=50K"), ("b", "<=50K"), ("c", ">50K")]
    t = _fit(spark, rows, "e string, y string", spec)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "z")], "record_id long, e string")
    out = sorted(t.transform(df, keep=["record_id"]).collect())
    assert [round(r.e, 6) for r in out] == [0.628571, 0.0, 1.0, 0.5]


def test_all_null_train_column_is_an_error(spark):
    spec = FeatureSpec(scaled=["x"], logged=[], ordinal=[], target=[], label="y")
    with pytest.raises(FitError, match="x"):
        _fit(spark, [(None, "n"), (None, "n")], "x long, y string", spec)


def test_saved_transform_reloads_to_same_output(spark, tmp_path):
    spec = FeatureSpec(scaled=["x"], logged=["g"], ordinal=["c"], target=["e"], label="y")
    rows = [(i, float(i % 7), float(i % 3), "abc"[i % 3], "pq"[i % 2], ">50K" if i % 4 == 0 else "<=50K") for i in range(40)]
    df = spark.createDataFrame(rows, "record_id long, x double, g double, c string, e string, y string")
    t = fit_transform(df, spec)
    t.save(str(tmp_path / "t"))
    again = FittedTransform.load(spark, str(tmp_path / "t"), spec)
    a = sorted(t.transform(df, keep=["record_id"]).collect())
    b = sorted(again.transform(df, keep=["record_id"]).collect())
    assert a == b


def _scored(spark, rows):
    return spark.createDataFrame(rows, "g int, label string, predicted string, score double")


def test_macro_f1_differs_from_weighted(spark):
    rows = [(1, "0", "0", None)] * 3 + [(1, "1", "0", None)]
    out = M.f1_scores(M.confusion_matrix(_scored(spark, rows), ["g"]), ["g"]).first()
    assert round(out.f1_macro, 6) == 0.428571 and round(out.f1_weighted, 6) == 0.642857


def test_exact_auc_with_ties(spark):
    rows = [(1, "<=50K", "<=50K", s) for s in [0.1, 0.4, 0.8]] + [(1, ">50K", "<=50K", s) for s in [0.4, 0.8, 0.9]]
    out = M.roc_auc(_scored(spark, rows), ["g"]).first()
    assert round(out.roc_auc, 6) == 0.777778
    one_class = M.roc_auc(_scored(spark, rows[:3]), ["g"]).first()
    assert one_class.roc_auc is None


# Confusion counts (true negative, false positive, false negative, true positive; positive
# class '>50K') of four models' saved evaluation, with the macro F1 each saved report holds.
SAVED_EVALUATIONS = {
    "global": ((7062, 360, 936, 1399), 0.7996962433398787),
    "capital_logit": ((6984, 438, 1602, 733), 0.645352024501155),
    "time_linear": ((7253, 169, 2208, 127), 0.4778743629468293),
    "work_binary": ((7422, 0, 2335, 0), 0.43203911752721347),
}


def test_test_rows_never_change_fitted_statistics(spark):
    spec = FeatureSpec(scaled=["x"], logged=[], ordinal=["c"], target=["e"], label="y")
    rows = [(i, float(i % 5), "abc"[i % 3], "pq"[i % 2], ">50K" if i % 3 == 0 else "<=50K", "train" if i < 30 else "test") for i in range(40)]
    schema = "record_id long, x double, c string, e string, y string, split string"
    a = spark.createDataFrame(rows, schema)
    # The same train rows with every test row altered.
    b = spark.createDataFrame([r if r[5] == "train" else (r[0], 999.0, "zz", "zz", ">50K", "test") for r in rows], schema)
    pa = sorted(fit_transform(a.filter("split = 'train'"), spec).params().collect())
    pb = sorted(fit_transform(b.filter("split = 'train'"), spec).params().collect())
    assert pa == pb
