"""Jobs without a SQL statement of their result: brute-force, round-trip and property checks."""

from __future__ import annotations

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.operators import metrics as M
from plumbline.plans import evaluate, prepare, validate
from plumbline.schema import FEATURES


def _brute_auc(pos, neg):
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.sampled_from([-3.0, -0.5, 0.0, 0.1, 0.1, 0.4, 0.8, 2.5, 1e9])), max_size=40)
)
def test_exact_auc_matches_brute_force(spark, rows):
    data = [(1, ">50K" if p else "<=50K", "<=50K", s) for p, s in rows]
    df = spark.createDataFrame(data, "g int, label string, predicted string, score double")
    got = M.roc_auc(df, ["g"]).collect()
    want = _brute_auc([s for p, s in rows if p], [s for p, s in rows if not p])
    if not rows:
        assert got == []
    elif want is None:
        assert got[0].roc_auc is None
    else:
        assert abs(got[0].roc_auc - want) < 1e-12


def test_binned_auc_within_bound(spark, sf_mid):
    exact = {(r.run_id, r.model_name): r for r in evaluate.roc_auc_by_model(spark, sf_mid).collect()}
    binned = evaluate.roc_auc_binned(spark, sf_mid).collect()
    assert len(binned) == len(exact)
    for r in binned:
        e = exact[(r.run_id, r.model_name)]
        assert (r.n_pos, r.n_neg) == (e.n_pos, e.n_neg)
        assert abs(r.roc_auc - e.roc_auc) <= 0.005


def test_split_is_disjoint_complete_and_repeatable(spark, sf_small):
    out = prepare.split_integrity(spark, sf_small).first()
    assert out.ok and out.n_expected > 0
    tables = spark.read.parquet(f"{sf_small}/census_records.parquet"), spark.read.parquet(f"{sf_small}/census_labels.parquet")
    a = prepare.split_rows(*tables).select("record_id", "income", "split").collect()
    b = prepare.split_rows(*tables).select("record_id", "income", "split").collect()
    assert sorted(a) == sorted(b)


def test_split_summary_counts(spark, sf_small):
    s = prepare.split_summary(spark, sf_small).first()
    assert s.n_train + s.n_test == s.n_rows_clean
    assert s.n_test == -(-s.n_rows_clean * 2 // 10)
    assert sum(s.class_dist_train.values()) == s.n_train
    assert s.train_pct + s.test_pct == 100.0


def test_snapshot_copy_matches_and_reruns(spark, sf_small):
    first = sorted(prepare.snapshot_split_tables(spark, sf_small).collect())
    second = sorted(prepare.snapshot_split_tables(spark, sf_small).collect())
    assert first == second
    assert {r.split for r in first} == {"train", "test"}
    assert all(r.same and r.n_source == r.n_copy for r in first)


def test_validation_report_agrees_with_parts(spark, sf_small):
    rep = validate.validate_raw_tables(spark, sf_small).first()
    assert rep.error is None and rep.n_features == 14
    nulls = {r.column_name: r.pct for r in validate.null_profile(spark, sf_small).collect()}
    assert rep.nulls_pct == nulls
    assert rep.duplicates == validate.duplicate_count(spark, sf_small).first().duplicates
    firsts = {}
    for r in validate.first_outliers(spark, sf_small).orderBy("column_name", "rank").collect():
        firsts.setdefault(r.column_name, []).append(r.record_id)
    assert rep.outliers == firsts


def test_validation_missing_input_reports_error(spark, tmp_path):
    rep = validate.validate_raw_tables(spark, str(tmp_path / "nowhere")).first()
    assert rep.error is not None and rep.n_rows is None


def test_metric_reports_keep_null_fields(spark, sf_small):
    docs = evaluate.write_metric_reports(spark, sf_small).collect()
    per_model = [d for d in docs if d.model_name is not None]
    combined = [d for d in docs if d.model_name is None]
    assert per_model and combined
    assert all(d.n_fields == 5 for d in per_model)
    text = spark.read.text(per_model[0].path).first().value
    body = json.loads(text)
    assert set(body) == {"model_name", "accuracy", "f1_macro", "roc_auc", "classification_report"}
    assert "accuracy" in body["classification_report"]
    assert combined[0].n_fields == len(per_model)


def test_conflicting_groups_keep_first(spark, sf_small):
    rows = prepare.conflicting_duplicate_labels(spark, sf_small).collect()
    kept = {r.record_id for r in prepare.dedupe_keep_first(spark, sf_small).select("record_id").collect()}
    for r in rows:
        assert r.first_record_id in kept
        assert len(r.labels) >= 2 and r.labels == sorted(r.labels)


def test_dedupe_keeps_one_row_per_feature_tuple(spark, sf_small):
    d = prepare.dedupe_keep_first(spark, sf_small)
    assert d.count() == d.select(*FEATURES).distinct().count()
    assert d.count() == d.select("record_id").distinct().count()


def test_job_folders_live_under_the_shared_root(spark, sf_small):
    from plumbline.workspace import job_dir, shared_root

    assert job_dir(spark, "x", sf_small).startswith(shared_root(spark))
    assert os.path.basename(job_dir(spark, "x", sf_small)) == "x"


def test_iqr_approx_close_to_exact(spark, sf_small):
    exact = {r.column_name: r for r in validate.iqr_bounds(spark, sf_small).collect()}
    approx = validate.iqr_bounds_approx(spark, sf_small).collect()
    recs = spark.read.parquet(os.path.join(sf_small, "census_records.parquet"))
    for r in approx:
        e = exact[r.column_name]
        assert r.n_values == e.n_values
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            vals = recs.select(F.col(r.column_name).cast("double").alias("v")).filter("v is not null")
            below = vals.filter(F.col("v") < q).count()
            at_or_below = vals.filter(F.col("v") <= q).count()
            pos = (e.n_values - 1) * p
            assert below - 0.01 * e.n_values <= pos <= at_or_below + 0.01 * e.n_values
