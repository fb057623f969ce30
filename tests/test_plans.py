"""Plan shape: jobs stay on the JVM (no Python UDF in any plan) and read only needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from plumbline.operators import clean
from plumbline.plans import evaluate, validate
from plumbline.workspace import write_by_split

NO_SQL_JOBS = [
    evaluate.roc_auc_binned,
    validate.iqr_bounds_approx,
    validate.quality_by_enumerator,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_profiles_read_only_the_columns_they_use(spark, sf_small):
    plan = _plan(validate.outliers_by_enumerator(spark, sf_small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("workclass" not in s and "collected_at" not in s for s in schemas)


@pytest.mark.parametrize("dedupe", [clean.keep_first_keys, clean.dedupe_keep_first])
def test_mostly_distinct_rows_are_not_grouped_before_the_shuffle(spark, dedupe, monkeypatch):
    monkeypatch.setattr(clean, "FEW_ROWS", 2)
    rows = spark.createDataFrame([(3, 1, "a"), (2, 1, "a"), (1, None, "a")], "record_id long, x long, y string")
    kept = dedupe(rows, ["x", "y"])
    tree = _plan(kept).split("\n\n")[0].splitlines()
    exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert not any("Aggregate" in line for line in tree[exchange:])
    assert sorted(r.record_id for r in kept.collect()) == [1, 2]


def test_writing_by_split_keeps_every_row_and_the_session_s_settings(spark, tmp_path):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    split = "CASE WHEN id % 2 = 0 THEN 'test' ELSE 'train' END AS split"
    write_by_split(spark.range(0, 10, 1, 1).selectExpr("id", split), str(tmp_path / "rows"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    written = spark.read.parquet(str(tmp_path / "rows"))
    assert {(r.id, r.split) for r in written.collect()} == {(i, "train" if i % 2 else "test") for i in range(10)}
