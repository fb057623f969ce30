"""Jobs without SQL, checked against plain-Python versions over the same Parquet files."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict

import pandas as pd

from plumbline.plans import features, models, prepare, validate


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _judge(body):
    """(parsed, f1 value or None, warning) of one body, by Python's own JSON reader."""
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None, True
    if not isinstance(doc, dict):
        return False, None, True
    if "f1_macro" not in doc or doc["f1_macro"] is None:
        return True, None, True
    v = doc["f1_macro"]
    if isinstance(v, bool):
        return True, 1.0 if v else 0.0, False
    if isinstance(v, (int, float)):
        return True, float(v), False
    if isinstance(v, str) and _DECIMAL.match(v):
        return True, float(v), False
    return True, None, True


def _reports(folder):
    rep = _table(folder, "metric_reports").drop_duplicates("report_id")
    out = []
    for r in rep.itertuples():
        parsed, f1, warn = _judge(r.body)
        out.append((r.report_id, r.run_id, r.model_name, pd.Timestamp(r.written_at), r.body, parsed, f1, warn))
    return out


def _num(doc, key):
    v = doc.get(key)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _with_odd(folder):
    odd = os.path.join(os.path.dirname(folder.rstrip("/")), "odd")
    return [folder, odd] if os.path.isdir(odd) else [folder]


def test_quality_by_enumerator_matches_pandas(spark, sf_small):
    rec = _table(sf_small, "census_records")
    contract = _table(sf_small, "feature_contract")
    strings = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
    feats = list(contract.column_name)
    sentinel = (rec[strings] == "?").any(axis=1)
    nulls = rec[feats].isna().any(axis=1)
    rule = pd.Series(False, index=rec.index)
    for c in contract.itertuples():
        x = rec[c.column_name]
        if not c.nullable:
            rule |= x.isna()
        if c.rule == "in_range":
            rule |= ((x < c.lower) | (x > c.upper)).fillna(False)
        elif c.rule == "greater_than":
            rule |= (x <= c.lower).fillna(False)
        elif c.rule == "greater_than_or_equal_to":
            rule |= (x < c.lower).fillna(False)
    frame = pd.DataFrame({"e": rec.enumerator_id, "id": rec.record_id, "s": sentinel, "n": nulls, "r": rule})
    want = {}
    for e, g in frame.groupby("e"):
        want[e] = (len(g), g.id.nunique(), int(g.s.sum()), int(g.n.sum()), int(g.r.sum()), float((g.s | g.n | g.r).mean()))
    got = {
        r.enumerator_id: (r.n_rows, r.n_records, r.n_sentinel_rows, r.n_null_rows, r.n_rule_rows, r.bad_share)
        for r in validate.quality_by_enumerator(spark, sf_small).collect()
    }
    assert set(got) == set(want)
    for k in want:
        assert got[k][:5] == want[k][:5]
        assert abs(got[k][5] - want[k][5]) < 1e-12


def test_check_columns_against_schema(spark, sf_small):
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pq.read_schema(os.path.join(sf_small, "census_records.parquet"))
    got = {r.column_name: r for r in validate.check_columns(spark, sf_small).collect()}
    for c in _table(sf_small, "feature_contract").itertuples():
        g = got[c.column_name]
        assert g.present == (c.column_name in schema.names)
        kind = schema.field(c.column_name).type
        want = (c.data_type == "long" and pa.types.is_integer(kind)) or (c.data_type == "string" and pa.types.is_string(kind))
        assert g.type_ok == want


def test_fitted_params_match_pandas(spark, sf_small):
    split = prepare.split_table(spark, sf_small).toPandas()
    train = split[split.split == "train"]
    params = features.fitted_params(spark, sf_small).toPandas()

    def one(param, column):
        sel = params[(params.param == param) & (params.column_name == column)]
        assert len(sel) == 1
        return sel.iloc[0]

    for c in ["age", "hours_per_week", "capital_gain", "capital_loss"]:
        assert abs(one("fill_mean", c).value - train[c].astype(float).mean()) < 1e-9
    for c in ["age", "hours_per_week"]:
        filled = train[c].astype(float).fillna(train[c].astype(float).mean())
        assert abs(one("scale_sd", c).value - filled.std(ddof=0)) < 1e-9
    for c in ["workclass", "occupation", "education"]:
        counts = train[c].dropna().value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        assert one("fill_mode", c).category == top
        filled = train[c].fillna(top)
        if c != "education":
            codes = params[(params.param == "code") & (params.column_name == c)]
            want = {v: float(i) for i, v in enumerate(sorted(filled.unique()))}
            assert dict(zip(codes.category, codes.value)) == want


def test_select_model_features_lists_catalog_columns(spark, sf_small):
    rows = models.select_model_features(spark, sf_small).collect()
    cat = _table(sf_small, "model_catalog")
    active = cat[cat.active]
    assert {r.model_name for r in rows} == set(active.model_name)
    assert all(r.present for r in rows)
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.model_name, r.position)):
        by[r.model_name].append(r.column_name)
    for m in active.itertuples():
        if m.feature_columns is not None:
            assert by[m.model_name] == list(m.feature_columns)
        else:
            assert len(by[m.model_name]) == 12
