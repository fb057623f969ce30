"""Incremental training tables: any cut of the arrivals, and stops on the way, give the same rows."""

from __future__ import annotations

import datetime
import random

import pytest

from plumbline.plans.upkeep import KIND, TrainingTables, with_kind
from plumbline.schema import FEATURES, LABELS_SCHEMA, RECORDS_SCHEMA, STRING_FEATURES

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2024, 1, 1, 0, 0, 0, 5, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up records of a few kinds each, so that smaller ids often replace larger ones, and their labels."""
    rng = random.Random(6)
    records, labels = [], []
    for i in rng.sample(range(300), 240):
        kind = rng.randrange(60)
        cells = {c: ("?" if kind % 5 == 0 else None if kind % 7 == 0 else f"v{kind}") if c in STRING_FEATURES else kind for c in FEATURES}
        at = START + rng.randrange(30) * DAY
        row = dict(cells, record_id=i, enumerator_id=1, batch_id=1, collected_at=START, ingested_at=at)
        records += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.9:
            label = rng.choice(["<=50K", " >50K.", "unknown", None])
            labels += [(i, label, START + rng.randrange(30) * DAY)] * rng.choice([1, 2])
    ordered = [[r[f.name] for f in RECORDS_SCHEMA] for r in records]
    named = [dict(zip(("record_id", "income", "labelled_at"), x)) for x in labels]
    return spark.createDataFrame(ordered, RECORDS_SCHEMA).cache(), spark.createDataFrame([[x[f.name] for f in LABELS_SCHEMA] for x in named], LABELS_SCHEMA).cache()


def kept(tables):
    return sorted(map(tuple, tables.rows().collect()), key=repr)


def test_cuts_and_stops_change_nothing(spark, arrivals, tmp_path, monkeypatch):
    whole = TrainingTables(spark, str(tmp_path / "whole"))
    whole.refresh(*arrivals)
    want = kept(whole)
    smallest = {}
    for r in arrivals[0].collect():
        kind = tuple(None if r[c] == "?" else r[c] for c in FEATURES)
        smallest[kind] = min(r.record_id, smallest.get(kind, r.record_id))
    labelled = {r.record_id for r in arrivals[1].collect() if r.income and "50K" in r.income}
    assert [r[0] for r in sorted(want)] == sorted(set(smallest.values()) & labelled)

    parts = TrainingTables(spark, str(tmp_path / "parts"))
    split = {}
    for days in (4, 5, 17):
        parts.refresh(*arrivals, START + days * DAY)
        for r in parts.rows().collect():
            assert split.setdefault(tuple(r[c] for c in FEATURES), r.split) == r.split
    real = TrainingTables.part

    def stops(self, name, folders):
        if name == "labels":
            raise RuntimeError("stopped")
        return real(self, name, folders)

    monkeypatch.setattr(TrainingTables, "part", stops)
    with pytest.raises(RuntimeError):
        parts.refresh(*arrivals)
    monkeypatch.setattr(TrainingTables, "part", real)
    parts.refresh(*arrivals)
    parts.refresh(*arrivals)  # nothing new
    assert kept(parts) == want


def test_kinds_differ_wherever_a_cell_does(spark):
    cells = [{}, {"workclass": "a"}, {"education": "a"}, {"workclass": "a", "education": "b"}, {"workclass": "ab"}, {"workclass": ""}, {"age": 0}, {"fnlwgt": 0}]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORDS_SCHEMA if f.name in FEATURES)
    names = [f.name for f in RECORDS_SCHEMA if f.name in FEATURES]
    found = with_kind(spark.createDataFrame([tuple(c.get(n) for n in names) for c in cells * 2], schema))
    for column in KIND:
        assert sorted(r["count"] for r in found.groupBy(column).count().collect()) == [2] * len(cells)
