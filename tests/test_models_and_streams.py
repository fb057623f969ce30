"""Model quality floors, scoring consistency and streaming restarts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from plumbline.operators import metrics as M
from plumbline.plans import models, prepare


def _quality(spark, scored, tables_dir):
    labels = prepare.split_table(spark, tables_dir).select("record_id", F.col("income").alias("label"))
    rows = scored.join(labels, "record_id").withColumn("g", F.lit(1))
    return M.evaluation(rows, ["g"]).first(), labels.filter("true").count()


def arrival_waves(df, time_col):
    """The rows cut at the middle of their arrival period, earlier half first."""
    lo, hi = df.agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).first()
    cut = F.timestamp_micros(F.lit((lo + hi) // 2))
    return [df.filter(F.col(time_col) < cut), df.filter(F.col(time_col) >= cut)]


def land(wave, folder, time_col):
    wave.repartitionByRange(4, time_col).write.mode("append").parquet(folder)


def test_stream_state_is_kept_on_disk_and_copies_are_joined_once(spark, tmp_path):
    from plumbline.schema import LABELS_SCHEMA, RECORDS_SCHEMA
    from plumbline.streaming import jobs as S

    path = lambda name: str(tmp_path / name)
    record = lambda i: {"record_id": i, "batch_id": 1, "collected_at": datetime.datetime(2024, 1, 1), "ingested_at": datetime.datetime(2024, 1, 2)}
    as_rows = lambda rows, schema: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    label = {"record_id": 1, "income": " >50K.", "labelled_at": datetime.datetime(2024, 2, 1)}
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for _ in range(2):  # both inputs are delivered again
        as_rows([record(1), record(1), record(2)], RECORDS_SCHEMA).write.mode("append").parquet(path("r"))
        as_rows([label, label], LABELS_SCHEMA).write.mode("append").parquet(path("l"))
        S.attach_labels(spark, path("r"), path("l"), path("joined"), path("c"))
    assert [(r.record_id, r.income) for r in spark.read.parquet(path("joined")).collect()] == [(1, ">50K")]
    assert "RocksDBStateStoreProvider" in (tmp_path / "c" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_models_meet_quality_floors(spark, sf_mid):
    ev = {r.model_name: r for r in models.evaluate_trained_models(spark, sf_mid).collect()}
    split = prepare.split_table(spark, sf_mid).filter(F.col("split") == "test")
    n_test = split.count()
    neg_share = split.filter(F.col("income") == "<=50K").count() / n_test
    assert set(ev) == {"global", "capital_logit", "time_linear", "work_binary"}
    assert all(r.n_rows == n_test for r in ev.values())
    assert ev["global"].f1_macro >= 0.75 and ev["global"].roc_auc >= 0.85
    assert ev["capital_logit"].roc_auc >= 0.53
    assert ev["time_linear"].roc_auc >= 0.6
    for r in ev.values():
        assert r.accuracy >= neg_share - 0.01


def test_every_test_record_scored_once(spark, sf_small):
    scored = models.train_all_models(spark, sf_small)
    n_test = prepare.split_table(spark, sf_small).filter(F.col("split") == "test").count()
    per_model = scored.groupBy("model_name").agg(F.count("*").alias("n"), F.count_distinct("record_id").alias("d"))
    for r in per_model.collect():
        assert r.n == r.d == n_test
    margins = scored.filter(F.col("model_name") == "time_linear").collect()
    assert all((r.predicted == ">50K") == (r.score > 0) for r in margins)


def test_unlabelled_scoring_is_repeatable(spark, sf_small):
    a = sorted(models.score_unlabelled_records(spark, sf_small).collect())
    b = sorted(models.score_unlabelled_records(spark, sf_small).collect())
    assert a == b and len(a) > 0


def test_stream_restart_continues_without_duplicates(spark, sf_small, tmp_path):
    from plumbline.streaming import jobs as S

    raw = spark.read.parquet(f"{sf_small}/census_records.parquet")
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    waves = arrival_waves(raw, "ingested_at")
    land(waves[0], landing, "ingested_at")
    S.ingest_records(spark, landing, sink, ckpt, 1)
    # The same first wave delivered again, then the second wave.
    land(waves[0], landing, "ingested_at")
    land(waves[1], landing, "ingested_at")
    S.ingest_records(spark, landing, sink, ckpt, 1)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("record_id").distinct().count() == raw.select("record_id").distinct().count()


def test_scoring_stream_gives_each_record_its_batch_prediction_once(spark, sf_small, tmp_path):
    from plumbline.streaming import jobs as S

    raw = spark.read.parquet(f"{sf_small}/census_records.parquet")
    fitted, spec, model = models.saved_global_model(spark, sf_small)
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "ck"))
    first, second = arrival_waves(raw, "ingested_at")
    for waves in ([first], [first, second]):  # the first wave is delivered again after a stop
        for wave in waves:
            land(wave, landing, "ingested_at")
        S.score_records(spark, landing, fitted, spec, model, sink, checkpoint, 3)
    scored = spark.read.parquet(sink)
    assert scored.count() == scored.select("record_id").distinct().count() == raw.select("record_id").distinct().count()
    batch = models.train_global(spark, sf_small)
    assert batch.join(scored, ["record_id", "predicted", "score"]).count() == batch.count() > 0


def test_reloaded_models_give_one_prediction_per_test_row(spark, sf_small):
    rows = models.reloaded_model_integrity(spark, sf_small).collect()
    assert len(rows) == 4
    assert all(r.ok and r.n_predictions == r.n_test_rows and r.n_null_predicted == 0 for r in rows)
