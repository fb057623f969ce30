"""Drift jobs: train versus test, each collection month versus January, each scoring run versus the last."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline import functions as fx
from plumbline.operators import drift as D
from plumbline.operators import ranks
from plumbline.plans import prepare
from plumbline.plans.sql import SPLIT_CTES
from plumbline.schema import NUMERIC_FEATURES
from plumbline.sources import tables

REFERENCE_MONTH = _dt.date(2024, 1, 1)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of each numeric feature between the train (reference) and test rows."""
    split = prepare.split_table(spark, tables_dir)
    edges = D.decile_edges(split.filter(F.col("split") == "train"), NUMERIC_FEATURES)
    side = F.when(F.col("split") == "train", F.lit("ref")).otherwise(F.lit("cmp"))
    out = D.psi(split, NUMERIC_FEATURES, edges, side)
    return out.select("column_name", F.col("n_bins").cast("int"), "psi")


def monthly_feature_drift(spark: SparkSession, tables_dir: str, reference_month: _dt.date = REFERENCE_MONTH) -> DataFrame:
    """PSI of each numeric feature for every later collection month against the reference month."""
    # Copies of a record are identical: a distinct over the columns used keeps one per record.
    rec = (
        tables.records(spark, tables_dir)
        .select("record_id", "collected_at", *NUMERIC_FEATURES)
        .distinct()
        .withColumn("_month", fx.utc_month("collected_at"))
    )
    ref_month = F.lit(reference_month)
    edges = D.decile_edges(rec.filter(F.col("_month") == ref_month), NUMERIC_FEATURES)
    rows = rec.filter(F.col("_month") >= ref_month)
    side = F.when(F.col("_month") == ref_month, F.lit("ref")).otherwise(F.lit("cmp"))
    group = F.when(F.col("_month") > ref_month, F.col("_month"))
    out = D.psi(rows, NUMERIC_FEATURES, edges, side, group)
    return out.select("column_name", F.col("_group").alias("month"), "n_values", "psi")


def _psi_sql(ref: str, cmp: str, group_expr: str, columns: list[str]) -> str:
    """DuckDB text: PSI per column and group, reference rows in `ref`, compared in `cmp`."""
    parts = []
    for c in columns:
        parts.append(
            f"""
  SELECT '{c}' AS column_name, g, any_value(nb) AS n_bins, any_value(bt) AS n_values,
         sum((sb - sa) * ln(sb / sa)) AS psi
  FROM (
    WITH e AS (SELECT list_sort(list_distinct(quantile_cont(CAST({c} AS DOUBLE), [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]))) AS edges
               FROM {ref}),
    rb AS (SELECT len(list_filter(edges, lambda x: x < {c})) AS bin, count(*) AS a FROM {ref}, e WHERE {c} IS NOT NULL GROUP BY 1),
    cb AS (SELECT {group_expr} AS g, len(list_filter(edges, lambda x: x < {c})) AS bin, count(*) AS b
           FROM {cmp}, e WHERE {c} IS NOT NULL GROUP BY 1, 2),
    ct AS (SELECT g, sum(b) AS bt FROM cb GROUP BY g),
    grid AS (SELECT ct.g, ct.bt, r.bin, len(edges) + 1 AS nb FROM ct, e, range(len(edges) + 1) r(bin))
    SELECT grid.g, nb, bt,
           CASE WHEN coalesce(cb.b, 0) = 0 THEN 0.0001 ELSE cb.b / bt END AS sb,
           CASE WHEN coalesce(rb.a, 0) = 0 THEN 0.0001 ELSE rb.a / (SELECT sum(a) FROM rb) END AS sa
    FROM grid LEFT JOIN cb ON grid.g IS NOT DISTINCT FROM cb.g AND grid.bin = cb.bin
    LEFT JOIN rb ON grid.bin = rb.bin)
  GROUP BY g"""
        )
    return " UNION ALL ".join(parts)


FEATURE_DRIFT_SQL = f"""WITH {SPLIT_CTES},
  tr AS (SELECT * FROM splitted WHERE split = 'train'),
  te AS (SELECT * FROM splitted WHERE split = 'test')
SELECT column_name, CAST(n_bins AS INTEGER) AS n_bins, psi FROM ({_psi_sql('tr', 'te', 'NULL', NUMERIC_FEATURES)})"""

MONTHLY_FEATURE_DRIFT_SQL = f"""WITH
  d AS (SELECT *, CAST(date_trunc('month', collected_at AT TIME ZONE 'UTC') AS DATE) AS month
        FROM (SELECT DISTINCT * FROM census_records)),
  jan AS (SELECT * FROM d WHERE month = DATE '2024-01-01'),
  later AS (SELECT * FROM d WHERE month > DATE '2024-01-01')
SELECT column_name, g AS month, CAST(n_values AS BIGINT) AS n_values, psi
FROM ({_psi_sql('jan', 'later', 'month', NUMERIC_FEATURES)})"""


def compare_panel_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring run of a panel against the one before: records, flipped predictions and scores.

    score_distance is the area between the two runs' cumulative score curves, so it is in the
    scores' own unit: if all scores rise by 0.1, it is 0.1.
    """
    run, finite = ["panel_id", "model_name", "run_id"], F.abs("score") < float("inf")
    rows = tables.read_table(spark, tables_dir, "panel_predictions").distinct().withColumn("score", F.when(finite & ~F.isnan("score"), F.col("score")))
    in_order = Window.partitionBy("panel_id", "model_name").orderBy("started", "run_id")
    runs = rows.groupBy(*run).agg(F.min("scored_at").alias("started"), F.count("*").alias("n")).select(
        *run, "n", F.lag("run_id").over(in_order).alias("previous_run_id"), F.lag("n").over(in_order).alias("n_previous"), F.lead("run_id").over(in_order).alias("next_run_id"))

    # every row is compared twice: with the run before its own and with the one after
    placed = rows.select(*run, "record_id", "predicted", "score").join(runs.select(*run, "previous_run_id", "next_run_id"), run)
    side = lambda name: F.struct("predicted", "score").alias(name)
    now = placed.filter("previous_run_id IS NOT NULL").select(*run, "record_id", side("now"))
    before = placed.filter("next_run_id IS NOT NULL").select("panel_id", "model_name", F.col("next_run_id").alias("run_id"), "record_id", side("before"))
    common = now.join(before, [*run, "record_id"]).groupBy(*run).agg(
        F.count("*").alias("n_common"), F.count_if(F.col("now.predicted") != F.col("before.predicted")).alias("n_flipped"),
        F.avg(F.col("now.score") - F.col("before.score")).alias("mean_change"))

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    scores = now.select(*run, "now.score", one.alias("a"), none.alias("b")).unionAll(before.select(*run, "before.score", none.alias("a"), one.alias("b"))).filter("score IS NOT NULL")
    counted = ranks.counts_below(scores.groupBy(*run, "score").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), run, "score", ["a", "b"], following="next_score")
    totals = counted.groupBy(*run).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b")).filter("all_a > 0 AND all_b > 0")
    share = lambda c: (F.col(c) + F.col(f"{c}_below")) / F.col(f"all_{c}")
    apart = counted.join(totals, run).groupBy(*run).agg(F.coalesce(F.sum(F.abs(share("a") - share("b")) * (F.col("next_score") - F.col("score"))), F.lit(0.0)).alias("score_distance"))
    found = runs.filter("previous_run_id IS NOT NULL").join(common, run, "left").join(apart, run, "left").withColumns({c: F.coalesce(c, none) for c in ("n_common", "n_flipped")})
    return found.select(*run, "previous_run_id", "n_common", (F.col("n") - F.col("n_common")).alias("n_new"), (F.col("n_previous") - F.col("n_common")).alias("n_gone"), "n_flipped", "mean_change", "score_distance")


COMPARE_PANEL_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score) FROM panel_predictions),
runs AS (
  SELECT panel_id, model_name, run_id, lag(run_id) OVER (PARTITION BY panel_id, model_name ORDER BY min(scored_at), run_id) AS previous_run_id
  FROM d GROUP BY panel_id, model_name, run_id),
pairs AS (SELECT * FROM runs WHERE previous_run_id IS NOT NULL),
now AS (SELECT p.*, d.record_id, d.predicted, d.score FROM pairs p JOIN d USING (panel_id, model_name, run_id)),
before AS (
  SELECT p.*, d.record_id, d.predicted, d.score FROM pairs p
  JOIN d ON d.panel_id = p.panel_id AND d.model_name = p.model_name AND d.run_id = p.previous_run_id),
both_runs AS (
  SELECT panel_id, model_name, run_id, previous_run_id, count(*) FILTER (n.predicted IS NOT NULL AND b.predicted IS NOT NULL) AS n_common,
         count(*) FILTER (b.predicted IS NULL) AS n_new, count(*) FILTER (n.predicted IS NULL) AS n_gone,
         count(*) FILTER (n.predicted <> b.predicted) AS n_flipped, avg(n.score - b.score) AS mean_change
  FROM now n FULL JOIN before b USING (panel_id, model_name, run_id, previous_run_id, record_id) GROUP BY ALL),
scores AS (
  SELECT panel_id, model_name, run_id, score, 1 AS a, 0 AS b FROM now WHERE score IS NOT NULL
  UNION ALL SELECT panel_id, model_name, run_id, score, 0, 1 FROM before WHERE score IS NOT NULL),
steps AS (
  SELECT panel_id, model_name, run_id, sum(sum(a)) OVER upto / sum(sum(a)) OVER whole AS fa, sum(sum(b)) OVER upto / sum(sum(b)) OVER whole AS fb,
         lead(score) OVER upto - score AS width
  FROM scores GROUP BY panel_id, model_name, run_id, score
  WINDOW upto AS (PARTITION BY panel_id, model_name, run_id ORDER BY score), whole AS (PARTITION BY panel_id, model_name, run_id)),
apart AS (SELECT panel_id, model_name, run_id, coalesce(sum(abs(fa - fb) * width), 0) AS score_distance FROM steps GROUP BY ALL)
SELECT panel_id, model_name, run_id, previous_run_id, n_common, n_new, n_gone, n_flipped, mean_change, score_distance
FROM both_runs LEFT JOIN apart USING (panel_id, model_name, run_id)"""
