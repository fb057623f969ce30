"""Evaluation jobs over stored predictions: metrics per run and model, reports and checks."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions import category_key
from plumbline.operators import calibration
from plumbline.operators import metrics as M
from plumbline.plans.sql import category_sql, normalized
from plumbline.schema import POSITIVE, STRING_FEATURES
from plumbline.sources import tables
from plumbline.sources.reports import write_metric_documents
from plumbline.workspace import run_dir

GROUPS = ["run_id", "model_name"]


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored predictions with the normalised, usable label of their record."""
    return M.labelled_predictions(tables.predictions(spark, tables_dir), tables.labels(spark, tables_dir))


_SCORED_SQL = f"""
  lab AS (SELECT DISTINCT record_id, {normalized('income')} AS label FROM census_labels),
  s AS (SELECT p.*, l.label FROM (SELECT DISTINCT * FROM model_predictions) p JOIN lab l USING (record_id)
        WHERE l.label IN ('<=50K', '>50K'))"""

_CONF_SQL = f"""{_SCORED_SQL},
  conf AS (SELECT run_id, model_name, label, predicted, count(*) AS n FROM s GROUP BY ALL),
  roles AS (
    SELECT run_id, model_name, label AS cls, n AS support, CASE WHEN label = predicted THEN n ELSE 0 END AS tp,
           CASE WHEN label <> predicted THEN n ELSE 0 END AS fn, 0 AS fp FROM conf
    UNION ALL
    SELECT run_id, model_name, predicted, 0, 0, 0, CASE WHEN label <> predicted THEN n ELSE 0 END FROM conf),
  pc AS (
    SELECT run_id, model_name, cls, sum(support) AS support, sum(tp) AS tp, sum(fn) AS fn, sum(fp) AS fp
    FROM roles GROUP BY ALL),
  cls AS (
    SELECT run_id, model_name, cls AS entry,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
           coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           CAST(support AS DOUBLE) AS support
    FROM pc)"""


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    conf = M.confusion_matrix(scored_rows(spark, tables_dir), GROUPS)
    return conf.select(*GROUPS, "label", "predicted", F.col("n").cast("bigint"))


CONFUSION_MATRIX_BY_MODEL_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, model_name, label, predicted, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY ALL"""


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accuracy(M.confusion_matrix(scored_rows(spark, tables_dir), GROUPS), GROUPS)


ACCURACY_BY_MODEL_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, model_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(label = predicted) AS BIGINT) AS n_correct,
       count_if(label = predicted) / count(*) AS accuracy
FROM s GROUP BY ALL"""


def f1_macro_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.f1_scores(M.confusion_matrix(scored_rows(spark, tables_dir), GROUPS), GROUPS)


F1_MACRO_BY_MODEL_SQL = f"""
WITH {_CONF_SQL}
SELECT run_id, model_name, avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
FROM cls GROUP BY ALL"""


def classification_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(M.confusion_matrix(scored_rows(spark, tables_dir), GROUPS), GROUPS)


CLASSIFICATION_REPORT_BY_MODEL_SQL = f"""
WITH {_CONF_SQL},
  acc AS (SELECT run_id, model_name, count_if(label = predicted) / count(*) AS a, CAST(count(*) AS DOUBLE) AS n
          FROM s GROUP BY ALL),
  av AS (SELECT run_id, model_name, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
                sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
                sum(f1 * support) / sum(support) AS wf
         FROM cls GROUP BY ALL)
SELECT * FROM cls
UNION ALL SELECT run_id, model_name, 'accuracy', a, a, a, n FROM acc
UNION ALL SELECT run_id, model_name, 'macro avg', mp, mr, mf, n FROM av JOIN acc USING (run_id, model_name)
UNION ALL SELECT run_id, model_name, 'weighted avg', wp, wr, wf, n FROM av JOIN acc USING (run_id, model_name)"""


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(scored_rows(spark, tables_dir), GROUPS)


_AUC_TAIL_SQL = """
  ps AS (SELECT run_id, model_name, score, count_if(label = '>50K') AS p, count_if(label <> '>50K') AS q
         FROM s WHERE score IS NOT NULL GROUP BY ALL),
  cum AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY run_id, model_name ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb FROM ps),
  auc AS (SELECT run_id, model_name, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_neg,
                 CASE WHEN sum(p) > 0 AND sum(q) > 0
                      THEN sum(p * (qb + q / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(q)) END AS roc_auc
          FROM cum GROUP BY ALL)"""

ROC_AUC_BY_MODEL_SQL = f"WITH {_SCORED_SQL}, {_AUC_TAIL_SQL} SELECT * FROM auc"


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc_binned(scored_rows(spark, tables_dir), GROUPS)


def evaluation_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluation(scored_rows(spark, tables_dir), GROUPS)


def evaluated_tables(spark: SparkSession, scored: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the per-group metrics and classification reports once and read them back.

    The scored rows are read once, into counts per (group, label, prediction, score), which
    are written; every metric is a sum over those cells, and reports are built from the small
    written tables. Nothing the size of the scored rows is cached.
    """
    M.scored_cells(scored, GROUPS).write.parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    M.evaluation(cells, GROUPS, weight="n").write.parquet(f"{root}/metrics")
    M.classification_report(M.confusion_matrix(cells, GROUPS, weight="n"), GROUPS).write.parquet(
        f"{root}/class_report"
    )
    return spark.read.parquet(f"{root}/metrics"), spark.read.parquet(f"{root}/class_report")


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro F1 and exact AUC per run and model; also writes the JSON reports."""
    root = run_dir(spark, "evaluate_models", tables_dir)
    ev, report = evaluated_tables(spark, scored_rows(spark, tables_dir), root)
    write_metric_documents(ev, report, f"{root}/reports")
    return ev


EVALUATE_MODELS_SQL = f"""
WITH {_CONF_SQL}, {_AUC_TAIL_SQL},
  acc AS (SELECT run_id, model_name, CAST(count(*) AS BIGINT) AS n_rows,
                 count_if(label = predicted) / count(*) AS accuracy FROM s GROUP BY ALL),
  f AS (SELECT run_id, model_name, avg(f1) AS f1_macro FROM cls GROUP BY ALL)
SELECT acc.run_id, acc.model_name, n_rows, accuracy, f1_macro, roc_auc
FROM acc JOIN f USING (run_id, model_name) LEFT JOIN auc USING (run_id, model_name)"""


def write_metric_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON report per run and model and one combined report per run."""
    root = run_dir(spark, "write_metric_reports", tables_dir)
    ev, report = evaluated_tables(spark, scored_rows(spark, tables_dir), root)
    return write_metric_documents(ev, report, f"{root}/reports")


def best_decision_threshold(spark: SparkSession, tables_dir: str, gate: float = 0.75) -> DataFrame:
    """For each run and model the score threshold with the highest macro F1, and whether it would pass the gate."""
    scored = scored_rows(spark, tables_dir).filter("score IS NOT NULL AND NOT isnan(score)")
    stored = M.confusion_matrix(scored, GROUPS)
    rows = M.accuracy(stored, GROUPS).select(*GROUPS, "n_rows").join(M.f1_scores(stored, GROUPS).select(*GROUPS, "f1_macro"), GROUPS)
    return rows.join(M.best_thresholds(scored, GROUPS), GROUPS).select(*GROUPS, "n_rows", "f1_macro", "threshold", "best_f1_macro", (F.col("best_f1_macro") >= gate).alias("passed"))


BEST_DECISION_THRESHOLD_SQL = f"""
WITH {_SCORED_SQL},
used AS (SELECT * FROM s WHERE score IS NOT NULL AND NOT isnan(score)),
per_score AS (
  SELECT run_id, model_name, score, count_if(label = '>50K') AS p, count_if(label <> '>50K') AS q FROM used GROUP BY ALL),
running AS (
  SELECT *, sum(p) OVER up AS tp, sum(q) OVER up AS fp, sum(p) OVER (PARTITION BY run_id, model_name) - sum(p) OVER up AS fn,
         sum(q) OVER (PARTITION BY run_id, model_name) - sum(q) OVER up AS tn
  FROM per_score WINDOW up AS (PARTITION BY run_id, model_name ORDER BY score DESC)),
tried AS (
  SELECT run_id, model_name, score,
         list_avg([2.0 * tp / nullif(2 * tp + fp + fn, 0), 2.0 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1 FROM running),
best AS (SELECT run_id, model_name, max(f1) AS best_f1_macro FROM tried GROUP BY ALL),
chosen AS (
  SELECT run_id, model_name, max(score) AS threshold, any_value(best_f1_macro) AS best_f1_macro
  FROM tried JOIN best USING (run_id, model_name) WHERE f1 >= best_f1_macro - 1e-12 GROUP BY ALL),
stored AS (
  SELECT run_id, model_name, count(*) AS n_rows, count_if(label = '>50K' AND predicted = '>50K') AS tp, count_if(label <> '>50K' AND predicted = '>50K') AS fp,
         count_if(label = '>50K' AND predicted <> '>50K') AS fn, count_if(label <> '>50K' AND predicted <> '>50K') AS tn FROM used GROUP BY ALL)
SELECT run_id, model_name, CAST(n_rows AS BIGINT) AS n_rows,
       list_avg([2.0 * tp / nullif(2 * tp + fp + fn, 0), 2.0 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1_macro,
       threshold, best_f1_macro, best_f1_macro >= 0.75 AS passed
FROM stored JOIN chosen USING (run_id, model_name)"""


def prediction_stability(
    spark: SparkSession, tables_dir: str, min_var: float = 1e-6, max_var: float = 0.25
) -> DataFrame:
    """Mean and population variance of each model's scores per run, checked against bounds."""
    # Repeated rows are exact copies; the distinct runs over the key columns and the score.
    pred = (
        tables.predictions(spark, tables_dir)
        .select(*GROUPS, "record_id", "score")
        .distinct()
        .filter(F.col("score").isNotNull())
    )
    out = pred.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("score").alias("mean_score"),
        F.var_pop("score").alias("var_score"),
    )
    return out.withColumn("stable", F.col("var_score").between(F.lit(min_var), F.lit(max_var)))


PREDICTION_STABILITY_SQL = """
SELECT run_id, model_name, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score, var_pop(score) AS var_score,
       var_pop(score) BETWEEN 1e-6 AND 0.25 AS stable
FROM (SELECT DISTINCT * FROM model_predictions) WHERE score IS NOT NULL GROUP BY ALL"""


def prediction_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and model: repeats, conflicts, null scores, unknown and missing records."""
    pred = tables.predictions(spark, tables_dir)
    known = tables.records(spark, tables_dir).select("record_id").distinct()
    rows = pred.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("predicted").isNull()).alias("_null_pred")
    )
    # Distinct rows, then distinct (predicted, score) versions per record: two hash
    # aggregates instead of a distinct-count expansion.
    versions = pred.distinct().groupBy(*GROUPS, "record_id", "predicted", "score").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_record = versions.groupBy(*GROUPS, "record_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.col("score").isNull(), F.col("_rows")).otherwise(0)).alias("_nulls"),
        F.count(F.lit(1)).alias("_versions"),
    )
    flagged = per_record.join(known.withColumn("_known", F.lit(True)), "record_id", "left")
    per_model = flagged.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_rows").alias("_distinct_rows"),
        F.count_if(F.col("_versions") > 1).alias("n_conflicting"),
        F.sum("_nulls").alias("n_null_score"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
    )
    per_run = per_record.select("run_id", "record_id").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_run_records")
    )
    out = rows.join(per_model, GROUPS).join(per_run, "run_id")
    return out.select(
        *GROUPS,
        F.col("n_rows").cast("bigint"),
        F.col("n_records").cast("bigint"),
        (F.col("n_rows") - F.col("_distinct_rows")).cast("bigint").alias("n_repeated"),
        F.col("n_conflicting").cast("bigint"),
        F.col("n_null_score").cast("bigint"),
        F.col("n_unknown").cast("bigint"),
        (F.col("_run_records") - F.col("n_records")).cast("bigint").alias("n_missing"),
        (
            (F.col("n_conflicting") == 0)
            & (F.col("n_unknown") == 0)
            & (F.col("_run_records") == F.col("n_records"))
            & (F.col("_null_pred") == 0)
        ).alias("ok"),
    )


PREDICTION_INTEGRITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_predictions),
rows AS (SELECT run_id, model_name, count(*) AS n_rows, count_if(predicted IS NULL) AS null_pred
         FROM model_predictions GROUP BY ALL),
dr AS (SELECT run_id, model_name, count(*) AS n_distinct, count_if(score IS NULL) AS n_null_score,
              count(DISTINCT record_id) AS n_records FROM d GROUP BY ALL),
conf AS (SELECT run_id, model_name, count(*) AS n_conflicting FROM (
           SELECT run_id, model_name, record_id FROM d GROUP BY ALL
           HAVING count(DISTINCT (predicted, score)) > 1) GROUP BY ALL),
unk AS (SELECT run_id, model_name, count(DISTINCT record_id) AS n_unknown FROM d
        WHERE record_id NOT IN (SELECT record_id FROM census_records) GROUP BY ALL),
run AS (SELECT run_id, count(DISTINCT record_id) AS run_records FROM d GROUP BY ALL)
SELECT run_id, model_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_records AS BIGINT) AS n_records,
       CAST(n_rows - n_distinct AS BIGINT) AS n_repeated, CAST(coalesce(n_conflicting, 0) AS BIGINT) AS n_conflicting,
       CAST(n_null_score AS BIGINT) AS n_null_score, CAST(coalesce(n_unknown, 0) AS BIGINT) AS n_unknown,
       CAST(run_records - n_records AS BIGINT) AS n_missing,
       coalesce(n_conflicting, 0) = 0 AND coalesce(n_unknown, 0) = 0 AND run_records = n_records AND null_pred = 0 AS ok
FROM rows JOIN dr USING (run_id, model_name) JOIN run USING (run_id)
LEFT JOIN conf USING (run_id, model_name) LEFT JOIN unk USING (run_id, model_name)"""


def model_scores_by_enumerator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and positive shares of stored predictions per run, model and enumerator.

    Shows whether one collection channel drives model errors. Rows as in accuracy_by_model,
    each with the enumerator of its record; the aggregate is partial, so the bulk channel
    holding a large share of rows is combined map-side.
    """
    scored = scored_rows(spark, tables_dir)
    owners = tables.records(spark, tables_dir).select("record_id", "enumerator_id").distinct()
    rows = scored.join(owners, "record_id")
    out = rows.groupBy(*GROUPS, "enumerator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"),
        F.count_if(F.col("predicted") == F.lit(">50K")).alias("n_pred_pos"),
        F.count_if(F.col("label") == F.lit(">50K")).alias("n_true_pos"),
    )
    return out.select(
        *GROUPS,
        "enumerator_id",
        F.col("n_rows").cast("bigint"),
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        (F.col("n_pred_pos") / F.col("n_rows")).alias("predicted_positive_share"),
        (F.col("n_true_pos") / F.col("n_rows")).alias("label_positive_share"),
    )


MODEL_SCORES_BY_ENUMERATOR_SQL = f"""
WITH {_SCORED_SQL},
  o AS (SELECT DISTINCT record_id, enumerator_id FROM census_records)
SELECT run_id, model_name, enumerator_id, CAST(count(*) AS BIGINT) AS n_rows,
       count_if(label = predicted) / count(*) AS accuracy,
       count_if(predicted = '>50K') / count(*) AS predicted_positive_share,
       count_if(label = '>50K') / count(*) AS label_positive_share
FROM s JOIN o USING (record_id) GROUP BY ALL"""


def audit_group_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection and error rates of each model by sex and by race, to find groups it treats worse.

    Spellings of a group that differ in case or outer white space count as one; unknown values are
    a group of their own. Rows are counted once per combination of both attributes, and only those
    few counts are then summed per attribute. ``impact_ratio`` compares a group's share of
    positive predictions with that of the group selected most.
    """
    people = tables.records(spark, tables_dir).select(
        "record_id", category_key("sex").alias("sex"), category_key("race").alias("race")
    ).distinct()
    positive, selected = F.col("label") == ">50K", F.col("predicted") == ">50K"
    cells = scored_rows(spark, tables_dir).join(people, "record_id").groupBy(*GROUPS, "sex", "race").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(positive).alias("positive"),
        F.count_if(selected).alias("selected"),
        F.count_if(positive & selected).alias("hits"),
    )
    counts = ["n", "positive", "selected", "hits"]
    attributes = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("category")) for a in ("sex", "race")])
    groups = cells.select(*GROUPS, *counts, F.inline(attributes)).groupBy(*GROUPS, "attribute", "category").agg(
        *[F.sum(c).alias(c) for c in counts]
    )
    rates = groups.select(
        *GROUPS,
        "attribute",
        "category",
        F.col("n").alias("n_rows"),
        (F.col("positive") / F.col("n")).alias("positive_share"),
        (F.col("selected") / F.col("n")).alias("selected_share"),
        F.try_divide("hits", "positive").alias("true_positive_rate"),
        F.try_divide(F.col("selected") - F.col("hits"), F.col("n") - F.col("positive")).alias("false_positive_rate"),
    )
    most = F.max("selected_share").over(Window.partitionBy(*GROUPS, "attribute"))
    return rates.withColumn("impact_ratio", F.try_divide(F.col("selected_share"), most))


AUDIT_GROUP_FAIRNESS_SQL = f"""
WITH {_SCORED_SQL},
  people AS (SELECT DISTINCT record_id, {category_sql('sex')} AS sex, {category_sql('race')} AS race
             FROM census_records),
  j AS (SELECT run_id, model_name, sex, race, label = '>50K' AS pos, predicted = '>50K' AS sel
        FROM s JOIN people USING (record_id)),
  long AS (SELECT run_id, model_name, 'sex' AS attribute, sex AS category, pos, sel FROM j
           UNION ALL SELECT run_id, model_name, 'race', race, pos, sel FROM j),
  g AS (SELECT run_id, model_name, attribute, category, CAST(count(*) AS BIGINT) AS n_rows,
               count_if(pos) / count(*) AS positive_share, count_if(sel) / count(*) AS selected_share,
               count_if(sel AND pos) / nullif(count_if(pos), 0) AS true_positive_rate,
               count_if(sel AND NOT pos) / nullif(count_if(NOT pos), 0) AS false_positive_rate
        FROM long GROUP BY ALL)
SELECT *, selected_share / nullif(max(selected_share) OVER (PARTITION BY run_id, model_name, attribute), 0)
            AS impact_ratio
FROM g"""


#: Fewest rows of a group that is reported as weak.
LEAST_GROUP_ROWS = 100
_ONE_OR_TWO = [*[(c, None) for c in sorted(STRING_FEATURES)], *combinations(sorted(STRING_FEATURES), 2)]


def find_weak_groups(spark: SparkSession, tables_dir: str, least_rows: int = LEAST_GROUP_ROWS) -> DataFrame:
    """Groups of records, described by one or two categories, in which a model errs more than it does overall.

    A group of two categories is reported only where it is worse than each of the two alone, so the
    pair itself says something. Categories are those of ``audit_group_fairness``, unknown values
    included. Rows are counted once per combination of all categories, and those counts are then
    summed for every group. ``extra_errors`` are the errors beyond the model's usual share.
    """
    people = tables.records(spark, tables_dir).select("record_id", *[category_key(c).alias(c) for c in STRING_FEATURES]).distinct()
    counts = [F.sum("n").alias("n"), F.sum("errors").alias("errors")]
    cells = scored_rows(spark, tables_dir).join(people, "record_id").groupBy(*GROUPS, *STRING_FEATURES).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") != F.col("predicted")).alias("errors"))
    none = F.lit(None).cast("string")
    described = F.array(*[
        F.struct(F.lit(a).alias("column_1"), F.col(a).alias("category_1"), (F.lit(b) if b else none).alias("column_2"), (F.col(b) if b else none).alias("category_2"))
        for a, b in _ONE_OR_TWO])
    names = ["column_1", "category_1", "column_2", "category_2"]
    groups = cells.select(*GROUPS, "n", "errors", F.inline(described)).groupBy(*GROUPS, *names).agg(*counts).withColumn("error_share", F.col("errors") / F.col("n"))
    usual = cells.groupBy(*GROUPS).agg((F.sum("errors") / F.sum("n")).alias("usual"))
    found = groups.filter(F.col("n") >= least_rows).join(usual, GROUPS).filter("error_share > usual")
    for i in (1, 2):
        alone = groups.filter("column_2 IS NULL").select(*[F.col(c).alias(f"_{c}") for c in GROUPS], F.col("column_1").alias("_column"), F.col("category_1").alias("_category"), F.col("error_share").alias(f"alone_{i}"))
        same = [F.col(c) == F.col(f"_{c}") for c in GROUPS] + [F.col(f"column_{i}") == F.col("_column"), F.col(f"category_{i}").eqNullSafe(F.col("_category"))]
        found = found.join(alone, same, "left").drop("_column", "_category", *[f"_{c}" for c in GROUPS])
    return found.filter("column_2 IS NULL OR error_share > greatest(alone_1, alone_2)").select(
        *GROUPS, *names, F.col("n").alias("n_rows"), "error_share", (F.col("n") * (F.col("error_share") - F.col("usual"))).alias("extra_errors"))


def _weak_group_sql(a: str, b: str | None) -> str:
    second = f"'{b}', {b}" if b else "NULL, NULL"
    return f"SELECT run_id, model_name, '{a}' AS column_1, {a} AS category_1, {second}, wrong FROM j"


FIND_WEAK_GROUPS_SQL = f"""
WITH {_SCORED_SQL},
  people AS (SELECT DISTINCT record_id, {', '.join(f"{category_sql(c)} AS {c}" for c in STRING_FEATURES)} FROM census_records),
  j AS (SELECT *, label <> predicted AS wrong FROM s JOIN people USING (record_id)),
  usual AS (SELECT run_id, model_name, count_if(wrong) / count(*) AS usual FROM j GROUP BY ALL),
  long (run_id, model_name, column_1, category_1, column_2, category_2, wrong) AS ({' UNION ALL '.join(_weak_group_sql(a, b) for a, b in _ONE_OR_TWO)}),
  g AS (SELECT run_id, model_name, column_1, category_1, column_2, category_2, count(*) AS n_rows, count_if(wrong) / count(*) AS error_share FROM long GROUP BY ALL)
SELECT g.*, n_rows * (error_share - usual) AS extra_errors
FROM g JOIN usual USING (run_id, model_name)
WHERE n_rows >= {LEAST_GROUP_ROWS} AND error_share > usual AND (column_2 IS NULL OR NOT EXISTS (
  SELECT 1 FROM g o WHERE o.run_id = g.run_id AND o.model_name = g.model_name AND o.column_2 IS NULL AND o.error_share >= g.error_share
    AND ((o.column_1 = g.column_1 AND o.category_1 IS NOT DISTINCT FROM g.category_1) OR (o.column_1 = g.column_2 AND o.category_1 IS NOT DISTINCT FROM g.category_2))))"""


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn each model's stored scores into probabilities that match how often such records are labelled '>50K'.

    Fitted for each run and model on its labelled rows, and saved under ``calibration`` of the run's
    folder; applied to every stored prediction.
    """
    root = run_dir(spark, "calibrate_scores", tables_dir)
    rows = tables.predictions(spark, tables_dir).select(*GROUPS, "record_id", "score").distinct()
    calibration.fit_calibration(M.labelled_predictions(rows, tables.labels(spark, tables_dir)), GROUPS, POSITIVE).write.parquet(f"{root}/calibration")
    return calibration.calibrated(rows, spark.read.parquet(f"{root}/calibration"), GROUPS)
