"""Classification metrics over scored rows, grouped by any key columns (run, model, ...).

Everything is computed from two small aggregates: the confusion counts per group and, for
AUC, the positive and negative counts per distinct score. Only those aggregates shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline import functions as fx
from plumbline.operators import ranks
from plumbline.operators.clean import distinct_labels
from plumbline.schema import LABEL, POSITIVE


def labelled_predictions(predictions: DataFrame, labels: DataFrame, key: str = "record_id") -> DataFrame:
    """Distinct prediction rows joined with normalised, usable labels (column ``label``).

    Repeated prediction rows are exact copies, so the distinct runs over the columns the
    metrics use (the scoring time is left out of the shuffle).
    """
    lab = distinct_labels(labels.select(key, LABEL), key).select(
        key, fx.normalize_label(LABEL).alias("label")
    ).filter(fx.is_usable_label("label"))
    used = [c for c in predictions.columns if c != "scored_at"]
    return predictions.select(*used).distinct().join(lab, key)


def _rows(weight: str | None):
    """Row count, or the sum of a weight column when rows stand for several rows."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def scored_cells(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows per (group..., label, predicted, score): one pass that feeds every metric.

    Confusion counts and per-score counts are both sums over these cells (pass
    ``weight="n"``), so the scored rows are read once however many metrics follow.
    """
    return scored.groupBy(*groups, "label", "predicted", "score").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame, groups: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per (group..., label, predicted) combination that occurs; a partial aggregate."""
    return scored.groupBy(*groups, "label", "predicted").agg(_rows(weight).alias("n"))


def accuracy(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    out = confusion.groupBy(*groups).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("n_correct"),
    )
    return out.select(
        *groups,
        F.col("n_rows").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class; classes are labels and predictions."""
    roles = F.array(
        F.struct(F.col("label").alias("cls"), F.lit(True).alias("is_true")),
        F.struct(F.col("predicted").alias("cls"), F.lit(False).alias("is_true")),
    )
    hit = F.col("label") == F.col("predicted")
    exploded = confusion.select(*groups, "label", "predicted", "n", F.inline(roles))
    stats = exploded.groupBy(*groups, "cls").agg(
        F.sum(F.when(F.col("is_true"), F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("is_true") & hit, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("is_true") & ~hit, F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when(~F.col("is_true") & ~hit, F.col("n")).otherwise(0)).alias("fp"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return stats.select(
        *groups,
        F.col("cls").alias("entry"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.col("support").cast("double").alias("support"),
    )


def f1_scores(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Macro F1 (unweighted class mean) and weighted F1 (by true support) per group."""
    pc = per_class(confusion, groups)
    return pc.groupBy(*groups).agg(
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    )


def classification_report(confusion: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows per group."""
    pc = per_class(confusion, groups)
    total = pc.groupBy(*groups).agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("n"),
    )
    acc = accuracy(confusion, groups).select(*groups, "accuracy")
    total = total.join(acc, list(groups))
    avgs = total.select(
        *groups,
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("entry"),
                    F.col("accuracy").alias("precision"),
                    F.col("accuracy").alias("recall"),
                    F.col("accuracy").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("macro avg").alias("entry"),
                    F.col("mp").alias("precision"),
                    F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("entry"),
                    F.col("wp").alias("precision"),
                    F.col("wr").alias("recall"),
                    F.col("wf").alias("f1"),
                    F.col("n").alias("support"),
                ),
            )
        ),
    )
    return pc.unionByName(avgs)


# ----------------------------------------------------------------------------- ROC AUC

def score_counts(
    scored: DataFrame, groups: Sequence[str], positive: str = POSITIVE, weight: str | None = None
) -> DataFrame:
    """Positive and negative rows per (group, distinct score); rows with a null score dropped."""
    pos = (F.col("label") == F.lit(positive)).cast("long")
    w = F.lit(1) if weight is None else F.col(weight)
    return (
        scored.filter(F.col("score").isNotNull())
        .groupBy(*groups, "score")
        .agg(F.sum(pos * w).alias("p"), F.sum((1 - pos) * w).alias("q"))
    )


def roc_auc(
    scored: DataFrame, groups: Sequence[str], positive: str = POSITIVE, weight: str | None = None
) -> DataFrame:
    """Exact ROC AUC per group, ties worth one half; null when a class is absent.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N). Negatives below
    a score come from running counts over score ranges, so no group sorts in one task.
    """
    g = list(groups)
    below = ranks.counts_below(score_counts(scored, g, positive, weight), g, "score", ["q"])
    contrib = below.select(*g, "p", "q", (F.col("p") * (F.col("q_below") + F.col("q") / F.lit(2.0))).alias("_c"))
    out = contrib.groupBy(*g).agg(
        F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"), F.sum("_c").alias("_area")
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return out.select(
        *g,
        F.col("n_pos").cast("bigint"),
        F.col("n_neg").cast("bigint"),
        F.when(both, F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
    )


def best_thresholds(scored: DataFrame, groups: Sequence[str], positive: str = POSITIVE) -> DataFrame:
    """The score threshold with the highest macro F1 per group: groups, threshold and best_f1_macro.

    From the threshold on, a row counts as positive. Every distinct score is tried at once, from
    the counts of positives and negatives below it. Values within 1e-12 of the highest are equal,
    and the largest of their thresholds is taken.
    """
    g = list(groups)
    below = ranks.counts_below(score_counts(scored, g, positive), g, "score", ["p", "q"])
    all_p, all_q = (F.col(f"all_{c}") for c in "pq")
    totals = below.groupBy(*g).agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    hit, miss, false_alarm, left = all_p - F.col("p_below"), F.col("p_below"), all_q - F.col("q_below"), F.col("q_below")
    f1 = lambda right: F.try_divide(2.0 * right, 2.0 * right + miss + false_alarm)  # null for a class that neither labels nor predictions have
    both = F.array_compact(F.array(f1(hit), f1(left)))
    tried = below.join(totals, g).select(*g, "score", (F.aggregate(both, F.lit(0.0), lambda a, b: a + b) / F.size(both)).alias("f1"))
    best = tried.groupBy(*g).agg(F.max("f1").alias("best_f1_macro"))
    return tried.join(best, g).filter(F.col("f1") >= F.col("best_f1_macro") - 1e-12).groupBy(*g).agg(F.max("score").alias("threshold"), F.first("best_f1_macro").alias("best_f1_macro"))


def roc_auc_binned(
    scored: DataFrame, groups: Sequence[str], positive: str = POSITIVE, bins_per_class: int = 200
) -> DataFrame:
    """Approximate ROC AUC from quantile bins, with counts exact; no per-score sort.

    Bin edges are approximate quantiles of each class's scores (one small row per group). A
    score equal to an edge has its own bin, so exact ties stay exact; pairs inside one open
    bin count one half. With at most 1/bins_per_class of either class in an open bin, the
    error is below 1/(2 * bins_per_class) plus the quantile error. Each row finds its bin by
    a binary search over the sorted edges (log2 of the edge count steps), and the only
    shuffle is the per-(group, bin) count.
    """
    g = list(groups)
    probs = F.array(*[F.lit((i + 0.5) / bins_per_class) for i in range(bins_per_class)])
    rows = scored.filter(F.col("score").isNotNull()).select(
        *g, "score", (F.col("label") == F.lit(positive)).cast("long").alias("_pos")
    )
    size = 1
    while size <= 2 * bins_per_class:
        size *= 2
    edges = (
        rows.groupBy(*g, "_pos")
        .agg(F.percentile_approx("score", probs, 50 * bins_per_class).alias("_e"))
        .groupBy(*g)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_e")))).alias("_edges"))
        .select(
            *g,
            F.concat(
                "_edges", F.array_repeat(F.lit(float("inf")), F.lit(size) - F.size("_edges"))
            ).alias("_edges"),
        )
    )
    located = rows.join(edges, g).withColumn("_below", F.lit(0))
    step = size // 2
    while step >= 1:
        cand = F.col("_below") + F.lit(step)
        located = located.withColumn(
            "_below", F.when(F.try_element_at("_edges", cand) < F.col("score"), cand).otherwise(F.col("_below"))
        )
        step //= 2
    on_edge = F.try_element_at("_edges", F.col("_below") + 1) == F.col("score")
    binned = (
        located.withColumn("_bin", F.col("_below") * 2 + F.when(on_edge, 1).otherwise(0))
        .groupBy(*g, "_bin")
        .agg(F.sum("_pos").alias("p"), F.sum(1 - F.col("_pos")).alias("q"))
    )
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    contrib = binned.withColumn("_qb", F.coalesce(F.sum("q").over(w), F.lit(0))).withColumn(
        "_c", F.col("p") * (F.col("_qb") + F.col("q") / F.lit(2.0))
    )
    out = contrib.groupBy(*g).agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"), F.sum("_c").alias("_a"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return out.select(
        *g,
        F.col("n_pos").cast("bigint"),
        F.col("n_neg").cast("bigint"),
        F.when(both, F.col("_a") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
    )


def evaluation(
    scored: DataFrame, groups: Sequence[str], positive: str = POSITIVE, weight: str | None = None
) -> DataFrame:
    """Rows used, accuracy, macro F1 and exact AUC per group."""
    g = list(groups)
    conf = confusion_matrix(scored, g, weight)
    acc = accuracy(conf, g).select(*g, "n_rows", "accuracy")
    f1 = f1_scores(conf, g).select(*g, "f1_macro")
    auc = roc_auc(scored, g, positive, weight).select(*g, "roc_auc")
    return acc.join(f1, g).join(auc, g, "left").select(*g, "n_rows", "accuracy", "f1_macro", "roc_auc")
