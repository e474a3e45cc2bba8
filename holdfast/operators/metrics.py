"""Classifier metrics over a table of `label` and `score`, per group.

Rows are pre-aggregated by distinct score before any shuffle, and order-dependent steps are range-partitioned
by score, so neither a huge group nor a very common score ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows, alias_columns, zero_if_null, share
from holdfast.functions.tiers import predicted_class, risk_tier
from holdfast.operators.ordering import (
    preceding_rows_window,
    range_partition,
    with_running_aggregates,
)

IS_VALID_PREDICTION = "label IN (0, 1) AND score BETWEEN 0 AND 1"

# Display names of the labels 0 and 1.
CLASS_NAMES = ("Active", "Churn")

# The cells of a confusion matrix, by actual and predicted label.
CONFUSION_CELLS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}

# The error in each class's CDF is at most 1 / (2 * 500) + 1 / 1000, so the AUC error is at most 0.004.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 1000


def _count_classes_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = alias_columns(positives=F.sum("label"), negatives=F.sum(1 - scored.label))
    return scored.groupBy(*group_cols, "score").agg(*counts)


def _class_totals() -> list[Column]:
    return alias_columns(positives=F.sum("positives"), negatives=F.sum("negatives"))


def _count_concordant_pairs(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum `positives`, `negatives` and `wins` per group, adding a win for each positive and preceding negative pair."""
    preceding_negatives = zero_if_null(
        F.sum("negatives").over(preceding_rows_window(group_cols, [order_col]))
    )
    pair_counts = counts.withColumn(
        "wins", counts.wins + counts.positives.cast("double") * preceding_negatives
    )
    return pair_counts.groupBy(*group_cols).agg(
        *_class_totals(), F.sum("wins").alias("wins")
    )


def _with_tie_correction(counts: DataFrame) -> DataFrame:
    return counts.withColumn("wins", F.expr("positives * (negatives / 2)"))


def _with_auc(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.withColumn(
        "auc", F.expr("try_divide(wins, double(positives) * negatives)")
    ).drop("wins")


def compute_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc`: the fraction of concordant pairs, with ties counting half.

    Pairs are counted within each range partition first, and then across the partitions of each group.
    """
    score_counts = _with_tie_correction(
        range_partition(
            _count_classes_by_score(scored, group_cols), [*group_cols, "score"]
        )
    )
    range_counts = _count_concordant_pairs(
        score_counts, [*group_cols, "range_no"], "score"
    )
    return _with_auc(_count_concordant_pairs(range_counts, group_cols, "range_no"))


def compute_approx_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate `compute_auc` to within 0.004, in one pass that shuffles a quantile sketch per class.

    Each class is represented by evenly spaced, equally weighted quantiles.
    """
    percentiles = F.lit([(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)])
    sketch = alias_columns(
        size=F.count("*"),
        points=F.percentile_approx("score", percentiles, _SKETCH_ACCURACY),
    )
    quantiles = (
        scored.groupBy(*group_cols, "label")
        .agg(*sketch)
        .withColumn("score", F.explode("points"))
    )
    score_counts = quantiles.groupBy(*group_cols, "score").agg(
        *alias_columns(
            positives=F.sum(F.expr("size * label")),
            negatives=F.sum(F.expr("size * (1 - label)")),
        )
    )
    group_auc = _with_auc(
        _count_concordant_pairs(_with_tie_correction(score_counts), group_cols, "score")
    )
    class_counts = {
        name: (group_auc[name] / _SKETCH_POINTS).cast("bigint")
        for name in ("positives", "negatives")
    }
    return group_auc.withColumns(class_counts)


def cumulative_counts_by_score(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return class counts per distinct score, with `earlier_*` totals over higher scores and `all_*` group totals."""
    counts = _count_classes_by_score(scored, group_cols).withColumn("scores", F.lit(1))
    return with_running_aggregates(
        counts, group_cols, [F.desc("score")], sums=["positives", "negatives", "scores"]
    )


def compute_roc_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve: the origin as point 0, then one point per distinct score in descending order."""
    # The highest score gives two points: the one before its rows are counted, and the one after.
    counted = F.explode(F.expr("if(earlier_scores = 0, array(0, 1), array(1))")).alias(
        "counted"
    )
    points = alias_columns(
        point_no=F.expr("earlier_scores + counted"),
        threshold=F.expr("if(counted = 1, score, NULL)"),
        fpr=F.expr(
            "try_divide(earlier_negatives + counted * negatives, all_negatives)"
        ),
        tpr=F.expr(
            "try_divide(earlier_positives + counted * positives, all_positives)"
        ),
    )
    return (
        cumulative_counts_by_score(scored, group_cols)
        .select("*", counted)
        .select(*group_cols, *points)
    )


def compute_auc_with_standard_error(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact `auc` of groups with both classes, and its standard error under stratified resampling.

    The error comes from the placement values of DeLong, DeLong and Clarke-Pearson (1988). It is the value a
    bootstrap converges to, computed without resampling.
    """
    placements = (
        cumulative_counts_by_score(scored, group_cols)
        .where("all_positives > 0 AND all_negatives > 0")
        .withColumn(
            "positives_place",
            F.expr("1 - (earlier_negatives + negatives / 2) / all_negatives"),
        )
        .withColumn(
            "negatives_place",
            F.expr("(earlier_positives + positives / 2) / all_positives"),
        )
    )

    def moment(class_col: str, power: int) -> Column:
        return F.sum(
            placements[class_col] * F.pow(f"{class_col}_place", power)
        ) / F.sum(class_col)

    def variance_of_mean(class_col: str) -> Column:
        return F.greatest(
            moment(class_col, 2) - moment(class_col, 1) ** 2, F.lit(0.0)
        ) / F.sum(class_col)

    standard_error = F.sqrt(
        variance_of_mean("positives") + variance_of_mean("negatives")
    )
    return placements.groupBy(*group_cols).agg(
        *alias_columns(auc=moment("positives", 1), auc_error=standard_error)
    )


def compute_confusion_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, with one column for each of the four `CONFUSION_CELLS`."""
    prediction = predicted_class(scored.score)
    cells = [
        F.count_if((scored.label == actual) & (prediction == predicted)).alias(name)
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]
    return scored.groupBy(*group_cols).agg(*cells)


def unpivot_confusion_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot `compute_confusion_counts` output into four rows of `actual`, `predicted` and `predictions` per group."""
    names = [F.lit(name) for name in CLASS_NAMES]
    cells = [
        {
            "actual": names[actual],
            "predicted": names[predicted],
            "predictions": counts[name],
        }
        for (actual, predicted), name in CONFUSION_CELLS.items()
    ]
    return counts.select(*group_cols, explode_rows(*cells))


def build_classification_report(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, averages, and accuracy from `compute_confusion_counts`."""
    matrix = {labels: counts[name] for labels, name in CONFUSION_CELLS.items()}

    def compute_class_metrics(label: int) -> dict[str, Column]:
        tp = matrix[label, label]
        support = matrix[label, 0] + matrix[label, 1]
        predicted_count = matrix[0, label] + matrix[1, label]
        f1 = share(2 * tp, predicted_count + support)
        return {
            "precision": share(tp, predicted_count),
            "recall": share(tp, support),
            "f1": f1,
            "support": support,
        }

    active = compute_class_metrics(0)
    churn = compute_class_metrics(1)
    total_support = active["support"] + churn["support"]

    def average(
        active_weight: Column | float, churn_weight: Column | float
    ) -> dict[str, Column]:
        means = {
            name: active[name] * active_weight + churn[name] * churn_weight
            for name in active
        }
        return means | {"support": total_support}

    null_metric = F.lit(None).cast("double")
    accuracy = (matrix[0, 0] + matrix[1, 1]) / total_support
    entries = {
        CLASS_NAMES[0]: active,
        CLASS_NAMES[1]: churn,
        "accuracy": {
            "precision": null_metric,
            "recall": null_metric,
            "f1": accuracy,
            "support": total_support,
        },
        "macro avg": average(0.5, 0.5),
        "weighted avg": average(
            active["support"] / total_support, churn["support"] / total_support
        ),
    }
    return counts.select(
        *group_cols,
        explode_rows(*[{"entry": F.lit(name), **row} for name, row in entries.items()]),
    )


def compute_calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare predicted and observed churn in each risk tier."""
    metrics = alias_columns(
        predictions=F.count("*"),
        churned=F.sum("label"),
        mean_score=F.avg("score"),
        churn_rate=F.avg("label"),
    )
    return scored.groupBy(
        *group_cols, risk_tier(scored.score, at_zero="none").alias("risk_tier")
    ).agg(*metrics)


def compute_decile_lift(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the churn count, lift and cumulative gain per score decile. Tied scores stay in one decile."""
    decile = F.expr(
        "int(10 * (earlier_positives + earlier_negatives) DIV (all_positives + all_negatives) + 1)"
    )
    deciles = (
        cumulative_counts_by_score(scored, group_cols)
        .groupBy(*group_cols, decile.alias("decile"))
        .agg(
            *alias_columns(
                predictions=F.sum(F.expr("positives + negatives")),
                churned=F.sum("positives"),
            )
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_churned = F.sum("churned").over(group_window)
    base_rate = total_churned / F.sum("predictions").over(group_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(deciles.churned / deciles.predictions, base_rate),
            "captured": F.try_divide(
                F.sum("churned").over(group_window.orderBy("decile")), total_churned
            ),
        }
    )


def find_best_f1_threshold(
    scored: DataFrame, group_cols: Sequence[str], is_holdout: Column
) -> DataFrame:
    """Find the threshold with the best F1 outside the holdout, and its precision and recall on the holdout.

    Counts for both sets are accumulated over the same sorted scores, so the holdout needs no join.
    """
    is_churned = scored.label == 1
    counts = {
        "hits": F.count_if(is_churned & ~is_holdout),
        "alerts": F.count_if(~is_holdout),
        "test_hits": F.count_if(is_churned & is_holdout),
        "test_alerts": F.count_if(is_holdout),
    }
    score_counts = scored.groupBy(*group_cols, "score").agg(*alias_columns(**counts))
    cumulative = with_running_aggregates(
        score_counts, group_cols, [F.desc("score")], sums=list(counts)
    ).where("alerts > 0")
    tp, predicted_pos, test_tp, test_predicted_pos = (
        cumulative[f"earlier_{name}"] + cumulative[name] for name in counts
    )
    candidate = alias_columns(
        cv_f1=share(2 * tp, predicted_pos + cumulative.all_hits),
        threshold=cumulative.score,
        test_precision=share(test_tp, test_predicted_pos),
        test_recall=share(test_tp, cumulative.all_test_hits),
    )
    best = cumulative.groupBy(*group_cols).agg(
        F.max(F.struct(*candidate)).alias("best")
    )
    return best.select(
        *group_cols,
        "best.threshold",
        "best.cv_f1",
        "best.test_precision",
        "best.test_recall",
    )
