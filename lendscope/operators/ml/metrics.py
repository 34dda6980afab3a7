"""Hard-label ROC AUC: (true-positive rate + true-negative rate) / 2.

With class predictions the ROC curve has one corner, so its area is the mean of
sensitivity and specificity; a constant predictor scores 0.5. A test set holding
one class only has no AUC (NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hard_label_auc(predictions: DataFrame, by: list[str] | None = None,
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """AUC per group of `by` (one row overall when empty), from counts in one pass."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    aggs = [
        F.count(F.when(y & p, 1)).alias("tp"), F.count(F.when(y & ~p, 1)).alias("fn"),
        F.count(F.when(~y & p, 1)).alias("fp"), F.count(F.when(~y & ~p, 1)).alias("tn"),
    ]
    g = predictions.groupBy(*(by or [])).agg(*aggs)
    pos, neg = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    auc = F.when((pos > 0) & (neg > 0),
                 (F.col("tp") / pos + F.col("tn") / neg) / 2.0)
    return g.select(*(by or []), auc.alias("auc"))
