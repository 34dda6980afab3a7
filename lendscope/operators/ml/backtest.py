"""Each year's loans, scored by a model that knows only what was known before that year."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.cumulative import sums_below
from lendscope.operators.ml.linear import fit_repetitions, margin_of, predictor_vectors


def yearly_backtest(rows: DataFrame) -> DataFrame:
    """Per issue year: training and tested loans, repaid ones as counted and as expected, and the AUC.

    `rows` holds issue_d, last_pymnt_d, label and features. A loan trains the models of the
    years after both its issue and its last payment; without a last payment it never trains.
    The models of all years are fitted in the same passes over the loans. A year whose training
    loans all ended alike has no model, so its expectation and AUC are null.
    """
    last_known = F.when(F.col("last_pymnt_d").isNotNull(), F.greatest(F.year("issue_d"), F.year("last_pymnt_d")))
    rows = rows.select(F.year("issue_d").alias("issue_year"), last_known.alias("last_known"), "label", "features")
    counts = rows.groupBy("issue_year", "last_known", "label").count().collect()  # a row per two years and outcome
    table, fitted = [], []
    for year in sorted({r["issue_year"] for r in counts}):
        trained, tested = Counter(), Counter()
        for r in counts:
            if r["last_known"] is not None and r["last_known"] < year:
                trained[r["label"]] += r["count"]
            if r["issue_year"] == year:
                tested[r["label"]] += r["count"]
        table.append((year, trained.total(), tested.total(), tested[1.0]))
        if len(trained) == 2:
            fitted.append(year)
    years = rows.sparkSession.createDataFrame(table, "issue_year int, train_loans bigint, test_loans bigint, repaid bigint")
    if not fitted:
        return years.select("*", F.lit(None).cast("double").alias("expected_repaid"), F.lit(None).cast("double").alias("auc"))
    training = rows.where(F.col("last_known") < fitted[-1]).withColumn(
        "trains_in", F.array(*[F.col("last_known") < year for year in fitted]))
    margins = [F.when(F.col("issue_year") == year, margin_of(*fit))
               for year, fit in zip(fitted, fit_repetitions(training, "logistic"), strict=True)]
    scores = predictor_vectors(rows.where(F.col("issue_year").isin(fitted))).select(
        "issue_year", "label", F.coalesce(*margins).alias("margin"))
    scores = scores.groupBy("issue_year", "margin").agg(F.count_if(F.col("label") == 1).alias("good"),
                                                        F.count_if(F.col("label") == 0).alias("bad"))
    # A repaid loan wins against every unpaid one with a lower margin, and half against equal ones.
    won = F.sum(F.col("good") * (F.col("bad_below") + F.col("bad") / 2))
    pairs = F.max("good_total").cast("double") * F.max("bad_total")
    found = sums_below(scores, "issue_year", "margin", ["good", "bad"]).groupBy("issue_year").agg(
        F.sum((F.col("good") + F.col("bad")) / (1 + F.exp(-F.col("margin")))).alias("expected_repaid"),
        (won / F.nullif(pairs, F.lit(0.0))).alias("auc"))
    return years.join(found, "issue_year", "left")
