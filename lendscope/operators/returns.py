"""What lenders earn once the loans that fail are counted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.survival import followed_loans, loan_age


def annual_return(lent: float, receipts: np.ndarray, months: np.ndarray) -> float | None:
    """The yearly rate, in percent, at which the discounted receipts add up to what was lent.

    -100 if nothing came back; None if no rate fits, or any does, because all receipts fall in month 0.
    """
    if not receipts.any():
        return -100.0
    if not receipts[months > 0].any() or receipts[months == 0].sum() >= lent:
        return None

    def surplus(u: float) -> float:  # u is the logarithm of one plus the monthly rate
        with np.errstate(over="ignore"):
            return float(receipts[receipts > 0] @ np.exp(-u * months[receipts > 0])) - lent

    low, high = -1.0, 1.0
    while surplus(low) < 0:
        low *= 2
    while surplus(high) > 0:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if surplus(middle) > 0 else (low, middle)
    return 100 * float(np.expm1(12 * low))


def returns_by_grade(typed: DataFrame) -> DataFrame:
    """Money lent and received, and the annual return, per term and grade.

    A loan pays its instalment every month until its debt is gone or its last known month
    comes. Then it returns the rest of its debt, unless it was charged off. The debt of
    each month has a closed form, so months are independent rows; they are added up per group
    and month before anything is shuffled, and the rate is found from those sums.
    """
    keys = ["term", "grade"]
    rate, month = F.col("int_rate") / 1200, F.col("month")
    loans = followed_loans(typed).dropna(subset=["loan_amnt", "installment", "int_rate"]).select(
        *keys, "loan_amnt", "installment", rate.alias("rate"), (F.col("loan_status") == "Charged Off").alias("lost"),
        loan_age().alias("age")).withColumn("month", F.explode(F.sequence(F.lit(0), "age")))
    rate = F.col("rate")
    paid_in = F.when(rate == 0, month - 1).otherwise((F.pow(1 + rate, month - 1) - 1) / rate)
    debt = F.when(month == 0, F.col("loan_amnt")).otherwise(F.greatest(
        F.lit(0.0), (F.col("loan_amnt") * F.pow(1 + rate, month - 1) - F.col("installment") * paid_in) * (1 + rate)))
    receipt = (F.when((month == F.col("age")) & ~F.col("lost"), debt)
               .when(month == 0, 0.0).otherwise(F.least("installment", debt)))
    sums = loans.groupBy(*keys, "month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("lent"), F.sum(receipt).alias("receipts"))

    def one_group(months: pd.DataFrame) -> pd.DataFrame:  # a row for each month of age
        start = months[months["month"] == 0].iloc[0]
        receipts = months["receipts"].to_numpy()
        found = annual_return(start["lent"], receipts, months["month"].to_numpy())
        return pd.DataFrame([(start["term"], start["grade"], start["loans"], start["lent"], receipts.sum(), found)],
                            columns=["term", "grade", "loans", "lent", "received", "annual_return"])

    return sums.groupBy(*keys).applyInPandas(
        one_group, "term string, grade string, loans bigint, lent double, received double, annual_return double")
