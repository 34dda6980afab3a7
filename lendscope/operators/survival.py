"""How loans end over time, with loans in progress counted for as long as they are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.config import FINISHED_STATUSES, OPEN_STATUSES, PAID_STATUS


def loan_age():
    """Calendar months from issue to the last payment; 0 without one, or if it is earlier."""
    def months(c: str):
        return 12 * F.year(c) + F.month(c)

    return F.greatest(F.coalesce(months("last_pymnt_d") - months("issue_d"), F.lit(0)), F.lit(0))


def followed_loans(typed: DataFrame) -> DataFrame:
    """Finished loans and loans in progress whose term, grade and issue month are known."""
    return typed.where(F.col("loan_status").isin(*FINISHED_STATUSES, *OPEN_STATUSES)).dropna(subset=["term", "grade", "issue_d"])


def charge_off_shares(typed: DataFrame) -> DataFrame:
    """Shares of loans charged off and repaid by each month after issue, per term and grade.

    A life table with two ways to leave. `at_risk` counts the loans that reach a month; of
    these, `charged_off` and `repaid` end in it, and loans in progress drop out after
    their last known month without an outcome. The share still open shrinks month by month
    by the part that ends, and each ending is weighted with the share open before it, so
    the two shares and the open share add up to 1.

    Loans are counted per month of age first; the running sums then see one row for
    each month of a group, however many loans there are.
    """
    keys = ["term", "grade"]
    counts = followed_loans(typed).groupBy(*keys, loan_age().alias("month")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if(F.col("loan_status") == PAID_STATUS).alias("repaid"),
        F.count_if(F.col("loan_status") == "Charged Off").alias("charged_off"))
    months = counts.groupBy(*keys).agg(F.explode(F.sequence(F.lit(0), F.max("month"))).alias("month"))
    by_month = Window.partitionBy(*keys).orderBy("month")
    later = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (months.join(counts, [*keys, "month"], "left").fillna(0, ["leaving", "repaid", "charged_off"])
             .withColumn("at_risk", F.sum("leaving").over(later))
             .withColumn("open", F.product(1 - (F.col("charged_off") + F.col("repaid")) / F.col("at_risk")).over(so_far))
             .withColumn("before", F.lag("open", 1, 1.0).over(by_month)))
    return table.select(*keys, "month", "at_risk", "charged_off", "repaid", *[
        F.sum(F.col("before") * F.col(c) / F.col("at_risk")).over(so_far).alias(f"{c}_share") for c in ("charged_off", "repaid")])
