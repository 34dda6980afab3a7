"""Finished loans, borrower features, and their joins to news tone and the economy.

The loan table is the large side of every join here. The monthly tone and the
macro panel are bounded by (months x states) of the study, so they are broadcast
and the loan table is scanned once, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.config import FINISHED_STATUSES, OPEN_STATUSES, PAID_STATUS, STATES
from lendscope.functions.dates import month_key
from lendscope.functions.numbers import is_ascii_digits, safe_divide, stable_round
from lendscope.operators.timeseries import PANEL_COLUMNS
from lendscope.sources.loans import field_rules, listing_rows, parse_by_rule

CLEAN_LOAN_COLUMNS = (
    "loan_id", "id", "addr_state", "issue_d", "term", "sub_grade", "paid", "len_title",
    "loan_amnt", "installment", "annual_inc", "int_rate", "revol_util", "dti",
    "len_cr_history", "lfrac_inc", "ifrac_inc", "inq_last_6mths", "revol_bal",
    "total_acc", "open_acc", "earliest_cr_line", "last_pymnt_d", "next_pymnt_d",
)
PANEL_VALUE_COLUMNS = tuple(c for c in PANEL_COLUMNS if c not in ("state", "date"))
MODEL_FRAME_COLUMNS = CLEAN_LOAN_COLUMNS + PANEL_VALUE_COLUMNS + ("ratio",)

# Upper bound on rows of a table broadcast into the loan scan (months x states of
# the study is a few thousand rows; this guards against misuse on other inputs).
BROADCAST_ROW_LIMIT = 2_000_000


def finished_loans(typed: DataFrame) -> DataFrame:
    """Listings whose status is exactly `Fully Paid` or `Charged Off`."""
    return typed.where(F.col("loan_status").isin(*FINISHED_STATUSES))


def paid_label(status="loan_status"):
    """1 for `Fully Paid` (the repaid, positive class), otherwise 0."""
    c = F.col(status) if isinstance(status, str) else status
    return (c == PAID_STATUS).cast("int")


def loan_features(typed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Finished loans with the repaid label and derived borrower features.

    paid: 1 for `Fully Paid`; len_title: characters of the title as given;
    len_cr_history: days of credit history at issue; lfrac_inc and ifrac_inc:
    loan and instalment over annual income, NULL when income is NULL or 0.
    """
    return borrower_features(finished_loans(typed), extra)


def borrower_features(typed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns of `loan_features` for loans of any status."""
    derived = {
        "paid": paid_label("loan_status"),
        "len_title": F.length("title").cast("int"),
        "len_cr_history": F.datediff("issue_d", "earliest_cr_line").cast("double"),
        "lfrac_inc": safe_divide("loan_amnt", "annual_inc"),
        "ifrac_inc": safe_divide("installment", "annual_inc"),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_LOAN_COLUMNS]
    return typed.select(*extra, *cols)


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking its row count; otherwise join normally.

    The side is cached before it is counted, so the check does not compute it
    twice; it stays cached for the session (it is small by the check).
    """
    small = df.persist()
    n = small.count()
    return F.broadcast(small) if n <= limit else small


def join_tone_full(loans: DataFrame, monthly_tone: DataFrame) -> DataFrame:
    """Loans with their (issue month, state) tone, plus tone cells no loan matched.

    Equal to a full outer join on (ym, state), written as a broadcast left join
    plus the unmatched cells, so the loan side is never shuffled: only its
    distinct (ym, state) keys are aggregated for the anti join.
    """
    keyed = loans.withColumn("ym", month_key("issue_d")).withColumn("state", F.col("addr_state"))
    tone = checked_broadcast(monthly_tone.select("ym", "state", "TONE"))
    matched = keyed.join(tone, ["ym", "state"], "left")
    used = keyed.select("ym", "state").where(
        F.col("ym").isNotNull() & F.col("state").isNotNull()).distinct()
    unmatched = monthly_tone.select("ym", "state", "TONE").join(used, ["ym", "state"], "left_anti")
    cols = list(CLEAN_LOAN_COLUMNS) + ["ym", "state", "TONE"]
    return matched.select(*cols).unionByName(unmatched, allowMissingColumns=True).select(*cols)


def join_macro(loans: DataFrame, panel: DataFrame, how: str = "inner") -> DataFrame:
    """Join to the macro panel on issue month and state, plus `ratio`.

    ratio = annual_inc / inc_L2, NULL when either is NULL or inc_L2 is 0.
    """
    p = checked_broadcast(panel.withColumnRenamed("state", "addr_state")
                          .withColumnRenamed("date", "issue_d"))
    j = loans.join(p, ["issue_d", "addr_state"], how)
    return j.withColumn("ratio", safe_divide("annual_inc", "inc_L2"))


def open_loans(typed: DataFrame, panel: DataFrame) -> DataFrame:
    """Loans in progress with the columns of the model frame; those without a panel row keep NULLs there."""
    loans = borrower_features(typed.where(F.col("loan_status").isin(*OPEN_STATUSES)), extra=("loan_status",)).drop("paid")
    return join_macro(loans, panel, "left")


def model_frame(clean: DataFrame, panel: DataFrame) -> DataFrame:
    return join_macro(clean, panel).select(*MODEL_FRAME_COLUMNS)


def model_frame_with_tone(clean: DataFrame, panel: DataFrame, monthly_tone: DataFrame) -> DataFrame:
    """The model frame with the monthly tone of each loan's (issue month, state)."""
    mf = join_macro(clean, panel)
    tone = checked_broadcast(monthly_tone.select(
        "TONE", F.col("ym").alias("_ym"), F.col("state").alias("_st")))
    j = mf.join(tone, (month_key("issue_d") == F.col("_ym")) & (F.col("addr_state") == F.col("_st")),
                "left")
    return j.select(*MODEL_FRAME_COLUMNS, "TONE")


def unmatched_loans(clean: DataFrame, panel: DataFrame, states=STATES) -> DataFrame:
    """Clean loans with no panel row for their (issue month, state), with the reason."""
    keys = checked_broadcast(panel.select(F.col("state").alias("addr_state"),
                                          F.col("date").alias("issue_d")))
    miss = clean.join(keys, ["addr_state", "issue_d"], "left_anti")
    reason = F.when(F.col("addr_state").isin(*states), F.lit("date")).otherwise(F.lit("state"))
    return miss.select("loan_id", "addr_state", "issue_d", reason.alias("reason"))


# --- reports over loan listings -------------------------------------------------

def loan_duplicates(listings: DataFrame) -> DataFrame:
    """Loan ids listed more than once, whether the copies agree, and their loan_ids.

    Agreement uses min == max of the row struct (null-safe), a bounded-state
    aggregate; only the loan_id list grows with the number of copies. Ids are counted
    first, so only repeated listings are compared.
    """
    rows = listing_rows(listings)
    repeated = rows.groupBy("id").count().where("count > 1").select("id")
    rows = rows.join(repeated, "id", "left_semi")
    other = [c for c in listings.columns if c not in ("loan_id", "line_no", "id")]
    s = F.struct(*[F.col(c) for c in other])
    return (rows.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(s).alias("_lo"), F.max(s).alias("_hi"),
                 F.sort_array(F.collect_list("loan_id")).alias("loan_ids"))
            .where(F.col("copies") > 1)
            .select("id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
                    "loan_ids"))


def loan_field_quality(listings: DataFrame) -> DataFrame:
    """Per (cohort file, typed column): listings, NULL values, values that fail to parse."""
    rows = listing_rows(listings)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                 parse_by_rule(c, rule).cast("string").alias("parsed"))
        for c, rule in field_rules()
    ])
    ex = rows.select("source_file", F.explode(entries).alias("e")).select("source_file", "e.*")
    return ex.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("raw").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("raw").isNotNull() & F.col("parsed").isNull(), 1)).alias("bad"))


def loan_cohort_summary(listings: DataFrame, typed: DataFrame) -> DataFrame:
    """Per cohort file: rows, listings, junk, repeated listings, finished, repaid, span."""
    is_listing = is_ascii_digits("id")
    base = listings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_listing, 1)).alias("listings"),
        F.count_distinct(F.when(is_listing, F.col("id"))).alias("_ids"),
    )
    fin = F.col("loan_status").isin(*FINISHED_STATUSES)
    t = typed.groupBy("source_file").agg(
        F.count(F.when(fin, 1)).alias("finished"),
        stable_round(F.avg(F.when(fin, (F.col("loan_status") == PAID_STATUS).cast("double"))))
        .alias("paid_share"),
        F.min("issue_d").alias("first_issue"), F.max("issue_d").alias("last_issue"))
    return base.join(t, "source_file", "left").select(
        "source_file", "rows", "listings",
        (F.col("rows") - F.col("listings")).alias("other_rows"),
        (F.col("listings") - F.col("_ids")).alias("duplicate_listings"),
        F.coalesce("finished", F.lit(0)).cast("bigint").alias("finished"),
        "paid_share", "first_issue", "last_issue")


def repaid_share_by_state_year(frame: DataFrame) -> DataFrame:
    """Loans, repaid share and mean lagged unemployment by (state, issue year)."""
    return frame.groupBy(F.col("addr_state").alias("state"),
                         F.year("issue_d").alias("year")).agg(
        F.count(F.lit(1)).alias("loans"),
        stable_round(F.avg("paid")).alias("paid_share"),
        stable_round(F.avg("unemp_L2")).alias("avg_unemp_L2"))


def state_month_loan_outcomes(frame_with_tone: DataFrame) -> DataFrame:
    """Per (state, issue month): loans, repaid share, tone and lagged economy."""
    return frame_with_tone.groupBy(F.col("addr_state").alias("state"),
                                   month_key("issue_d").alias("ym")).agg(
        F.count(F.lit(1)).alias("loans"),
        stable_round(F.avg("paid")).alias("paid_share"),
        F.first("TONE", ignorenulls=True).alias("TONE"),
        F.first("unemp_L2", ignorenulls=True).alias("unemp_L2"),
        F.first("HPI_L2", ignorenulls=True).alias("HPI_L2"))


def repaid_share_by_grade_term(clean: DataFrame) -> DataFrame:
    """Finished loans, repaid share and mean interest rate per (sub_grade, term)."""
    return clean.groupBy("sub_grade", "term").agg(
        F.count(F.lit(1)).alias("loans"),
        stable_round(F.avg("paid")).alias("paid_share"),
        stable_round(F.avg("int_rate")).alias("avg_int_rate"))


def tone_outcome_correlation(outcomes: DataFrame, min_months: int = 3) -> DataFrame:
    """Per state: Pearson correlation of monthly news tone with the repaid share.

    Input: (state, ym, loans, paid_share, TONE) cells. Months need both a tone and
    loans; the correlation is NULL below `min_months` months or when either side
    is constant.
    """
    cells = outcomes.where(F.col("TONE").isNotNull() & F.col("paid_share").isNotNull())
    g = cells.groupBy("state").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("loans").alias("loans"),
        F.covar_pop("TONE", "paid_share").alias("cov"),
        (F.stddev_pop("TONE") * F.stddev_pop("paid_share")).alias("sd"))
    ok = (F.col("months") >= min_months) & (F.col("sd") > 0)
    return g.select("state", "months", "loans",
                    F.when(ok, stable_round(F.col("cov") / F.col("sd"))).alias("tone_paid_corr"))


def tone_lead_lag(clean: DataFrame, monthly_tone: DataFrame, states=STATES, lags=range(-3, 4),
                  min_months: int = 3) -> DataFrame:
    """Per state and lag: correlation of a month's tone with the repaid share of loans issued `lag` months later.

    A month pairs only with the calendar month that the lag names; if either has no value, the
    pair is left out. The correlation is NULL below `min_months` pairs or when either side
    is constant.
    """
    shares = clean.groupBy(F.col("addr_state").alias("state"), month_key("issue_d").alias("ym")).agg(
        F.avg("paid").alias("share"))
    shifts = F.explode(F.array(*map(F.lit, lags)))
    later = month_key(F.add_months(F.to_date("ym", "yyyy-MM"), F.col("lag")))
    pairs = (monthly_tone.where("TONE IS NOT NULL").select("state", "ym", "TONE", shifts.alias("lag"))
             .withColumn("ym", later).join(shares, ["state", "ym"]))
    varied = (F.min("TONE") < F.max("TONE")) & (F.min("share") < F.max("share"))
    corr = F.try_divide(F.covar_pop("TONE", "share"), F.stddev_pop("TONE") * F.stddev_pop("share"))
    found = pairs.groupBy("state", "lag").agg(
        F.count(F.lit(1)).alias("months"),
        F.when((F.count(F.lit(1)) >= min_months) & varied,
               stable_round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))).alias("correlation"))
    grid = clean.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, states))).alias("state")).select("state", shifts.alias("lag"))
    return grid.join(found, ["state", "lag"], "left").fillna(0, ["months"])
