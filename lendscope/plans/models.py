"""Repayment-model jobs: design, logistic inference, classifiers and model search.

Every function takes `(spark, data_dir)`. Designs are built from the model frame
(19 predictors) or the model frame with tone (TONE as a 20th, last predictor) and
checkpointed once, so every fit reads the same rows without recomputing the joins.
Classifier jobs use the 19-predictor design and the hold-out draw of seed 42,
repetition 0; the searches use the with-tone design as the study does.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.ml import selection as SEL
from lendscope.operators import loans as L
from lendscope.operators.ml.backtest import yearly_backtest
from lendscope.operators.ml.design import Design, build_design, coded, complete_rows, fits_design, predictors
from lendscope.operators.ml.inference import (
    coefficient_table,
    degenerate_table,
    fit_logit,
    fit_stats_table,
    predictor_tests,
    select_predictors,
)
from lendscope.operators.ml.forests import forest_predictions
from lendscope.operators.ml.linear import fit_linear, logistic_predictions, margin_of, predictor_vectors, svc_predictions
from lendscope.operators.ml.neighbors import approx_knn_predictions, knn_predictions
from lendscope.operators.ml.split import holdout_split as draw_split
from lendscope.operators.ml.split import repeated_splits
from lendscope.operators.ml.trees import (
    Variant,
    grow_tree,
    predict_variants,
    variant_reports,
)
from lendscope.plans import tables as T
from lendscope.session import ensure_checkpoint_dir, input_fingerprint
from lendscope.functions.numbers import stable_round
from lendscope.sources.stages import write_report

log = logging.getLogger(__name__)

SEED = 42


# Checkpointed model frames and designs of this session, by (files of the folder, with tone).
_DESIGNS: dict[tuple, tuple[DataFrame, Design]] = {}


def _frame_and_design(spark: SparkSession, data_dir: str, with_tone: bool) -> tuple[DataFrame, Design]:
    """The model frame and its design, each computed once and checkpointed.

    Every model job of a session reads the same checkpointed rows, so the joins
    behind the frame run once and a lost executor recomputes nothing upstream.
    """
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, data_dir), with_tone)
    if key not in _DESIGNS:
        ensure_checkpoint_dir(spark)
        frame = (T.model_frame_with_tone if with_tone else T.model_frame)(spark, data_dir)
        frame = frame.checkpoint()
        d = build_design(frame, predictors(with_tone))
        d.frame = d.frame.checkpoint()
        _DESIGNS[key] = (frame, d)
    return _DESIGNS[key]


def _design(spark: SparkSession, data_dir: str, with_tone: bool) -> Design:
    return _frame_and_design(spark, data_dir, with_tone)[1]


def _rows_report(spark: SparkSession, data_dir: str, with_tone: bool):
    frame, _ = _frame_and_design(spark, data_dir, with_tone)
    used = complete_rows(frame, predictors(with_tone))
    r = frame.agg(F.count(F.lit(1)).alias("n_in")).first()
    u = used.agg(F.count(F.lit(1)).alias("n"), stable_round(F.avg("paid")).alias("s")).first()
    return r["n_in"], u["n"], u["s"]


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric design row and label of every complete 19-predictor loan row."""
    return _design(spark, data_dir, False).frame


def complete_cases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering and rows used by the formulas without and with tone."""
    rows = []
    for name, tone in (("without_tone", False), ("with_tone", True)):
        n_in, n_used, share = _rows_report(spark, data_dir, tone)
        rows.append((name, n_in, n_used, share))
    return spark.createDataFrame(rows, "formula string, rows_in bigint, rows_used bigint, "
                                       "paid_share double")


_FITS: dict[tuple, object] = {}


def _fit(spark: SparkSession, data_dir: str, with_tone: bool):
    """The logit fit of a design, computed once per session and shared by its tables."""
    d = _design(spark, data_dir, with_tone)
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, data_dir), with_tone)
    if key not in _FITS:
        n_in, n_used, _ = _rows_report(spark, data_dir, with_tone)
        d.rows_in = n_in
        log.info("logit%s: rows in %d, rows used %d", " with tone" if with_tone else "",
                 n_in, n_used)
        fit = fit_logit(spark, d)
        problems = list(fit.degenerate)
        if not fit.converged and not problems:
            from lendscope.operators.ml.design import separating_columns

            problems = separating_columns(d)
            if problems:
                log.warning("logit: separating columns %s", [p[0] for p in problems])
        write_report(spark, f"logit_{'with_tone' if with_tone else 'without_tone'}",
                     [(n_in, n_used, fit.converged, ", ".join(f"{a} ({b})" for a, b in problems))],
                     "rows_in bigint, rows_used bigint, converged boolean, degenerate string")
        _FITS[key] = fit
    return d, _FITS[key]


def design_degenerate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the 19-predictor design that leave the logit without standard errors.

    `constant` and `collinear` columns make the information matrix singular;
    `separating` dummy columns (every row of the level has the same label) make
    the likelihood maximum lie at infinity.
    """
    from lendscope.operators.ml.design import degenerate_columns, separating_columns
    from lendscope.operators.ml.numerics import gram_statistics

    d = _design(spark, data_dir, False)
    gram, sums, n = gram_statistics(d.frame, d.width)
    found = degenerate_columns(gram, sums, n, d.names) + separating_columns(d)
    return degenerate_table(spark, found)


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of repayment on 19 predictors, with Wald inference."""
    _, fit = _fit(spark, data_dir, False)
    return coefficient_table(spark, fit)


def logit_coefficients_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same logit with monthly news tone as a 20th predictor."""
    _, fit = _fit(spark, data_dir, True)
    return coefficient_table(spark, fit)


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, likelihoods, pseudo R-squared and LR test of the 19-predictor logit."""
    d, fit = _fit(spark, data_dir, False)
    return fit_stats_table(spark, fit, d.width)


def logit_fit_stats_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model statistics of the 20-predictor logit with tone."""
    d, fit = _fit(spark, data_dir, True)
    return fit_stats_table(spark, fit, d.width)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED, rep: int = 0) -> DataFrame:
    """Exact 90/10 split of the design rows: (loan_id, is_train)."""
    d = _design(spark, data_dir, False)
    return draw_split(d.frame, "loan_id", 0.9, seed, rep).select("loan_id", "is_train")


def _train_test(spark: SparkSession, data_dir: str, with_tone: bool = False, rep: int = 0):
    d = _design(spark, data_dir, with_tone)
    return SEL.split_design(d.frame, SEED, rep)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic classifier (C = 1) on the held-out loans."""
    train, test = _train_test(spark, data_dir)
    return logistic_predictions(train, test)


def linear_svc_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-hinge linear SVM (C = 1) on the held-out loans."""
    train, test = _train_test(spark, data_dir)
    return svc_predictions(train, test)


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact k-NN votes for k in 1, 5, 10, 20, 50 on the held-out loans."""
    train, test = _train_test(spark, data_dir)
    return knn_predictions(train, test)


def approx_knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate k-NN votes (banded search) on the held-out loans."""
    train, test = _train_test(spark, data_dir)
    return approx_knn_predictions(train, test)


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests of 10, 30, 100 and 150 trees of depth 1 and 2 on the held-out loans."""
    train, test = _train_test(spark, data_dir)
    return forest_predictions(train, test, SEL.FOREST_SIZES, SEL.FOREST_DEPTHS, SEED)


def tree_min_split_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unlimited-depth trees for minimum split sizes 5 to 50."""
    train, test = _train_test(spark, data_dir)
    variants = [Variant(m, m, None) for m in SEL.MIN_SPLITS]
    tree = grow_tree(spark, train, min(SEL.MIN_SPLITS))
    report = variant_reports(tree, variants).collect()
    for r in report:
        log.info("min split %s: depth reached %s", r["min_split"], r["depth_reached"])
    write_report(spark, "tree_min_split", [tuple(r) for r in report],
                 "variant int, min_split int, max_depth int, depth_reached int, cap_reached boolean")
    return predict_variants(tree, test, variants).select(
        "loan_id", F.col("variant").alias("min_samples_split"), "label", "prediction")


def tree_depth_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum-split-50 trees with depth caps 10 to 150."""
    train, test = _train_test(spark, data_dir)
    variants = [Variant(d, SEL.DEPTH_MIN_SPLIT, d) for d in SEL.DEPTH_CAPS]
    tree = grow_tree(spark, train, SEL.DEPTH_MIN_SPLIT)
    report = variant_reports(tree, variants).collect()
    for r in report:
        log.info("depth cap %s: depth reached %s, cap reached %s",
                 r["max_depth"], r["depth_reached"], r["cap_reached"])
    write_report(spark, "tree_depth", [tuple(r) for r in report],
                 "variant int, min_split int, max_depth int, depth_reached int, cap_reached boolean")
    return predict_variants(tree, test, variants).select(
        "loan_id", F.col("variant").alias("max_depth"), "label", "prediction")


def _board(spark: SparkSession, scores) -> DataFrame:
    return SEL.scoreboard(spark, scores).select("model", "auc", "runtime_s")


def breadth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """21 candidates from five families on one split of the with-tone design."""
    train, test = _train_test(spark, data_dir, True, 0)
    return _board(spark, SEL.score_breadth(spark, train, test, SEED))


def depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 depth caps of the minimum-split-50 tree on a fresh split (repetition 1)."""
    train, test = _train_test(spark, data_dir, True, 1)
    return _board(spark, SEL.score_depth(spark, train, test))


def repeated_holdout_scores(spark: SparkSession, data_dir: str, reps: int = 5) -> DataFrame:
    """The 21 breadth candidates over `reps` fresh splits: (rep, model, auc, runtime_s)."""
    ensure_checkpoint_dir(spark)
    rows = repeated_splits(_design(spark, data_dir, True).frame, reps, seed=SEED).checkpoint()
    return spark.createDataFrame(SEL.score_repetitions(spark, rows, reps, SEED),
                                 "rep int, model string, auc double, runtime_s double")


def repeated_holdout_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUC and total runtime of each breadth candidate over the repeated splits."""
    return SEL.mean_scoreboard(repeated_holdout_scores(spark, data_dir))


def model_scores_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and AUC of the breadth winner per issue year of the held-out loans."""
    frame, _ = _frame_and_design(spark, data_dir, True)
    scores = SEL.score_breadth(spark, *_train_test(spark, data_dir, True, 0), SEED)
    winner = SEL.pick_winner([replace(s, auc=None if s.auc is None else round(s.auc, 5)) for s in scores])
    if winner is None:
        return spark.createDataFrame([], "issue_year int, model string, loans bigint, repaid bigint, repaid_hits bigint, "
                                         "unpaid_hits bigint, auc double")
    return SEL.scores_by_group(winner, frame.select("loan_id", F.year("issue_d").alias("issue_year")), "issue_year")


def open_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment probability of every loan in progress, by the logistic model of all finished loans.

    Loans that lack a predictor or a row of the state economy, or have a category level that no
    finished loan had, get no probability but stay in the table.
    """
    d = _design(spark, data_dir, False)
    loans = L.open_loans(T.loan_records_ingest(spark, data_dir), T.macro_panel(spark, data_dir))
    probability = F.lit(None).cast("double")
    if d.frame.select("label").distinct().count() == 2:
        preds = predictors(False)
        loans = loans.withColumn("features", F.when(fits_design(preds, d.levels), coded(preds, d.levels)))
        loans = predictor_vectors(loans)
        probability = 1 / (1 + F.exp(-margin_of(*fit_linear(d.frame, "logistic"))))
    return loans.select("loan_id", "loan_status", probability.alias("repaid_probability"))


def predictor_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio test of each of the 20 predictors, a categorical one with all its levels at once."""
    tests = predictor_tests(_design(spark, data_dir, True), predictors(True))
    return spark.createDataFrame(tests, "predictor string, lr_stat double, df int, p_value double")


def predictor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 predictors after backward elimination: the step that removed each, and its last test."""
    found = select_predictors(_design(spark, data_dir, True), predictors(True))
    return spark.createDataFrame(found, "predictor string, removed_in_step int, lr_stat double, df int, p_value double")


def repayment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issue year's loans, scored by a logistic model of the outcomes known before that year."""
    frame, d = _frame_and_design(spark, data_dir, False)
    preds = predictors(False)
    return yearly_backtest(complete_rows(frame, preds).select(
        "issue_d", "last_pymnt_d", F.col("paid").cast("double").alias("label"), coded(preds, d.levels).alias("features")))


def search_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of the breadth and depth searches by AUC, ties to grid order."""
    return SEL.winners_table(spark, {"breadth": breadth_search(spark, data_dir),
                                     "depth": depth_search(spark, data_dir)})


def repayment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study as one long table: (section, name, metric, value).

    Sections: `coefficients` (19-predictor logit), `fit_stats`, `breadth`,
    `depth` and `winners`.
    """
    rows = []
    d, fit = _fit(spark, data_dir, False)
    for term, coef, se, z, pv, lo, hi in fit.coefficients:
        for metric, v in (("coef", coef), ("std_err", se), ("z", z), ("p_value", pv)):
            rows.append(("coefficients", term, metric, v))
    names = ("n_obs", "df_model", "df_resid", "log_lik", "ll_null", "pseudo_r2", "llr_p_value")
    if fit.stats:
        for k, v in zip(names, fit.stats):
            rows.append(("fit_stats", "logit", k, None if v is None else float(v)))
    for deg in fit.degenerate:
        rows.append(("degenerate", deg[0], deg[1], None))
    boards = {}
    for search, fn in (("breadth", breadth_search), ("depth", depth_search)):
        board = fn(spark, data_dir)
        boards[search] = board
        for r in board.collect():
            rows.append((search, r["model"], "auc", r["auc"]))
            rows.append((search, r["model"], "runtime_s", r["runtime_s"]))
    for r in SEL.winners_table(spark, boards).collect():
        rows.append(("winners", r["search"], r["model"], r["auc"]))
    return spark.createDataFrame(rows, "section string, name string, metric string, value double")
