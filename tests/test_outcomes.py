"""Loans that are still open: how they end over time, and what the model says of them."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from lendscope.operators.ml import selection
from lendscope.operators.ml.design import coded, fits_design
from lendscope.operators.survival import charge_off_shares
from lendscope.plans import models, tables
from lendscope.sources.loans import read_loan_csv


def test_life_table_by_hand(spark):
    issue = dt.date(2012, 11, 1)

    def loan(status: str, last: dt.date | None, grade: str | None = "A") -> tuple:
        return " 36 months", grade, issue, last, status

    rows = [loan("Charged Off", None), loan("Fully Paid", dt.date(2012, 12, 1)), loan("Current", dt.date(2012, 12, 1)),
            loan("Charged Off", dt.date(2013, 2, 1)), loan("Current", dt.date(2013, 2, 1)), loan("Default", dt.date(2012, 1, 1)),
            loan("charged off", None), loan("Fully Paid", None, None)]
    table = charge_off_shares(spark.createDataFrame(
        rows, "term string, grade string, issue_d date, last_pymnt_d date, loan_status string")).orderBy("month").collect()
    # Six loans start; one is charged off at once, one repaid after a month, one charged off after three.
    assert [tuple(r)[2:6] for r in table] == [(0, 6, 1, 0), (1, 4, 0, 1), (2, 2, 0, 0), (3, 2, 1, 0)]
    left = 5 / 6 * 3 / 4
    assert [r.charged_off_share for r in table] == pytest.approx([1 / 6, 1 / 6, 1 / 6, 1 / 6 + left / 2])
    assert [r.repaid_share for r in table] == pytest.approx([0, 5 / 24, 5 / 24, 5 / 24])


def test_unknown_levels_and_gaps_fit_no_design(spark):
    levels = {"term": [" 36 months", " 60 months"], "sub_grade": ["A1", "B2"]}
    rows = spark.createDataFrame([(1, " 60 months", "A1", 5.0), (2, " 36 months", "G5", 5.0), (3, None, "A1", 5.0),
                                  (4, " 36 months", "B2", None)], "id int, term string, sub_grade string, dti double")
    preds = ["term", "sub_grade", "dti"]
    found = rows.select("id", fits_design(preds, levels).alias("fits"), coded(preds, levels).alias("row")).orderBy("id").collect()
    assert [r.fits for r in found] == [True, False, False, False]
    assert found[0].row == [1.0, 1.0, 0.0, 5.0]


def test_open_loans_are_scored(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores = models.open_loan_scores(spark, folder).toPandas()
    ingested = tables.loan_records_ingest(spark, folder)
    assert len(scores) == ingested.where("loan_status IN ('Current', 'In Grace Period', 'Default') OR loan_status LIKE 'Late%'").count()
    known = scores["repaid_probability"].dropna()
    assert len(known) and known.between(0, 1).all() and not any(map(math.isnan, known))


def test_files_with_their_own_column_order(spark, scratch):
    # Made-up cohort files: the second orders its columns differently and lacks the title.
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write("Notes, offered\nid,loan_status,title,issue_d\n1,Fully Paid,\"two\nlines, \"\"quoted\"\"\",Dec-2011\n2,Charged Off,\"\",\n")
    with open(f"{scratch}/b.csv", "w", newline="") as f:
        f.write("Notes\nissue_d,id,loan_status\nJan-2012,3, Fully Paid\nFeb-2012,4,Fully Paid\n,Total: 2,\n")
    raw = {r.id: (r.source_file, r.title, r.issue_d, r.loan_status) for r in read_loan_csv(spark, scratch).collect()}
    assert raw["1"] == ("a.csv", 'two\nlines, "quoted"', "Dec-2011", "Fully Paid") and raw["2"][1:3] == (None, None)
    assert raw["3"] == ("b.csv", None, "Jan-2012", " Fully Paid")
    clean = {r.id: (r.source_file, r.paid, r.len_title) for r in tables.clean_loans_from_files(spark, scratch).collect()}
    assert clean == {1: ("a.csv", 1, 19), 2: ("a.csv", 0, None), 4: ("b.csv", 1, None)}


def test_tone_of_text_files(spark, scratch):
    # Made-up news lines; a lone carriage return doesn't end a line, and one file is empty.
    record = ["20140102", "1", "a\rb", "", "3#Albany, New York#US#USNY#42#-73#1", "", "", "-2.5,1,2,3,4,5", "", "a.example", ""]
    with open(f"{scratch}/20140102.gkg.csv", "w", newline="") as f:
        f.write("\t".join(record) + "\n")
    for name in ("20140103.gkg.csv", "20140104.gkgcounts.csv"):
        open(f"{scratch}/{name}", "w").close()
    tone = {(r.date.day, r.state): r.tone for r in tables.news_tone_from_files(spark, scratch).collect()}
    assert len(tone) == 100 and tone[2, "NY"] == -2.5 and tone[3, "NY"] is None


def test_repetitions_score_like_separate_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    runs = models.repeated_holdout_scores(spark, folder, reps=2).collect()
    design = models._design(spark, folder, True).frame
    for rep in range(2):
        alone = {s.model: s.auc for s in selection.score_breadth(spark, *selection.split_design(design, models.SEED, rep), models.SEED)}
        assert {r.model: r.auc for r in runs if r.rep == rep} == pytest.approx(alone, abs=1e-12)
