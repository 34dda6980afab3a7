"""What lending earned, how well the model would have done, and which predictors it needs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import numpy as np
import pytest

from lendscope.operators.cumulative import sums_below
from lendscope.operators.ml.backtest import yearly_backtest
from lendscope.operators.ml.linear import fit_linear
from lendscope.operators.returns import annual_return, returns_by_grade


def test_returns_by_hand(spark):
    def loan(grade: str, status: str, months: int, amount: float | None = 100.0, installment: float = 60.0) -> tuple:
        return " 36 months", grade, dt.date(2012, 1, 1), dt.date(2012, 1 + months, 1), status, amount, installment, 12.0

    rows = [loan("A", "Fully Paid", 2), loan("A", "Current", 0), loan("A", "Fully Paid", 1, None),  # 12 % a year, 1 % a month
            loan("B", "Charged Off", 1), loan("C", "Charged Off", 0), loan("D", "Current", 0), loan("E", "Charged Off", 5)]
    found = {r.grade: r for r in returns_by_grade(spark.createDataFrame(
        rows, "term string, grade string, issue_d date, last_pymnt_d date, loan_status string, loan_amnt double, "
              "installment double, int_rate double")).collect()}
    # The debt is 101 after a month, 41 once the instalment is paid, and 41.41 a month later.
    assert (found["A"].loans, found["A"].lent) == (2, 200.0)
    assert found["A"].received == pytest.approx(100 + 60 + 41.41)
    assert found["A"].annual_return == pytest.approx(100 * (1.01 ** 12 - 1))
    assert found["B"].annual_return == pytest.approx(100 * (0.6 ** 12 - 1))
    assert (found["C"].received, found["C"].annual_return, found["D"].annual_return) == (0.0, -100.0, None)
    assert found["E"].received == pytest.approx(101.41)  # nothing is paid once the debt is gone


def test_no_rate_without_later_receipts():
    assert annual_return(10.0, np.array([5.0, 0.0]), np.array([0, 1])) is None


def test_running_sums_of_large_groups(spark):
    draw = random.Random(3)
    rows = [(g, v, draw.randint(0, 5)) for g, v in product("ab", range(60)) if draw.random() < 0.8]
    found = sums_below(spark.createDataFrame(rows, "g string, v int, n int"), "g", "v", ["n"]).collect()
    assert {(r.g, r.v): (r.n_below, r.n_total) for r in found} == {
        (g, v): (sum(n for h, w, n in rows if h == g and w < v), sum(n for h, _, n in rows if h == g)) for g, v, _ in rows}


def test_backtest_equals_a_fit_for_each_year(spark):
    draw, rows = random.Random(7), []
    for i in range(240):
        issued = dt.date(2009 + i % 4, 1 + i % 12, 1)
        x = float(draw.randint(-3, 3))
        last = None if i % 11 == 0 else dt.date(issued.year + draw.randint(0, 2), 6, 1)
        rows.append((i, issued, last, float(x + draw.gauss(0, 2) > 0), [1.0, x, float(i % 5)]))
    schema = "loan_id int, issue_d date, last_pymnt_d date, label double, features array<double>"
    found = {r.issue_year: r for r in yearly_backtest(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(found) == [2009, 2010, 2011, 2012] and found[2009].train_loans == 0 and found[2009].auc is None
    for year in (2010, 2011, 2012):
        train = [r for r in rows if r[1].year < year and r[2] and r[2].year < year]
        test = [r for r in rows if r[1].year == year]
        w, b = fit_linear(spark.createDataFrame(train, schema), "logistic")
        score = [float(np.dot(w, r[4][1:]) + b) for r in test]
        good = [s for s, r in zip(score, test, strict=True) if r[3]]
        bad = [s for s, r in zip(score, test, strict=True) if not r[3]]
        wins = sum(1.0 if g > s + 1e-9 else 0.5 if abs(g - s) < 1e-9 else 0.0 for g in good for s in bad)
        r = found[year]
        assert (r.train_loans, r.test_loans, r.repaid) == (len(train), len(test), len(good))
        assert r.expected_repaid == pytest.approx(sum(1 / (1 + np.exp(-s)) for s in score))
        assert r.auc == pytest.approx(wins / len(good) / len(bad))
