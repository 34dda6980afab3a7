"""Macro panel and loan features: the worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from lendscope.operators import loans as L
from lendscope.operators import timeseries as TS
from lendscope.sources import econ as E
from lendscope.sources.loans import typed_loans

D = dt.date
OBS_SCHEMA = "series_id string, date date, realtime_start date, value double"


def observations(spark):
    # Made-up economic observations for this test.
    rows = []
    ur = [(D(2006, 8, 1), 5.0), (D(2006, 9, 1), 5.5), (D(2006, 10, 1), 6.5), (D(2006, 11, 1), 8.0),
          (D(2006, 12, 1), 10.0), (D(2007, 1, 1), 12.5), (D(2007, 2, 1), 15.5), (D(2007, 4, 1), 19.0)]
    rows += [("CAUR", d, D(2016, 1, 1), v) for d, v in ur]
    rows.append(("CAUR", D(2007, 1, 1), D(2015, 1, 1), 99.0))
    hpi = [100, 101, 103, 106, 110, 115, 121]
    quarters = [D(2005, 10, 1), D(2006, 1, 1), D(2006, 4, 1), D(2006, 7, 1), D(2006, 10, 1),
                D(2007, 1, 1), D(2007, 4, 1)]
    rows += [("CASTHPI", d, D(2016, 1, 1), float(v)) for d, v in zip(quarters, hpi)]
    inc = [50000, 51000, 53000, 56000]
    rows += [("MEHOINUSCAA672N", D(2004 + i, 1, 1), D(2016, 1, 1), float(v)) for i, v in enumerate(inc)]
    rows.append(("CALFPART", D(2007, 1, 1), D(2016, 1, 1), 60.0))
    return spark.createDataFrame(rows, OBS_SCHEMA)


def panel(spark):
    return TS.macro_panel(spark, observations(spark), ("CA",), D(2007, 1, 1), D(2007, 4, 1))


def test_current_values_take_latest_publication(spark):
    cur = {(r["series_id"], r["date"]): r for r in E.current_observations(observations(spark)).collect()}
    r = cur[("CAUR", D(2007, 1, 1))]
    assert r["value"] == 12.5 and r["revisions"] == 1


def test_macro_panel_example(spark):
    p = {r["date"]: r for r in panel(spark).collect()}
    assert sorted(p) == [D(2007, 1, 1), D(2007, 2, 1), D(2007, 3, 1), D(2007, 4, 1)]
    jan, feb, mar, apr = (p[D(2007, m, 1)] for m in (1, 2, 3, 4))
    assert (jan["unemp"], jan["unemp_L2"], jan["unemp_D1_L2"], jan["unemp_D3_L2"]) == (12.5, 8, 1.5, 3)
    assert (feb["unemp"], feb["unemp_L2"], feb["unemp_D1_L2"], feb["unemp_D3_L2"]) == (15.5, 10, 2, 4.5)
    assert (mar["unemp"], mar["unemp_L2"], mar["unemp_D1_L2"], mar["unemp_D3_L2"]) == (None,) * 4
    assert (apr["unemp"], apr["unemp_L2"], apr["unemp_D1_L2"], apr["unemp_D3_L2"]) == (19, 12.5, 2.5, 6)
    assert (jan["HPI"], jan["HPI_L2"], jan["HPI_D1_L2"], jan["HPI_D3_L2"]) == (115, 106, 3, 6)
    assert (mar["HPI"], mar["HPI_L2"]) == (115, 106)
    assert (apr["HPI"], apr["HPI_L2"], apr["HPI_D1_L2"], apr["HPI_D3_L2"]) == (121, 110, 4, 9)
    assert (jan["median_income"], jan["inc_L2"], jan["inc_D1_L2"], jan["inc_D3_L2"]) == \
        (56000, 51000, 1000, None)
    assert apr["inc_L2"] == 51000
    gaps = TS.panel_unemployment_gaps(panel(spark)).collect()
    assert [(g["date"], g["has_hpi"], g["has_income"]) for g in gaps] == [(D(2007, 3, 1), True, True)]


LISTING_COLUMNS = [
    "loan_id", "source_file", "line_no", "id", "member_id", "loan_amnt", "funded_amnt", "term",
    "int_rate", "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan", "purpose", "title",
    "zip_code", "addr_state", "dti", "delinq_2yrs", "earliest_cr_line", "inq_last_6mths", "open_acc",
    "pub_rec", "revol_bal", "revol_util", "total_acc", "last_pymnt_d", "next_pymnt_d", "policy_code",
]


def listings(spark):
    # Made-up loan listings for this test.
    base = dict(source_file="LoanStats3a.csv", member_id="9", loan_amnt="10200", funded_amnt="10200",
                term=" 36 months", int_rate=" 10.65%", installment="510", grade="B", sub_grade="B2",
                emp_title="Clerk ", emp_length="2 years", home_ownership="RENT", annual_inc="102000",
                verification_status="Verified", issue_d="Jan-2007", loan_status="Fully Paid",
                pymnt_plan="n", purpose="car", title="Car", zip_code="900xx", addr_state="CA",
                dti="10", delinq_2yrs="0", earliest_cr_line="Jan-2006", inq_last_6mths="1",
                open_acc="5", pub_rec="0", revol_bal="100", revol_util="83.7%", total_acc="9",
                last_pymnt_d="Jan-2008", next_pymnt_d=None, policy_code="1")
    changes = [
        {},
        {"loan_status": "Charged Off", "issue_d": "Feb-2007", "earliest_cr_line": "Feb-2004"},
        {"annual_inc": "0"},
        {"title": None},
        {"loan_status": "Current"},
        {"loan_status": "Does not meet the credit policy. Status:Fully Paid"},
        {"addr_state": "DC"},
        {"issue_d": "Mar-2007"},
    ]
    rows = []
    for i, ch in enumerate(changes, start=1):
        r = dict(base, **ch)
        r.update(loan_id=i, line_no=i + 2, id=str(1000 + i))
        rows.append(tuple(r.get(c) for c in LISTING_COLUMNS))
    rows.append(tuple([99, "LoanStats3a.csv", 50, "Total amount funded in policy code 1: 5"]
                      + [None] * (len(LISTING_COLUMNS) - 4)))
    schema = ", ".join(f"{c} {'bigint' if c in ('loan_id', 'line_no') else 'string'}"
                       for c in LISTING_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_loan_example(spark):
    typed = typed_loans(listings(spark))
    assert typed.count() == 8
    clean = {r["loan_id"]: r for r in L.loan_features(typed).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 7, 8]
    r1 = clean[1]
    assert (r1["paid"], r1["len_title"], r1["int_rate"], r1["len_cr_history"]) == (1, 3, 10.65, 365.0)
    assert r1["lfrac_inc"] == pytest.approx(0.1) and r1["ifrac_inc"] == pytest.approx(0.005)
    assert clean[2]["paid"] == 0 and clean[2]["len_cr_history"] == 1096.0
    assert clean[3]["lfrac_inc"] is None and clean[3]["ifrac_inc"] is None
    assert clean[4]["len_title"] is None
    frame = {r["loan_id"]: r for r in L.model_frame(L.loan_features(typed), panel(spark)).collect()}
    assert sorted(frame) == [1, 2, 3, 4, 8]
    assert frame[1]["ratio"] == pytest.approx(2.0)
    assert frame[2]["HPI_L2"] == 106
    assert frame[3]["ratio"] == 0.0
    assert frame[8]["unemp_L2"] is None
    unmatched = {r["loan_id"]: r["reason"] for r in
                 L.unmatched_loans(L.loan_features(typed), panel(spark)).collect()}
    assert unmatched == {7: "state"}


def test_loan_reports(spark):
    lst = listings(spark)
    summary = L.loan_cohort_summary(lst, typed_loans(lst)).first()
    assert (summary["rows"], summary["listings"], summary["other_rows"], summary["finished"]) == \
        (9, 8, 1, 6)
    q = {r["column_name"]: r for r in L.loan_field_quality(lst).collect()}
    assert q["next_pymnt_d"]["nulls"] == 8 and q["issue_d"]["bad"] == 0
    assert L.loan_duplicates(lst).count() == 0
    dup = lst.unionByName(lst.where("loan_id = 1").selectExpr(
        *[c if c not in ("loan_id", "line_no") else f"{c} + 100 AS {c}" for c in lst.columns]))
    d = L.loan_duplicates(dup).first()
    assert (d["id"], d["copies"], d["identical"], d["loan_ids"]) == ("1001", 2, True, [1, 101])
