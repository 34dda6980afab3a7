"""Study constants: state codes, date ranges, status values and markers.

Every operator takes these as parameters with the values below as defaults, so
a user can run the same jobs over another range or set of states.
"""

from __future__ import annotations

import datetime as _dt

# The 50 US state codes the study models, in the order the study lists them.
# DC and national series are deliberately not included.
STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL",
    "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT",
    "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI",
    "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# Days of daily news files the study reads (inclusive).
NEWS_START = _dt.date(2013, 4, 1)
NEWS_STOP = _dt.date(2016, 5, 8)

# Month starts of the macro panel spine (inclusive).
PANEL_START = _dt.date(2007, 1, 1)
PANEL_STOP = _dt.date(2016, 5, 1)

# Loan statuses of finished loans; the first is the repaid (positive) class.
PAID_STATUS = "Fully Paid"
FINISHED_STATUSES = ("Fully Paid", "Charged Off")
OPEN_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)", "Default")

# Text that marks a header line of a daily news file, wherever it appears.
NEWS_HEADER_MARKER = "DATE\tNUMARTS\t"

# Field names of a daily news knowledge-graph record, in file order.
NEWS_FIELDS = (
    "date", "numarts", "counts", "themes", "locations", "persons",
    "organizations", "tone", "cameoeventids", "sources", "sourceurls",
)

# Number of locations read from the LOCATIONS field and the stride between
# their tokens after splitting on '#': country is token 2 + 6*i, state 3 + 6*i.
NEWS_LOCATIONS_READ = 3
LOCATION_STRIDE = 6

# Economic indicators: name, series id pattern and column prefix in the panel.
INDICATORS = (
    ("unemp", "{st}UR", "unemp"),
    ("HPI", "{st}STHPI", "HPI"),
    ("inc", "MEHOINUS{st}A672N", "inc"),
)

# Loan columns typed by ingest.
LOAN_NUMBER_COLUMNS = (
    "loan_amnt", "funded_amnt", "installment", "annual_inc", "dti", "revol_bal",
    "delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec", "total_acc",
)
LOAN_PERCENT_COLUMNS = ("int_rate", "revol_util")
LOAN_MONTH_COLUMNS = ("issue_d", "earliest_cr_line", "last_pymnt_d", "next_pymnt_d")
LOAN_TEXT_COLUMNS = (
    "term", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "verification_status", "loan_status", "pymnt_plan", "purpose", "title",
    "zip_code", "addr_state", "policy_code",
)

# Predictors of the repayment model, in formula order; TONE is optional.
CATEGORICAL_PREDICTORS = ("term", "sub_grade")
NUMERIC_PREDICTORS = (
    "len_title", "loan_amnt", "lfrac_inc", "ifrac_inc", "dti", "len_cr_history",
    "inq_last_6mths", "revol_bal", "revol_util", "total_acc", "open_acc",
    "unemp_D1_L2", "unemp_L2", "HPI_D1_L2", "HPI_L2", "inc_L2", "ratio",
)
FORMULA_PREDICTORS = (
    "term", "len_title", "loan_amnt", "lfrac_inc", "ifrac_inc", "dti",
    "len_cr_history", "inq_last_6mths", "revol_bal", "revol_util", "total_acc",
    "open_acc", "sub_grade", "unemp_D1_L2", "unemp_L2", "HPI_D1_L2", "HPI_L2",
    "inc_L2", "ratio",
)
TONE_PREDICTOR = "TONE"
LABEL = "paid"
