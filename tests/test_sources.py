"""File readers and saved stages: round trips through real files."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from lendscope.sources.archives import read_zip_members
from lendscope.sources.loans import read_loan_csv, typed_loans
from lendscope.sources.news import daily_paths, news_records, read_daily_files, read_daily_lines
from lendscope.sources.stages import latest_stage, materialize_stage

HEADER = '"id","member_id","loan_amnt","title","loan_status","issue_d"'


def test_loan_csv_with_preamble_quotes_and_footer(spark, scratch):
    # Made-up cohort files for this test.
    a = os.path.join(scratch, "LoanStats3a.csv")
    with open(a, "w") as fh:
        fh.write('Notes offered by Prospectus\n')
        fh.write(HEADER + "\n")
        fh.write('"1","11","1000","Car, ""fast""\nloan","Fully Paid","Dec-2011"\n')
        fh.write('"2","12","2000","","Charged Off","Jan-2012"\n')
        fh.write('\n"Total amount funded in policy code 1: 3000"\n')
    b = os.path.join(scratch, "LoanStats3b.csv")
    with open(b, "w") as fh:
        fh.write('Notes offered by Prospectus\n')
        fh.write(HEADER + ',"extra"\n')
        fh.write('"3","13","3000","Home","Current","Feb-2013","x"\n')
    raw = read_loan_csv(spark, [a, b])
    rows = {r["id"]: r for r in raw.collect()}
    assert rows["1"]["title"] == 'Car, "fast"\nloan'
    assert rows["3"]["extra"] == "x" and rows["1"]["extra"] is None
    assert sorted(rows["1"]["source_file"] for _ in [0]) == ["LoanStats3a.csv"]
    listing_ids = sorted(r["id"] for r in raw.where(F.col("id").rlike("^[0-9]+$")).collect())
    assert listing_ids == ["1", "2", "3"]
    assert any(r["id"] and r["id"].startswith("Total") for r in raw.collect())


def test_zip_members_skip_corrupt_archive(spark, scratch):
    # Made-up archives for this test, one deliberately corrupt.
    for day, lines in (("20130401", ["a", "b"]), ("20130402", ["c"])):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"{day}.gkg.csv", "\n".join(lines) + "\n")
        with open(os.path.join(scratch, f"{day}.gkg.csv.zip"), "wb") as fh:
            fh.write(buf.getvalue())
    with open(os.path.join(scratch, "20130403.gkg.csv.zip"), "wb") as fh:
        fh.write(b"not a zip")
    rows = read_zip_members(spark, os.path.join(scratch, "*.zip")).collect()
    good = sorted((r["member"], r["line_no"], r["line"]) for r in rows if r["error"] is None)
    assert good == [("20130401.gkg.csv", 1, "a"), ("20130401.gkg.csv", 2, "b"),
                    ("20130402.gkg.csv", 1, "c")]
    bad = [r for r in rows if r["error"] is not None]
    assert len(bad) == 1 and bad[0]["archive"].endswith("20130403.gkg.csv.zip")


def test_daily_text_files(spark, scratch):
    import datetime as dt

    header = "\t".join(["DATE", "NUMARTS"] + ["X"] * 9)
    rec = "\t".join(["20130401", "3"] + [""] * 9)
    with open(os.path.join(scratch, "20130401.gkg.csv"), "w") as fh:
        fh.write(header + "\n" + rec + "\n" + rec + "\n")
    paths = [p for p in daily_paths(scratch, dt.date(2013, 4, 1), dt.date(2013, 4, 2))
             if os.path.exists(p)]
    lines = read_daily_files(spark, paths).select(
        F.lit(1).cast("bigint").alias("line_id"), "file_name", F.lit(1).cast("bigint").alias("line_no"),
        "line")
    recs = news_records(lines).collect()
    assert len(recs) == 2 and recs[0]["numarts"] == 3 and recs[0]["file_date"] == dt.date(2013, 4, 1)
    ranged = read_daily_lines(spark, scratch, dt.date(2013, 3, 30), dt.date(2013, 4, 5))
    assert ranged.count() == 3
    assert read_daily_lines(spark, scratch, dt.date(2014, 1, 1), dt.date(2014, 1, 2)).count() == 0


def test_stage_is_reused_until_refresh(spark, scratch):
    path = os.path.join(scratch, "stage")
    calls = []

    def build(n):
        def f():
            calls.append(n)
            return spark.range(n)
        return f

    assert materialize_stage(spark, path, build(3)).count() == 3
    first = latest_stage(spark, path)
    assert first is not None
    assert materialize_stage(spark, path, build(5)).count() == 3
    assert materialize_stage(spark, path, build(5), refresh=True).count() == 5
    assert calls == [3, 5]
    # The refresh added a newer version; the first one is still there.
    assert latest_stage(spark, path) != first and os.path.exists(first)
    os.makedirs(os.path.join(path, "v.99999999999999999999-broken"))
    assert materialize_stage(spark, path, build(7)).count() == 5


def test_typed_loans_keeps_repeated_listings(spark):
    # Made-up listings for this test.
    schema = "loan_id bigint, source_file string, id string, member_id string, loan_amnt string"
    rows = [(1, "f", "7", "70", "100"), (2, "f", "7", "70", "100"), (3, "f", "x", None, None)]
    df = spark.createDataFrame(rows, schema)
    for c in ("funded_amnt", "installment", "annual_inc", "dti", "revol_bal", "delinq_2yrs",
              "inq_last_6mths", "open_acc", "pub_rec", "total_acc", "int_rate", "revol_util",
              "issue_d", "earliest_cr_line", "last_pymnt_d", "next_pymnt_d", "term", "grade",
              "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
              "loan_status", "pymnt_plan", "purpose", "title", "zip_code", "addr_state",
              "policy_code"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    t = typed_loans(df).collect()
    assert sorted(r["loan_id"] for r in t) == [1, 2] and t[0]["id"] == 7


def test_strict_typing_fails_on_bad_values(spark):
    import pytest
    from pyspark.errors import PySparkException

    # Made-up listings for this test.
    cols = ["loan_id", "source_file", "id", "member_id"] + [
        "loan_amnt", "funded_amnt", "installment", "annual_inc", "dti", "revol_bal", "delinq_2yrs",
        "inq_last_6mths", "open_acc", "pub_rec", "total_acc", "int_rate", "revol_util", "issue_d",
        "earliest_cr_line", "last_pymnt_d", "next_pymnt_d", "term", "grade", "sub_grade",
        "emp_title", "emp_length", "home_ownership", "verification_status", "loan_status",
        "pymnt_plan", "purpose", "title", "zip_code", "addr_state", "policy_code"]
    good = [1, "f", "1", "2"] + [None] * (len(cols) - 4)
    bad = list(good)
    bad[0], bad[2], bad[4] = 2, "3", "12,000"
    schema = "loan_id bigint, " + ", ".join(f"{c} string" for c in cols[1:])
    df = spark.createDataFrame([tuple(good), tuple(bad)], schema)
    assert typed_loans(df).where("loan_id = 2").first()["loan_amnt"] is None
    with pytest.raises(PySparkException):
        typed_loans(df, strict=True).collect()


def test_stage_key_follows_inputs(spark, scratch):
    import time

    from lendscope.session import stage_path

    data = os.path.join(scratch, "data")
    os.makedirs(data)
    with open(os.path.join(data, "t.parquet"), "w") as fh:
        fh.write("one")
    a = stage_path(spark, "x", data)
    assert stage_path(spark, "x", data) == a
    time.sleep(0.01)
    with open(os.path.join(data, "t.parquet"), "a") as fh:
        fh.write("two")
    assert stage_path(spark, "x", data) != a
    assert stage_path(spark, "y", data) != stage_path(spark, "x", data)
    # Streams keep one checkpoint for a folder whatever files arrive in it.
    b = stage_path(spark, "s", data, by_content=False)
    with open(os.path.join(data, "u.parquet"), "w") as fh:
        fh.write("new")
    assert stage_path(spark, "s", data, by_content=False) == b
