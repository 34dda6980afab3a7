"""Jobs that run again: after new files, after a stop half-way, and on folders of files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lendscope.operators.news import daily_state_tone
from lendscope.plans import tables
from lendscope.session import read_table
from lendscope.sources.econ import current_observations
from lendscope.sources.loans import read_loan_csv, typed_loans
from lendscope.sources.news import daily_file_lines, read_daily_files
from lendscope.streaming import jobs
from lendscope.streaming import restartable as R


def test_days_that_arrive_later_join_a_saved_chunk(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "news_lines")
    saved = spark.createDataFrame([], R.TONE_MAP_SCHEMA)
    days = [r[0] for r in daily_file_lines(lines).select("file_date").distinct().orderBy("file_date").limit(6).collect()]
    early = lines.where(F.substring("file_name", 1, 8).isin([d.strftime("%Y%m%d") for d in days[::2]]))
    stop = days[-1] + dt.timedelta(days=0)
    R.resume_daily_tone(spark, saved, early, scratch, stop=stop)
    both = R.resume_daily_tone(spark, saved, lines, scratch, stop=stop)
    assert sorted(r[0] for r in both.select("date").distinct().collect()) == days


def test_stopped_merge_is_finished(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "sf0.001"), "econ_observations")
    batches = [obs.where(F.year("realtime_start") % 2 == k) for k in (0, 1)]
    R.merge_observation_batches(spark, batches[:1], scratch, versions=[3])
    found = R.merge_observation_batches(spark, batches, scratch, versions=[3, 8])
    expected = current_observations(obs).drop("revisions").select(found.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_files_that_differ_in_punctuation_stay_apart(spark, data_root, scratch):
    listings = read_table(spark, os.path.join(data_root, "sf0.001"), "loan_listings")
    for name in ("a b.csv", "a_b.csv"):
        R.refresh_cohort_file(spark, listings.withColumn("source_file", F.lit(name)), name, scratch)
    assert {r[0] for r in R.read_clean_stage(spark, scratch).select("source_file").distinct().collect()} == {"a b.csv", "a_b.csv"}


def test_streams_read_folders_of_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    listings = read_table(spark, folder, "loan_listings")
    listings.repartition(3).write.parquet(f"{scratch}/loan_listings.parquet")
    read_table(spark, folder, "news_lines").repartition(3).write.parquet(f"{scratch}/news_lines.parquet")
    assert jobs.loan_records_stream_ingest(spark, scratch).count() == typed_loans(listings).count() > 0
    assert jobs.news_dedup_stream(spark, scratch).count() == jobs.news_dedup_stream(spark, folder).count() > 0


def test_new_file_below_a_folder_renews_the_stage(spark, data_root, scratch):
    listings = read_table(spark, os.path.join(data_root, "sf0.001"), "loan_listings")
    inner = f"{scratch}/loan_listings.parquet/part=1"
    listings.where("loan_id % 2 = 0").write.parquet(inner)
    first = tables.clean_loans(spark, scratch).count()
    listings.where("loan_id % 2 = 1").write.mode("append").parquet(inner)
    assert tables.clean_loans(spark, scratch).count() > first > 0


def test_from_delivered_files(spark, data_root, scratch):
    # Made-up deliveries: one listing and one news record in the layout of the real files.
    loans, news = f"{scratch}/LoanStats3a.csv", f"{scratch}/20140102.gkg.csv"
    columns = [c for c in read_table(spark, os.path.join(data_root, "sf0.001"), "loan_listings").columns
               if c not in ("loan_id", "source_file", "line_no")]
    row = {"id": "77", "loan_status": "Fully Paid", "issue_d": "Dec-2011", "addr_state": "NY"}
    with open(loans, "w") as f:
        f.write("Notes\n" + ",".join(f'"{c}"' for c in columns) + "\n"
                + ",".join(f'"{row.get(c, "")}"' for c in columns) + "\n")
    with open(news, "w") as f:
        place = "3#Albany, New York#US#USNY#42#-73#1"
        f.write("\t".join(["20140102", "1", "", "", place, "", "", "-2.5,1,2,3,4,5", "", "a.example", ""]) + "\n")
    assert [r.id for r in typed_loans(read_loan_csv(spark, [loans])).collect()] in ([77], ["77"])
    day = dt.date(2014, 1, 2)
    tone = daily_state_tone(read_daily_files(spark, [news]), start=day, stop=day).where("state = 'NY'").collect()
    assert [r.tone for r in tone] == [-2.5]
