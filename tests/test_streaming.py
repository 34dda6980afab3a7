"""Streaming and restartable jobs: arrival in batches, restarts, idempotence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscope.operators import news as N
from lendscope.streaming import news as SN
from lendscope.streaming import restartable as R
from lendscope.streaming.loans import ingest_listing_stream
from lendscope.sources.loans import typed_loans
from lendscope.sources.econ import current_observations


def _split_files(df, folder, name, parts):
    """Write `df` as `parts` separate files `<name>-<i>.parquet`, split by hash."""
    os.makedirs(folder, exist_ok=True)
    key = F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts))
    for i in range(parts):
        tmp = os.path.join(folder, f"_tmp{i}")
        df.where(key == i).coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, f), os.path.join(folder, f"{name}-{i}.parquet"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _same(a_rows, b_rows) -> bool:
    from compare import _norm, multiset_diff

    a = [tuple(_norm(v) for v in r) for r in a_rows]
    b = [tuple(_norm(v) for v in r) for r in b_rows]
    only_a, only_b = multiset_diff(a, b)
    return not only_a and not only_b


def test_daily_tone_stream_batches_and_restart(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "news_lines.parquet"))
    src = os.path.join(scratch, "src")
    _split_files(lines, src, "news_lines", 4)
    staging = os.path.join(scratch, "later")
    os.makedirs(staging)
    for i in (2, 3):
        os.replace(os.path.join(src, f"news_lines-{i}.parquet"),
                   os.path.join(staging, f"news_lines-{i}.parquet"))
    out = os.path.join(scratch, "out")
    SN.daily_tone_stream(spark, src, "news_lines*.parquet", out, max_files_per_trigger=1)
    for i in (2, 3):
        os.replace(os.path.join(staging, f"news_lines-{i}.parquet"),
                   os.path.join(src, f"news_lines-{i}.parquet"))
    got = SN.daily_tone_stream(spark, src, "news_lines*.parquet", out, max_files_per_trigger=1)
    again = SN.daily_tone_stream(spark, src, "news_lines*.parquet", out, max_files_per_trigger=1)
    counts = N.state_news_counts(lines).select("date", "state")
    expect = N.daily_state_tone(lines).join(counts, ["date", "state"], "left_semi")
    assert _same(got.collect(), expect.collect())
    assert _same(again.collect(), expect.collect())


def test_dedup_and_monthly_streams(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "news_lines.parquet"))
    src = os.path.join(scratch, "src")
    _split_files(lines, src, "news_lines", 3)
    d = SN.dedup_stream(spark, src, "news_lines*.parquet", os.path.join(scratch, "dd"),
                        max_files_per_trigger=1)
    from lendscope.sources.news import classify_lines, daily_file_lines

    recs = classify_lines(daily_file_lines(lines)).where("kind = 'record'")
    expect = recs.groupBy("text").agg(F.min("line_id").alias("line_id"))
    assert sorted(r["line_id"] for r in d.collect()) == sorted(r["line_id"] for r in expect.collect())
    m = SN.monthly_tone_stream(spark, src, "news_lines*.parquet", os.path.join(scratch, "mm"),
                               max_files_per_trigger=1)
    batch = N.monthly_state_tone(N.daily_state_tone(lines)).where(F.col("TONE").isNotNull())
    assert _same(m.collect(), batch.collect())


def test_loan_stream_ingest(spark, data_root, scratch):
    listings = spark.read.parquet(os.path.join(data_root, "odd", "loan_listings.parquet"))
    src = os.path.join(scratch, "src")
    _split_files(listings, src, "loan_listings", 3)
    out = os.path.join(scratch, "out")
    got = ingest_listing_stream(spark, src, "loan_listings*.parquet", listings.schema, out, 1)
    again = ingest_listing_stream(spark, src, "loan_listings*.parquet", listings.schema, out, 1)
    expect = typed_loans(listings)
    assert got.count() == expect.count() == again.count()
    assert _sorted(got.select("loan_id")) == _sorted(expect.select("loan_id"))


def test_resume_keeps_saved_days(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    saved = spark.read.parquet(os.path.join(d, "saved_day_tones.parquet"))
    lines = spark.read.parquet(os.path.join(d, "news_lines.parquet"))
    root = os.path.join(scratch, "stage")
    first = R.resume_daily_tone(spark, saved, lines, root, months_per_part=3)
    second = R.resume_daily_tone(spark, saved, lines, root, months_per_part=3)
    assert first.count() == second.count()
    keys = first.groupBy("date", "state").count().where("count > 1")
    assert keys.count() == 0
    saved_rows = N.flatten_tone_map(saved)
    assert saved_rows.join(first, ["date", "state", "tone"], "left_anti").where(
        F.col("tone").isNotNull()).count() == 0


def test_revision_merge_any_order_and_twice(spark, data_root, scratch):
    obs = spark.read.parquet(os.path.join(data_root, "sf0.001", "econ_observations.parquet"))
    key = F.pmod(F.xxhash64("series_id", "date", "realtime_start"), F.lit(3))
    batches = [obs.where(key == i) for i in (2, 0, 1)]
    root = os.path.join(scratch, "cur")
    R.merge_observation_batches(spark, batches, root)
    got = R.merge_observation_batches(spark, [batches[0]], root)
    expect = current_observations(obs).drop("revisions")
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_file_refresh_replaces_one_file(spark, data_root, scratch):
    listings = spark.read.parquet(os.path.join(data_root, "odd", "loan_listings.parquet"))
    root = os.path.join(scratch, "clean")
    files = [r[0] for r in listings.select("source_file").distinct().collect()]
    for f in files + files[:1]:
        R.refresh_cohort_file(spark, listings, f, root)
    got = R.read_clean_stage(spark, root)
    from lendscope.operators.loans import loan_features

    expect = loan_features(typed_loans(listings), extra=("source_file",))
    assert got.count() == expect.count()
    assert got.select("loan_id").exceptAll(expect.select("loan_id")).count() == 0
