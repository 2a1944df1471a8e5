"""Click-stream streams equal their batch definitions on the landed tables."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from storelens.sources.tables import read_table
from storelens.streaming import clickstream as C
from storelens.streaming import learning
from tests.oracle import assert_same_bag, duck_rows, spark_rows

SLIDING_SQL = """
WITH w AS (
  SELECT v.*, to_timestamp((floor(epoch(view_ts) / 2) * 2 - k * 2)) AS ws
  FROM page_views v, range(0, {n}) t(k))
SELECT ws AS window_start, ws + INTERVAL {size} SECOND AS window_end, {keys} count(*) AS views
FROM w WHERE view_ts >= ws AND view_ts < ws + INTERVAL {size} SECOND {where}
GROUP BY ALL
"""


def test_page_counts_sliding_matches_sql(spark, sf001):
    got = C.page_counts_sliding(spark, sf001)
    want = duck_rows(SLIDING_SQL.format(n=5, size=10, keys="url,", where=""), sf001)
    assert_same_bag([(r.window_start, r.window_end, r.url, r.views) for r in got.collect()], want)


def test_active_members_matches_sql(spark, sf001):
    sql = SLIDING_SQL.format(n=8, size=15, keys="", where="").replace(
        "count(*) AS views", "count(*) AS views, count(DISTINCT member_sk) AS members")
    got = C.active_members_sliding(spark, sf001)
    assert_same_bag(spark_rows(got), duck_rows(sql, sf001))


def test_sessions_match_a_gap_rule(spark, odd):
    got = spark_rows(C.page_view_sessions(spark, odd))
    views = read_table(spark, odd, "page_views").filter("member_sk IS NOT NULL").select(
        "member_sk", "view_ts").orderBy("member_sk", "view_ts").collect()
    want, cur = [], None
    for r in views:
        if cur and cur[0] == r.member_sk and r.view_ts - cur[2] <= timedelta(seconds=10):
            cur = (cur[0], cur[1], r.view_ts, cur[3] + 1)
        else:
            if cur:
                want.append(cur)
            cur = (r.member_sk, r.view_ts, r.view_ts, 1)
    want.append(cur)
    want = [(m, s, e, n, (e - s) // timedelta(milliseconds=1)) for m, s, e, n in want]
    assert_same_bag(got, want)


def test_dedupe_last_seen_grep_and_watched(spark, odd):
    views = read_table(spark, odd, "page_views")
    assert_same_bag(spark_rows(C.page_view_stream_dedupe(spark, odd)),
                    spark_rows(views.distinct()))
    last = {r.member_sk: r for r in C.member_last_seen(spark, odd).collect()}
    batch = {r.member_sk: r for r in views.filter("member_sk IS NOT NULL").groupBy("member_sk").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("view_ts", "url")).alias("l")).collect()}
    assert set(last) == set(batch)
    assert all(last[m].views == batch[m].n and last[m].last_url == batch[m].l.url for m in batch)
    grep = {r.server: (r.lines, r.matches) for r in C.stream_grep_access_logs(spark, odd).collect()}
    logs = read_table(spark, odd, "access_log")
    assert grep[None] == (logs.count(), logs.filter(F.col("line").contains(" 404 ")).count())
    watched = C.watched_members_views(spark, odd)
    members = read_table(spark, odd, "members").select("member_sk", "user_name")
    want = (views.filter(F.col("member_sk").between(1, 25)).join(members, "member_sk")
            .select("view_ts", "member_sk", "user_name", "url"))
    assert_same_bag(spark_rows(watched), spark_rows(want))


def test_hourly_watermark_bounds(spark, sf001):
    got = {r.window_start: r.views for r in C.hourly_views_watermark(spark, sf001).collect()}
    views = read_table(spark, sf001, "page_views")
    per_hour = {r.h: r.n for r in views.groupBy(F.date_trunc("hour", "view_ts").alias("h"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    # All views arrive at once here, so none is late; an hour closes one hour after its end.
    last = views.agg(F.max("view_ts")).first()[0]
    assert got and got == {h: per_hour[h] for h in got}
    assert {h for h in per_hour if h + timedelta(hours=3) < last} <= set(got)
    assert max(got) < max(per_hour)  # the last hour is still open


def test_welch_and_kmeans(spark, odd):
    ab = C.dwell_ab_test(spark, odd).first()
    v = read_table(spark, odd, "page_views").filter("variant IN ('A','B') AND dwell_ms IS NOT NULL")
    s = {r.variant: r for r in v.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("dwell_ms").alias("m"),
        F.var_samp("dwell_ms").alias("s2")).collect()}
    se = s["A"].s2 / s["A"].n + s["B"].s2 / s["B"].n
    assert abs(ab.t - (s["A"].m - s["B"].m) / se ** 0.5) < 1e-9
    centres = learning.streaming_dwell_kmeans(spark, odd).collect()
    assert len(centres) == 3 and sum(c.weight for c in centres) == v.select("dwell_ms").count() \
        + read_table(spark, odd, "page_views").filter(
            "dwell_ms IS NOT NULL AND (variant IS NULL OR variant NOT IN ('A','B'))").count()


def test_review_view_join_on_made_up_rows(spark):
    import os
    import tempfile
    from datetime import datetime as dt

    base = tempfile.mkdtemp(prefix="storelens-test-")
    # made-up reviews, page views and items for the test
    reviews = spark.createDataFrame(
        [(1, 7, 10, dt(2002, 12, 2, 12, 0)), (2, 8, 20, dt(2002, 12, 2, 12, 0)),
         (3, 7, 99, dt(2002, 12, 2, 12, 0))],
        "review_id bigint, member_sk bigint, item_sk bigint, review_ts timestamp")
    views = spark.createDataFrame(
        [(7, "/item/aaaaaaaaaaaaaaaa", dt(2002, 12, 2, 11, 30)),      # match, lower case id
         (7, "/ITEM/AAAAAAAAAAAAAAAA/?x=1", dt(2002, 12, 2, 11, 0)),  # match at the hour edge
         (7, "/item/AAAAAAAAAAAAAAAA", dt(2002, 12, 2, 10, 59)),      # too early
         (7, "/item/AAAAAAAAAAAAAAAA", dt(2002, 12, 2, 12, 1)),       # after the review
         (8, "/item/AAAAAAAAAAAAAAAA", dt(2002, 12, 2, 11, 30)),      # other member's item
         (8, "/item/BBBBBBBBBBBBBBBB", dt(2002, 12, 2, 11, 59)),      # match
         (8, "/item/BBBBBBBBBBBBBBBB", dt(2002, 12, 2, 11, 59)),      # repeated view row
         (None, "/item/BBBBBBBBBBBBBBBB", dt(2002, 12, 2, 11, 59))],
        "member_sk bigint, url string, view_ts timestamp")
    item = spark.createDataFrame([(10, "AAAAAAAAAAAAAAAA"), (20, "BBBBBBBBBBBBBBBB"),
                                  (20, "BBBBBBBBBBBBBBBB")], "iitemsk bigint, iitemid string")
    reviews.write.parquet(os.path.join(base, "reviews"))
    views.write.parquet(os.path.join(base, "views"))
    r_stream = spark.readStream.schema(reviews.schema).parquet(os.path.join(base, "reviews"))
    v_stream = spark.readStream.schema(views.schema).parquet(os.path.join(base, "views"))
    joined = C.review_view_matches(r_stream, v_stream, item)
    from storelens.streaming.runner import append_to, read_sink
    append_to(joined, os.path.join(base, "out"), os.path.join(base, "cp"))
    got = spark_rows(read_sink(spark, os.path.join(base, "out"), joined.schema).select(
        "review_id", "member_sk", "view_ts"))
    assert_same_bag(got, [(1, 7, dt(2002, 12, 2, 11, 30)), (1, 7, dt(2002, 12, 2, 11, 0)),
                          (2, 8, dt(2002, 12, 2, 11, 59)), (2, 8, dt(2002, 12, 2, 11, 59))])


def test_review_view_join_keeps_late_rows(spark, tmp_path):
    # made-up reviews and page views that arrive one file at a time, the oldest last
    days = [datetime(2002, 12, d, 12, 0) for d in (20, 12, 2)]
    for day in days:
        spark.createDataFrame([(day.day, 7, 10, day)], "review_id bigint, member_sk bigint, item_sk bigint, "
                              "review_ts timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/reviews.parquet")
        spark.createDataFrame([(7, "/item/AAAAAAAAAAAAAAAA", day - timedelta(minutes=5))] * 2,
                              "member_sk bigint, url string, view_ts timestamp").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/page_views.parquet")
    spark.createDataFrame([(10, "AAAAAAAAAAAAAAAA")], "iitemsk bigint, iitemid string").write.parquet(
        f"{tmp_path}/item.parquet")
    want = [(day.day, day - timedelta(minutes=5)) for day in days for _ in range(2)]
    for files in (None, 1):
        got = C.view_review_stream_join(spark, str(tmp_path), max_files_per_trigger=files)
        assert_same_bag(spark_rows(got.select("review_id", "view_ts")), want)


def test_zip_error_rates_match_sql(spark, odd):
    sql = SLIDING_SQL.format(n=15, size=30, keys="zip,", where="AND zip IS NOT NULL").replace(
        "count(*) AS views",
        "count(*) AS views, avg(CASE WHEN status <> 200 THEN 1.0 ELSE 0.0 END) AS error_rate, "
        "avg(CASE WHEN status <> 200 THEN 1.0 ELSE 0.0 END) > 0.05 AS flagged")
    assert_same_bag(spark_rows(C.error_rate_by_zip(spark, odd)), duck_rows(sql, odd))
