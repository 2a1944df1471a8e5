"""Structured Streaming jobs over the page-view stream and the server logs.

Every job is a function from streaming DataFrames to a running query plus a
reader for its sink, so the same logic serves a Kafka topic on a cluster and
a folder of landed files here. Aggregations that must count late rows keep
their windows open (update mode, state in RocksDB); jobs whose contract
allows it bound their state with an event-time watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.clickstream import item_id_from_url
from storelens.session import fresh_dir
from storelens.sources.tables import read_table
from storelens.streaming.runner import (
    append_to, latest_per_key, read_last_batch, read_sink, run_complete, run_updates,
    stream_table,
)


def _window_cols(w: Column) -> list[Column]:
    return [w.start.alias("window_start"), w.end.alias("window_end")]


def _run_keyed(spark: SparkSession, name: str, agg: DataFrame, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregation to completion and read its final rows."""
    base = fresh_dir(spark, name)
    run_updates(agg, keys, f"{base}/sink", f"{base}/checkpoint")
    return latest_per_key(spark, f"{base}/sink", keys, agg.schema)


def _run_append(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    base = fresh_dir(spark, name)
    append_to(df, f"{base}/sink", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/sink", df.schema)


# ---------------------------------------------------------------- sliding windows

def url_counts_sliding(views: DataFrame, size: str = "10 seconds",
                       slide: str = "2 seconds") -> DataFrame:
    """Views per URL per sliding event-time window (every row counted)."""
    w = F.window("view_ts", size, slide)
    return (views.groupBy(w.alias("w"), "url").agg(F.count(F.lit(1)).alias("views"))
            .select(*_window_cols(F.col("w")), "url", "views"))


def page_counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    agg = url_counts_sliding(stream_table(spark, root, "page_views"))
    return _run_keyed(spark, "page_counts_sliding", agg, ["window_start", "window_end", "url"])


def zip_error_rates(views: DataFrame, size: str = "30 seconds", slide: str = "2 seconds",
                    threshold: float = 0.05) -> DataFrame:
    """Share of non-200 views per zip code and sliding window, flagged above ``threshold``."""
    w = F.window("view_ts", size, slide)
    agg = (views.filter(F.col("zip").isNotNull())
           .groupBy(w.alias("w"), "zip")
           .agg(F.count(F.lit(1)).alias("views"),
                F.avg(F.when(F.col("status") != 200, 1.0).otherwise(0.0)).alias("error_rate")))
    return agg.select(*_window_cols(F.col("w")), "zip", "views", "error_rate",
                      (F.col("error_rate") > threshold).alias("flagged"))


def error_rate_by_zip(spark: SparkSession, root: str) -> DataFrame:
    agg = zip_error_rates(stream_table(spark, root, "page_views"))
    return _run_keyed(spark, "error_rate_by_zip", agg, ["window_start", "window_end", "zip"])


def member_window_views(views: DataFrame, size: str = "15 seconds", slide: str = "2 seconds") -> DataFrame:
    """Views per sliding window and member, anonymous ones as a null member.

    Streaming aggregation has no distinct count. With a small state for each
    member of a window, no row of state grows with the number of members.
    """
    w = F.window("view_ts", size, slide)
    return views.groupBy(w.alias("w"), "member_sk").agg(F.count(F.lit(1)).alias("views")).select(
        *_window_cols(F.col("w")), "member_sk", "views")


def active_members_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct members and views per sliding window."""
    keys = ["window_start", "window_end"]
    rows = _run_keyed(spark, "active_members_sliding", member_window_views(stream_table(spark, root, "page_views")),
                      [*keys, "member_sk"])
    return rows.groupBy(*keys).agg(F.sum("views").alias("views"), F.count("member_sk").alias("members"))


# ---------------------------------------------------------------- stream-static join

def watched_views(views: DataFrame, members: DataFrame, watched: list[int]) -> DataFrame:
    """Views of the watched members with their user names (stream-static join).

    Member keys are unique, so the static side has at most one row per
    watched member and is broadcast without a count.
    """
    names = F.broadcast(members.filter(F.col("member_sk").isin(watched))
                        .select(F.col("member_sk").alias("_sk"), "user_name"))
    return (views.filter(F.col("member_sk").isin(watched))
            .join(names, F.col("member_sk") == F.col("_sk"), "inner")
            .select("view_ts", "member_sk", "user_name", "url"))


def watched_members_views(spark: SparkSession, root: str,
                          watched: list[int] | None = None) -> DataFrame:
    watched = watched or list(range(1, 26))
    df = watched_views(stream_table(spark, root, "page_views"),
                       read_table(spark, root, "members"), watched)
    return _run_append(spark, "watched_members_views", df)


# ---------------------------------------------------------------- running test

def dwell_arm_stats(views: DataFrame) -> DataFrame:
    """Running count, mean and sample variance of dwell time per experiment arm."""
    return (views.filter(F.col("variant").isin("A", "B") & F.col("dwell_ms").isNotNull())
            .groupBy("variant")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("dwell_ms").alias("mean"),
                 F.var_samp("dwell_ms").alias("var")))


def welch_test(stats: DataFrame) -> DataFrame:
    """Welch's t statistic and degrees of freedom from the two arms' summaries."""
    def arm(v, c):
        return F.max(F.when(F.col("variant") == v, F.col(c)))

    row = stats.agg(arm("A", "n").alias("n_a"), arm("B", "n").alias("n_b"),
                    arm("A", "mean").alias("mean_a"), arm("B", "mean").alias("mean_b"),
                    arm("A", "var").alias("var_a"), arm("B", "var").alias("var_b"))
    sa = F.col("var_a") / F.col("n_a")
    sb = F.col("var_b") / F.col("n_b")
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    # Two constant arms have no variance and so no statistic.
    t = F.when(enough, F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(sa + sb)))
    dof = F.when(enough, F.try_divide((sa + sb) ** 2, sa ** 2 / (F.col("n_a") - 1)
                                      + sb ** 2 / (F.col("n_b") - 1)))
    return row.select(F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                      F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                      "mean_a", "mean_b", "var_a", "var_b", t.alias("t"), dof.alias("df"))


def dwell_ab_test(spark: SparkSession, root: str) -> DataFrame:
    stats = _run_keyed(spark, "dwell_ab_test",
                       dwell_arm_stats(stream_table(spark, root, "page_views")), ["variant"])
    return welch_test(stats)


# ---------------------------------------------------------------- sessions

def member_sessions(views: DataFrame, gap: str = "10 seconds") -> DataFrame:
    """Per-member sessions closed by ``gap`` without a view.

    Views exactly ``gap`` apart stay in one session (session windows merge
    when one view's window ends where the next begins).
    """
    s = F.session_window("view_ts", gap)
    agg = (views.filter(F.col("member_sk").isNotNull())
           .groupBy("member_sk", s.alias("s"))
           .agg(F.min("view_ts").alias("session_start"), F.max("view_ts").alias("last_view"),
                F.count(F.lit(1)).alias("views")))
    duration = F.floor((F.unix_micros("last_view") - F.unix_micros("session_start")) / 1000)
    return agg.select("member_sk", "session_start", "last_view", "views",
                      duration.cast("bigint").alias("duration_ms"))


def page_view_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over the whole view stream, late views included.

    Session windows only support ``complete`` output without a watermark:
    sessions can merge when a late view bridges two of them, so the latest
    full result is the answer.
    """
    agg = member_sessions(stream_table(spark, root, "page_views"))
    base = fresh_dir(spark, "page_view_sessions")
    run_complete(agg, f"{base}/sink", f"{base}/checkpoint")
    return read_last_batch(spark, f"{base}/sink", agg.schema)


# ---------------------------------------------------------------- dedupe, watermark

VIEW_COLUMNS = ["view_ts", "url", "status", "zip", "member_sk", "variant", "dwell_ms",
                "arrival_ts"]


def dedupe_views(views: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop repeated view rows with state bounded by an arrival-time watermark.

    Repeats are identical in all columns, arrival time included, and arrive
    close together; arrival time never goes back, so no first copy is ever
    late and the state only holds the last ``delay`` of arrivals.
    """
    return views.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(VIEW_COLUMNS)


def page_view_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "page_view_stream_dedupe",
                       dedupe_views(stream_table(spark, root, "page_views")))


def hourly_views(views: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Views per UTC hour, each hour emitted once the watermark passes its end."""
    w = F.window("view_ts", "1 hour")
    return (views.withWatermark("view_ts", delay).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select(*_window_cols(F.col("w")), "views"))


def hourly_views_watermark(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "hourly_views_watermark",
                       hourly_views(stream_table(spark, root, "page_views")))


# ---------------------------------------------------------------- per-member state

def last_seen(views: DataFrame) -> DataFrame:
    """Kept state per member: views, first and last view time, last URL.

    The last URL is taken from the greatest (view time, url) pair, so
    arrival order never changes the answer.
    """
    latest = F.max(F.struct("view_ts", "url"))
    return (views.filter(F.col("member_sk").isNotNull()).groupBy("member_sk")
            .agg(F.count(F.lit(1)).alias("views"), F.min("view_ts").alias("first_view"),
                 F.max("view_ts").alias("last_view"), latest.alias("_latest"))
            .select("member_sk", "views", "first_view", "last_view",
                    F.col("_latest")["url"].alias("last_url")))


def member_last_seen(spark: SparkSession, root: str) -> DataFrame:
    agg = last_seen(stream_table(spark, root, "page_views"))
    return _run_keyed(spark, "member_last_seen", agg, ["member_sk"])


# ---------------------------------------------------------------- stream-stream join

def review_view_matches(reviews: DataFrame, views: DataFrame, item: DataFrame,
                        delay: str = "1 day") -> DataFrame:
    """Views of the reviewed item by the same member in the hour before each review.

    Both streams carry watermarks, and the join condition bounds the view
    time to the hour before the review time, so Spark can drop join state
    once the watermarks pass it.
    """
    ids = item.select(F.col("iitemsk").alias("_isk"), F.col("iitemid").alias("_rid")).distinct()
    rv = (reviews.withWatermark("review_ts", delay)
          .join(ids, F.col("item_sk") == F.col("_isk"), "inner")
          .select("review_id", F.col("member_sk").alias("_rm"), "review_ts", "_rid"))
    vw = (views.withWatermark("view_ts", delay)
          .select(F.col("member_sk").alias("_vm"), "view_ts", "url",
                  item_id_from_url(F.col("url")).alias("_vid"))
          .filter(F.col("_vm").isNotNull() & F.col("_vid").isNotNull()))
    cond = ((F.col("_rm") == F.col("_vm")) & (F.col("_rid") == F.col("_vid"))
            & (F.col("view_ts") >= F.col("review_ts") - F.expr("INTERVAL 1 HOUR"))
            & (F.col("view_ts") <= F.col("review_ts")))
    return rv.join(vw, cond, "inner").select(
        "review_id", F.col("_rm").alias("member_sk"), "review_ts", "view_ts", "url")


def with_late_matches(prompt: DataFrame, reviews: DataFrame, views: DataFrame,
                      item: DataFrame) -> DataFrame:
    """The stream's matches and those it missed because a row came after the watermark.

    The missed ones are what a join of the landed tables finds beyond
    ``prompt``, compared as bags, so every match is there once whatever the
    order of arrival.
    """
    late = review_view_matches(reviews, views, item).exceptAll(prompt)
    return prompt.unionByName(late)


def view_review_stream_join(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Match both streams as they arrive, then add the matches of late rows."""
    item = read_table(spark, root, "item")
    df = review_view_matches(stream_table(spark, root, "reviews", max_files_per_trigger),
                             stream_table(spark, root, "page_views", max_files_per_trigger), item)
    return with_late_matches(_run_append(spark, "view_review_stream_join", df),
                             read_table(spark, root, "reviews"),
                             read_table(spark, root, "page_views"), item)


# ---------------------------------------------------------------- log grep

def grep_counts(logs: DataFrame, pattern: str) -> DataFrame:
    """Running lines and lines containing ``pattern`` per server."""
    return logs.groupBy("server").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").contains(pattern), 1)).alias("matches"))


def with_all_servers(per_server: DataFrame) -> DataFrame:
    """Add the all-servers row (server null) to per-server counts."""
    total = per_server.agg(F.sum("lines").alias("lines"), F.sum("matches").alias("matches"))
    return per_server.unionByName(
        total.select(F.lit(None).cast("string").alias("server"),
                     F.col("lines").cast("bigint").alias("lines"),
                     F.col("matches").cast("bigint").alias("matches")))


def stream_grep_access_logs(spark: SparkSession, root: str, pattern: str = " 404 ",
                            servers: list[str] | None = None) -> DataFrame:
    """Grep several servers' log streams, joined into one stream, and count matches.

    Each server is its own stream (a filter of the landed logs here, a topic
    or folder per server on a cluster); the streams are unioned before the
    running count.
    """
    logs = stream_table(spark, root, "access_log")
    if servers:
        streams = [logs.filter(F.col("server") == s) for s in servers]
        logs = streams[0]
        for s in streams[1:]:
            logs = logs.unionByName(s)
    per_server = _run_keyed(spark, "stream_grep_access_logs", grep_counts(logs, pattern),
                            ["server"])
    return with_all_servers(per_server)
