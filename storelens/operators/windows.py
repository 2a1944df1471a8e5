"""Ranked, offset and moving figures per store, computed with window functions.

Every window here runs over an already-aggregated table (store x item, store x
day, store x year), so a partition holds at most one row per item or per day
of its store, however many sale lines the store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.aggregates import store_year_totals
from storelens.sources.tables import read_table

STORE_TOP_ITEMS_SQL = """
WITH r AS (
  SELECT ssstoresk, ssitemsk, sum(ssnetpaid) AS revenue FROM store_sales
  WHERE ssstoresk IS NOT NULL AND ssitemsk IS NOT NULL AND ssnetpaid IS NOT NULL
  GROUP BY ssstoresk, ssitemsk),
k AS (
  SELECT *, CAST(rank() OVER w AS INT) AS rank, CAST(dense_rank() OVER w AS INT) AS dense_rank,
         CAST(row_number() OVER (PARTITION BY ssstoresk ORDER BY revenue DESC, ssitemsk) AS INT)
           AS row_number
  FROM r WINDOW w AS (PARTITION BY ssstoresk ORDER BY revenue DESC))
SELECT * FROM k WHERE rank <= 5
"""


def top_items_per_store(sales: DataFrame, top: int = 5) -> DataFrame:
    """Items ranked by revenue within each store; ties share a rank."""
    revenue = (sales.filter(F.col("ssstoresk").isNotNull() & F.col("ssitemsk").isNotNull()
                            & F.col("ssnetpaid").isNotNull())
               .groupBy("ssstoresk", "ssitemsk").agg(F.sum("ssnetpaid").alias("revenue")))
    by_revenue = Window.partitionBy("ssstoresk").orderBy(F.desc("revenue"))
    by_revenue_then_item = Window.partitionBy("ssstoresk").orderBy(F.desc("revenue"), "ssitemsk")
    ranked = revenue.select(
        "ssstoresk", "ssitemsk", "revenue",
        F.rank().over(by_revenue).alias("rank"),
        F.dense_rank().over(by_revenue).alias("dense_rank"),
        F.row_number().over(by_revenue_then_item).alias("row_number"))
    return ranked.filter(F.col("rank") <= top)


def store_top_items(spark: SparkSession, root: str) -> DataFrame:
    return top_items_per_store(read_table(spark, root, "store_sales"))


STORE_REVENUE_NTILE_SQL = """
WITH y AS (
  SELECT ss.ssstoresk, d.dyear AS year, sum(ss.ssnetpaid) AS revenue
  FROM store_sales ss LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  GROUP BY ss.ssstoresk, d.dyear)
SELECT year, ssstoresk, revenue,
       percent_rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS percent_rank,
       cume_dist() OVER (PARTITION BY year ORDER BY revenue DESC) AS cume_dist,
       CAST(ntile(4) OVER (PARTITION BY year ORDER BY revenue DESC, ssstoresk) AS INT) AS quartile
FROM y WHERE ssstoresk IS NOT NULL AND year IS NOT NULL AND revenue IS NOT NULL
"""


def store_standing(store_year: DataFrame) -> DataFrame:
    """Percent rank, cumulative share and quartile of each store within its year."""
    rows = store_year.filter(F.col("ssstoresk").isNotNull() & F.col("year").isNotNull()
                             & F.col("revenue").isNotNull())
    by_revenue = Window.partitionBy("year").orderBy(F.desc("revenue"))
    ordered = Window.partitionBy("year").orderBy(F.desc("revenue"), "ssstoresk")
    return rows.select(
        "year", "ssstoresk", "revenue",
        F.percent_rank().over(by_revenue).alias("percent_rank"),
        F.cume_dist().over(by_revenue).alias("cume_dist"),
        F.ntile(4).over(ordered).alias("quartile"))


def store_revenue_ntile(spark: SparkSession, root: str) -> DataFrame:
    return store_standing(store_year_totals(read_table(spark, root, "store_sales"),
                                            read_table(spark, root, "date_dim")))


DAILY_STORE_REVENUE_SQL = """
SELECT ss.ssstoresk, d.ddate, sum(ss.ssnetpaid) AS revenue
FROM store_sales ss JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
WHERE ss.ssstoresk IS NOT NULL
GROUP BY ss.ssstoresk, d.ddate
"""

DAILY_STORE_REVENUE_CHANGE_SQL = f"""
WITH t AS ({DAILY_STORE_REVENUE_SQL})
SELECT ssstoresk, ddate, revenue,
       lag(ddate) OVER w AS prev_date, lag(revenue) OVER w AS prev_revenue,
       lead(revenue) OVER w AS next_revenue, revenue - lag(revenue) OVER w AS change
FROM t WINDOW w AS (PARTITION BY ssstoresk ORDER BY ddate)
"""


def daily_store_revenue(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue per store and calendar day (inner join to the calendar)."""
    days = date_dim.select("ddatesk", "ddate")
    return (sales.select("ssstoresk", "sssolddatesk", "ssnetpaid")
            .filter(F.col("ssstoresk").isNotNull())
            .join(days, F.col("sssolddatesk") == F.col("ddatesk"), "inner")
            .groupBy("ssstoresk", "ddate").agg(F.sum("ssnetpaid").alias("revenue")))


def day_over_day(daily: DataFrame) -> DataFrame:
    """Previous and next trading day's revenue for each store day, and the change."""
    w = Window.partitionBy("ssstoresk").orderBy("ddate")
    prev = F.lag("revenue").over(w)
    return daily.select(
        "ssstoresk", "ddate", "revenue",
        F.lag("ddate").over(w).alias("prev_date"), prev.alias("prev_revenue"),
        F.lead("revenue").over(w).alias("next_revenue"),
        (F.col("revenue") - prev).alias("change"))


def daily_store_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    return day_over_day(daily_store_revenue(read_table(spark, root, "store_sales"),
                                            read_table(spark, root, "date_dim")))


STORE_REVENUE_MOVING_7D_SQL = f"""
WITH t AS ({DAILY_STORE_REVENUE_SQL}),
n AS (SELECT *, CAST(ddate AS DATE) - DATE '1970-01-01' AS dn FROM t)
SELECT ssstoresk, ddate, revenue,
       sum(revenue) OVER (PARTITION BY ssstoresk ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS rev_7d,
       sum(revenue) OVER (PARTITION BY ssstoresk ORDER BY ddate ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rev_3rows,
       sum(revenue) OVER (PARTITION BY ssstoresk ORDER BY ddate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM n
"""


def moving_sums(daily: DataFrame) -> DataFrame:
    """Trailing 7-calendar-day sum, 3-row moving sum and running total per store."""
    day_number = F.datediff(F.to_date("ddate"), F.lit("1970-01-01").cast("date"))
    base = daily.withColumn("_day", day_number)
    by_day = Window.partitionBy("ssstoresk").orderBy("_day")
    by_date = Window.partitionBy("ssstoresk").orderBy("ddate")
    return base.select(
        "ssstoresk", "ddate", "revenue",
        F.sum("revenue").over(by_day.rangeBetween(-6, 0)).alias("rev_7d"),
        F.sum("revenue").over(by_date.rowsBetween(-2, 0)).alias("rev_3rows"),
        F.sum("revenue").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))


def store_revenue_moving_7d(spark: SparkSession, root: str) -> DataFrame:
    return moving_sums(daily_store_revenue(read_table(spark, root, "store_sales"),
                                           read_table(spark, root, "date_dim")))


TOP_TICKETS_SQL = """
WITH t AS (
  SELECT ssticketnumber, sum(ssnetpaid) AS revenue, count(*) AS lines
  FROM store_sales GROUP BY ssticketnumber HAVING sum(ssnetpaid) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, ssticketnumber) AS INT) AS position,
       ssticketnumber, revenue, lines
FROM t ORDER BY revenue DESC, ssticketnumber LIMIT 100
"""


def top_by_revenue(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tickets with the largest total net paid, numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only
    ``k`` rows per task cross the network; numbering those is a tiny window.
    """
    tickets = (sales.groupBy("ssticketnumber")
               .agg(F.sum("ssnetpaid").alias("revenue"), F.count(F.lit(1)).alias("lines"))
               .filter(F.col("revenue").isNotNull()))
    top = tickets.orderBy(F.desc("revenue"), "ssticketnumber").limit(k)
    w = Window.orderBy(F.desc("revenue"), "ssticketnumber")
    return top.select(F.row_number().over(w).alias("position"),
                      "ssticketnumber", "revenue", "lines")


def top_tickets(spark: SparkSession, root: str) -> DataFrame:
    return top_by_revenue(read_table(spark, root, "store_sales"))
