"""What customers are worth: retention of monthly cohorts, value scores, the revenue
that referrers brought in, and how many who saw an item went on to buy it.

Sales shrink to one row per customer and month, day or item before anything
else is joined to them, so busy customers cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.clickstream import item_id_from_url
from storelens.operators.ordering import with_running_totals
from storelens.session import stored
from storelens.sources.tables import read_table


def dated_sales(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sale rows of known days and customers, with their ``ddate``."""
    return sales.where("sscustomersk is not null").join(
        date_dim.select("ddatesk", "ddate"), F.col("sssolddatesk") == F.col("ddatesk")).drop("ddatesk")


# ---------------------------------------------------------------- cohorts

PURCHASE_COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT sscustomersk AS c, substr(CAST(ddate AS VARCHAR), 1, 7) AS month, sum(ssnetpaid) AS revenue
  FROM store_sales JOIN date_dim ON sssolddatesk = ddatesk WHERE sscustomersk IS NOT NULL GROUP BY ALL),
f AS (SELECT *, min(month) OVER (PARTITION BY c) AS cohort FROM s),
n AS (SELECT cohort, count(DISTINCT c) AS customers FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INT) AS months_since,
       customers, count(*) AS active, count(*) / customers AS retention, sum(revenue) AS revenue
FROM f JOIN n USING (cohort) GROUP BY cohort, month, customers
"""


def cohort_retention(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month, and for how much.

    Months in which nobody of the cohort bought have no row.
    """
    months = dated_sales(sales, date_dim).groupBy("sscustomersk", F.trunc(F.to_date("ddate"), "month").alias("month")).agg(
        F.sum("ssnetpaid").alias("revenue"))
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("sscustomersk")))
    active = first.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    # Every customer is active in the cohort's own month; a cohort has one row per month.
    customers = F.first("active").over(Window.partitionBy("cohort").orderBy("month"))
    return active.withColumn("customers", customers).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.months_between("month", "cohort").cast("int").alias("months_since"),
        "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue")


def purchase_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "store_sales"), read_table(spark, root, "date_dim"))


# ---------------------------------------------------------------- value scores

CUSTOMER_VALUE_SCORES_SQL = """
WITH s AS (
  SELECT sscustomersk, max(ddate) AS last_date, count(DISTINCT ssticketnumber) AS tickets,
         round(coalesce(sum(ssnetpaid), 0), 2) AS revenue
  FROM store_sales JOIN date_dim ON sssolddatesk = ddatesk WHERE sscustomersk IS NOT NULL GROUP BY 1)
SELECT sscustomersk, last_date, tickets, revenue,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_date) - 1)) // count(*) OVER () AS INT) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY tickets) - 1)) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INT) AS monetary
FROM s
"""


def fifths(df: DataFrame, column: str, name: str) -> DataFrame:
    """``column`` and its score ``name`` from 1 to 5, by the share of rows with a lower value.

    Rows are counted per value first; the counts then add up along ranges of
    values, so no task has to rank all rows.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    total = df.agg(F.count("*").alias("_all"))  # one row
    return with_running_totals(counts, [column], {"_upto": "_n"}).crossJoin(total).select(
        column, (1 + F.floor(5 * (F.col("_upto") - F.col("_n")) / F.col("_all"))).cast("int").alias(name))


def value_scores(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer bought, each with a score from 1 to 5 (best).

    Customers with equal values have equal scores.
    """
    customers = stored(dated_sales(sales, date_dim).groupBy("sscustomersk").agg(
        F.max("ddate").alias("last_date"), F.count_distinct("ssticketnumber").alias("tickets"),
        F.round(F.coalesce(F.sum("ssnetpaid"), F.lit(0.0)), 2).alias("revenue")), "customer-values")
    scored = customers
    for column, name in (("last_date", "recency"), ("tickets", "frequency"), ("revenue", "monetary")):
        scored = scored.join(fifths(customers, column, name), column)
    return scored.select(*customers.columns, "recency", "frequency", "monetary")


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    return value_scores(read_table(spark, root, "store_sales"), read_table(spark, root, "date_dim"))


# ---------------------------------------------------------------- referrers

MEMBER_REFERRAL_REVENUE_SQL = """
WITH e AS (SELECT DISTINCT src_member AS a, dst_member AS b FROM referrals WHERE dst_member IS NOT NULL),
r AS (SELECT a, b, max(near) AS near FROM (
        SELECT a, b, 1 AS near FROM e UNION ALL SELECT x.a, y.b, 0 FROM e x JOIN e y ON x.b = y.a)
      WHERE a <> b GROUP BY a, b),
s AS (SELECT sscustomersk AS b, sum(ssnetpaid) AS v FROM store_sales GROUP BY 1),
t AS (SELECT a, sum(near) AS direct, count(*) AS reached, sum(v) FILTER (near = 1) AS direct_revenue, sum(v) AS revenue
      FROM r LEFT JOIN s USING (b) GROUP BY a)
SELECT member_sk, CAST(coalesce(direct, 0) AS BIGINT) AS direct, coalesce(reached, 0) AS reached, direct_revenue, revenue
FROM members LEFT JOIN t ON member_sk = a
"""


def referral_revenue(members: DataFrame, referrals: DataFrame, sales: DataFrame) -> DataFrame:
    """Per member, the others reached by one and by up to two referrals, and what they spent.

    A member reached on several ways counts once, and nobody counts for
    themselves. Those without sales leave the revenue as it is; it is null if
    there is none at all.
    """
    edges = referrals.where("src_member is not null and dst_member is not null").select(
        F.col("src_member").alias("a"), F.col("dst_member").alias("b")).distinct()
    second = edges.alias("x").join(edges.alias("y"), F.col("x.b") == F.col("y.a")).select("x.a", "y.b", F.lit(False).alias("near"))
    reached = edges.withColumn("near", F.lit(True)).unionByName(second).where("a != b").groupBy("a", "b").agg(
        F.max("near").alias("near"))
    spent = sales.groupBy(F.col("sscustomersk").alias("b")).agg(F.sum("ssnetpaid").alias("spent"))
    totals = reached.join(spent, "b", "left").groupBy("a").agg(
        F.count_if("near").alias("direct"), F.count("*").alias("reached"),
        F.sum(F.when(F.col("near"), F.col("spent"))).alias("direct_revenue"), F.sum("spent").alias("revenue"))
    return members.select("member_sk").join(totals, F.col("member_sk") == F.col("a"), "left").select(
        "member_sk", F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce("reached", F.lit(0)).alias("reached"),
        "direct_revenue", "revenue")


def member_referral_revenue(spark: SparkSession, root: str) -> DataFrame:
    return referral_revenue(*(read_table(spark, root, t) for t in ("members", "referrals", "store_sales")))


# ---------------------------------------------------------------- views that led to a purchase

ITEM_VIEW_CONVERSION_SQL = """
WITH v AS (
  SELECT upper(regexp_extract(regexp_extract(url, '^([^?]*)', 1), '^/[iI][tT][eE][mM]/([A-Za-z]{16})/?$', 1)) AS iitemid,
         member_sk, min(CAST(view_ts AS DATE)) AS seen
  FROM page_views WHERE status = 200 AND member_sk IS NOT NULL GROUP BY 1, 2),
b AS (SELECT iitemid, sscustomersk AS member_sk, max(CAST(ddate AS DATE)) AS bought
      FROM store_sales JOIN item ON ssitemsk = iitemsk JOIN date_dim ON sssolddatesk = ddatesk GROUP BY 1, 2)
SELECT iitemid, count(*) AS viewers, count(*) FILTER (bought >= seen) AS buyers,
       count(*) FILTER (bought >= seen) / count(*) AS conversion
FROM v LEFT JOIN b USING (iitemid, member_sk) WHERE iitemid <> '' GROUP BY iitemid
"""


def view_conversion(views: DataFrame, item: DataFrame, sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per item id whose page was seen: members who saw it, and those who bought it that day or later."""
    seen = views.where("status = 200 and member_sk is not null").select(
        item_id_from_url(F.col("url")).alias("iitemid"), "member_sk", F.to_date("view_ts").alias("day")).where(
        "iitemid is not null").groupBy("iitemid", "member_sk").agg(F.min("day").alias("seen"))
    # The last purchase decides: it is on or after the first view if any is.
    days = dated_sales(sales.select("sscustomersk", "ssitemsk", "sssolddatesk"), date_dim).groupBy(
        "sscustomersk", "ssitemsk").agg(F.max(F.to_date("ddate")).alias("day"))
    bought = days.join(item.select("iitemsk", "iitemid"), F.col("ssitemsk") == F.col("iitemsk")).groupBy(
        "iitemid", F.col("sscustomersk").alias("member_sk")).agg(F.max("day").alias("bought"))
    return seen.join(bought, ["iitemid", "member_sk"], "left").groupBy("iitemid").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("bought") >= F.col("seen")).alias("buyers")).withColumn(
        "conversion", F.col("buyers") / F.col("viewers"))


def item_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    return view_conversion(*(read_table(spark, root, t) for t in ("page_views", "item", "store_sales", "date_dim")))
