"""Grouped summaries of the sales: totals, subtotals, pivots, sketches, moments.

All aggregates are Spark built-ins, so each runs as a partial aggregation in
the map tasks and a final one after the shuffle; a store key holding a large
share of the lines only sends one partial row per task. Subtotal jobs
aggregate to their finest grain first and expand the small result, instead of
expanding every fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.joins import left_lookup
from storelens.operators.star import sales_report
from storelens.sources.tables import SALES_COLUMNS, read_table

# Weekday names as the calendar dimension spells them, Sunday first.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_sales")


def with_year(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sale rows with ``year`` from the calendar (null when unmatched)."""
    return left_lookup(sales, date_dim.select("ddatesk", F.col("dyear").alias("year")),
                       "sssolddatesk", "ddatesk")


def with_category(sales: DataFrame, item: DataFrame) -> DataFrame:
    """Sale rows with ``icategory`` (left join; repeated item keys multiply)."""
    return left_lookup(sales, item.select("iitemsk", "icategory"), "ssitemsk", "iitemsk")


# ---------------------------------------------------------------- store / year

STORE_YEAR_REVENUE_SQL = """
SELECT ss.ssstoresk, d.dyear AS year, count(*) AS lines,
       sum(ss.ssquantity) AS quantity, sum(ss.ssnetpaid) AS revenue,
       sum(ss.ssnetprofit) AS profit
FROM store_sales ss LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
GROUP BY ss.ssstoresk, d.dyear
"""


def store_year_totals(sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines, units, revenue and profit per store key and sale year."""
    joined = with_year(
        sales.select("ssstoresk", "sssolddatesk", "ssquantity", "ssnetpaid", "ssnetprofit"),
        date_dim)
    return joined.groupBy("ssstoresk", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("ssquantity").cast("bigint")).alias("quantity"),
        F.sum("ssnetpaid").alias("revenue"),
        F.sum("ssnetprofit").alias("profit"))


def store_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return store_year_totals(_sales(spark, root), read_table(spark, root, "date_dim"))


# ---------------------------------------------------------------- rollup / cube

BRAND_YEAR_ROLLUP_SQL = """
WITH r AS (
  SELECT i.ibrand AS brand, d.dyear AS year, ss.ssnetpaid AS Revenue
  FROM store_sales ss
  LEFT JOIN store s ON ss.ssstoresk = s.sstoresk
  LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  LEFT JOIN item i ON ss.ssitemsk = i.iitemsk)
SELECT brand, year,
       CAST(CASE GROUPING(brand, year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       count(*) AS lines, sum(Revenue) AS revenue
FROM r GROUP BY ROLLUP (brand, year)
"""


def brand_year_subtotals(report: DataFrame) -> DataFrame:
    """Revenue by (brand, year), by brand, and overall, told apart by ``level``."""
    fine = report.groupBy("brand", "year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Revenue").alias("revenue"))
    rolled = fine.rollup("brand", "year").agg(
        F.grouping_id().alias("gid"),
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return rolled.select(
        "brand", "year",
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
        .cast("int").alias("level"),
        F.col("lines").cast("bigint").alias("lines"), "revenue")


def brand_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    return brand_year_subtotals(sales_report(spark, root))


CATEGORY_STATE_CUBE_SQL = """
WITH j AS (
  SELECT i.icategory, s.sstate, ss.ssnetpaid
  FROM store_sales ss
  LEFT JOIN item i ON ss.ssitemsk = i.iitemsk
  LEFT JOIN store s ON ss.ssstoresk = s.sstoresk)
SELECT icategory, sstate, CAST(GROUPING(icategory, sstate) AS INT) AS gid,
       count(*) AS lines, sum(ssnetpaid) AS revenue
FROM j GROUP BY CUBE (icategory, sstate)
"""


def category_state_totals(sales: DataFrame, item: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue for every (category, state) combination with all subtotals."""
    joined = left_lookup(
        with_category(sales.select("ssitemsk", "ssstoresk", "ssnetpaid"), item),
        store.select("sstoresk", "sstate"), "ssstoresk", "sstoresk")
    fine = joined.groupBy("icategory", "sstate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ssnetpaid").alias("revenue"))
    cubed = fine.cube("icategory", "sstate").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").alias("revenue"))
    return cubed.select("icategory", "sstate", "gid", "lines", "revenue")


def category_state_cube(spark: SparkSession, root: str) -> DataFrame:
    return category_state_totals(_sales(spark, root), read_table(spark, root, "item"),
                                 read_table(spark, root, "store"))


# ---------------------------------------------------------------- pivot / crosstab

def store_month_pivot_sql(year: int = 2002) -> str:
    months = ",\n       ".join(
        f"sum(ss.ssnetpaid) FILTER (WHERE d.dmoy = {m}) AS m{m:02d}" for m in range(1, 13))
    return f"""
SELECT ss.ssstoresk,
       {months}
FROM store_sales ss JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
WHERE d.dyear = {year}
GROUP BY ss.ssstoresk
"""


STORE_MONTH_PIVOT_SQL = store_month_pivot_sql(2002)


def store_month_revenue(sales: DataFrame, date_dim: DataFrame, year: int) -> DataFrame:
    """One row per store key, twelve monthly revenue columns for ``year``."""
    days = date_dim.filter(F.col("dyear") == year).select("ddatesk", "dmoy")
    joined = sales.select("ssstoresk", "sssolddatesk", "ssnetpaid").join(
        days, F.col("sssolddatesk") == F.col("ddatesk"), "inner")
    pivoted = joined.groupBy("ssstoresk").pivot("dmoy", list(range(1, 13))).agg(
        F.sum("ssnetpaid"))
    return pivoted.select("ssstoresk", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def store_month_pivot(spark: SparkSession, root: str, year: int = 2002) -> DataFrame:
    return store_month_revenue(_sales(spark, root), read_table(spark, root, "date_dim"), year)


CATEGORY_WEEKDAY_CROSSTAB_SQL = """
SELECT coalesce(i.icategory, 'null') AS icategory_ddayname,
""" + ",\n".join(
    f"       count(*) FILTER (WHERE d.ddayname = '{day}') AS {day}" for day in WEEKDAYS) + """
FROM store_sales ss
JOIN item i ON ss.ssitemsk = i.iitemsk
JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
GROUP BY coalesce(i.icategory, 'null')
"""


def category_weekday_counts(sales: DataFrame, item: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sale lines per item category (rows) and weekday name (columns)."""
    joined = (sales.select("ssitemsk", "sssolddatesk")
              .join(item.select("iitemsk", "icategory"),
                    F.col("ssitemsk") == F.col("iitemsk"), "inner")
              .join(date_dim.select("ddatesk", "ddayname"),
                    F.col("sssolddatesk") == F.col("ddatesk"), "inner"))
    label = F.coalesce(F.col("icategory"), F.lit("null")).alias("icategory_ddayname")
    pivoted = joined.groupBy(label).pivot("ddayname", WEEKDAYS).agg(F.count(F.lit(1)))
    return pivoted.select("icategory_ddayname",
                          *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d)
                            for d in WEEKDAYS])


def category_weekday_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return category_weekday_counts(_sales(spark, root), read_table(spark, root, "item"),
                                   read_table(spark, root, "date_dim"))


# ---------------------------------------------------------------- distinct counts

DISTINCT_CUSTOMERS_PER_STORE_SQL = """
SELECT ssstoresk, count(DISTINCT sscustomersk) AS customers,
       count(DISTINCT ssticketnumber) AS tickets,
       sum(DISTINCT ssnetpaid) AS revenue_distinct
FROM store_sales GROUP BY ssstoresk
"""


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Exact distinct customers, tickets and distinct net-paid values per store."""
    return sales.groupBy("ssstoresk").agg(
        F.count_distinct("sscustomersk").alias("customers"),
        F.count_distinct("ssticketnumber").alias("tickets"),
        F.sum_distinct("ssnetpaid").alias("revenue_distinct"))


def distinct_customers_per_store(spark: SparkSession, root: str) -> DataFrame:
    return distinct_customers(_sales(spark, root))


def approx_customers(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct customers per store from an HLL sketch.

    With ``lg_config_k = 12`` the sketch's relative standard error is about
    1.6%. Small groups stay in the sketch's exact list mode, so counts in the
    hundreds are exact. Sketches merge across tasks like any partial
    aggregate, so the hot store costs no more than the others.
    """
    return sales.groupBy("ssstoresk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sscustomersk", lg_config_k)),
                   F.lit(0)).cast("bigint").alias("customers_est"))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers(_sales(spark, root))


# ---------------------------------------------------------------- quantiles, moments

def netpaid_quartiles(sales: DataFrame, item: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of net paid per category; rank error at most 1/accuracy."""
    joined = with_category(sales.select("ssitemsk", "ssnetpaid"), item).filter(
        F.col("ssnetpaid").isNotNull())
    q = F.percentile_approx("ssnetpaid", [0.25, 0.5, 0.75], accuracy)
    out = joined.groupBy("icategory").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("icategory", "n", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def netpaid_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return netpaid_quartiles(_sales(spark, root), read_table(spark, root, "item"))


STORE_NETPAID_MOMENTS_SQL = """
SELECT ssstoresk, count(ssnetpaid) AS n,
       stddev_samp(ssnetpaid) AS stddev_samp, var_samp(ssnetpaid) AS var_samp,
       var_pop(ssnetpaid) AS var_pop,
       CASE WHEN var_pop(ssnetpaid) > 0 THEN
         avg(power(ssnetpaid - m, 3)) / power(avg(power(ssnetpaid - m, 2)), 1.5) END AS skewness,
       CASE WHEN var_pop(ssnetpaid) > 0 THEN
         avg(power(ssnetpaid - m, 4)) / power(avg(power(ssnetpaid - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT *, avg(ssnetpaid) OVER (PARTITION BY ssstoresk) AS m FROM store_sales) t
GROUP BY ssstoresk
"""


def netpaid_moments(sales: DataFrame) -> DataFrame:
    """Count, spread and shape of net paid per store key (nulls skipped)."""
    x = F.col("ssnetpaid")
    return sales.groupBy("ssstoresk").agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("stddev_samp"),
        F.var_samp(x).alias("var_samp"), F.var_pop(x).alias("var_pop"),
        F.skewness(x).alias("skewness"), F.kurtosis(x).alias("kurtosis"))


def store_netpaid_moments(spark: SparkSession, root: str) -> DataFrame:
    return netpaid_moments(_sales(spark, root))


PRICE_QUANTITY_CORRELATION_SQL = """
SELECT i.icategory, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(ss.sssalesprice) > 0 AND var_pop(ss.ssquantity) > 0
            THEN corr(ss.sssalesprice, ss.ssquantity) END AS corr,
       covar_samp(ss.sssalesprice, ss.ssquantity) AS covar_samp,
       covar_pop(ss.sssalesprice, ss.ssquantity) AS covar_pop
FROM store_sales ss LEFT JOIN item i ON ss.ssitemsk = i.iitemsk
WHERE ss.sssalesprice IS NOT NULL AND ss.ssquantity IS NOT NULL
GROUP BY i.icategory
"""


def price_quantity_stats(sales: DataFrame, item: DataFrame) -> DataFrame:
    """Pearson correlation and covariances of unit price and quantity per category."""
    joined = with_category(
        sales.select("ssitemsk", "sssalesprice", "ssquantity").filter(
            F.col("sssalesprice").isNotNull() & F.col("ssquantity").isNotNull()), item)
    x, y = F.col("sssalesprice"), F.col("ssquantity").cast("double")
    agg = joined.groupBy("icategory").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("c"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_samp(x, y).alias("covar_samp"), F.covar_pop(x, y).alias("covar_pop"))
    corr = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("c"))
    return agg.select("icategory", "n", corr.alias("corr"), "covar_samp", "covar_pop")


def price_quantity_correlation(spark: SparkSession, root: str) -> DataFrame:
    return price_quantity_stats(_sales(spark, root), read_table(spark, root, "item"))


# ---------------------------------------------------------------- baskets, profile

TICKET_BASKETS_SQL = """
SELECT ssticketnumber,
       coalesce(list_sort(list(DISTINCT ssitemsk) FILTER (WHERE ssitemsk IS NOT NULL)), []) AS items,
       count(*) AS lines, sum(ssnetpaid) AS revenue,
       min(ssitemsk) AS first_item, max(ssitemsk) AS last_item
FROM store_sales GROUP BY ssticketnumber
"""


def baskets(sales: DataFrame) -> DataFrame:
    """One row per ticket: sorted distinct items, line count, revenue, item range."""
    return sales.groupBy("ssticketnumber").agg(
        F.sort_array(F.collect_set("ssitemsk")).alias("items"),
        F.count(F.lit(1)).alias("lines"), F.sum("ssnetpaid").alias("revenue"),
        F.min("ssitemsk").alias("first_item"), F.max("ssitemsk").alias("last_item"))


def ticket_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets(_sales(spark, root))


SALES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS nulls,
       avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, count(DISTINCT {c}) AS distinct
FROM store_sales""" for c in SALES_COLUMNS)


def profile(sales: DataFrame, columns: list[str] = SALES_COLUMNS) -> DataFrame:
    """Count, nulls, mean, sample stddev, min, max and distinct count per column.

    Whole and fractional columns are each unpivoted to (column_name, value),
    so that ids keep all their digits. The distinct count is then a single
    distinct aggregate keyed by column, which Spark pre-aggregates per
    (column, value).
    """
    def measured(names: list[str], kind: str) -> DataFrame:
        long = sales.select(*[F.col(c).cast(kind).alias(c) for c in names]).unpivot(
            ids=[], values=names, variableColumnName="column_name", valueColumnName="value")
        v = F.col("value").cast("double")
        return long.groupBy("column_name").agg(
            F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("nulls"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.count_distinct("value").alias("distinct"))

    fractional = [c for c in columns if isinstance(sales.schema[c].dataType, T.FractionalType)]
    whole = [c for c in columns if c not in fractional]
    return reduce(DataFrame.unionByName, [measured(names, kind) for names, kind in ((whole, "long"), (fractional, "double")) if names])


def sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(_sales(spark, root))


# ---------------------------------------------------------------- heavy hitters, histogram

def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Values of ``column`` occurring in at least ``support`` of the rows.

    Counts are exact: one grouped count (partial per task) is kept, the
    total is the sum of those counts, so the rows are read once. Null is a
    value.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(support * total)).select(column)


FREQUENT_BRANDS_SQL = """
WITH r AS (
  SELECT i.ibrand AS brand
  FROM store_sales ss
  LEFT JOIN store s ON ss.ssstoresk = s.sstoresk
  LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  LEFT JOIN item i ON ss.ssitemsk = i.iitemsk)
SELECT brand FROM r GROUP BY brand
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""


def frequent_brands(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    return heavy_hitters(sales_report(spark, root).select("brand"), "brand", support)


NETPAID_HISTOGRAM_SQL = """
WITH v AS (SELECT ssnetpaid AS x FROM store_sales WHERE ssnetpaid IS NOT NULL),
     b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
     k AS (SELECT CAST(i AS INT) AS bucket, lo + i * w AS low, lo + (i + 1) * w AS high, hi, lo
           FROM b, range(10) t(i) WHERE hi > lo
           UNION ALL SELECT 0, lo, lo, hi, lo FROM b WHERE hi = lo)
SELECT bucket, low, high,
       (SELECT count(*) FROM v WHERE (v.x >= k.low AND v.x < k.high)
                                  OR (k.bucket = 9 AND v.x = k.hi)
                                  OR (k.hi = k.lo)) AS count
FROM k
"""


def equal_width_histogram(values: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Counts in ``buckets`` equal-width buckets between the column's min and max.

    Bucket b covers [lo + b*w, lo + (b+1)*w); the last also holds the maximum.
    The bounds are two scalars; the bucket of each value is computed from its
    floor and corrected against the exact bounds, so floating rounding never
    moves a value across a boundary.
    """
    spark = values.sparkSession
    x = F.col(column)
    vals = values.select(x.alias("x")).filter(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], "bucket int, low double, high double, count bigint")
    if lo == hi:
        n = vals.count()
        return spark.createDataFrame([(0, float(lo), float(lo), n)],
                                     "bucket int, low double, high double, count bigint")
    w = (hi - lo) / buckets
    guess = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int")

    def low_of(bucket):
        return F.lit(lo) + bucket * F.lit(w)

    b = (F.when(F.col("x") < low_of(guess), guess - 1)
         .when(F.col("x") >= low_of(guess + 1), guess + 1).otherwise(guess))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1))
    counts = vals.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (grid.join(counts, "bucket", "left")
            .select("bucket", low_of(F.col("bucket")).alias("low"),
                    low_of(F.col("bucket") + 1).alias("high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def netpaid_histogram(spark: SparkSession, root: str) -> DataFrame:
    return equal_width_histogram(_sales(spark, root), "ssnetpaid")
