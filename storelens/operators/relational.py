"""Row-level relational jobs: dedupe, as-of lookups, anti and semi joins, bag
differences, grids, fingerprints, cleaning, sampling and cogroups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import name_key
from storelens.session import stored
from storelens.sources.feed import parse_lines, split_accepted
from storelens.sources.tables import (
    SALES_COLUMNS, SALES_ID_COLUMNS, SALES_QUANTITY_COLUMN, read_table,
)

SALE_ROW_COLUMNS = SALES_COLUMNS + ["batch_date"]


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- dedupe

SALE_LINE_DEDUPE_SQL = f"""
SELECT {", ".join(SALE_ROW_COLUMNS)}, count(*) AS copies
FROM store_sales GROUP BY ALL
"""


def dedupe_with_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct row over ``columns`` (nulls equal) with its copy count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def sale_line_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_with_copies(_t(spark, root, "store_sales"), SALE_ROW_COLUMNS)


# ---------------------------------------------------------------- as-of item version

SALES_ITEM_AS_OF_SQL = """
WITH s AS (
  SELECT ss.ssticketnumber, ss.ssitemsk, ss.ssnetpaid, d.ddate AS sale_date, i.iitemid AS item_id
  FROM store_sales ss
  LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  LEFT JOIN item i ON ss.ssitemsk = i.iitemsk)
SELECT s.ssticketnumber, s.ssitemsk, s.sale_date, s.item_id,
       v.iitemsk AS version_sk, v.ibrand AS brand_as_of, s.ssnetpaid
FROM s LEFT JOIN item v
  ON v.iitemid = s.item_id AND v.irecstartdate <= s.sale_date
 AND (v.irecenddate IS NULL OR s.sale_date <= v.irecenddate)
"""


def item_version_as_of(sales: DataFrame, item: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each sale with the item version valid on its sale date.

    The sale's item key gives the business item id; versions of that id are
    matched by validity range. The version table is small and broadcast, so
    the range test runs as a condition on a broadcast hash join keyed by the
    business id, with no shuffle of the sales.
    """
    days = date_dim.select("ddatesk", F.col("ddate").alias("sale_date"))
    ids = item.select(F.col("iitemsk").alias("_sk"), F.col("iitemid").alias("item_id"))
    s = (sales.select("ssticketnumber", "ssitemsk", "ssnetpaid", "sssolddatesk")
         .join(days, F.col("sssolddatesk") == F.col("ddatesk"), "left")
         .join(ids, F.col("ssitemsk") == F.col("_sk"), "left"))
    v = item.select(
        F.col("iitemid").alias("_vid"), F.col("iitemsk").alias("version_sk"),
        F.col("ibrand").alias("brand_as_of"), "irecstartdate", "irecenddate")
    cond = ((F.col("_vid") == F.col("item_id"))
            & (F.col("irecstartdate") <= F.col("sale_date"))
            & (F.col("irecenddate").isNull() | (F.col("sale_date") <= F.col("irecenddate"))))
    return s.join(v, cond, "left").select(
        "ssticketnumber", "ssitemsk", "sale_date", "item_id", "version_sk", "brand_as_of",
        "ssnetpaid")


def sales_item_as_of(spark: SparkSession, root: str) -> DataFrame:
    return item_version_as_of(_t(spark, root, "store_sales"), _t(spark, root, "item"),
                              _t(spark, root, "date_dim"))


# ---------------------------------------------------------------- anti / semi joins

STORES_WITHOUT_SALES_SQL = """
SELECT sstoresk, sstoreid, sstorename, srecstartdate, srecenddate FROM store s
WHERE NOT EXISTS (SELECT 1 FROM store_sales ss WHERE ss.ssstoresk = s.sstoresk)
"""


def unreferenced_stores(store: DataFrame, sales: DataFrame) -> DataFrame:
    """Store versions whose key no sale line uses.

    The sales are first reduced to their distinct store keys (a partial
    aggregate, at most one row per store per task), so the anti join only
    compares two small tables; AQE broadcasts the side that turns out small.
    """
    used = sales.select("ssstoresk").filter(F.col("ssstoresk").isNotNull()).distinct()
    return (store.join(used, F.col("sstoresk") == F.col("ssstoresk"), "left_anti")
            .select("sstoresk", "sstoreid", "sstorename", "srecstartdate", "srecenddate"))


def stores_without_sales(spark: SparkSession, root: str) -> DataFrame:
    return unreferenced_stores(_t(spark, root, "store"), _t(spark, root, "store_sales"))


MEMBERS_WITH_PURCHASES_SQL = """
WITH c AS (
  SELECT ss.sscustomersk AS member_sk, count(DISTINCT ss.ssticketnumber) AS tickets,
         min(d.ddatesk) AS first_datesk, max(d.ddatesk) AS last_datesk
  FROM store_sales ss LEFT JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  WHERE ss.sscustomersk IS NOT NULL GROUP BY ss.sscustomersk)
SELECT m.member_sk, m.user_name, c.tickets, c.first_datesk, c.last_datesk
FROM members m JOIN c ON m.member_sk = c.member_sk
"""


def purchasing_members(members: DataFrame, sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Members who bought, with distinct tickets and first/last valid sale day key.

    Sales are aggregated per customer before meeting the member table, so a
    very active member is one partial row per task, not all their lines.
    """
    days = date_dim.select(F.col("ddatesk").alias("_valid_day"))
    per_customer = (sales.select("sscustomersk", "ssticketnumber", "sssolddatesk")
                    .filter(F.col("sscustomersk").isNotNull())
                    .join(days, F.col("sssolddatesk") == F.col("_valid_day"), "left")
                    .groupBy("sscustomersk")
                    .agg(F.count_distinct("ssticketnumber").alias("tickets"),
                         F.min("_valid_day").alias("first_datesk"),
                         F.max("_valid_day").alias("last_datesk")))
    return (members.select("member_sk", "user_name")
            .join(per_customer, F.col("member_sk") == F.col("sscustomersk"), "inner")
            .select("member_sk", "user_name", "tickets", "first_datesk", "last_datesk"))


def members_with_purchases(spark: SparkSession, root: str) -> DataFrame:
    return purchasing_members(_t(spark, root, "members"), _t(spark, root, "store_sales"),
                              _t(spark, root, "date_dim"))


ITEMS_SOLD_BOTH_YEARS_SQL = """
SELECT ss.ssitemsk FROM store_sales ss JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
WHERE d.dyear = 2001 AND ss.ssitemsk IS NOT NULL
INTERSECT
SELECT ss.ssitemsk FROM store_sales ss JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
WHERE d.dyear = 2002 AND ss.ssitemsk IS NOT NULL
"""


def items_in_both_years(sales: DataFrame, date_dim: DataFrame, first: int = 2001,
                        second: int = 2002) -> DataFrame:
    """Distinct item keys sold in both years (a set intersection)."""
    def sold_in(year):
        days = date_dim.filter(F.col("dyear") == year).select("ddatesk")
        return (sales.select("ssitemsk", "sssolddatesk").filter(F.col("ssitemsk").isNotNull())
                .join(days, F.col("sssolddatesk") == F.col("ddatesk"), "left_semi")
                .select("ssitemsk"))
    return sold_in(first).intersect(sold_in(second))


def items_sold_both_years(spark: SparkSession, root: str) -> DataFrame:
    return items_in_both_years(_t(spark, root, "store_sales"), _t(spark, root, "date_dim"))


# ---------------------------------------------------------------- grid

STORE_MONTH_GRID_SQL = """
WITH stores AS (SELECT DISTINCT sstoreid FROM store),
months AS (SELECT DISTINCT dmonthseq FROM date_dim WHERE dyear IN (2001, 2002)),
agg AS (
  SELECT s.sstoreid, d.dmonthseq, count(*) AS lines, sum(ss.ssnetpaid) AS revenue
  FROM store_sales ss JOIN store s ON ss.ssstoresk = s.sstoresk
  JOIN date_dim d ON ss.sssolddatesk = d.ddatesk
  GROUP BY s.sstoreid, d.dmonthseq)
SELECT st.sstoreid, m.dmonthseq, coalesce(a.lines, 0) AS lines, coalesce(a.revenue, 0.0) AS revenue
FROM stores st CROSS JOIN months m
LEFT JOIN agg a ON a.sstoreid = st.sstoreid AND a.dmonthseq = m.dmonthseq
"""


def store_month_totals_grid(store: DataFrame, sales: DataFrame, date_dim: DataFrame,
                            years=(2001, 2002)) -> DataFrame:
    """Revenue and lines for every business store id and every month of ``years``.

    The month list has at most twelve entries per year, so it is brought to
    the driver as a bounded literal array and exploded against the store ids;
    the sales are aggregated to (store id, month) before meeting that grid.
    """
    months = [r[0] for r in date_dim.filter(F.col("dyear").isin(list(years)))
              .select("dmonthseq").distinct().collect()]
    grid = store.select("sstoreid").distinct().select(
        "sstoreid",
        F.explode(F.array(*[F.lit(m).cast("int") for m in months])).alias("dmonthseq"))
    ids = store.select(F.col("sstoresk").alias("_sk"), F.col("sstoreid").alias("_id"))
    days = date_dim.select("ddatesk", F.col("dmonthseq").alias("_m"))
    totals = (sales.select("ssstoresk", "sssolddatesk", "ssnetpaid")
              .join(ids, F.col("ssstoresk") == F.col("_sk"), "inner")
              .join(days, F.col("sssolddatesk") == F.col("ddatesk"), "inner")
              .groupBy("_id", "_m")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("ssnetpaid").alias("revenue")))
    joined = grid.join(totals,
                       (F.col("sstoreid") == F.col("_id")) & (F.col("dmonthseq") == F.col("_m")),
                       "left")
    return joined.select(
        "sstoreid", F.col("dmonthseq").cast("int").alias("dmonthseq"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def store_month_grid(spark: SparkSession, root: str) -> DataFrame:
    return store_month_totals_grid(_t(spark, root, "store"), _t(spark, root, "store_sales"),
                                   _t(spark, root, "date_dim"))


# ---------------------------------------------------------------- bag difference

def sales_on_tickets_of(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """The sale rows whose ticket number occurs among raw lines; only they can equal one of the lines.

    The tickets are stored first: Spark then knows their size, and broadcasts them if it is small.
    """
    tickets = stored(parse_lines(lines).select(F.col("ssticketnumber").alias("_ticket")).distinct(), "tickets")
    return sales.join(tickets, F.col("ssticketnumber").eqNullSafe(F.col("_ticket")), "left_semi")


def feed_rows_missing(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted feed rows not present in the sales table, as a bag difference.

    ``exceptAll`` tags both sides, sums the tags per distinct row (nulls
    compare equal) and replicates the surplus, all as ordinary aggregation.
    """
    accepted, _ = split_accepted(feed)
    return accepted.select(*SALES_COLUMNS).exceptAll(sales_on_tickets_of(sales, feed).select(*SALES_COLUMNS))


def feed_not_in_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return feed_rows_missing(_t(spark, root, "sales_feed"), _t(spark, root, "store_sales"))


def lines_already_loaded(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted delivered rows that the sales table already holds, as a bag intersection.

    A row that was delivered f times and is held w times comes out min(f, w)
    times. Nulls compare equal.
    """
    accepted, _ = split_accepted(lines)
    return accepted.select(*SALES_COLUMNS).intersectAll(sales_on_tickets_of(sales, lines).select(*SALES_COLUMNS))


def delivery_lines_already_loaded(spark: SparkSession, root: str) -> DataFrame:
    return lines_already_loaded(_t(spark, root, "delivery_sales"), _t(spark, root, "store_sales"))


# ---------------------------------------------------------------- names

def name_variants(store: DataFrame) -> DataFrame:
    """Per business store id: current name key, versions, raw names, variant count."""
    keyed = store.select("sstoreid", "sstorename", "srecenddate",
                         name_key(F.col("sstorename")).alias("_key"))
    return keyed.groupBy("sstoreid").agg(
        F.max(F.when(F.col("srecenddate").isNull(), F.col("_key"))).alias("name_key"),
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("sstorename")).alias("raw_names"),
        F.count_distinct("_key").alias("variants"))


def store_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return name_variants(_t(spark, root, "store"))


def one_edit_pairs(people: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Pairs of ids whose normalised names are equal or one edit apart.

    Exact blocking by deletion neighbourhoods: two different names are one
    edit apart exactly when deleting the same position from both gives the
    same string (a substitution), or when deleting one character of the longer
    gives the shorter (an insertion). Each distinct name emits those keys
    once, pairs are found by equi-joins on them, and no pair of names that
    share no key is ever formed.

    The joins are sort-merge joins: Spark takes the table of deletions for as
    small as that of the names and would send it whole to every executor.
    """
    keyed = stored(people.filter(F.col(name_col).isNotNull())
                   .select(F.col(id_col).alias("id"), name_key(F.col(name_col)).alias("k")), "name-keys")
    names = keyed.select("k").distinct()
    n = F.length("k")
    deletions = names.filter(n > 0).select("k", F.explode(F.sequence(F.lit(1), n)).alias("pos")).select(
        "k", "pos", F.expr("concat(substring(k, 1, pos - 1), substring(k, pos + 1))").alias("d"),
        # Deleting any character of a run of equal ones gives the same string; the first stands for all.
        F.expr("pos = 1 or substring(k, pos, 1) <> substring(k, pos - 1, 1)").alias("first"))

    a, b = deletions.alias("a"), deletions.alias("b").hint("merge")
    subst = a.join(b, (F.col("a.d") == F.col("b.d")) & (F.col("a.pos") == F.col("b.pos")) & (F.col("a.k") < F.col("b.k"))).select(
        F.col("a.k").alias("ka"), F.col("b.k").alias("kb"))
    insert = names.select(F.col("k").alias("ka")).join(
        deletions.filter("first").select(F.col("k").alias("kb"), "d").hint("merge"), F.col("ka") == F.col("d")).select("ka", "kb")
    close = subst.unionByName(insert).withColumn("distance", F.lit(1))

    one, other = keyed.select(F.col("id").alias("x"), F.col("k").alias("ka")), keyed.select(F.col("id").alias("y"), F.col("k").alias("kb"))
    apart = close.join(one.hint("merge"), "ka").join(other.hint("merge"), "kb").filter("x <> y")
    same = one.join(other.hint("merge"), F.col("ka") == F.col("kb")).filter("x < y").withColumn("distance", F.lit(0))
    return apart.select("x", "y", "distance").unionByName(same.select("x", "y", "distance")).select(
        F.least("x", "y").alias("member_a"), F.greatest("x", "y").alias("member_b"), "distance")


def member_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return one_edit_pairs(_t(spark, root, "members"), "member_sk", "display_name")


# ---------------------------------------------------------------- cleaning, fingerprints

SALES_CLEAN_MEASURES_SQL = f"""
SELECT {", ".join(
    "coalesce(sscouponamt, 0.0) AS sscouponamt" if c == "sscouponamt" else
    "coalesce(ssexttax, 0.0) AS ssexttax" if c == "ssexttax" else
    "coalesce(sspromosk, -1) AS sspromosk" if c == "sspromosk" else c
    for c in SALE_ROW_COLUMNS)}
FROM store_sales
WHERE NOT (ssquantity IS NULL AND ssnetpaid IS NULL AND ssextsalesprice IS NULL)
"""


def clean_measures(sales: DataFrame) -> DataFrame:
    """Drop rows without any measure; default missing coupon, tax and promotion."""
    kept = sales.na.drop(how="all", subset=["ssquantity", "ssnetpaid", "ssextsalesprice"])
    return kept.na.fill({"sscouponamt": 0.0, "ssexttax": 0.0, "sspromosk": -1}).select(
        *SALE_ROW_COLUMNS)


def sales_clean_measures(spark: SparkSession, root: str) -> DataFrame:
    return clean_measures(_t(spark, root, "store_sales"))


def canonical_text(columns: list[str] = SALES_COLUMNS) -> F.Column:
    """Row text for fingerprints: integers plain, money with two decimals, null empty."""
    parts = []
    for c in columns:
        if c in SALES_ID_COLUMNS or c == SALES_QUANTITY_COLUMN:
            text = F.col(c).cast("string")
        else:
            text = F.col(c).try_cast("decimal(38,2)").cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def fingerprints(sales: DataFrame) -> DataFrame:
    """SHA-256 of each row's canonical text, with copy count and ticket."""
    return (sales.select(F.sha2(canonical_text(), 256).alias("fingerprint"), "ssticketnumber")
            .groupBy("fingerprint")
            .agg(F.min("ssticketnumber").alias("ssticketnumber"),
                 F.count(F.lit(1)).alias("copies")))


def sales_row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return fingerprints(_t(spark, root, "store_sales"))


# ---------------------------------------------------------------- sampling

def stratified_sample(sales: DataFrame, fractions: dict | None = None,
                      default_fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Keep each row independently with its store's probability.

    Null store keys are never kept. ``sales`` is read from files: the draw is
    a hash of the seed, the row's file and its place there, so the same files
    and seed give the same rows however Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    draw = F.pmod(place, F.lit(1 << 40)) / float(1 << 40)
    fraction = F.lit(default_fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items()
                                for x in (F.lit(k), F.lit(float(v)))])
        fraction = F.coalesce(F.element_at(lookup, F.col("ssstoresk")), fraction)
    return sales.filter(F.col("ssstoresk").isNotNull() & (draw < fraction)).select(
        *SALE_ROW_COLUMNS)


def stratified_sales_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(_t(spark, root, "store_sales"))


# ---------------------------------------------------------------- cogroup

MEMBER_ACTIVITY_COGROUP_SQL = """
WITH t AS (SELECT sscustomersk AS member_sk, list_sort(list(DISTINCT ssticketnumber)) AS tickets
           FROM store_sales WHERE sscustomersk IS NOT NULL GROUP BY sscustomersk),
r AS (SELECT member_sk, list_sort(list(review_id)) AS reviews FROM reviews GROUP BY member_sk),
k AS (SELECT member_sk FROM t UNION SELECT member_sk FROM r)
SELECT k.member_sk, coalesce(t.tickets, []) AS tickets, coalesce(r.reviews, []) AS reviews,
       k.member_sk IN (SELECT member_sk FROM members) AS known
FROM k LEFT JOIN t ON k.member_sk = t.member_sk LEFT JOIN r ON k.member_sk = r.member_sk
"""


def member_activity(sales: DataFrame, reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Per member id: their distinct tickets and their reviews, side by side.

    Ticket ids are deduplicated per member by a grouped distinct before being
    gathered, so repeated lines never inflate the lists.
    """
    tickets = (sales.select(F.col("sscustomersk").alias("member_sk"), "ssticketnumber")
               .filter(F.col("member_sk").isNotNull()).distinct()
               .groupBy("member_sk")
               .agg(F.sort_array(F.collect_list("ssticketnumber")).alias("tickets")))
    revs = reviews.groupBy("member_sk").agg(F.sort_array(F.collect_list("review_id")).alias("reviews"))
    known = members.select("member_sk", F.lit(True).alias("_known"))
    both = tickets.join(revs, "member_sk", "full").join(known, "member_sk", "left")
    empty = F.array().cast("array<bigint>")
    return both.select(
        "member_sk", F.coalesce("tickets", empty).alias("tickets"),
        F.coalesce("reviews", empty).alias("reviews"),
        F.coalesce("_known", F.lit(False)).alias("known"))


def member_activity_cogroup(spark: SparkSession, root: str) -> DataFrame:
    return member_activity(_t(spark, root, "store_sales"), _t(spark, root, "reviews"),
                           _t(spark, root, "members"))
