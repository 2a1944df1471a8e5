"""Feature preparation and statistics over the sales, members, reviews and
embeddings: scaling, banding, encoding, imputation, tests, densities,
correlation and similarity matrices, principal components.

Whatever must be summed over all rows is a Spark aggregate; only fixed-size
results (a handful of scalars, a 4 x 4 correlation matrix, the eigenvalues of
a 64 x 64 covariance) reach the driver.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest, Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.ordering import with_running_totals
from storelens.session import stored
from storelens.sources.tables import read_table

# ---------------------------------------------------------------- scaling

STORE_FEATURES_SQL = """
SELECT ssstoresk, sum(ssnetpaid) AS revenue, count(*) AS lines, avg(ssquantity) AS avg_quantity
FROM store_sales WHERE ssstoresk IS NOT NULL GROUP BY ssstoresk
"""

STORE_FEATURE_SCALING_SQL = f"""
WITH f AS ({STORE_FEATURES_SQL}),
m AS (SELECT min(revenue) AS r0, max(revenue) AS r1, min(lines) AS l0, max(lines) AS l1,
             min(avg_quantity) AS q0, max(avg_quantity) AS q1 FROM f)
SELECT ssstoresk,
       CASE WHEN revenue IS NULL THEN NULL WHEN r1 = r0 THEN 0.5 ELSE (revenue - r0) / (r1 - r0) END AS revenue_scaled,
       CASE WHEN l1 = l0 THEN 0.5 ELSE (lines - l0) / (l1 - l0) END AS lines_scaled,
       CASE WHEN avg_quantity IS NULL THEN NULL WHEN q1 = q0 THEN 0.5 ELSE (avg_quantity - q0) / (q1 - q0) END AS avg_quantity_scaled
FROM f, m
"""


def store_features(sales: DataFrame) -> DataFrame:
    """Revenue, line count and mean quantity per store key."""
    return (sales.filter(F.col("ssstoresk").isNotNull()).groupBy("ssstoresk")
            .agg(F.sum("ssnetpaid").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.avg("ssquantity").alias("avg_quantity")))


def min_max_scaled(df: DataFrame, columns: list[str], suffix: str = "_scaled") -> DataFrame:
    """Rescale columns to [0, 1] over their non-null values; a constant maps to 0.5.

    The minimum and maximum of every column come from one aggregate (a row
    of scalars), so scaling adds no shuffle.
    """
    bounds = df.agg(*[F.min(c).alias(f"{c}_lo") for c in columns],
                    *[F.max(c).alias(f"{c}_hi") for c in columns]).first()
    out = []
    for c in columns:
        lo, hi = bounds[f"{c}_lo"], bounds[f"{c}_hi"]
        x = F.col(c).cast("double")
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.5))
        else:
            scaled = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
        out.append(scaled.alias(c + suffix))
    return df.select(*[k for k in df.columns if k not in columns], *out)


def store_feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    # One row per store: kept so the bounds and the scaled rows share one pass.
    feats = store_features(read_table(spark, root, "store_sales")).persist()
    return min_max_scaled(feats, ["revenue", "lines", "avg_quantity"])


# ---------------------------------------------------------------- bands, encoding, impute

NETPAID_SPLITS = [float("-inf"), 0.0, 100.0, 1000.0, 5000.0, float("inf")]

NETPAID_BAND_SQL = """
SELECT CASE WHEN ssnetpaid IS NULL THEN NULL WHEN ssnetpaid < 0 THEN 0 WHEN ssnetpaid < 100 THEN 1
            WHEN ssnetpaid < 1000 THEN 2 WHEN ssnetpaid < 5000 THEN 3 ELSE 4 END::INT AS band,
       count(*) AS lines
FROM store_sales GROUP BY 1
"""


def band_of(x, splits: list[float]):
    """Index b of the band [splits[b], splits[b+1]) holding ``x``; null stays null."""
    expr = None
    for b in range(len(splits) - 1):
        cond = x < F.lit(splits[b + 1])
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return F.when(x.isNotNull(), expr.otherwise(F.lit(len(splits) - 2)))


def band_counts(sales: DataFrame, splits: list[float] = NETPAID_SPLITS) -> DataFrame:
    return (sales.groupBy(band_of(F.col("ssnetpaid"), splits).alias("band"))
            .agg(F.count(F.lit(1)).alias("lines")))


def netpaid_band(spark: SparkSession, root: str) -> DataFrame:
    return band_counts(read_table(spark, root, "store_sales"))


CATEGORY_INDEX_ENCODING_SQL = """
WITH c AS (SELECT i.icategory, count(*) AS lines FROM store_sales ss
           JOIN item i ON ss.ssitemsk = i.iitemsk WHERE i.icategory IS NOT NULL GROUP BY 1)
SELECT icategory, lines, CAST(row_number() OVER (ORDER BY lines DESC, icategory) - 1 AS INT) AS index
FROM c
"""


def category_index(sales: DataFrame, item: DataFrame) -> DataFrame:
    """Categories of sold lines indexed by frequency (0 = most frequent), ties by name.

    The same order ``StringIndexer`` uses with ``frequencyDesc``; computed
    here over the aggregated category counts (one row per category).
    """
    cats = item.filter(F.col("icategory").isNotNull()).select("iitemsk", "icategory")
    counts = (sales.select("ssitemsk").join(cats,
                                            F.col("ssitemsk") == F.col("iitemsk"))
              .groupBy("icategory").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.orderBy(F.desc("lines"), "icategory")
    return counts.select("icategory", "lines", (F.row_number().over(w) - 1).alias("index"))


def category_index_encoding(spark: SparkSession, root: str) -> DataFrame:
    return category_index(read_table(spark, root, "store_sales"), read_table(spark, root, "item"))


MEMBER_BIRTH_YEAR_IMPUTE_SQL = """
SELECT member_sk, coalesce(CAST(birth_year AS DOUBLE), (SELECT avg(birth_year) FROM members)) AS birth_year,
       birth_year IS NULL AS imputed
FROM members
"""


def impute_mean(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """Fill missing values with the mean of the known ones (a single scalar)."""
    mean = df.agg(F.avg(column)).first()[0]
    return df.select(id_col, F.coalesce(F.col(column).cast("double"), F.lit(mean)).alias(column),
                     F.col(column).isNull().alias("imputed"))


def member_birth_year_impute(spark: SparkSession, root: str) -> DataFrame:
    return impute_mean(read_table(spark, root, "members"), "member_sk", "birth_year")


# ---------------------------------------------------------------- tests, densities

def category_rating_test(reviews: DataFrame, item: DataFrame) -> DataFrame:
    """Pearson chi-squared test of independence of item category and rating.

    Categories are indexed, the category x rating table is counted by
    ``ChiSquareTest`` over the observed levels, and the p-value comes from
    the chi-squared distribution with (categories - 1)(ratings - 1) degrees.
    """
    spark = reviews.sparkSession
    cats = (item.filter(F.col("icategory").isNotNull())
            .select(F.col("iitemsk").alias("_i"), "icategory").distinct())
    rows = (reviews.filter(F.col("rating").isNotNull() & F.col("item_sk").isNotNull())
            .join(cats, F.col("item_sk") == F.col("_i"))
            .select("icategory", F.col("rating").cast("double").alias("label")))
    if rows.limit(1).count() == 0:
        return spark.createDataFrame([], "statistic double, dof int, p_value double")
    indexed = StringIndexer(inputCol="icategory", outputCol="cat").fit(rows).transform(rows)
    vec = VectorAssembler(inputCols=["cat"], outputCol="features").transform(indexed)
    res = ChiSquareTest.test(vec, "features", "label", flatten=True)
    return res.select(F.col("statistic").alias("statistic"),
                      F.col("degreesOfFreedom").cast("int").alias("dof"),
                      F.col("pValue").alias("p_value"))


def category_rating_chisq(spark: SparkSession, root: str) -> DataFrame:
    return category_rating_test(read_table(spark, root, "reviews"), read_table(spark, root, "item"))


DWELL_POINTS = [1000.0, 5000.0, 10000.0, 20000.0, 50000.0]


def gaussian_density(values: DataFrame, column: str, points: list[float],
                     bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``column`` at each point, in one aggregate pass."""
    spark = values.sparkSession
    x = F.col(column)
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    kernels = [F.avg(F.exp(-F.pow((F.lit(p) - x) / bandwidth, 2) / 2) * norm).alias(f"d{i}")
               for i, p in enumerate(points)]
    row = values.filter(x.isNotNull()).agg(*kernels).first()
    return spark.createDataFrame([(p, row[f"d{i}"]) for i, p in enumerate(points)],
                                 "point double, density double")


DWELL_DENSITY_SQL = "\nUNION ALL\n".join(
    f"SELECT {p} AS point, avg(exp(-pow(({p} - dwell_ms) / 2000.0, 2) / 2) / (2000.0 * sqrt(2 * pi()))) AS density "
    f"FROM page_views WHERE dwell_ms IS NOT NULL" for p in DWELL_POINTS)


def dwell_density(spark: SparkSession, root: str) -> DataFrame:
    return gaussian_density(read_table(spark, root, "page_views"), "dwell_ms", DWELL_POINTS, 2000.0)


# ---------------------------------------------------------------- correlation, similarity

MEASURES = ["ssquantity", "sssalesprice", "ssnetpaid", "ssnetprofit"]


def mean_ranks(df: DataFrame, column: str) -> DataFrame:
    """``column, rank``: the rank of each value of a column, equal ones sharing the mean of theirs.

    Equal values are counted together first, so they don't have to meet in one task.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    return with_running_totals(counts, [column], {"last": "n"}).select(column, (F.col("last") - (F.col("n") - 1) / 2).alias("rank"))


def correlations(df: DataFrame, columns: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of every ordered column pair; None where a column is constant."""
    # Rounding can leave a constant column a tiny deviation, so its bounds are compared.
    found = df.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in columns],
                   *[F.covar_pop(a, b).alias(f"{a} {b}") for a, b in combinations(columns, 2)]).first()
    out = {(c, c): 1.0 for c in columns}
    for a, b in combinations(columns, 2):
        spread = (found[a] or 0) * (found[b] or 0)
        out[a, b] = out[b, a] = found[f"{a} {b}"] / spread if spread > 0 else None
    return out


def correlation_matrices(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of every ordered column pair.

    Spearman's is the Pearson correlation of the ranks, which take the place
    of the values; the matrices themselves are len(columns) squared numbers.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    ranked = rows
    for c in columns:
        ranks = stored(mean_ranks(rows, c), "ranks")  # its size tells Spark how to join
        ranked = ranked.join(ranks, c).drop(c).withColumnRenamed("rank", c)
    pearson, spearman = correlations(rows, columns), correlations(ranked, columns)
    out = [(a, b, pearson[a, b], spearman[a, b]) for a in columns for b in columns]
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, pearson double, spearman double")


def measure_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrices(read_table(spark, root, "store_sales"), MEASURES)


#: Join keys over which the stores of one category are spread.
SPREAD = 16

STORE_CATEGORY_COSINE_SQL = """
WITH a AS (SELECT ss.ssstoresk AS s, i.icategory AS c, sum(ss.ssnetpaid) AS v
           FROM store_sales ss JOIN item i ON ss.ssitemsk = i.iitemsk
           WHERE ss.ssstoresk IS NOT NULL AND i.icategory IS NOT NULL AND ss.ssnetpaid IS NOT NULL
           GROUP BY 1, 2),
n AS (SELECT s, sqrt(sum(v * v)) AS norm FROM a GROUP BY s),
d AS (SELECT x.s AS store_a, y.s AS store_b, sum(x.v * y.v) AS dot
      FROM a x JOIN a y ON x.c = y.c AND x.s < y.s GROUP BY 1, 2)
SELECT na.s AS store_a, nb.s AS store_b, coalesce(d.dot, 0.0) AS dot,
       coalesce(d.dot, 0.0) / (na.norm * nb.norm) AS cosine
FROM n na JOIN n nb ON na.s < nb.s
LEFT JOIN d ON d.store_a = na.s AND d.store_b = nb.s
WHERE na.norm > 0 AND nb.norm > 0
"""


def store_category_similarity(sales: DataFrame, item: DataFrame) -> DataFrame:
    """Gram entries and cosine similarity of stores' revenue-by-category rows.

    The matrix A[store, category] is an aggregate; dot products come from an
    equi-join of its entries on category, summed per store pair. Every store
    also gets a zero in a category of its own kind, so that pairs without a
    common category are listed with dot 0. A category holds up to all stores;
    its entries are therefore spread over SPREAD join keys.
    """
    cats = item.filter(F.col("icategory").isNotNull()).select("iitemsk", "icategory")
    a = (sales.filter(F.col("ssstoresk").isNotNull() & F.col("ssnetpaid").isNotNull())
         .select("ssstoresk", "ssitemsk", "ssnetpaid")
         .join(cats, F.col("ssitemsk") == F.col("iitemsk"))
         .groupBy(F.col("ssstoresk").alias("s"), F.col("icategory").alias("c"))
         .agg(F.sum("ssnetpaid").alias("v")))
    a = stored(a, "store-categories")
    norms = a.groupBy("s").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")).filter(F.col("norm") > 0)
    entries = a.select("s", F.struct(F.lit(True).alias("real"), "c").alias("c"), "v").unionByName(
        norms.select("s", F.struct(F.lit(False).alias("real"), F.lit("").alias("c")).alias("c"), F.lit(0.0).alias("v")))
    x = entries.select(F.col("s").alias("store_a"), "c", F.col("v").alias("va"), F.pmod(F.xxhash64("s"), F.lit(SPREAD)).alias("part"))
    y = entries.select(F.col("s").alias("store_b"), "c", F.col("v").alias("vb"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"))
    dots = x.join(y, ["c", "part"]).where("store_a < store_b").groupBy("store_a", "store_b").agg(
        F.sum(F.col("va") * F.col("vb")).alias("dot"))
    return dots.join(norms.select(F.col("s").alias("store_a"), F.col("norm").alias("na")), "store_a").join(
        norms.select(F.col("s").alias("store_b"), F.col("norm").alias("nb")), "store_b").select(
        "store_a", "store_b", "dot", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine"))


def store_category_cosine(spark: SparkSession, root: str) -> DataFrame:
    return store_category_similarity(read_table(spark, root, "store_sales"),
                                     read_table(spark, root, "item"))


# ---------------------------------------------------------------- PCA

def explained_variance(embeddings: DataFrame, column: str = "embedding",
                       components: int = 3) -> DataFrame:
    """Leading covariance eigenvalues of the vectors and their share of the trace.

    Rows are kept when the vector has the most common length and no null or
    NaN element. ``PCA`` gives each component's share of the total variance;
    the total is the sum of the per-dimension sample variances.
    """
    spark = embeddings.sparkSession
    arr = F.col(column)
    sized = embeddings.filter(arr.isNotNull()).withColumn("_n", F.size(arr))
    top = sized.groupBy("_n").count().orderBy(F.desc("count"), F.desc("_n")).first()
    if top is None:
        return spark.createDataFrame([], "component int, variance double, ratio double")
    d = int(top["_n"])
    clean = sized.filter((F.col("_n") == d) & ~F.exists(arr, lambda v: v.isNull() | F.isnan(v)))
    vec = clean.select(array_to_vector(F.transform(arr, lambda v: v.cast("double"))).alias("v"))
    k = min(components, d)
    ratios = PCA(k=k, inputCol="v").fit(vec).explainedVariance.toArray()
    variances = vec.select(Summarizer.variance(F.col("v")).alias("var")).first()["var"].toArray()
    trace = float(variances.sum())
    rows = [(i + 1, float(r) * trace, float(r)) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


def embedding_pca(spark: SparkSession, root: str) -> DataFrame:
    return explained_variance(read_table(spark, root, "embeddings"))


# ---------------------------------------------------------------- equal distributions

def kolmogorov_tail(z: float) -> float:
    """Limiting probability that the scaled largest gap of two equal distributions exceeds ``z``."""
    if z < 1:  # the same function as a series that is short for small z
        terms = (math.exp(-((2 * k - 1) * math.pi / z) ** 2 / 8) for k in range(1, 10)) if z else ()
        return 1 - math.sqrt(2 * math.pi) / z * sum(terms) if z else 1.0
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 20))


def distribution_test(views: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of dwell times between arms A and B.

    Equal times are counted together first; the shares up to each time are
    running totals over ranges of times, so no task holds all of them.
    """
    times = views.where("variant in ('A', 'B') and dwell_ms is not null and not isnan(dwell_ms)").groupBy("dwell_ms").agg(
        F.count_if(F.col("variant") == "A").alias("a"), F.count_if(F.col("variant") == "B").alias("b"))
    shares = with_running_totals(times, ["dwell_ms"], {"up_a": "a", "up_b": "b"})
    n = shares.agg(F.coalesce(F.sum("a"), F.lit(0)).alias("n_a"), F.coalesce(F.sum("b"), F.lit(0)).alias("n_b"))  # one row
    gap = F.max(F.abs(F.try_divide("up_a", "n_a") - F.try_divide("up_b", "n_b")))
    gap = shares.crossJoin(n).agg(gap.alias("gap")).first()["gap"]
    n_a, n_b = n.first()
    p = None if gap is None else kolmogorov_tail(gap * math.sqrt(n_a * n_b / (n_a + n_b)))
    return views.sparkSession.createDataFrame([(n_a, n_b, gap, p)], "n_a bigint, n_b bigint, statistic double, p_value double")


def dwell_distribution_test(spark: SparkSession, root: str) -> DataFrame:
    return distribution_test(read_table(spark, root, "page_views"))
