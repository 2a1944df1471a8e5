"""Time from joining to the first purchase, with members who have not bought yet."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table


def purchase_times(members: DataFrame, referrals: DataFrame, sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """``member_sk, referred, days, bought``: days to the first purchase, or observed so far without one.

    The day of joining is day 1. Purchases before it don't count, and members
    who joined after the last sale are left out.
    """
    bought = sales.select(F.col("sscustomersk").alias("member_sk"), "sssolddatesk").distinct().join(
        date_dim.select("ddatesk", F.to_date("ddate").alias("day")), F.col("sssolddatesk") == F.col("ddatesk")).select("member_sk", "day")
    last = bought.agg(F.max("day").alias("last"))  # one row
    joined = members.select("member_sk", F.to_date("joined_ts").alias("joined")).crossJoin(last).where("joined <= last")
    first = joined.join(bought, "member_sk").where("day >= joined").groupBy("member_sk").agg(F.min("day").alias("first"))
    referred = referrals.select(F.col("dst_member").alias("member_sk"), F.lit(True).alias("referred")).distinct()
    return joined.join(first, "member_sk", "left").join(referred, "member_sk", "left").select(
        "member_sk", F.coalesce("referred", F.lit(False)).alias("referred"),
        (F.datediff(F.coalesce("first", "last"), "joined") + 1).alias("days"), F.col("first").isNotNull().alias("bought"))


def median_purchase_times(times: DataFrame) -> DataFrame:
    """Members, buyers and the median of a Weibull time to purchase, for referred and other members.

    Log times follow a straight line in ``referred`` with extreme-value errors,
    fitted by maximum likelihood. Where nobody bought, the data set no upper
    bound to the time: the median is null and the group is left out of the fit.
    """
    groups = times.groupBy("referred").agg(F.count("*").alias("members"), F.count_if("bought").alias("bought"))
    sizes = {r["referred"]: r for r in groups.collect()}  # two rows at most
    known = [value for value, r in sizes.items() if r["bought"]]
    medians = {}
    if known:
        rows = times.where(F.col("referred").isin(known)).select(
            F.col("referred").cast("double").alias("referred"), F.col("days").cast("double").alias("label"),
            F.col("bought").cast("double").alias("censor"))
        rows = VectorAssembler(inputCols=["referred"], outputCol="features").transform(rows)
        model = AFTSurvivalRegression(maxIter=1000, tol=1e-10).fit(rows)
        medians = {value: math.exp(model.intercept + model.coefficients[0] * value) * math.log(2) ** model.scale for value in known}
    rows = [(value, r["members"], r["bought"], medians.get(value)) for value, r in sizes.items()]
    return times.sparkSession.createDataFrame(rows, "referred boolean, members bigint, bought bigint, median_days double")


def first_purchase_survival(spark: SparkSession, root: str) -> DataFrame:
    times = purchase_times(*(read_table(spark, root, t) for t in ("members", "referrals", "store_sales", "date_dim")))
    return median_purchase_times(stored(times, "purchase-times"))
