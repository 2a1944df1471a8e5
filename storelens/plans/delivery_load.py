"""Load whole deliveries into the stored sales without loading a line twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.relational import sales_on_tickets_of
from storelens.plans.batch import WAREHOUSE_SCHEMA
from storelens.session import fresh_dir, stored
from storelens.sources.feed import split_accepted
from storelens.sources.tables import SALES_COLUMNS, read_table


def new_rows(accepted: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct rows of each batch with ``delivered``, their number, and ``loaded``, how many the sales lack.

    Batches follow one another by date. After each, the sales hold a row as
    often as the batch that had it most, or as before if that is more; so the
    batches before one tell what it finds, and all are settled at once. Nulls
    compare equal.
    """
    held = sales.groupBy(*SALES_COLUMNS).agg(F.count("*").alias("delivered")).withColumn("batch_date", F.lit(None).cast("string"))
    rows = accepted.groupBy("batch_date", *SALES_COLUMNS).agg(F.count("*").alias("delivered")).unionByName(held)
    before = Window.partitionBy(*SALES_COLUMNS).orderBy(F.asc_nulls_first("batch_date")).rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.max("delivered").over(before), F.lit(0))
    return rows.withColumn("loaded", F.greatest(F.col("delivered") - found, F.lit(0))).where("batch_date is not null")


def load_deliveries(lines: DataFrame, sales_path: str, rejects_path: str) -> DataFrame:
    """Add the rows that the stored sales lack, set rejected lines aside, and count per batch what became of its lines.

    Loading a batch again adds nothing: its rows are found among the sales,
    and its rejects replace the same ones.
    """
    spark = lines.sparkSession
    accepted, rejected = split_accepted(lines)
    sales = spark.read.schema(WAREHOUSE_SCHEMA).parquet(sales_path)
    rows = stored(new_rows(accepted, sales_on_tickets_of(sales, lines)), "delivered-rows")
    copies = rows.where("loaded > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "loaded")))
    copies.select(*WAREHOUSE_SCHEMA.names).write.mode("append").parquet(sales_path)
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(rejects_path)
    counts = rows.groupBy("batch_date").agg(
        F.sum("delivered").alias("accepted"), F.sum("loaded").alias("loaded"),
        F.sum(F.when(F.col("loaded") > 0, F.col("ssnetpaid") * F.col("loaded"))).alias("loaded_revenue"))
    totals = lines.groupBy("batch_date").agg(
        F.count("*").alias("lines"), F.count_if(F.coalesce("line", F.lit("")) == "").alias("empty"))
    accepted_lines, loaded = F.coalesce("accepted", F.lit(0)), F.coalesce("loaded", F.lit(0))
    return totals.join(counts, "batch_date", "left").select(
        "batch_date", "lines", "empty", (F.col("lines") - F.col("empty") - accepted_lines).alias("rejected"),
        (accepted_lines - loaded).alias("already_loaded"), loaded.alias("loaded"), "loaded_revenue")


def delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries into a copy of the sales table."""
    base = fresh_dir(spark, "delivery_load")
    read_table(spark, root, "store_sales").select(*WAREHOUSE_SCHEMA.names).write.parquet(f"{base}/sales")
    return load_deliveries(read_table(spark, root, "delivery_sales"), f"{base}/sales", f"{base}/rejects")
