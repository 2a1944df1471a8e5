"""Dated batches of raw pipe-delimited files, read with fixed positional schemas.

A batch lands as ``<root>/batch_<date>/<table>/part-*.csv``: no header, ``|``
between fields, an empty field for null. Each table has a fixed column list
in source order; the reader never infers types. Malformed fields become null
(the permissive mode). The item table may come from its own root, since
corrected item files are delivered separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.star import build_report
from storelens.sources.tables import SALES_SCHEMA

# Column lists of the dimension files, in source order.
STORE_DDL = (
    "sstoresk BIGINT, sstoreid STRING, srecstartdate STRING, srecenddate STRING, "
    "scloseddatesk BIGINT, sstorename STRING, snumberemployees INT, sfloorspace INT, "
    "shours STRING, smanager STRING, smarketid INT, sgeographyclass STRING, "
    "smarketdesc STRING, smarketmanager STRING, sdivisionid INT, sdivisionname STRING, "
    "scompanyid INT, scompanyname STRING, sstreetnumber STRING, sstreetname STRING, "
    "sstreettype STRING, ssuitenumber STRING, scity STRING, scounty STRING, "
    "sstate STRING, szip STRING, scountry STRING, sgmtoffset DOUBLE, staxprecentage DOUBLE")
DATE_DDL = (
    "ddatesk BIGINT, ddateid STRING, ddate STRING, dmonthseq INT, dweekseq INT, "
    "dquarterseq INT, dyear INT, ddow INT, dmoy INT, ddom INT, dqoy INT, dfyyear INT, "
    "dfyquarterseq INT, dfyweekseq INT, ddayname STRING, dquartername STRING, "
    "dholiday STRING, dweekend STRING, dfollowingholiday STRING, dfirstdom BIGINT, "
    "dlastdom BIGINT, dsamedayly BIGINT, dsamedaylq BIGINT, dcurrentday STRING, "
    "dcurrentweek STRING, dcurrentmonth STRING, dcurrentquarter STRING, dcurrentyear STRING")
ITEM_DDL = (
    "iitemsk BIGINT, iitemid STRING, irecstartdate STRING, irecenddate STRING, "
    "iitemdesc STRING, icurrentprice DOUBLE, iwholesalecost DOUBLE, ibrandid INT, "
    "ibrand STRING, iclassid INT, iclass STRING, icategoryid INT, icategory STRING, "
    "imanufactid INT, imanufact STRING, isize STRING, iformulation STRING, icolor STRING, "
    "iunits STRING, icontainer STRING, imanagerid INT, iproductname STRING")

SCHEMAS = {"store_sales": SALES_SCHEMA, "store": STORE_DDL, "date_dim": DATE_DDL, "item": ITEM_DDL}

# Text fields keep their blanks: padding is part of the delivered value.
RAW_OPTIONS = {"sep": "|", "header": "false", "mode": "PERMISSIVE", "quote": '"',
               "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def batch_path(root: str, batch_date: str, table: str) -> str:
    return f"{root.rstrip('/')}/batch_{batch_date}/{table}"


def read_batch_table(spark: SparkSession, root: str, batch_date: str, table: str) -> DataFrame:
    """One table of one dated batch, typed by its fixed column list."""
    return (spark.read.schema(SCHEMAS[table]).options(**RAW_OPTIONS)
            .csv(batch_path(root, batch_date, table)))


def write_batch_table(df: DataFrame, root: str, batch_date: str, table: str) -> None:
    """Write a table as a batch delivers it (used to stage batches from tables)."""
    (df.write.mode("overwrite").options(**RAW_OPTIONS)
       .csv(batch_path(root, batch_date, table)))


def batch_report(spark: SparkSession, root: str, batch_date: str,
                 item_root: str | None = None) -> DataFrame:
    """The sales report of one delivered batch: four raw files, three left joins."""
    return build_report(
        read_batch_table(spark, root, batch_date, "store_sales"),
        read_batch_table(spark, root, batch_date, "store"),
        read_batch_table(spark, root, batch_date, "date_dim"),
        read_batch_table(spark, item_root or root, batch_date, "item"))
