"""Order value over time: periods, weekdays, running totals and month-over-month change.

Time windows here never run over raw rows without a partition key: orders are first aggregated
to one row per day or month (a partial aggregation, so the shuffle carries one row per period per
task), and only that short series meets an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import money, weekday_sunday0
from quarry.sources.tables import read_table

RECENT_AS_OF = "2001-08-01"
RECENT_DAYS = 900


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders", ["o_orderdate", "o_totalprice"])
    valid = orders.filter(F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
    return valid.select(F.col("o_orderdate").cast("date").alias("day"), money("o_totalprice").alias("amount"))


def recent_orders(spark: SparkSession, data_dir: str, as_of: str = RECENT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Orders dated on or after ``as_of - days``; no upper bound."""
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_orderdate"])
    day = F.col("o_orderdate").cast("date")
    bound = F.date_sub(F.lit(as_of).cast("date"), days)
    return orders.filter(day >= bound).select("o_orderkey", day.alias("o_orderdate"))


RECENT_ORDERS_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS o_orderdate FROM orders
WHERE CAST(o_orderdate AS DATE) >= DATE '2001-08-01' - INTERVAL 900 DAY
"""


def monthly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and value per calendar month; months without orders are absent."""
    orders = _dated_orders(spark, data_dir)
    return orders.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("total"))


MONTHLY_ORDER_TOTALS_SQL = """
SELECT CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS month, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS total
FROM orders WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
GROUP BY 1
"""


def weekday_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and value per weekday, Sunday = 0."""
    orders = _dated_orders(spark, data_dir)
    return orders.groupBy(weekday_sunday0(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("total"))


WEEKDAY_ORDER_TOTALS_SQL = """
SELECT CAST(dayofweek(CAST(o_orderdate AS DATE)) AS INTEGER) AS weekday, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS total
FROM orders WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
GROUP BY 1
"""


def order_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order value by date; all orders of one date share one value (RANGE frame).

    Orders are summed per day first, so the ordered window sees one row per day.
    """
    per_day = _dated_orders(spark, data_dir).groupBy("day").agg(
        F.sum("amount").cast("decimal(38,2)").alias("day_total"))
    frame = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "day_total", F.sum("day_total").over(frame).cast("decimal(38,2)").alias("running_total"))


ORDER_RUNNING_TOTAL_SQL = """
SELECT day, day_total, CAST(SUM(day_total) OVER (ORDER BY day) AS DECIMAL(38,2)) AS running_total
FROM (SELECT CAST(o_orderdate AS DATE) AS day, CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS day_total
      FROM orders WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1) t
"""


def monthly_order_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, the previous month-with-orders' total and the difference."""
    monthly = monthly_order_totals(spark, data_dir).select("month", "total")
    prev = F.lag("total").over(Window.orderBy("month"))
    return monthly.select(
        "month", "total", prev.alias("previous_total"),
        (F.col("total") - prev).cast("decimal(38,2)").alias("change"))


MONTHLY_ORDER_CHANGE_SQL = """
SELECT month, total, LAG(total) OVER (ORDER BY month) AS previous_total,
       CAST(total - LAG(total) OVER (ORDER BY month) AS DECIMAL(38,2)) AS change
FROM (SELECT CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS month,
             CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS total
      FROM orders WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1) t
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who order again, by quarter of their first order and quarters passed since."""
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_orderdate"]).where("o_custkey is not null and o_orderdate is not null")
    # However often a customer orders, only their few distinct quarters are shuffled.
    active = orders.groupBy("o_custkey").agg(F.collect_set(F.trunc(F.col("o_orderdate").cast("date"), "quarter")).alias("quarters"))
    number = lambda day: F.year(day) * 4 + F.quarter(day)
    later = active.select(F.array_min("quarters").alias("cohort"), F.explode("quarters").alias("quarter")).select(
        "cohort", (number("quarter") - number("cohort")).alias("quarters_later"))
    counts = later.groupBy("cohort", "quarters_later").agg(F.count(F.lit(1)).alias("customers"))
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("quarters_later"))
    return counts.select("cohort", "quarters_later", size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("share"))


CUSTOMER_RETENTION_SQL = """
WITH q AS (SELECT DISTINCT o_custkey, CAST(date_trunc('quarter', CAST(o_orderdate AS DATE)) AS DATE) AS quarter FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT o_custkey, MIN(quarter) AS cohort FROM q GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, date_diff('quarter', cohort, quarter) AS quarters_later, cohort_size, COUNT(*) AS customers, COUNT(*) / cohort_size AS share
FROM q JOIN c USING (o_custkey) JOIN s USING (cohort) GROUP BY 1, 2, 3
"""
