"""Sales analytics over customers, orders, order lines and products.

Money and quantities are doubles in the tables; they are cast to DECIMAL(15,2) (half up) before
any sum so totals are exact and independent of partitioning.  Each query is a function of
``(spark, data_dir)``; the SQL constant beside it states the same result for DuckDB over views
named like the tables and is used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import half_up, money
from quarry.operators.ranking import group_leaders, positions_within_groups, top_n_per_group
from quarry.sources.tables import read_table

PERIOD_START = "1998-01-01"
PERIOD_END = "1998-12-31"


def _sales(spark: SparkSession, data_dir: str, line_cols, order_cols) -> DataFrame:
    """Order lines joined to their orders; a line whose order is missing is not a sale."""
    lines = read_table(spark, data_dir, "lineitem", ["l_orderkey", *line_cols])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", *order_cols])
    return lines.join(orders, lines.l_orderkey == orders.o_orderkey)


def _priced_lines(lines: DataFrame, part: DataFrame) -> DataFrame:
    """Line revenue = quantity x list price as decimals; lines without a part or factor drop."""
    joined = lines.join(part, lines.l_partkey == part.p_partkey)
    return joined.withColumn("line_revenue", money("l_quantity") * money("p_retailprice")).filter(
        F.col("line_revenue").isNotNull()
    )


# -- revenue_by_part_type ---------------------------------------------------------------------

def revenue_by_part_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and line count per product category over every sold line."""
    lines = read_table(spark, data_dir, "lineitem", ["l_partkey", "l_quantity"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_type", "p_retailprice"])
    priced = _priced_lines(lines, part).filter(F.col("p_type").isNotNull())
    return priced.groupBy("p_type").agg(
        F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum(money("l_quantity")).cast("decimal(38,2)").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


REVENUE_BY_PART_TYPE_SQL = """
SELECT p_type,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2)) * CAST(p_retailprice AS DECIMAL(15,2))) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS units,
       COUNT(*) AS lines
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_type IS NOT NULL AND l_quantity IS NOT NULL AND p_retailprice IS NOT NULL
GROUP BY p_type
"""


# -- parts_sold -------------------------------------------------------------------------------

def parts_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold at least once (a semi join: each part once, however often it sold)."""
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_name"])
    lines = read_table(spark, data_dir, "lineitem", ["l_partkey"])
    return part.join(lines, part.p_partkey == lines.l_partkey, "left_semi")


PARTS_SOLD_SQL = """
SELECT p_partkey, p_name FROM part
WHERE p_partkey IN (SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
"""


# -- customers_without_orders / customer_orders_left_join --------------------------------------

def _orders_in_period(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    orders = read_table(spark, data_dir, "orders", cols)
    day = F.col("o_orderdate").cast("date")
    return orders.filter(day.between(F.lit(PERIOD_START).cast("date"), F.lit(PERIOD_END).cast("date")))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no order dated in 1998 (an anti join)."""
    customers = read_table(spark, data_dir, "customer", ["c_custkey", "c_name"])
    orders = _orders_in_period(spark, data_dir, ["o_custkey", "o_orderdate"])
    return customers.join(orders, customers.c_custkey == orders.o_custkey, "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey
                  AND CAST(o.o_orderdate AS DATE) BETWEEN DATE '1998-01-01' AND DATE '1998-12-31')
"""


def customer_orders_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of its 1998 orders; customers without one keep a NULL row."""
    customers = read_table(spark, data_dir, "customer", ["c_custkey"])
    orders = _orders_in_period(spark, data_dir, ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"])
    joined = customers.join(orders, customers.c_custkey == orders.o_custkey, "left")
    return joined.select("c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")


CUSTOMER_ORDERS_LEFT_JOIN_SQL = """
SELECT c_custkey, o_orderkey, o_orderdate, o_totalprice
FROM customer LEFT JOIN (
  SELECT * FROM orders
  WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1998-01-01' AND DATE '1998-12-31') o
ON o.o_custkey = c_custkey
"""


# -- lines_above_mean_quantity ----------------------------------------------------------------

def lines_above_mean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity is strictly above the mean quantity of all lines.

    The mean is a scalar subquery: Spark evaluates it once and inlines the value into the
    filter, so there is no join at all.
    """
    lines = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_linenumber", "l_quantity"])
    mean = lines.select(F.avg("l_quantity")).scalar()
    return lines.filter(F.col("l_quantity") > mean)


LINES_ABOVE_MEAN_QUANTITY_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem
WHERE l_quantity > (SELECT AVG(l_quantity) FROM lineitem)
"""


# -- distinct_parts_per_customer --------------------------------------------------------------

def distinct_parts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per customer, zero for customers who bought nothing.

    Distinct (customer, part) pairs are formed first (a partial aggregation that collapses a hot
    customer's repeats before the shuffle), then counted and attached to every customer.
    """
    sales = _sales(spark, data_dir, ["l_partkey"], ["o_custkey"])
    pairs = sales.filter(F.col("l_partkey").isNotNull() & F.col("o_custkey").isNotNull()).select(
        "o_custkey", "l_partkey").distinct()
    per_customer = pairs.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("parts"))
    customers = read_table(spark, data_dir, "customer", ["c_custkey"])
    joined = customers.join(per_customer, customers.c_custkey == per_customer.o_custkey, "left")
    return joined.select("c_custkey", F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"))


DISTINCT_PARTS_PER_CUSTOMER_SQL = """
SELECT c_custkey, CAST(COUNT(DISTINCT l_partkey) AS BIGINT) AS parts
FROM customer
LEFT JOIN (SELECT o_custkey, l_partkey FROM lineitem JOIN orders ON l_orderkey = o_orderkey) s
  ON s.o_custkey = c_custkey
GROUP BY c_custkey
"""


# -- last_order_per_customer ------------------------------------------------------------------

def last_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order date and order count per buying customer."""
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_orderdate"])
    buyers = orders.filter(F.col("o_custkey").isNotNull())
    per_customer = buyers.groupBy("o_custkey").agg(
        F.max(F.col("o_orderdate").cast("date")).alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
    )
    return per_customer.filter(F.col("last_order").isNotNull())


LAST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, MAX(CAST(o_orderdate AS DATE)) AS last_order, COUNT(*) AS orders
FROM orders WHERE o_custkey IS NOT NULL
GROUP BY o_custkey HAVING MAX(o_orderdate) IS NOT NULL
"""


# -- mean_orders_per_buyer --------------------------------------------------------------------

def mean_orders_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average orders per buying customer, rounded half up to two places."""
    orders = read_table(spark, data_dir, "orders", ["o_custkey"]).filter(F.col("o_custkey").isNotNull())
    per_buyer = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    totals = per_buyer.agg(F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"))
    mean = F.when(F.col("buyers") > 0, F.col("orders").cast("decimal(20,0)") / F.col("buyers").cast("decimal(20,0)"))
    return totals.select(
        F.col("buyers").cast("bigint"), F.col("orders").cast("bigint"),
        half_up(mean, 2, "decimal(10,2)").alias("mean_orders"))


MEAN_ORDERS_PER_BUYER_SQL = """
SELECT COUNT(DISTINCT o_custkey) AS buyers, COUNT(*) AS orders,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(20,0)) / NULLIF(COUNT(DISTINCT o_custkey), 0), 2) AS DECIMAL(10,2)) AS mean_orders
FROM orders WHERE o_custkey IS NOT NULL
"""


# -- above_average_spenders -------------------------------------------------------------------

def above_average_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total order value is strictly above the mean customer total.

    The comparison is exact: spend x customers > sum of spend, with the two scalars computed once
    as scalar subqueries.
    """
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_totalprice"])
    valid = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    spend = valid.groupBy("o_custkey").agg(F.sum(money("o_totalprice")).alias("spend"))
    n = spend.select(F.count(F.lit(1))).scalar()
    total = spend.select(F.sum("spend")).scalar()
    above = spend.filter(F.col("spend") * n > total)
    above_mean = above.select(F.avg("spend")).scalar()
    return above.select(
        "o_custkey",
        F.col("spend").cast("decimal(38,2)").alias("spend"),
        half_up(above_mean, 2, "decimal(38,2)").alias("above_mean"),
    )


ABOVE_AVERAGE_SPENDERS_SQL = """
WITH spend AS (
  SELECT o_custkey, SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS spend
  FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY o_custkey),
above AS (SELECT * FROM spend WHERE spend > (SELECT AVG(spend) FROM spend))
SELECT o_custkey, CAST(spend AS DECIMAL(38,2)) AS spend,
       CAST(ROUND((SELECT AVG(spend) FROM above), 2) AS DECIMAL(38,2)) AS above_mean
FROM above
"""


# -- revenue_by_balance_band ------------------------------------------------------------------

def balance_band(balance) -> F.Column:
    """under_0, 0_to_5000 (inclusive) or other; a missing balance lands in other."""
    return (F.when(balance < 0, "under_0").when(balance.between(0, 5000), "0_to_5000").otherwise("other"))


def revenue_by_balance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per account-balance band of the buying customer."""
    sales = _sales(spark, data_dir, ["l_partkey", "l_quantity"], ["o_custkey"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_retailprice"])
    priced = _priced_lines(sales, part)
    customers = read_table(spark, data_dir, "customer", ["c_custkey", "c_acctbal"])
    with_customer = priced.join(customers, priced.o_custkey == customers.c_custkey)
    banded = with_customer.withColumn("band", balance_band(money("c_acctbal")))
    return banded.groupBy("band").agg(F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"))


REVENUE_BY_BALANCE_BAND_SQL = """
SELECT CASE WHEN CAST(c_acctbal AS DECIMAL(15,2)) < 0 THEN 'under_0'
            WHEN CAST(c_acctbal AS DECIMAL(15,2)) BETWEEN 0 AND 5000 THEN '0_to_5000'
            ELSE 'other' END AS band,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2)) * CAST(p_retailprice AS DECIMAL(15,2))) AS DECIMAL(38,4)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
JOIN customer ON o_custkey = c_custkey
WHERE l_quantity IS NOT NULL AND p_retailprice IS NOT NULL
GROUP BY 1
"""


# -- segment_summary_having -------------------------------------------------------------------

def segment_summary_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance statistics of positive-balance customers per market segment with at least ten."""
    customers = read_table(spark, data_dir, "customer", ["c_mktsegment", "c_acctbal"])
    positive = customers.withColumn("bal", money("c_acctbal")).filter(F.col("bal") > 0)
    grouped = positive.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("bal").alias("balances"),
        F.sum("bal").cast("decimal(38,2)").alias("total"),
        F.max("bal").alias("max_balance"),
        half_up(F.avg("bal"), 2, "decimal(17,2)").alias("avg_balance"),
    )
    return grouped.filter(F.col("customers") >= 10)


SEGMENT_SUMMARY_HAVING_SQL = """
SELECT c_mktsegment, COUNT(*) AS customers, COUNT(bal) AS balances,
       CAST(SUM(bal) AS DECIMAL(38,2)) AS total, MAX(bal) AS max_balance,
       CAST(ROUND(AVG(bal), 2) AS DECIMAL(17,2)) AS avg_balance
FROM (SELECT c_mktsegment, CAST(c_acctbal AS DECIMAL(15,2)) AS bal FROM customer) t
WHERE bal > 0
GROUP BY c_mktsegment
HAVING COUNT(*) >= 10
"""


# -- top_dearest_parts ------------------------------------------------------------------------

def top_dearest_parts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest list price, ties by part key (planned as a top-k)."""
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_name", "p_retailprice"])
    top = part.filter(F.col("p_retailprice").isNotNull()).orderBy(
        F.col("p_retailprice").desc(), F.col("p_partkey").asc()).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    ranked = top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.col("p_retailprice").desc(), F.col("p_partkey").asc())).cast("int"))
    return ranked.select("rank_no", "p_partkey", "p_name", "p_retailprice")


TOP_DEAREST_PARTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p_retailprice DESC, p_partkey) AS INTEGER) AS rank_no,
       p_partkey, p_name, p_retailprice
FROM part WHERE p_retailprice IS NOT NULL
ORDER BY p_retailprice DESC, p_partkey LIMIT 5
"""


# -- part_type_top_spender / part_type_best_seller --------------------------------------------

def part_type_top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, the customer(s) with the highest spend, keeping ties."""
    sales = _sales(spark, data_dir, ["l_partkey", "l_quantity"], ["o_custkey"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_type", "p_retailprice"])
    priced = _priced_lines(sales, part).filter(F.col("o_custkey").isNotNull() & F.col("p_type").isNotNull())
    spend = priced.groupBy("p_type", "o_custkey").agg(F.sum("line_revenue").cast("decimal(38,4)").alias("spend"))
    return group_leaders(spend, ["p_type"], "spend").select("p_type", "o_custkey", "spend")


PART_TYPE_TOP_SPENDER_SQL = """
WITH spend AS (
  SELECT p_type, o_custkey,
         CAST(SUM(CAST(l_quantity AS DECIMAL(15,2)) * CAST(p_retailprice AS DECIMAL(15,2))) AS DECIMAL(38,4)) AS spend
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
  WHERE o_custkey IS NOT NULL AND p_type IS NOT NULL AND l_quantity IS NOT NULL AND p_retailprice IS NOT NULL
  GROUP BY p_type, o_custkey)
SELECT p_type, o_custkey, spend FROM spend s
WHERE spend = (SELECT MAX(spend) FROM spend s2 WHERE s2.p_type = s.p_type)
"""


def part_type_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, the product(s) with the most units sold, keeping ties."""
    lines = read_table(spark, data_dir, "lineitem", ["l_partkey", "l_quantity"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_type"])
    joined = lines.join(part, lines.l_partkey == part.p_partkey).filter(
        F.col("p_type").isNotNull() & F.col("l_quantity").isNotNull())
    units = joined.groupBy("p_type", "p_partkey").agg(F.sum(money("l_quantity")).cast("decimal(38,2)").alias("units"))
    return group_leaders(units, ["p_type"], "units").select("p_type", "p_partkey", "units")


PART_TYPE_BEST_SELLER_SQL = """
WITH u AS (
  SELECT p_type, p_partkey, CAST(SUM(CAST(l_quantity AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS units
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_type IS NOT NULL AND l_quantity IS NOT NULL
  GROUP BY p_type, p_partkey)
SELECT p_type, p_partkey, units FROM u
WHERE units = (SELECT MAX(units) FROM u u2 WHERE u2.p_type = u.p_type)
"""


# -- order_rank_in_customer -------------------------------------------------------------------

def order_rank_in_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each order within its customer's orders by descending value.

    Uses the hot-group-safe numbering, so one very large customer is spread over many tasks.
    """
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_totalprice"])
    buyers = orders.filter(F.col("o_custkey").isNotNull())
    ranked = positions_within_groups(
        buyers, ["o_custkey"], [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()])
    return ranked.select("o_orderkey", "o_custkey", "position")


ORDER_RANK_IN_CUSTOMER_SQL = """
SELECT o_orderkey, o_custkey,
       CAST(ROW_NUMBER() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS position
FROM orders WHERE o_custkey IS NOT NULL
"""


# -- orders_with_group_avg --------------------------------------------------------------------

def orders_with_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's average order value and the overall average.

    The customer average is aggregated (one row per customer) and joined back rather than
    computed by a window over the customer's rows; AQE broadcasts the aggregate when its
    measured size allows and splits a skewed join partition otherwise.  The overall average
    is a scalar subquery evaluated once.
    """
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_totalprice"])
    per_customer = orders.filter(F.col("o_custkey").isNotNull()).groupBy(
        F.col("o_custkey").alias("_ck")).agg(F.avg("o_totalprice").alias("customer_avg"))
    global_avg = orders.select(F.avg("o_totalprice")).scalar()
    joined = orders.join(per_customer, orders.o_custkey == per_customer._ck, "left")
    return joined.select("o_orderkey", "o_totalprice", "customer_avg", global_avg.alias("global_avg"))


ORDERS_WITH_GROUP_AVG_SQL = """
SELECT o_orderkey, o_totalprice,
       CASE WHEN o_custkey IS NULL THEN NULL ELSE AVG(o_totalprice) OVER (PARTITION BY o_custkey) END AS customer_avg,
       (SELECT AVG(o_totalprice) FROM orders) AS global_avg
FROM orders
"""


# -- top_orders_per_priority ------------------------------------------------------------------

def top_orders_per_priority(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """At most n highest-value orders per priority, ties cut by order key."""
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_orderpriority", "o_totalprice"])
    priced = orders.filter(F.col("o_totalprice").isNotNull())
    top = top_n_per_group(priced, ["o_orderpriority"],
                          [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], n)
    return top.select("o_orderpriority", "position", "o_orderkey", "o_totalprice")


TOP_ORDERS_PER_PRIORITY_SQL = """
SELECT * FROM (
  SELECT o_orderpriority,
         CAST(ROW_NUMBER() OVER (PARTITION BY o_orderpriority ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS position,
         o_orderkey, o_totalprice
  FROM orders WHERE o_totalprice IS NOT NULL) t
WHERE position <= 3
"""


def quarterly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per region and quarter beside the same quarter of the year before.

    Orders are summed by customer and quarter before the joins.  The year before is found by date, so
    a quarter without orders shifts nothing.
    """
    orders = read_table(spark, data_dir, "orders", ["o_custkey", "o_orderdate", "o_totalprice"])
    sums = (orders.where("o_orderdate is not null and o_totalprice is not null")
            .groupBy("o_custkey", F.trunc("o_orderdate", "quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("o_totalprice")).alias("total")))
    customers = read_table(spark, data_dir, "customer", ["c_custkey", "c_nationkey"])
    nations = read_table(spark, data_dir, "nation", ["n_nationkey", "n_regionkey"])
    regions = read_table(spark, data_dir, "region", ["r_regionkey", "r_name"])
    placed = (sums.join(customers, F.col("o_custkey") == F.col("c_custkey")).join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(regions, F.col("n_regionkey") == F.col("r_regionkey")))
    now = placed.groupBy(F.col("r_name").alias("region"), "quarter").agg(F.sum("orders").alias("orders"), F.sum("total").cast("decimal(38,2)").alias("total"))
    before = now.select("region", F.add_months("quarter", 12).alias("quarter"), F.col("total").alias("year_before"))
    return now.join(before, ["region", "quarter"], "left").withColumn("change", (F.col("total") - F.col("year_before")).cast("decimal(38,2)"))


QUARTERLY_REGION_SALES_SQL = """
WITH q AS (
  SELECT r_name AS region, CAST(date_trunc('quarter', o_orderdate) AS DATE) AS quarter, COUNT(*) AS orders,
         CAST(SUM(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS total
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
  WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1, 2)
SELECT q.*, b.total AS year_before, q.total - b.total AS change
FROM q LEFT JOIN q b ON b.region = q.region AND b.quarter = q.quarter - INTERVAL 1 YEAR
"""
