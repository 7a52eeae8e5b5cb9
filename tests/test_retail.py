import pytest

from quarry.plans import events, order_periods, retail
from tests.oracle import check_against_sql

CASES = [
    (retail.revenue_by_part_type, retail.REVENUE_BY_PART_TYPE_SQL),
    (retail.parts_sold, retail.PARTS_SOLD_SQL),
    (retail.customers_without_orders, retail.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (retail.customer_orders_left_join, retail.CUSTOMER_ORDERS_LEFT_JOIN_SQL),
    (retail.lines_above_mean_quantity, retail.LINES_ABOVE_MEAN_QUANTITY_SQL),
    (retail.distinct_parts_per_customer, retail.DISTINCT_PARTS_PER_CUSTOMER_SQL),
    (retail.last_order_per_customer, retail.LAST_ORDER_PER_CUSTOMER_SQL),
    (retail.mean_orders_per_buyer, retail.MEAN_ORDERS_PER_BUYER_SQL),
    (retail.above_average_spenders, retail.ABOVE_AVERAGE_SPENDERS_SQL),
    (retail.revenue_by_balance_band, retail.REVENUE_BY_BALANCE_BAND_SQL),
    (retail.segment_summary_having, retail.SEGMENT_SUMMARY_HAVING_SQL),
    (retail.top_dearest_parts, retail.TOP_DEAREST_PARTS_SQL),
    (retail.part_type_top_spender, retail.PART_TYPE_TOP_SPENDER_SQL),
    (retail.part_type_best_seller, retail.PART_TYPE_BEST_SELLER_SQL),
    (retail.order_rank_in_customer, retail.ORDER_RANK_IN_CUSTOMER_SQL),
    (retail.orders_with_group_avg, retail.ORDERS_WITH_GROUP_AVG_SQL),
    (retail.top_orders_per_priority, retail.TOP_ORDERS_PER_PRIORITY_SQL),
    (retail.quarterly_region_sales, retail.QUARTERLY_REGION_SALES_SQL),
    (order_periods.recent_orders, order_periods.RECENT_ORDERS_SQL),
    (order_periods.monthly_order_totals, order_periods.MONTHLY_ORDER_TOTALS_SQL),
    (order_periods.weekday_order_totals, order_periods.WEEKDAY_ORDER_TOTALS_SQL),
    (order_periods.order_running_total, order_periods.ORDER_RUNNING_TOTAL_SQL),
    (order_periods.monthly_order_change, order_periods.MONTHLY_ORDER_CHANGE_SQL),
    (order_periods.customer_retention, order_periods.CUSTOMER_RETENTION_SQL),
    (events.event_type_filter, events.EVENT_TYPE_FILTER_SQL),
    (events.event_value_summary, events.EVENT_VALUE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


def test_hot_customer_positions_match_window(spark):
    """A group larger than the hot threshold is numbered across slices exactly like a window."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarry.operators.ranking import positions_within_groups

    rows = [(1 if i % 4 else 2, i, float(i % 17)) for i in range(2000)] + [(None, 5000, 1.0), (3, 6000, None)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, v double").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = positions_within_groups(df, ["k"], order, hot_group_rows=100)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())
