"""DuckDB reference queries that fully recompute the incremental jobs' expected results for tests."""

from tallystar.functions.sql import PERIOD, PRICED_SALES_SQL, total_money
from tallystar.plans.sql import (
    FACT_ORDERS_SQL,
    REVENUE_AND_PROFIT,
    by_region_sql,
    dim_customers_sql,
    fact_sql,
    joined_sql,
)

_CHANGE_COLUMNS = "change_id, change_type, changed_at, received_at"


def _latest_records_sql(feed: str, keys: str) -> str:
    return f"""(
    SELECT * FROM {feed}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete')"""


def current_fact_sql(feed: str = "sales_feed", customers: str = "raw_customers") -> str:
    """Build the query for the sales fact table after applying the changes in ``feed``."""
    sales = f"""(
    SELECT * FROM raw_sales ANTI JOIN {feed} USING (order_id, product_id)
    UNION ALL SELECT * EXCLUDE ({_CHANGE_COLUMNS})
    FROM {_latest_records_sql(feed, "order_id, product_id")})"""
    return fact_sql(joined_sql(sales, customers))


FACT_ORDERS_UPSERT_SQL = current_fact_sql()

_FEED_AFTER_BATCH = {
    1: "(SELECT * FROM sales_feed WHERE received_at < '2026-02-01')",
    2: "(SELECT * FROM sales_feed WHERE received_at < '2026-03-01')",
    3: "sales_feed",
}

SUMMARY_REGION_INCREMENTAL_SQL = " UNION ALL ".join(
    f"SELECT {batch_no} AS batch_no, * FROM ({by_region_sql(current_fact_sql(feed))})"
    for batch_no, feed in _FEED_AFTER_BATCH.items()
)

FACT_MONTH_BACKFILL_SQL = f"""
WITH earlier AS (SELECT *, {PERIOD} AS period FROM ({FACT_ORDERS_SQL})),
later AS (SELECT *, {PERIOD} AS period FROM ({FACT_ORDERS_UPSERT_SQL})),
differing AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
SELECT period, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_after,
       {total_money("if(was, revenue, 0)")} AS revenue_before,
       {total_money("if(was, 0, revenue)")} AS revenue_after,
       {total_money("if(was, gross_profit, 0)")} AS profit_before,
       {total_money("if(was, 0, gross_profit)")} AS profit_after
FROM (SELECT *, true AS was FROM earlier UNION ALL SELECT *, false FROM later)
WHERE period IN (SELECT period FROM differing) GROUP BY period
"""


def _current_customers_sql(feed: str = "customer_feed") -> str:
    return f"""(
    SELECT *, NULL::BIGINT AS winner FROM raw_customers ANTI JOIN {feed} USING (customer_id)
    UNION ALL SELECT * EXCLUDE ({_CHANGE_COLUMNS}), change_id
    FROM {_latest_records_sql(feed, "customer_id")})"""


DIM_CUSTOMERS_UPSERT_SQL = f"""
SELECT * EXCLUDE (winner), winner AS last_change_id
FROM ({dim_customers_sql(_current_customers_sql(), as_of="2026-04-01")})
"""

LATE_CUSTOMER_REPAIR_SQL = f"""
SELECT order_id, product_id, s.customer_id, revenue,
       if(change_id IS NULL, 'pending', 'repaired') AS status, customer_name, segment, country,
       (SELECT min(received_at) FROM customer_feed f WHERE f.customer_id = c.customer_id)
           AS first_received_at
FROM (SELECT * FROM ({PRICED_SALES_SQL}) ANTI JOIN raw_customers USING (customer_id)) s
LEFT JOIN {_latest_records_sql("customer_feed", "customer_id")} c ON c.customer_id = s.customer_id
WHERE s.customer_id IS NOT NULL
"""

STAR_INCREMENTAL_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT {batch_no} AS batch_no, segment, country, order_year, count(*) AS row_count,
               count(DISTINCT customer_id) AS customer_count, {REVENUE_AND_PROFIT}
        FROM ({current_fact_sql(feed, _current_customers_sql(feed.replace("sales", "customer")))})
        GROUP BY 2, 3, 4"""
    for batch_no, feed in _FEED_AFTER_BATCH.items()
)

CUSTOMER_CONTACT_ERASURE_SQL = f"""
WITH held AS (
    SELECT customer_id, count(high_discount) AS fact_rows, count(*) - fact_rows AS dimension_rows,
           count(customer_name) + count(email) + count(phone) AS contacts,
           {total_money("revenue")} AS total_revenue
    FROM (FROM ({FACT_ORDERS_SQL})
          UNION ALL BY NAME SELECT * EXCLUDE (join_date) FROM raw_customers)
    GROUP BY 1
), deleted AS (
    SELECT customer_id FROM customer_feed
    EXCEPT SELECT customer_id FROM {_latest_records_sql("customer_feed", "customer_id")}
)
SELECT customer_id, deleted.customer_id IS NOT NULL AS erased, fact_rows, dimension_rows,
       if(erased, contacts, 0) AS values_removed, if(erased, 0, contacts) AS values_left,
       total_revenue
FROM held LEFT JOIN deleted USING (customer_id)
"""
