"""DuckDB reference queries that compute each streaming job's final output from its full input."""

from tallystar.deliveries.sql import CSV_RECORDS_CTES, typed_records_sql
from tallystar.functions.sql import (
    LINE_REVENUE,
    finite_or_null,
    total_money,
    parse_iso_date,
)
from tallystar.history.sql import BOOKINGS_SQL
from tallystar.incremental.sql import current_fact_sql
from tallystar.plans.sql import by_rep_sql, fact_sql, joined_sql

_BOOKED_SALES = f"""(
SELECT * EXCLUDE (change_type, changed_at, received_at, revenue) FROM ({BOOKINGS_SQL}))"""

BOOKED_FACT_SQL = fact_sql(joined_sql(_BOOKED_SALES))

CURRENT_REP_SUMMARY_SQL = by_rep_sql(current_fact_sql())

HOURLY_BOOKINGS_SQL = f"""
SELECT region, date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (NOT late) AS line_count,
       count(*) FILTER (NOT late AND {finite_or_null("discount")} > 0.25) AS high_discount_lines,
       {total_money("if(late, 0, b.revenue)")} AS revenue, count(*) FILTER (late) AS late_lines,
       {total_money("if(late, b.revenue, 0)")} AS late_revenue
FROM (SELECT *, received_at > changed_at + INTERVAL 24 HOURS AS late FROM ({BOOKINGS_SQL})) b
GROUP BY 1, 2
"""

DISCOUNT_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(changed_at >= lag(changed_at) OVER (
        PARTITION BY sales_rep ORDER BY changed_at) + INTERVAL 24 HOURS, true) AS starts
    FROM ({BOOKINGS_SQL}) WHERE sales_rep IS NOT NULL AND {finite_or_null("discount")} > 0.25
)
SELECT sales_rep, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS line_count,
       max(discount) AS max_discount, {total_money("revenue")} AS revenue, count(*) >= 3 AS alert
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY sales_rep ORDER BY changed_at) AS burst
      FROM marked)
GROUP BY sales_rep, burst
"""

QUICK_CANCELLATIONS_SQL = f"""
SELECT b.change_id AS booking_id, c.change_id AS cancellation_id, order_id, product_id, b.sales_rep,
       (epoch_us(c.changed_at) - epoch_us(b.changed_at)) // 1000000 AS seconds_to_cancel, revenue
FROM ({BOOKINGS_SQL}) b
JOIN (SELECT DISTINCT * FROM sales_feed WHERE change_type = 'delete') c USING (order_id, product_id)
WHERE c.changed_at BETWEEN b.changed_at AND b.changed_at + INTERVAL 24 HOURS
"""

FILE_LEDGER_SQL = f"""
WITH {CSV_RECORDS_CTES}
SELECT file_path, modified_at, count(*) FILTER (status = 'ok') AS ok_rows,
       count(*) FILTER (status = 'malformed') AS malformed_rows,
       count(*) FILTER (status = 'bad_number') AS bad_number_rows,
       {total_money(LINE_REVENUE)} AS revenue,
       min({parse_iso_date("order_date")}) AS first_order_date,
       max({parse_iso_date("order_date")}) AS last_order_date
FROM headers LEFT JOIN ({typed_records_sql("sales")}) USING (file_path)
WHERE table_name = 'sales' GROUP BY 1, 2
"""
