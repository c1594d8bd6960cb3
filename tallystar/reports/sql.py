"""DuckDB reference queries that the reports are tested against."""

from tallystar.functions.sql import (
    PRICED_SALES_SQL,
    divide_half_even,
    round_to_cents,
    total_cents,
    total_count,
    total_money,
    parse_iso_date,
)
from tallystar.plans.sql import (
    ACTIVE_PRODUCT_ROWS,
    FACT_ORDERS_SQL,
    REVENUE_AND_PROFIT,
    SUMMARY_BY_PRODUCT_SQL,
)

_DATED_SALES = f"(SELECT * FROM ({PRICED_SALES_SQL}) WHERE order_date IS NOT NULL)"
_CENTS = total_cents("revenue")
_TOTALS = f"{total_count('quantity')} AS units, {REVENUE_AND_PROFIT}"

SLICER_CUBE_SQL = f"""
SELECT grouping(region, segment, category, order_year)::INT AS grouping_level,
       region, segment, category, order_year, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       {_TOTALS}
FROM ({FACT_ORDERS_SQL}) GROUP BY CUBE (region, segment, category, order_year) HAVING count(*) > 0
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH months AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month_start, {_CENTS} AS cents
    FROM {_DATED_SALES} WHERE region IS NOT NULL GROUP BY 1, 2
), bases AS (FROM months WHERE cents > 0)
SELECT m.region, m.month_start, m.cents / 100 AS revenue,
       sum(m.cents) OVER (PARTITION BY m.region, year(m.month_start) ORDER BY m.month_start) / 100
           AS ytd_revenue,
       (m.cents - a.cents) / a.cents AS mom_growth, (m.cents - b.cents) / b.cents AS yoy_growth
FROM months m
LEFT JOIN bases a ON a.region = m.region AND a.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN bases b ON b.region = m.region AND b.month_start + INTERVAL 1 YEAR = m.month_start
"""

DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT region, order_date, {_CENTS} AS cents FROM {_DATED_SALES}
    WHERE region IS NOT NULL GROUP BY 1, 2
), looked_back AS (
    SELECT d.*, e.cents AS past, d.order_date - e.order_date AS age
    FROM days d JOIN days e
        ON d.region = e.region AND e.order_date BETWEEN d.order_date - 56 AND d.order_date
), sums AS (
    SELECT region, order_date, cents, sum(past) FILTER (age < 28) AS recent,
           coalesce(sum(past) FILTER (age > 0 AND age % 7 = 0), 0) AS s,
           8 * coalesce(sum(past * past) FILTER (age > 0 AND age % 7 = 0), 0) - s * s AS scatter
    FROM looked_back GROUP BY 1, 2, 3
)
SELECT region, order_date, cents / 100 AS revenue, recent / 2800 AS trailing_mean,
       s / 800 AS baseline, sqrt(scatter) / 800 AS spread,
       CASE WHEN scatter = 0 OR (8 * cents - s) * (8 * cents - s) <= 16 * scatter THEN 'normal'
            WHEN 8 * cents > s THEN 'spike' ELSE 'drop' END AS flag
FROM sums
"""

PRICE_VOLUME_BRIDGE_SQL = f"""
WITH yearly AS (
    SELECT region, product_id, year(order_date)::INT AS y, sum(quantity) AS q, {_CENTS} AS r
    FROM {_DATED_SALES}
    WHERE region IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL AND quantity > 0
    GROUP BY 1, 2, 3
), effects AS (
    SELECT coalesce(a.region, b.region) AS region, coalesce(b.y, a.y + 1) AS order_year,
           sum(a.r) AS r0, sum(b.r) AS r1,
           coalesce(sum({divide_half_even("(b.q - a.q) * a.r", "a.q")}), 0) AS volume,
           coalesce(sum(b.r) FILTER (a.r IS NULL), 0) AS gained,
           -coalesce(sum(a.r) FILTER (b.r IS NULL), 0) AS lost
    FROM yearly a
    FULL JOIN yearly b ON a.region = b.region AND a.product_id = b.product_id AND a.y + 1 = b.y
    GROUP BY 1, 2
)
SELECT region, order_year, r0 / 100 AS previous_revenue, volume / 100 AS volume_effect,
       (r1 - r0 - volume - gained - lost) / 100 AS price_effect, gained / 100 AS new_effect,
       lost / 100 AS lost_effect, r1 / 100 AS revenue
FROM effects WHERE r0 IS NOT NULL AND r1 IS NOT NULL
"""

DISCOUNT_BAND_PROFIT_SQL = f"""
SELECT category, segment,
       CASE WHEN discount IS NULL THEN 'unknown' WHEN discount < 0 OR discount > 1 THEN 'invalid'
            WHEN discount = 0 THEN 'none' WHEN discount <= 0.1 THEN 'low'
            WHEN discount <= 0.25 THEN 'medium' WHEN discount < 1 THEN 'high'
            ELSE 'free' END AS band,
       count(*) AS line_count, count(*) FILTER (gross_profit < 0) AS loss_lines, {_TOTALS},
       100 * {total_cents("gross_profit")}
           / nullif({total_cents("if(gross_profit IS NULL, 0, revenue)")}, 0) AS weighted_margin
FROM ({FACT_ORDERS_SQL}) GROUP BY 1, 2, 3
"""

PRICE_WATERFALL_SQL = f"""
SELECT supplier, category, subcategory, line_count, listed / 100 AS list_value,
       (listed - invoiced) / 100 AS price_concession, invoiced / 100 AS invoice_value,
       (invoiced - earned) / 100 AS discount_value, earned / 100 AS total_revenue,
       spent / 100 AS total_cost, (earned - spent) / 100 AS kept_profit
FROM (
    SELECT supplier, category, subcategory, count(*) AS line_count,
           {total_cents(round_to_cents("quantity * list_price"))} AS listed,
           {total_cents(round_to_cents("quantity * unit_price"))} AS invoiced,
           {_CENTS} AS earned, {total_cents("cost")} AS spent
    FROM ({FACT_ORDERS_SQL})
    WHERE revenue IS NOT NULL AND cost IS NOT NULL AND list_price IS NOT NULL GROUP BY 1, 2, 3
)
"""

_PERCENTILES = ", ".join(
    f"margins[({percent} * line_count + 99) // 100] AS p{percent:02}"
    for percent in (5, 25, 50, 75, 95)
)

MARGIN_PERCENTILES_SQL = f"""
SELECT category, order_year, line_count, {_PERCENTILES}, negative_share
FROM (
    SELECT category, order_year, count(*) AS line_count,
           list_sort(list(profit_margin_pct)) AS margins,
           avg((profit_margin_pct < 0)::INT) AS negative_share
    FROM ({FACT_ORDERS_SQL})
    WHERE category IS NOT NULL AND order_year IS NOT NULL AND profit_margin_pct IS NOT NULL
    GROUP BY 1, 2
)
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH sold AS (
    SELECT region, order_year, order_quarter, product_id, min(product_name) AS least_name,
           {_TOTALS}, {_CENTS} AS cents
    FROM ({FACT_ORDERS_SQL})
    WHERE region IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT region, order_year, order_quarter,
       (row_number() OVER (market ORDER BY cents DESC, product_id))::INT AS place,
       product_id, least_name AS product_name, units, total_revenue, total_profit,
       CASE WHEN sum(cents) OVER market > 0 THEN cents / sum(cents) OVER market END AS revenue_share
FROM sold WINDOW market AS (PARTITION BY region, order_year, order_quarter) QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER w AS place, sum(cents) OVER w AS so_far, sum(cents) OVER () AS whole
    FROM (SELECT *, round(total_revenue * 100)::HUGEINT AS cents FROM ({SUMMARY_BY_PRODUCT_SQL}))
    WHERE total_revenue > 0 WINDOW w AS (ORDER BY total_revenue DESC, product_name, category)
)
SELECT product_name, category, total_revenue, place, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - cents) * 5 < whole * 4 THEN 'A'
            WHEN (so_far - cents) * 20 < whole * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

STOCK_COVER_SQL = f"""
WITH compared AS (
    SELECT product_id, stock_quantity, coalesce(units, 0)::BIGINT AS recent_units,
           CASE WHEN stock_quantity IS NULL THEN 'unknown' WHEN stock_quantity <= 0 THEN 'out'
                WHEN recent_units <= 0 THEN 'idle'
                WHEN 3 * stock_quantity::HUGEINT < recent_units THEN 'low' ELSE 'ok' END AS status
    FROM (SELECT product_id, max(stock_quantity) AS stock_quantity FROM {ACTIVE_PRODUCT_ROWS}
          WHERE product_id IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM {_DATED_SALES}
               WHERE order_date BETWEEN '2025-10-03' AND '2025-12-31' GROUP BY 1) USING (product_id)
)
SELECT product_id, stock_quantity, recent_units,
       CASE WHEN status IN ('low', 'ok') THEN 90 * stock_quantity::HUGEINT / recent_units END
           AS days_of_cover, status
FROM compared
"""

LAUNCH_RAMP_SQL = f"""
SELECT category, year(launch_date)::INT AS launch_year,
       if(order_date < launch_date, -1, date_diff('day', launch_date, order_date) // 30)::INT
           AS age_period,
       count(DISTINCT product_id) AS product_count, {_TOTALS},
       sum({_CENTS}) OVER (PARTITION BY category, launch_year ORDER BY age_period) / 100
           AS cumulative_revenue
FROM ({FACT_ORDERS_SQL})
WHERE category IS NOT NULL AND launch_date IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
"""

REP_LEADERBOARD_SQL = f"""
WITH ranked AS (
    SELECT region, order_year, order_quarter, sales_rep, {REVENUE_AND_PROFIT},
           count(DISTINCT customer_id) AS customer_count,
           avg(high_discount::INT) AS high_discount_share,
           rank() OVER (PARTITION BY region, order_year, order_quarter ORDER BY total_profit DESC)
               AS profit_rank
    FROM ({FACT_ORDERS_SQL})
    WHERE region IS NOT NULL AND order_date IS NOT NULL AND sales_rep IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT a.*, b.profit_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON a.region = b.region AND a.sales_rep = b.sales_rep
    AND a.order_year * 4 + a.order_quarter = b.order_year * 4 + b.order_quarter + 1
"""


def _rfm_score_sql(worst_to_best_order: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {worst_to_best_order}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM_SCORES_SQL = f"""
SELECT *, {_rfm_score_sql("recency_days DESC")} AS r_score, {_rfm_score_sql("frequency")} AS f_score,
       {_rfm_score_sql("monetary")} AS m_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, {total_money("revenue")} AS monetary
    FROM {_DATED_SALES} WHERE customer_id IS NOT NULL AND order_date < '2026-01-01' GROUP BY 1
)
"""

COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min({parse_iso_date("join_date")}))::DATE
                     AS cohort_month
          FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {total_money("revenue")} AS revenue
FROM {_DATED_SALES} JOIN members USING (customer_id) WHERE order_date >= cohort_month
GROUP BY 1, 2, 3
"""

CUSTOMER_REVENUE_MOVEMENT_SQL = f"""
WITH active AS (
    SELECT *, min(q) OVER (PARTITION BY customer_id) AS first_q
    FROM (SELECT customer_id, date_trunc('quarter', order_date)::DATE AS q, {_CENTS} AS cents
          FROM {_DATED_SALES} WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING cents > 0)
)
SELECT coalesce(b.q, a.q + INTERVAL 3 MONTH)::DATE AS quarter_start,
       CASE WHEN b.q IS NULL THEN 'lost' WHEN b.q = b.first_q THEN 'new'
            WHEN a.q IS NULL THEN 'returning' WHEN b.cents > a.cents THEN 'grown'
            WHEN b.cents < a.cents THEN 'shrunk' ELSE 'flat' END AS movement,
       count(*) AS customer_count, coalesce(sum(a.cents), 0) / 100 AS previous_revenue,
       coalesce(sum(b.cents), 0) / 100 AS revenue
FROM active a FULL JOIN active b ON a.customer_id = b.customer_id AND a.q + INTERVAL 3 MONTH = b.q
WHERE quarter_start IN (SELECT q FROM active) GROUP BY 1, 2
"""

CREDIT_LIMIT_BREACHES_SQL = f"""
WITH days AS (
    SELECT customer_id, order_date, credit_limit, {_CENTS} AS cents,
           sum(cents) OVER (PARTITION BY customer_id ORDER BY order_date
                            RANGE INTERVAL 29 DAYS PRECEDING) AS owed
    FROM {_DATED_SALES}
    JOIN (SELECT customer_id, max(credit_limit) AS credit_limit FROM raw_customers GROUP BY 1)
        USING (customer_id)
    GROUP BY 1, 2, 3
)
SELECT customer_id, order_date, credit_limit, cents / 100 AS day_revenue, owed / 100 AS exposure,
       (owed - credit_limit::HUGEINT * 100) / 100 AS excess
FROM days WHERE excess > 0
"""

REORDER_INTERVALS_SQL = f"""
WITH gaps AS (
    SELECT *, (order_date - lag(order_date) OVER (
        PARTITION BY customer_id, product_id ORDER BY order_date))::INT AS gap
    FROM (SELECT DISTINCT customer_id, product_id, order_date FROM {_DATED_SALES}
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
              AND order_date < '2026-01-01')
)
SELECT customer_id, product_id, count(*) AS purchase_days, max(order_date) AS last_date,
       list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS median_gap, max(gap) AS longest_gap,
       last_date + median_gap AS due_date, last_date + 2 * median_gap < '2026-01-01' AS overdue
FROM gaps GROUP BY 1, 2 HAVING count(*) >= 3
"""

RETURN_COVERAGE_SQL = f"""
WITH RECURSIVE days AS (
    SELECT customer_id, product_id, order_date, sum(greatest(quantity, 0)) AS bought,
           -sum(least(quantity, 0)) AS returned,
           {total_money("if(quantity < 0, -revenue, 0)")} AS refund,
           row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS step
    FROM {_DATED_SALES} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
), mornings(customer_id, product_id, step, held, last_purchase) AS (
    SELECT customer_id, product_id, step, 0::HUGEINT, NULL::DATE FROM days WHERE step = 1
    UNION ALL
    SELECT customer_id, product_id, step + 1, greatest(held + bought - returned, 0),
           if(bought > 0, order_date, last_purchase)
    FROM mornings JOIN days USING (customer_id, product_id, step)
)
SELECT customer_id, product_id, order_date AS return_date, returned::BIGINT AS returned_units,
       refund, if(bought > 0, 0, order_date - last_purchase)::INT AS days_since_purchase,
       greatest(returned - held - bought, 0)::BIGINT AS uncovered_units
FROM mornings JOIN days USING (customer_id, product_id, step) WHERE returned > 0
"""
