"""DuckDB reference queries that the history jobs are tested against."""

from tallystar.functions.sql import (
    IS_ACTIVE,
    LINE_REVENUE,
    PRICED_SALES_SQL,
    finite_or_null,
    round_to_cents,
    total_cents,
)
from tallystar.sources.schemas import PRODUCTS

BOOKINGS_SQL = f"""
SELECT DISTINCT *, {LINE_REVENUE} AS revenue FROM sales_feed WHERE change_type = 'insert'
"""

DIM_CUSTOMERS_HISTORY_SQL = """
WITH steps AS (
    (SELECT customer_id, NULL::TIMESTAMP AS since, true AS alive, segment, country, credit_limit
     FROM raw_customers WHERE customer_id IS NOT NULL
     QUALIFY row_number() OVER (
         PARTITION BY customer_id ORDER BY segment DESC, country DESC, credit_limit DESC) = 1)
    UNION ALL
    (SELECT customer_id, changed_at, change_type <> 'delete', segment, country, credit_limit
     FROM customer_feed
     QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1)
), turns AS (
    SELECT * FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
    QUALIFY alive <> lag(alive, 1, false) OVER w OR (alive AND (
        segment IS DISTINCT FROM lag(segment) OVER w
        OR country IS DISTINCT FROM lag(country) OVER w
        OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w))
)
SELECT customer_id, (sum(alive::INT) OVER w)::INT AS version_no, segment, country, credit_limit,
       since AS valid_from, lead(since) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM turns WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST) QUALIFY alive
"""

SEGMENT_AT_ORDER_TIME_SQL = f"""
WITH versions AS ({DIM_CUSTOMERS_HISTORY_SQL})
SELECT change_id, order_id, b.customer_id, changed_at, revenue, v.version_no, v.segment, v.country,
       today.segment AS current_segment
FROM ({BOOKINGS_SQL}) b
LEFT JOIN versions v ON v.customer_id = b.customer_id
    AND coalesce(v.valid_from, '-infinity') <= changed_at
    AND coalesce(v.valid_to, 'infinity') > changed_at
LEFT JOIN (FROM versions WHERE is_current) today ON today.customer_id = b.customer_id
"""

_EXTRACT_DATES_SQL = """
SELECT extracted_on, lag(extracted_on) OVER w AS previous_on, lead(extracted_on) OVER w AS next_on
FROM (SELECT DISTINCT extracted_on FROM product_extracts) WINDOW w AS (ORDER BY extracted_on)"""

_ATTRIBUTES = PRODUCTS.names[1:]
_VALUE_SETS_SQL = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}" for name in _ATTRIBUTES
)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _ATTRIBUTES
)

PRODUCT_EXTRACT_DIFF_SQL = f"""
WITH days AS ({_EXTRACT_DATES_SQL}), value_sets AS (
    SELECT product_id, extracted_on, next_on, {_VALUE_SETS_SQL}
    FROM (SELECT * REPLACE ({finite_or_null("cost_price")} AS cost_price,
                            {finite_or_null("list_price")} AS list_price) FROM product_extracts)
    JOIN days USING (extracted_on) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
), compared AS (
    SELECT coalesce(b.extracted_on, a.next_on) AS extracted_on,
           coalesce(a.product_id, b.product_id) AS product_id,
           CASE WHEN a.product_id IS NULL THEN 'added' WHEN b.product_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END
               AS changed_columns
    FROM value_sets a
    FULL JOIN value_sets b ON a.product_id = b.product_id AND a.next_on = b.extracted_on
)
SELECT extracted_on, product_id, previous_on, change_kind, changed_columns
FROM compared JOIN days USING (extracted_on)
WHERE previous_on IS NOT NULL AND changed_columns IS DISTINCT FROM ''
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH states AS (
    SELECT product_id, extracted_on, next_on, max({finite_or_null("cost_price")}) AS cost,
           max({finite_or_null("list_price")}) AS price, bool_or({IS_ACTIVE}) AS active
    FROM product_extracts JOIN ({_EXTRACT_DATES_SQL}) USING (extracted_on)
    WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
), marked AS (
    SELECT *, lag(next_on) OVER w IS DISTINCT FROM extracted_on
           OR lag(cost) OVER w IS DISTINCT FROM cost OR lag(price) OVER w IS DISTINCT FROM price
           OR lag(active) OVER w IS DISTINCT FROM active AS starts
    FROM states WINDOW w AS (PARTITION BY product_id ORDER BY extracted_on)
)
SELECT product_id, min(extracted_on) AS valid_from,
       CASE WHEN count(next_on) = count(*) THEN max(next_on) END AS valid_to,
       cost AS cost_price, price AS list_price, active, count(*) AS extract_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY extracted_on) AS run
      FROM marked)
GROUP BY product_id, run, cost, price, active
"""

PROFIT_AT_HISTORICAL_COST_SQL = f"""
WITH costs AS (
    SELECT product_id, extracted_on, max(cost_price) AS unit_cost FROM product_extracts
    WHERE isfinite(cost_price) GROUP BY 1, 2
), costed AS (
    SELECT s.product_id, order_date, unit_cost, if(unit_cost IS NULL, 0, revenue) AS earned,
           {round_to_cents("quantity * unit_cost")} AS spent
    FROM (FROM ({PRICED_SALES_SQL})
          WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL) s
    ASOF LEFT JOIN costs c ON s.product_id = c.product_id AND order_date >= extracted_on
)
SELECT product_id, year(order_date)::INT AS order_year, count(*) AS line_count,
       count(*) - count(unit_cost) AS uncosted_lines,
       {total_cents("earned")} / 100 AS costed_revenue,
       {total_cents("spent")} / 100 AS historical_cost,
       ({total_cents("earned")} - {total_cents("spent")}) / 100 AS historical_profit
FROM costed GROUP BY 1, 2
"""
