"""Reference DuckDB SQL that the data quality jobs are tested against."""

from tallystar.functions.sql import (
    IS_ACTIVE,
    PRICED_SALES_SQL,
    ascii_lower,
    ascii_upper,
    finite_or_null,
    total_cents,
    total_money,
    parse_iso_date,
)
from tallystar.plans.sql import (
    ACTIVE_PRODUCT_ROWS,
    FACT_ORDERS_SQL,
    SUMMARY_BY_PRODUCT_SQL,
    SUMMARY_BY_REGION_SQL,
    SUMMARY_BY_REP_SQL,
)
from tallystar.sources.schemas import SOURCE_SCHEMAS

SALES_VALIDATION_SQL = f"""
WITH s AS (
    SELECT * REPLACE ({finite_or_null("unit_price")} AS unit_price, {finite_or_null("discount")} AS discount),
           EXISTS (FROM raw_customers c WHERE c.customer_id = r.customer_id) AS has_customer,
           EXISTS (FROM raw_products p WHERE p.product_id = r.product_id) AS has_product,
           EXISTS (FROM {ACTIVE_PRODUCT_ROWS} p WHERE p.product_id = r.product_id) AS on_sale
    FROM raw_sales r
)
SELECT * EXCLUDE (has_customer, has_product, on_sale), concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN {parse_iso_date("order_date")} IS NULL THEN 'bad_date' END,
    CASE WHEN quantity IS NULL OR quantity = 0 THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price' END,
    CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'bad_discount' END,
    CASE WHEN NOT has_customer THEN 'unknown_customer' END,
    CASE WHEN NOT has_product THEN 'unknown_product' END,
    CASE WHEN has_product AND NOT on_sale THEN 'inactive_product' END) AS reasons
FROM s WHERE reasons <> ''
"""

SALES_DEDUPE_SQL = f"""
WITH s AS (SELECT * EXCLUDE (revenue) FROM ({PRICED_SALES_SQL}))
SELECT * EXCLUDE (n), (sum(n) OVER line)::BIGINT AS copies, count(*) OVER line AS versions
FROM (SELECT *, count(*) AS n FROM s
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
WINDOW line AS (PARTITION BY order_id, product_id)
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY order_date DESC,
    quantity DESC, unit_price DESC, discount DESC, customer_id DESC, region DESC,
    sales_rep DESC) = 1
UNION ALL SELECT *, 1, 1 FROM s WHERE order_id IS NULL OR product_id IS NULL
"""

PRICE_OUTLIERS_SQL = f"""
WITH s AS (
    SELECT *, year(order_date) AS order_year FROM ({PRICED_SALES_SQL})
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
), usual AS (
    SELECT product_id, order_year, count(*) AS group_rows,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM s GROUP BY 1, 2
)
SELECT order_id, product_id, order_date, sales_rep, unit_price, median_price, group_rows,
       CASE WHEN unit_price > 3 * median_price THEN 'high'
            WHEN 3 * unit_price < median_price THEN 'low' END AS direction
FROM s JOIN usual USING (product_id, order_year)
WHERE group_rows >= 5 AND median_price > 0 AND direction IS NOT NULL
"""


def _key_audit_sql(dimension: str, join_filter: str) -> str:
    key = f"{dimension}_id"
    table = f"raw_{dimension}s"
    return f"""
    SELECT '{dimension}' AS dimension, key_value,
           CASE WHEN key_value IS NULL THEN 'null_key' WHEN matching_rows > 1 THEN 'duplicate'
                WHEN listed THEN 'inactive' ELSE 'unknown' END AS problem,
           matching_rows, NOT listed AND listed_when_tidied AS fixable, sales_rows, revenue
    FROM (
        SELECT *,
            (SELECT count(*) FROM {table} WHERE {key} = key_value AND {join_filter}) AS matching_rows,
            EXISTS (FROM {table} WHERE {key} = key_value) AS listed,
            EXISTS (FROM {table} WHERE {key} = {ascii_upper("trim(key_value, ' ')")})
                AS listed_when_tidied
        FROM (SELECT {key} AS key_value, count(*) AS sales_rows,
                     {total_money("revenue")} AS revenue
              FROM ({PRICED_SALES_SQL}) GROUP BY 1)
    ) WHERE matching_rows <> 1"""


JOIN_KEY_AUDIT_SQL = f"{_key_audit_sql('customer', 'true')} UNION ALL {_key_audit_sql('product', IS_ACTIVE)}"


def _reconciliation_sql(summary_name: str, summary_sql: str, *keys: str) -> str:
    select_totals = f"SELECT count(*) AS n, {total_cents('revenue')} AS cents"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"""
    SELECT '{summary_name}' AS summary_name, s.n AS source_rows, s.cents / 100 AS source_revenue,
           f.n - s.n AS added_rows, (f.cents - s.cents) / 100 AS added_revenue,
           d.n AS dropped_rows, d.cents / 100 AS dropped_revenue,
           (SELECT {total_money("total_revenue")} FROM ({summary_sql})) AS summary_revenue
    FROM ({select_totals} FROM ({PRICED_SALES_SQL})) s
    POSITIONAL JOIN ({select_totals} FROM ({FACT_ORDERS_SQL})) f
    POSITIONAL JOIN ({select_totals} FROM ({FACT_ORDERS_SQL}) WHERE {has_null_key}) d"""


SUMMARY_RECONCILIATION_SQL = " UNION ALL ".join(
    [
        _reconciliation_sql(
            "summary_by_region", SUMMARY_BY_REGION_SQL, "region", "order_date"
        ),
        _reconciliation_sql(
            "summary_by_rep", SUMMARY_BY_REP_SQL, "sales_rep", "region"
        ),
        _reconciliation_sql(
            "summary_by_product", SUMMARY_BY_PRODUCT_SQL, "product_name", "category"
        ),
    ]
)


def _column_profile_sql(table: str, column: str, dtype: str) -> str:
    if dtype == "string":
        type_stats = """count(*) FILTER (prefix(v, ' ') OR suffix(v, ' ')) AS padded_count,
            max(length(v)) AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value"""
    else:
        type_stats = "NULL, NULL, min(v)::DOUBLE, max(v)::DOUBLE"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           coalesce(max(alike), 0) AS top_count, {type_stats}
    FROM (SELECT v, count(v) OVER (PARTITION BY v) AS alike
          FROM (SELECT {finite_or_null(column) if dtype == "double" else column} AS v FROM {table}))"""


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(f"raw_{table}", field.name, field.dataType.simpleString())
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema
)

PARSE_DATES_BY_FORMAT_SQL = rf"""
WITH texts AS (
    SELECT 'order_date' AS column_name, order_date AS t FROM raw_sales
    UNION ALL SELECT 'join_date', join_date FROM raw_customers
    UNION ALL SELECT 'launch_date', launch_date FROM raw_products
), shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '../../....')
            THEN ['MM/dd/yyyy', concat_ws('-', t[7:], t[1:2], t[4:5]), '00:00:00']
        WHEN regexp_full_match(t, '..\...\.....')
            THEN ['dd.MM.yyyy', concat_ws('-', t[7:], t[4:5], t[1:2]), '00:00:00']
        WHEN regexp_full_match(t, '.{{10}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN ['yyyy-MM-dd HH:mm:ss', t[1:10], t[12:]]
        ELSE ['yyyy-MM-dd', t, '00:00:00'] END AS shape
    FROM texts
), parsed AS (
    SELECT *, {parse_iso_date("shape[2]")} + shape[3]::TIME AS moment FROM shaped
)
SELECT column_name,
       CASE WHEN t IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
            ELSE shape[1] END AS outcome,
       count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest
FROM parsed GROUP BY 1, 2
"""

_NORMALISED_NAME = ascii_lower(
    r"regexp_replace(customer_name, '[\x00-/:-@\[-`{-\x7f]', '', 'g')"
)

CUSTOMER_DUPLICATE_PAIRS_SQL = f"""
WITH named AS (
    SELECT DISTINCT customer_id, city, country, {_NORMALISED_NAME} AS plain FROM raw_customers
    WHERE length(plain) >= 5
), shortened AS (
    SELECT *, left(plain, i) || substr(plain, i + 2) AS rest
    FROM (SELECT *, unnest(range(length(plain))) AS i FROM named)
), matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other, (a.plain <> b.plain)::INT AS distance
    FROM shortened a JOIN shortened b USING (city, country, i, rest)
    UNION ALL
    SELECT a.customer_id, b.customer_id, 1 FROM shortened a
    JOIN named b ON a.city = b.city AND a.country = b.country AND a.rest = b.plain
)
SELECT least(one, other) AS customer_id_a, greatest(one, other) AS customer_id_b,
       min(distance) AS distance
FROM matches WHERE one <> other GROUP BY 1, 2
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, {ascii_lower("trim(email, ' ')")} AS contact FROM raw_customers
    WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM raw_customers
    WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (contact) WHERE a.customer_id <> b.customer_id
), reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reach JOIN links ON member = one
), spent AS (
    SELECT customer_id AS member, {total_cents("revenue")} AS cents
    FROM ({PRICED_SALES_SQL}) GROUP BY 1
)
SELECT customer_id, min(member) AS master_id, count(*) AS member_count,
       coalesce(sum(cents), 0) / 100 AS firm_revenue
FROM reach LEFT JOIN spent USING (member) GROUP BY 1
"""

SUMMARY_LABEL_VARIANTS_SQL = f"""
SELECT column_name, label,
       first(label) OVER (PARTITION BY column_name, lower(trim(label, ' '))
                          ORDER BY count(*) DESC, label) AS usual_label,
       count(*) AS sales_rows, {total_money("revenue")} AS revenue
FROM (SELECT unnest(['region', 'sales_rep']) AS column_name, unnest([region, sales_rep]) AS label,
             revenue FROM ({PRICED_SALES_SQL}))
WHERE label IS NOT NULL GROUP BY 1, 2 QUALIFY label <> usual_label
"""

FEED_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, changed_at::DATE AS change_day, count(DISTINCT change_id) AS changes,
           count(*) - changes AS repeated_deliveries,
           count(DISTINCT change_id) FILTER (received_at < changed_at::DATE + 1) AS in_same_day,
           count(DISTINCT change_id) FILTER (received_at < changed_at::DATE + 2) AS in_by_next_day,
           count(DISTINCT change_id) FILTER (received_at < changed_at::DATE + 8) AS in_within_week,
           floor(max(epoch(received_at - changed_at)))::BIGINT AS longest_delay_seconds,
           max(received_at)::DATE AS complete_on
    FROM {feed} GROUP BY 2""" for feed in ("sales_feed", "customer_feed"))
