"""The star schema stated in DuckDB SQL, which the jobs are tested against."""

from tallystar.functions.sql import (
    IS_ACTIVE,
    PRICED_SALES_SQL,
    finite_or_null,
    divide_half_even,
    round_to_cents,
    total_count,
    total_money,
    parse_iso_date,
)

ACTIVE_PRODUCT_ROWS = f"(SELECT * FROM raw_products WHERE {IS_ACTIVE})"


def clean_sales_sql(sales: str = "raw_sales") -> str:
    return f"""
    SELECT * REPLACE ({parse_iso_date("order_date")}::TIMESTAMP AS order_date,
                      {finite_or_null("unit_price")} AS unit_price, {finite_or_null("discount")} AS discount)
    FROM {sales}"""


def clean_customers_sql(customers: str = "raw_customers") -> str:
    return f"SELECT * REPLACE ({parse_iso_date('join_date')}::TIMESTAMP AS join_date) FROM {customers}"


def clean_products_sql(products: str = ACTIVE_PRODUCT_ROWS) -> str:
    return f"""
    SELECT * REPLACE ({parse_iso_date("launch_date")}::TIMESTAMP AS launch_date,
                      {finite_or_null("cost_price")} AS cost_price, {finite_or_null("list_price")} AS list_price)
    FROM {products}"""


def joined_sql(
    sales: str = "raw_sales",
    customers: str = "raw_customers",
    products: str = ACTIVE_PRODUCT_ROWS,
    equals: str = "=",
    within: tuple[str, ...] = (),
) -> str:
    """Sales joined to both dimensions; ``equals`` is the operator that compares keys."""

    def others(key: str) -> str:
        return f"* EXCLUDE ({', '.join((*within, key))})"

    def matches(side: str, key: str) -> str:
        return " AND ".join(
            f"s.{name} {equals} {side}.{name}" for name in (*within, key)
        )

    return f"""
    SELECT s.*, c.{others("customer_id")}, p.{others("product_id")}
    FROM ({clean_sales_sql(sales)}) s
    LEFT JOIN ({clean_customers_sql(customers)}) c ON {matches("c", "customer_id")}
    LEFT JOIN ({clean_products_sql(products)}) p ON {matches("p", "product_id")}"""


_REVENUE = "(quantity * unit_price * (1 - discount))"
_COST = "(quantity * cost_price)"
_PROFIT = f"({_REVENUE} - {_COST})"
_MARGIN = round_to_cents(f"{_PROFIT} / nullif({_REVENUE}, 0) * 100")


def fact_sql(joined: str, threshold: float = 0.25) -> str:
    return f"""
    SELECT *, {round_to_cents(_REVENUE)} AS revenue, {round_to_cents(_COST)} AS cost,
           {round_to_cents(_PROFIT)} AS gross_profit, {_MARGIN} AS profit_margin_pct,
           coalesce(discount > {threshold}::DOUBLE, false) AS high_discount,
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           monthname(order_date) AS order_month_name, quarter(order_date)::INT AS order_quarter
    FROM ({joined})"""


def dim_customers_sql(
    customers: str = "raw_customers", as_of: str = "2026-01-01"
) -> str:
    return f"""
    SELECT *, date_diff('day', join_date, TIMESTAMP '{as_of}') AS customer_tenure_days
    FROM ({clean_customers_sql(customers)})"""


def dim_products_sql(products: str = ACTIVE_PRODUCT_ROWS) -> str:
    return f"""
    SELECT *, {round_to_cents("(list_price - cost_price) / nullif(list_price, 0) * 100")} AS margin_pct
    FROM ({clean_products_sql(products)})"""


REVENUE_AND_PROFIT = f"{total_money('revenue')} AS total_revenue, {total_money('gross_profit')} AS total_profit"


def by_region_sql(fact: str, within: tuple[str, ...] = ()) -> str:
    keys = ", ".join((*within, "region", "order_year", "order_quarter"))
    mean = divide_half_even(
        "sum(round(discount * 1000000)::HUGEINT)", "count(discount) * 10000"
    )
    return f"""
    SELECT {keys}, count(order_id) AS total_orders, {REVENUE_AND_PROFIT},
           {mean}::DOUBLE / 100 AS avg_discount
    FROM ({fact}) WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY {keys}"""


def by_product_sql(fact: str) -> str:
    mean = divide_half_even(
        "sum(round(profit_margin_pct * 100)::HUGEINT)", "count(profit_margin_pct)"
    )
    return f"""
    SELECT product_name, category, {total_count("quantity")} AS units_sold, {REVENUE_AND_PROFIT},
           {mean}::DOUBLE / 100 AS avg_margin
    FROM ({fact}) WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2"""


def by_rep_sql(fact: str) -> str:
    return f"""
    SELECT sales_rep, region, count(order_id) AS total_orders, {REVENUE_AND_PROFIT}
    FROM ({fact}) WHERE sales_rep IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2"""


FACT_ORDERS_SQL = fact_sql(joined_sql())
FACT_ORDERS_WITH_OPTIONS_SQL = fact_sql(
    joined_sql(products="raw_products", equals="IS NOT DISTINCT FROM"), threshold=0.15
)
DIM_CUSTOMERS_SQL = dim_customers_sql()
DIM_PRODUCTS_SQL = dim_products_sql()
SUMMARY_BY_REGION_SQL = by_region_sql(FACT_ORDERS_SQL)
SUMMARY_BY_PRODUCT_SQL = by_product_sql(FACT_ORDERS_SQL)
SUMMARY_BY_REP_SQL = by_rep_sql(FACT_ORDERS_SQL)

TABLE_AUDIT_SQL = f"""
SELECT 'sales' AS table_name, 'input' AS stage, count(*) AS row_count, 9 AS column_count,
       0::BIGINT AS dropped_rows FROM raw_sales
UNION ALL SELECT 'customers', 'input', count(*), 10, 0 FROM raw_customers
UNION ALL SELECT 'products', 'input', count(*), 10, count(*) FILTER (NOT {IS_ACTIVE})
          FROM raw_products
UNION ALL SELECT 'fact_orders', 'output', count(*), 36, 0 FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'dim_customers', 'output', count(*), 11, 0 FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'dim_products', 'output', count(*), 11, 0 FROM ({DIM_PRODUCTS_SQL})
UNION ALL SELECT 'summary_by_region', 'output', count(*), 7, 0 FROM ({SUMMARY_BY_REGION_SQL})
UNION ALL SELECT 'summary_by_product', 'output', count(*), 6, 0 FROM ({SUMMARY_BY_PRODUCT_SQL})
UNION ALL SELECT 'summary_by_rep', 'output', count(*), 5, 0 FROM ({SUMMARY_BY_REP_SQL})
"""

STAR_SURROGATE_KEYS_SQL = f"""
WITH c AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS number
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS number
    FROM {ACTIVE_PRODUCT_ROWS} WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT order_id, coalesce(c.number, 0) AS customer_key, coalesce(p.number, 0) AS product_key,
       coalesce(replace(order_date::VARCHAR, '-', '')::INT, 0) AS date_key,
       region, sales_rep, quantity, revenue
FROM ({PRICED_SALES_SQL}) LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id)
"""

SALES_WITH_DATES_SQL = clean_sales_sql()
ACTIVE_PRODUCTS_SQL = clean_products_sql()
SALES_WITH_CUSTOMERS_SQL = f"""
SELECT * FROM ({clean_sales_sql()}) LEFT JOIN ({clean_customers_sql()}) USING (customer_id)
"""
SALES_WITH_PRODUCTS_SQL = joined_sql()


def _select_with_line_key_sql(columns: str, lines: str = SALES_WITH_DATES_SQL) -> str:
    return f"SELECT order_id, product_id, {columns} FROM ({lines})"


_AMOUNTS = f"{_REVENUE} AS revenue, {_COST} AS cost, {_PROFIT} AS gross_profit"

LINE_REVENUES_SQL = _select_with_line_key_sql(
    f"quantity, unit_price, discount, {_REVENUE} AS revenue"
)
LINE_COSTS_SQL = _select_with_line_key_sql(
    f"quantity, cost_price, {_COST} AS cost", joined_sql()
)
LINE_PROFITS_SQL = _select_with_line_key_sql(_AMOUNTS, joined_sql())
LINE_MARGINS_SQL = _select_with_line_key_sql(
    f"{_AMOUNTS}, {_MARGIN} AS profit_margin_pct", joined_sql()
)
ROUNDED_AMOUNTS_SQL = _select_with_line_key_sql(
    "revenue, cost, gross_profit", FACT_ORDERS_SQL
)
DISCOUNT_FLAGS_SQL = _select_with_line_key_sql(
    "discount, coalesce(discount > 0.25, false) AS high_discount"
)
ORDER_YEARS_SQL = _select_with_line_key_sql(
    "order_date, year(order_date)::INT AS order_year"
)
ORDER_MONTHS_SQL = _select_with_line_key_sql(
    "order_date, month(order_date)::INT AS order_month"
)
ORDER_MONTH_NAMES_SQL = _select_with_line_key_sql(
    "order_date, monthname(order_date) AS order_month_name"
)
ORDER_QUARTERS_SQL = _select_with_line_key_sql(
    "order_date, quarter(order_date)::INT AS order_quarter"
)
