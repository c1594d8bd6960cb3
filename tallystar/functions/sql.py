"""DuckDB equivalents of the shared expressions, used in the reference queries for tests."""


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def round_to_cents(amount: str) -> str:
    """Build SQL that rounds a double to cents, half to even. Non-finite values become null."""
    scaled = f"(({amount}) * 100)"
    return (
        f"(CASE WHEN NOT isfinite({scaled}) THEN NULL"
        f" WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2)"
        f" ELSE round({scaled}) END / 100)"
    )


def total_cents(amount: str) -> str:
    """Build SQL that sums rounded amounts exactly and returns integer cents."""
    return f"coalesce(sum(round(({amount}) * 100)::HUGEINT), 0)"


def total_money(amount: str) -> str:
    """Build SQL that sums rounded amounts exactly and returns a double."""
    return f"({total_cents(amount)}::DOUBLE / 100)"


def total_count(value: str) -> str:
    """Build SQL that sums integers, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)::BIGINT"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Build SQL for integer division with half-even rounding."""
    abs_dividend = f"abs({dividend})"
    safe_divisor = f"nullif({divisor}, 0)"
    return (
        f"(sign({dividend}) * ((2 * {abs_dividend} + {safe_divisor}) // (2 * {safe_divisor})"
        f" - ((2 * {abs_dividend}) % (4 * {safe_divisor}) = {safe_divisor})::INT))"
    )


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {text} >= '0001' THEN try_cast({text} AS DATE) END)"
    )


def ascii_upper(text: str) -> str:
    """Build SQL that converts ASCII letters to uppercase."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def ascii_lower(text: str) -> str:
    """Build SQL that converts ASCII letters to lowercase."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


IS_ACTIVE = "coalesce(upper(is_active) = 'TRUE', false)"
LINE_REVENUE = round_to_cents("quantity * unit_price * (1 - discount)")
PERIOD = "coalesce(left(order_date::VARCHAR, 7), 'undated')"

PRICED_SALES_SQL = f"""
SELECT order_id, customer_id, product_id, {parse_iso_date("order_date")} AS order_date, quantity,
       {finite_or_null("unit_price")} AS unit_price, {finite_or_null("discount")} AS discount, region, sales_rep,
       {LINE_REVENUE} AS revenue
FROM raw_sales
"""
