"""DuckDB reference queries used to test the delivery jobs."""

from tallystar.functions.sql import IS_ACTIVE, LINE_REVENUE, total_cents, parse_iso_date
from tallystar.plans.sql import REVENUE_AND_PROFIT, by_region_sql, fact_sql, joined_sql
from tallystar.sources.schemas import SOURCE_SCHEMAS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NULL_VALUES_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN')"
_NUMERIC_PATTERNS = {"bigint": "-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(\.[0-9]+)?"}

# Defines the CTEs ``headers`` (one row per file) and ``records`` (null ``fields`` if malformed).
CSV_RECORDS_CTES = rf"""
files AS (
    SELECT file_path, modified_at, split_part(file_path, '/', 1) AS folder,
           regexp_replace(split_part(file_path, '/', 2), '\.csv$', '') AS table_name,
           regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM landing_files
    WHERE len(string_split(file_path, '/')) = 2 AND suffix(file_path, '.csv')
), split_lines AS (
    SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM files)
    WHERE line <> ''
), headers AS (
    SELECT files.* EXCLUDE (lines), coalesce(fields, []) AS header
    FROM files LEFT JOIN (SELECT * FROM split_lines WHERE is_header) USING (file_path)
), records AS (
    SELECT headers.*, line_no, CASE WHEN len(fields) <= len(header) THEN fields END AS fields
    FROM split_lines JOIN headers USING (file_path) WHERE NOT is_header
)"""


def _value(name_expr: str) -> str:
    field_expr = f"fields[list_position(header, {name_expr})]"
    return f"(CASE WHEN {field_expr} NOT IN {_NULL_VALUES_SQL} THEN {field_expr} END)"


def typed_records_sql(table: str) -> str:
    """Build a query for a source table's records with validation status and typed columns."""
    column_types = {
        field.name: field.dataType.simpleString() for field in SOURCE_SCHEMAS[table]
    }
    has_bad_number = " OR ".join(
        f"NOT regexp_full_match({_value(repr(name))}, '{_NUMERIC_PATTERNS[dtype]}')"
        for name, dtype in column_types.items()
        if dtype in _NUMERIC_PATTERNS
    )
    typed_columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN try_cast({_value(repr(name))} AS {dtype}) END AS {name}"
        for name, dtype in column_types.items()
    )
    return f"""
    SELECT file_path, folder, header, line_no, status, {typed_columns}
    FROM (SELECT *, CASE WHEN fields IS NULL THEN 'malformed'
                         WHEN {has_bad_number} THEN 'bad_number' ELSE 'ok' END AS status
          FROM records WHERE table_name = '{table}')"""


CSV_FOLDER_CATALOG_SQL = f"""
WITH {CSV_RECORDS_CTES}
SELECT h.folder, h.table_name, coalesce(array_to_string(h.header, ','), '') AS column_names,
       len(h.header)::INT AS column_count, count(fields) AS row_count,
       count(line_no) - count(fields) AS malformed_count
FROM headers h LEFT JOIN records USING (file_path) GROUP BY ALL
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {CSV_RECORDS_CTES}, cells AS (
    SELECT file_path, c.table_name, column_name, fields, {_value("column_name")} AS cell
    FROM (SELECT DISTINCT file_path, table_name, unnest(header) AS column_name FROM headers) c
    LEFT JOIN records USING (file_path)
), per_file AS (
    SELECT file_path, table_name, column_name, count(cell) AS cells,
           count(fields) - count(cell) AS gaps,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '{_NUMERIC_PATTERNS["bigint"]}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{_NUMERIC_PATTERNS["double"]}')) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY 1, 2, 3
)
SELECT table_name, column_name, inferred_type, count(*) AS file_count,
       sum(cells)::BIGINT AS value_count, sum(gaps)::BIGINT AS null_count
FROM per_file GROUP BY ALL
"""

_INPUT_CHECK_SQL = """
SELECT folder, table_name,
       CASE WHEN header IS NULL THEN 'missing_file' WHEN len(header) = 0 THEN 'no_header'
            WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS absent_columns
FROM (
    SELECT *, [name FOR name IN needed IF NOT list_contains(header, name)] AS absent
    FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS folder,
                 unnest(['sales', 'customers', 'products']) AS table_name
          FROM landing_files WHERE contains(file_path, '/'))
    JOIN (VALUES ('sales', ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity',
                            'unit_price', 'discount', 'region', 'sales_rep']),
                 ('customers', ['customer_id', 'join_date']),
                 ('products', ['product_id', 'product_name', 'category', 'cost_price',
                               'list_price'])) needs(table_name, needed) USING (table_name)
    LEFT JOIN headers USING (folder, table_name)
)"""

DELIVERY_INPUT_CHECK_SQL = f"WITH {CSV_RECORDS_CTES} {_INPUT_CHECK_SQL}"

CSV_SALES_INGEST_SQL = f"""
WITH {CSV_RECORDS_CTES} SELECT * EXCLUDE (folder, header) FROM ({typed_records_sql("sales")})
"""


def _valid_records_sql(table: str, condition: str = "true") -> str:
    return f"""(
    SELECT * EXCLUDE (file_path, header, line_no, status) FROM ({typed_records_sql(table)})
    WHERE status = 'ok' AND folder IN (SELECT folder FROM complete) AND ({condition}))"""


_FOLDER_FACTS_SQL = fact_sql(
    joined_sql(
        _valid_records_sql("sales"),
        _valid_records_sql("customers"),
        _valid_records_sql(
            "products", f"{IS_ACTIVE} OR NOT list_contains(header, 'is_active')"
        ),
        within=("folder",),
    )
)

_COMPLETE_FOLDERS_CTES = f"""{CSV_RECORDS_CTES}, complete AS (
    SELECT folder FROM ({_INPUT_CHECK_SQL}) GROUP BY folder HAVING bool_and(status = 'ok')
)"""

DELIVERY_FOLDER_REFRESH_SQL = f"""
WITH {_COMPLETE_FOLDERS_CTES} {by_region_sql(_FOLDER_FACTS_SQL, within=("folder",))}
"""


def _delivered_records_sql(table: str) -> str:
    return f"""(
    SELECT * FROM ({typed_records_sql(table)}) JOIN landing_files USING (file_path)
    WHERE status = 'ok' AND folder IN (SELECT folder FROM complete))"""


def _append_missing_records_sql(table: str, key: str, delivered_sql: str) -> str:
    return f"""(
    FROM raw_{table} UNION ALL
    SELECT {", ".join(SOURCE_SCHEMAS[table].names)}
    FROM {delivered_sql} ANTI JOIN raw_{table} USING ({key}) WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1)"""


_FLAGGED_PRODUCTS_SQL = f"""(
SELECT * REPLACE (if(list_contains(header, 'is_active'), is_active, 'TRUE') AS is_active)
FROM {_delivered_records_sql("products")})"""

_COMPANY_FACT_SQL = fact_sql(
    joined_sql(
        f"(FROM raw_sales UNION ALL BY NAME FROM {_valid_records_sql('sales')})",
        _append_missing_records_sql(
            "customers", "customer_id", _delivered_records_sql("customers")
        ),
        f"(FROM {_append_missing_records_sql('products', 'product_id', _FLAGGED_PRODUCTS_SQL)} WHERE {IS_ACTIVE})",
    )
)

CONSOLIDATED_REFRESH_SQL = f"""
WITH {_COMPLETE_FOLDERS_CTES}
SELECT folder, segment, category, count(*) AS row_count, {REVENUE_AND_PROFIT}
FROM ({_COMPANY_FACT_SQL}) GROUP BY 1, 2, 3
"""

BRANCH_TARGET_GAP_SQL = f"""
WITH {CSV_RECORDS_CTES}, texts AS (
    SELECT folder, line_no, {_value("'region'")} AS r, {_value("'target'")} AS t,
           {_value("'approved'")} AS a,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN NOT regexp_full_match(t, '{_NUMERIC_PATTERNS["bigint"]}')
                     OR lower(a) NOT IN ('true', 'false') THEN 'bad_value' ELSE 'ok' END AS status
    FROM records WHERE table_name = 'targets.2026'
), targets AS (
    SELECT folder, line_no, status, if(status = 'ok', r, NULL) AS region,
           if(status = 'ok', t, NULL)::BIGINT AS target,
           if(status = 'ok', a, NULL)::BOOL AS approved
    FROM texts
), bases AS (
    SELECT folder, region, {total_cents(LINE_REVENUE)} AS cents FROM ({typed_records_sql("sales")})
    WHERE year({parse_iso_date("order_date")}) = 2025 GROUP BY 1, 2
)
SELECT targets.*, if(status = 'ok', coalesce(cents, 0) / 100, NULL) AS base_revenue,
       (target::HUGEINT * 100 - coalesce(cents, 0)) / 100 AS gap
FROM targets LEFT JOIN bases USING (folder, region)
"""
