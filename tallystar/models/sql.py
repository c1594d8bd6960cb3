"""DuckDB reference SQL for testing the only model with a closed-form solution."""

from tallystar.plans.sql import FACT_ORDERS_SQL

DISCOUNT_RESPONSE_SQL = f"""
SELECT category, segment, count(*) AS line_count, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS slope, regr_r2(y, x) AS r_squared,
       sqrt(regr_syy(y, x) * greatest(1 - r_squared, 0) / (line_count - 2) / regr_sxx(y, x))
           AS slope_error
FROM (SELECT *, discount AS x, ln(quantity) AS y FROM ({FACT_ORDERS_SQL})
      WHERE category IS NOT NULL AND segment IS NOT NULL AND quantity > 0
          AND discount >= 0 AND discount < 1)
GROUP BY 1, 2 HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT quantity) > 1
"""
