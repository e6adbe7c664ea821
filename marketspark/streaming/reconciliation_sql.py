"""Reference SQL (DuckDB dialect) for the reconciliation of orders with their lines."""

ORDER_RECONCILIATION = """
WITH sums AS (
  SELECT order_id, COUNT(*)::BIGINT AS lines, SUM(price * quantity)::DECIMAL(38,2) AS line_value
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
orders AS (
  SELECT COALESCE(o.id, s.order_id) AS order_id, COALESCE(s.lines, 0) AS lines,
         COALESCE(s.line_value, 0)::DECIMAL(38,2) AS line_value, o.total_amount, o.id IS NOT NULL AS header
  FROM order_headers o FULL JOIN sums s ON s.order_id = o.id)
SELECT order_id, lines, line_value, total_amount,
       CASE WHEN NOT header THEN 'no_header' WHEN lines = 0 THEN 'no_lines'
            WHEN total_amount = line_value THEN 'equal'
            WHEN total_amount = line_value - round(line_value / 10::DECIMAL(4,0), 2)::DECIMAL(38,2) THEN 'coupon'
            ELSE 'differs' END AS result
FROM orders
"""
