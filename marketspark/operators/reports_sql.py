"""Reference SQL (DuckDB dialect) for management reports and buyer segments."""

SALES_REPORT = """
SELECT month, category, seller_id, COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(DISTINCT user_id)::BIGINT AS buyers,
       SUM(quantity)::BIGINT AS units, SUM(price * quantity)::DECIMAL(38,2) AS revenue
FROM (SELECT date_trunc('month', o.order_date)::DATE AS month, COALESCE(c.name, 'Uncategorized') AS category,
             l.seller_id, l.order_id, o.user_id, l.quantity, l.price
      FROM (SELECT DISTINCT * FROM order_lines) l
      JOIN order_headers o ON o.id = l.order_id
      JOIN products p ON p.id = l.product_id
      LEFT JOIN categories c ON c.id = p.category_id)
GROUP BY CUBE (month, category, seller_id)
"""

BUYER_SEGMENTS = """
WITH buyers AS (
  SELECT user_id, MAX(order_date) AS last_order, COUNT(*)::BIGINT AS orders, SUM(total_amount)::DECIMAL(38,2) AS spent
  FROM order_headers GROUP BY user_id)
SELECT *,
       (1 + (5 * (rank() OVER (ORDER BY last_order) - 1)) // COUNT(*) OVER ())::INTEGER AS recency,
       (1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // COUNT(*) OVER ())::INTEGER AS frequency,
       (1 + (5 * (rank() OVER (ORDER BY spent) - 1)) // COUNT(*) OVER ())::INTEGER AS monetary
FROM buyers
"""
