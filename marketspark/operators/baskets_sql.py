"""Reference SQL (DuckDB dialect) for products bought together."""

FREQUENTLY_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT id FROM products)),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, COUNT(*)::BIGINT AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS rank FROM pairs)
SELECT product_id, rank::INTEGER AS rank, other_id, p.name AS other_name, orders
FROM ranked JOIN products p ON p.id = other_id WHERE rank <= 5
"""

RECOMMENDED_PRODUCTS = f"""
WITH together AS ({FREQUENTLY_BOUGHT_TOGETHER}),
bought AS (SELECT DISTINCT o.user_id, l.product_id FROM order_lines l JOIN order_headers o ON o.id = l.order_id),
scored AS (
  SELECT b.user_id, t.other_id AS product_id, SUM(t.orders)::BIGINT AS score,
         (list(t.product_id ORDER BY t.orders DESC, t.product_id))[1] AS because_id
  FROM bought b JOIN together t USING (product_id)
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = b.user_id AND x.product_id = t.other_id)
  GROUP BY ALL),
ranked AS (
  SELECT s.*, p.name, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM scored s JOIN products p ON p.id = s.product_id WHERE p.available)
SELECT user_id, rank::INTEGER AS rank, product_id, name, score, because_id FROM ranked WHERE rank <= 10
"""
