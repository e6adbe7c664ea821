"""Reference SQL (DuckDB dialect) for restock alerts."""

LOW_STOCK_OFFERS = """
WITH sold AS (
  SELECT l.seller_id, l.product_id, SUM(l.quantity)::BIGINT AS sold_recent
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.id = l.order_id
  WHERE o.order_date >= TIMESTAMP '2025-12-02 00:00:00' AND o.order_date < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY l.seller_id, l.product_id)
SELECT i.seller_id, i.product_id, i.quantity, s.sold_recent,
       (i.quantity * 30.0 / s.sold_recent)::DOUBLE AS days_of_cover
FROM inventory i JOIN sold s ON s.seller_id = i.seller_id AND s.product_id = i.product_id
WHERE i.quantity < s.sold_recent
"""
