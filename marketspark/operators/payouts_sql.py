"""Reference SQL (DuckDB dialect) for seller settlement."""

SELLER_PAYOUTS = """
WITH line AS (
  SELECT l.*, o.order_date, l.price * l.quantity AS value
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.id = l.order_id),
day AS (
  SELECT seller_id, order_date::DATE AS day FROM line WHERE order_date IS NOT NULL
  UNION
  SELECT seller_id, fulfilled_date::DATE FROM line
  WHERE fulfillment_status = 'fulfilled' AND fulfilled_date IS NOT NULL),
credit AS (SELECT seller_id, order_date::DATE AS day, SUM(value) AS v FROM line GROUP BY ALL),
done AS (
  SELECT seller_id, fulfilled_date::DATE AS day, SUM(value) AS v FROM line
  WHERE fulfillment_status = 'fulfilled' GROUP BY ALL)
SELECT d.seller_id, d.day, COALESCE(c.v, 0)::DECIMAL(38,2) AS credited, COALESCE(f.v, 0)::DECIMAL(38,2) AS fulfilled,
       SUM(COALESCE(c.v, 0) - COALESCE(f.v, 0)) OVER (PARTITION BY d.seller_id ORDER BY d.day)::DECIMAL(38,2)
         AS outstanding
FROM day d LEFT JOIN credit c USING (seller_id, day) LEFT JOIN done f USING (seller_id, day)
"""
