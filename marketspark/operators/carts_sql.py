"""Reference SQL (DuckDB dialect) for carts, wishlists and checkout checks."""

CART_LINES = """
SELECT c.id, c.uid, c.pid, c.seller_id, p.name,
       COALESCE((SELECT i.seller_price FROM inventory i WHERE i.seller_id = c.seller_id AND i.product_id = c.pid),
                p.price)::DECIMAL(12,2) AS price,
       c.quantity, c.saved, p.image_url
FROM cart_items c JOIN products p ON p.id = c.pid
"""

CART_TOTALS = f"""
WITH t AS (
  SELECT r.seq, r.uid, r.coupon,
         COALESCE((SELECT SUM(l.price * l.quantity) FROM ({CART_LINES}) l
                   WHERE l.uid = r.uid AND NOT l.saved), 0)::DECIMAL(38,2) AS subtotal
  FROM checkout_requests r)
SELECT seq, uid, subtotal,
       (CASE WHEN upper(trim(coupon)) = 'SAVE10' THEN round(subtotal * 0.10, 2) ELSE 0 END)::DECIMAL(38,2)
         AS discount,
       GREATEST(0, subtotal - CASE WHEN upper(trim(coupon)) = 'SAVE10' THEN round(subtotal * 0.10, 2) ELSE 0 END)
         ::DECIMAL(38,2) AS total
FROM t
"""

CANDIDATE_SELLERS = """
SELECT c.id AS line_id, i.seller_id, COALESCE(i.seller_price, p.price)::DECIMAL(12,2) AS price,
       (row_number() OVER (PARTITION BY c.id ORDER BY i.seller_id))::INTEGER AS rank
FROM cart_items c JOIN inventory i ON i.product_id = c.pid AND i.quantity >= c.quantity
LEFT JOIN products p ON p.id = c.pid
WHERE c.quantity > 0
"""

WISHLIST = """
SELECT w.id, w.uid, w.pid, w.time_added, p.name, p.price, p.image_url,
       (row_number() OVER (PARTITION BY w.uid ORDER BY w.time_added DESC, w.id))::INTEGER AS position
FROM wishes w JOIN products p ON p.id = w.pid
"""

CART_STOCK_SHORTFALL = """
SELECT c.id, c.uid, c.pid, c.seller_id, c.quantity,
       (SELECT i.quantity FROM inventory i WHERE i.seller_id = c.seller_id AND i.product_id = c.pid) AS own_stock,
       COALESCE((SELECT i.quantity FROM inventory i WHERE i.seller_id = c.seller_id AND i.product_id = c.pid)
                >= c.quantity, false) AS own_covers,
       EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = c.pid AND i.quantity >= c.quantity) AS any_covers,
       COALESCE((SELECT SUM(i.quantity) FROM inventory i WHERE i.product_id = c.pid), 0)::BIGINT AS total_stock
FROM cart_items c
"""

CHECKOUT_PRECHECK = f"""
WITH e AS (
  SELECT r.seq, r.uid,
         (SELECT COUNT(*) FROM ({CART_LINES}) l WHERE l.uid = r.uid) AS n,
         COALESCE((SELECT SUM(l.price * l.quantity) FROM ({CART_LINES}) l WHERE l.uid = r.uid), 0)
           ::DECIMAL(38,2) AS estimate,
         COALESCE((SELECT a.balance FROM accounts a WHERE a.id = r.uid), 0)::DECIMAL(12,2) AS balance
  FROM checkout_requests r)
SELECT seq, uid, estimate, balance,
       CASE WHEN n = 0 THEN 'empty_cart' WHEN balance < estimate THEN 'insufficient_balance' END AS reason
FROM e
"""

ABANDONED_CARTS = """
WITH active AS (
  SELECT c.*, COALESCE(i.seller_price, p.price) AS price
  FROM cart_items c JOIN products p ON p.id = c.pid
  LEFT JOIN inventory i ON i.product_id = c.pid AND i.seller_id = c.seller_id
  WHERE NOT c.saved),
marked AS (
  SELECT *, COALESCE(time_added < TIMESTAMP '2025-12-25 00:00:00', FALSE) AND NOT EXISTS (
    SELECT 1 FROM order_headers o WHERE o.user_id = active.uid AND o.order_date >= active.time_added) AS abandoned
  FROM active)
SELECT uid, ANY_VALUE(a.email) AS email, ANY_VALUE(a.firstname) AS firstname,
       COUNT(*) FILTER (WHERE abandoned)::BIGINT AS abandoned_lines,
       MIN(time_added) FILTER (WHERE abandoned) AS abandoned_since,
       SUM(m.price * quantity)::DECIMAL(38,2) AS cart_value
FROM marked m JOIN accounts a ON a.id = m.uid
GROUP BY uid HAVING COUNT(*) FILTER (WHERE abandoned) > 0
"""
