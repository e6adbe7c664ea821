"""Reference SQL (DuckDB dialect) for bulk changes whose rules read directly as SQL.

Requests are taken once per seq; "latest wins" is the highest seq.  Text is
trimmed of white space; integers must be plain digits; amounts may use an
exponent and are rounded half away from zero to cents.
"""

_REQ = "(SELECT DISTINCT * FROM change_requests)"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _int(col: str) -> str:
    s = _strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _money(col: str) -> str:
    s = _strip(col)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST({s} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END)")


BACKFILL_OFFERS = """
WITH needy AS (
  SELECT p.id FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = p.id AND i.quantity > 0))
SELECT seller_id, product_id, quantity, seller_price FROM inventory
WHERE NOT (seller_id = 0 AND product_id IN (SELECT id FROM needy))
UNION ALL
SELECT 0::BIGINT, id, 10, 9.99::DECIMAL(12,2) FROM needy
"""

APPLY_FULFILMENTS = f"""
WITH lines AS (SELECT DISTINCT * FROM order_lines),
ok AS (
  SELECT r.target_id, max_by(r.ts, r.seq) AS ts
  FROM {_REQ} r JOIN lines l ON l.id = r.target_id AND l.seller_id = r.actor_id
  WHERE r.op = 'fulfill' GROUP BY r.target_id)
SELECT l.id, l.order_id, l.product_id, l.seller_id, l.quantity, l.price,
       CASE WHEN ok.ts IS NOT NULL THEN 'fulfilled' ELSE l.fulfillment_status END AS fulfillment_status,
       COALESCE(ok.ts, l.fulfilled_date) AS fulfilled_date
FROM lines l LEFT JOIN ok ON ok.target_id = l.id
"""

APPLY_CART_UPDATES = f"""
WITH u AS (
  SELECT * FROM {_REQ}
  WHERE op = 'cart_update' AND mode IN ('quantity', 'saved')
    AND actor_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL),
q AS (
  SELECT actor_id, product_id, seller_id,
         max_by(COALESCE(GREATEST({_int('value')}, 1), 1), seq) AS quantity
  FROM u WHERE mode = 'quantity' GROUP BY 1, 2, 3),
s AS (
  SELECT actor_id, product_id, seller_id, max_by(COALESCE(value NOT IN ('false', ''), true), seq) AS saved
  FROM u WHERE mode = 'saved' GROUP BY 1, 2, 3)
SELECT c.id, c.uid, c.pid, c.seller_id, COALESCE(q.quantity, c.quantity)::INTEGER AS quantity,
       COALESCE(s.saved, c.saved) AS saved, c.time_added
FROM cart_items c
LEFT JOIN q ON q.actor_id = c.uid AND q.product_id = c.pid AND q.seller_id = c.seller_id
LEFT JOIN s ON s.actor_id = c.uid AND s.product_id = c.pid AND s.seller_id = c.seller_id
"""

APPLY_RESTOCKS = f"""
WITH r AS (
  SELECT seq, actor_id AS seller_id, product_id, {_int('value')} AS qty, amount, {_money('amount')} AS price
  FROM {_REQ} WHERE op = 'restock'),
ok AS (
  SELECT * FROM r
  WHERE qty > 0 AND (amount IS NULL OR price >= 0)
    AND product_id IN (SELECT id FROM products) AND seller_id IN (SELECT id FROM accounts)),
adds AS (
  SELECT seller_id, product_id, SUM(qty) AS added,
         max_by(price, CASE WHEN price IS NOT NULL THEN seq END) AS new_price
  FROM ok GROUP BY 1, 2)
SELECT COALESCE(i.seller_id, a.seller_id) AS seller_id, COALESCE(i.product_id, a.product_id) AS product_id,
       (COALESCE(i.quantity, 0) + COALESCE(a.added, 0))::INTEGER AS quantity,
       COALESCE(a.new_price, i.seller_price) AS seller_price
FROM inventory i FULL OUTER JOIN adds a ON a.seller_id = i.seller_id AND a.product_id = i.product_id
"""

APPLY_LISTING_UPDATES = f"""
WITH r AS (
  SELECT seq, actor_id AS seller_id, product_id, {_int('value')} AS qty, amount, {_money('amount')} AS price
  FROM {_REQ} WHERE op = 'listing_update'),
latest AS (
  SELECT seller_id, product_id, max_by(qty, seq) AS qty, max_by(price, seq) AS price
  FROM r WHERE qty >= 0 AND (amount IS NULL OR price >= 0) GROUP BY 1, 2)
SELECT i.seller_id, i.product_id,
       (CASE WHEN l.seller_id IS NULL THEN i.quantity ELSE l.qty END)::INTEGER AS quantity,
       CASE WHEN l.seller_id IS NULL THEN i.seller_price ELSE l.price END AS seller_price
FROM inventory i LEFT JOIN latest l ON l.seller_id = i.seller_id AND l.product_id = i.product_id
"""

APPLY_WISH_ADDS = f"""
WITH ok AS (
  SELECT * FROM {_REQ}
  WHERE op = 'wish_add' AND actor_id IN (SELECT id FROM accounts) AND product_id IN (SELECT id FROM products)),
pairs AS (
  SELECT actor_id AS uid, product_id AS pid, max_by(ts, seq) AS ts, MIN(seq) AS first_seq FROM ok GROUP BY 1, 2),
fresh AS (
  SELECT p.* FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM wishes w WHERE w.uid = p.uid AND w.pid = p.pid))
SELECT w.id, w.uid, w.pid, COALESCE(p.ts, w.time_added) AS time_added
FROM wishes w LEFT JOIN pairs p ON p.uid = w.uid AND p.pid = w.pid
UNION ALL
SELECT (SELECT COALESCE(MAX(id), -1) FROM wishes) + 1 + f.first_seq - (SELECT MIN(first_seq) FROM fresh),
       f.uid, f.pid, f.ts
FROM fresh f
"""

APPLY_DELETES = f"""
WITH r AS (
  SELECT * FROM {_REQ}
  WHERE op IN ('cart_remove', 'listing_remove', 'wish_remove', 'review_product_delete', 'review_seller_delete')),
firsts AS (
  SELECT *, seq = MIN(seq) OVER (PARTITION BY op, actor_id,
    CASE op WHEN 'wish_remove' THEN target_id WHEN 'review_seller_delete' THEN seller_id ELSE product_id END,
    CASE op WHEN 'cart_remove' THEN seller_id END) AS is_first
  FROM r)
SELECT seq, op,
  (CASE WHEN NOT is_first THEN 0
        WHEN op = 'cart_remove' THEN (SELECT COUNT(*) FROM cart_items c
             WHERE c.uid = f.actor_id AND c.pid = f.product_id AND c.seller_id = f.seller_id)
        WHEN op = 'listing_remove' THEN (SELECT COUNT(*) FROM inventory i
             WHERE i.seller_id = f.actor_id AND i.product_id = f.product_id)
        WHEN op = 'wish_remove' THEN (SELECT COUNT(*) FROM wishes w WHERE w.id = f.target_id AND w.uid = f.actor_id)
        WHEN op = 'review_product_delete' THEN (SELECT COUNT(*) FROM product_reviews p
             WHERE p.product_id = f.product_id AND p.user_id = f.actor_id)
        ELSE (SELECT COUNT(*) FROM seller_reviews s WHERE s.seller_id = f.seller_id AND s.user_id = f.actor_id)
   END)::BIGINT AS deleted
FROM firsts f
"""
