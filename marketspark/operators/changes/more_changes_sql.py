"""Reference SQL (DuckDB dialect) for bulk changes that create rows or fold in order.

New rows take ids above the table's highest id, offset by the creating
request's seq within the batch, as the operators do.
"""

from marketspark.operators.changes.changes_sql import _REQ, _int, _money, _strip

_EMAIL = "[^\\s@]+@[^\\s@]+[.][^\\s@]+"

APPLY_NEW_LISTINGS = f"""
WITH r AS (
  SELECT seq, actor_id AS seller_id, product_id,
         CASE WHEN value IS NULL THEN 0 ELSE {_int('value')} END AS qty, amount, {_money('amount')} AS price
  FROM {_REQ} WHERE op = 'listing_add'),
v AS (
  SELECT r.* FROM r JOIN products p ON p.id = r.product_id
  WHERE r.qty >= 0 AND (r.amount IS NULL OR r.price >= 0) AND p.available AND r.seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.seller_id = r.seller_id AND i.product_id = r.product_id)
  QUALIFY row_number() OVER (PARTITION BY r.seller_id, r.product_id ORDER BY r.seq) = 1)
SELECT seller_id, product_id, quantity, seller_price FROM inventory
UNION ALL
SELECT seller_id, product_id, qty::INTEGER, price FROM v
"""

APPLY_CART_ADDS = f"""
WITH defaults AS (SELECT product_id, MIN(seller_id) AS s FROM inventory WHERE quantity > 0 GROUP BY product_id),
r AS (
  SELECT q.seq, q.ts, q.actor_id AS uid, q.product_id AS pid, COALESCE(q.seller_id, d.s) AS sid,
         COALESCE(GREATEST({_int('q.value')}, 1), 1) AS qty
  FROM {_REQ} q LEFT JOIN defaults d ON d.product_id = q.product_id WHERE q.op = 'cart_add'),
ok AS (
  SELECT * FROM r WHERE uid IN (SELECT id FROM accounts) AND pid IN (SELECT id FROM products)
    AND sid IN (SELECT id FROM accounts)),
adds AS (SELECT uid, pid, sid, SUM(qty) AS added, arg_min(ts, seq) AS first_ts, MIN(seq) AS first_seq
         FROM ok GROUP BY uid, pid, sid),
fresh AS (SELECT a.* FROM adds a WHERE NOT EXISTS (
  SELECT 1 FROM cart_items c WHERE c.uid = a.uid AND c.pid = a.pid AND c.seller_id = a.sid))
SELECT c.id, c.uid, c.pid, c.seller_id, (c.quantity + COALESCE(a.added, 0))::INTEGER AS quantity, c.saved,
       c.time_added
FROM cart_items c LEFT JOIN adds a ON a.uid = c.uid AND a.pid = c.pid AND a.sid = c.seller_id
UNION ALL
SELECT (SELECT COALESCE(MAX(id), -1) FROM cart_items) + 1 + first_seq - (SELECT MIN(first_seq) FROM fresh),
       uid, pid, sid, added::INTEGER, false, first_ts
FROM fresh
"""

APPLY_REGISTRATIONS = f"""
WITH r AS (
  SELECT seq, {_strip('email')} AS email, password_hash, {_strip('firstname')} AS firstname,
         {_strip('lastname')} AS lastname, NULLIF({_strip('address')}, '') AS address
  FROM {_REQ} WHERE op = 'register'),
ok AS (
  SELECT * FROM r
  WHERE COALESCE(firstname, '') <> '' AND COALESCE(lastname, '') <> '' AND COALESCE({_strip('password_hash')}, '') <> ''
    AND regexp_full_match(email, '{_EMAIL}') AND email NOT IN (SELECT email FROM accounts)
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1)
SELECT * FROM accounts
UNION ALL
SELECT (SELECT COALESCE(MAX(id), -1) FROM accounts) + 1 + seq - (SELECT MIN(seq) FROM ok),
       email, password_hash, firstname, lastname, address, 0.00::DECIMAL(12,2)
FROM ok
"""

APPLY_PROFILE_UPDATES = f"""
WITH r AS (
  SELECT seq, actor_id AS id, {_strip('email')} AS email, {_strip('firstname')} AS firstname,
         {_strip('lastname')} AS lastname, NULLIF({_strip('address')}, '') AS address
  FROM {_REQ} WHERE op = 'profile_update'),
valid AS (
  SELECT r.* FROM r
  WHERE r.id IN (SELECT id FROM accounts) AND COALESCE(r.email, '') <> '' AND COALESCE(r.firstname, '') <> ''
    AND COALESCE(r.lastname, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.email = r.email AND a.id <> r.id)),
ok AS (
  SELECT v.* FROM valid v
  WHERE v.id = (SELECT arg_min(w.id, w.seq) FROM valid w WHERE w.email = v.email)),
latest AS (SELECT id, arg_max(email, seq) AS email, arg_max(firstname, seq) AS firstname,
                  arg_max(lastname, seq) AS lastname, arg_max({{'a': address}}, seq).a AS address
           FROM ok GROUP BY id)
SELECT a.id, COALESCE(l.email, a.email) AS email, a.password, COALESCE(l.firstname, a.firstname) AS firstname,
       COALESCE(l.lastname, a.lastname) AS lastname,
       CASE WHEN l.id IS NULL THEN a.address ELSE l.address END AS address, a.balance
FROM accounts a LEFT JOIN latest l ON l.id = a.id
"""

_REVIEW_OK = f"""
  SELECT * FROM {_REQ} q
  WHERE rating BETWEEN 1 AND 5 AND COALESCE({_strip('comment')}, '') <> ''
    AND product_id IN (SELECT id FROM products) AND actor_id IN (SELECT id FROM accounts)"""

APPLY_PRODUCT_REVIEW_INSERTS = f"""
WITH ok AS (
  {_REVIEW_OK} AND op = 'review_product_new'
    AND NOT EXISTS (SELECT 1 FROM product_reviews p WHERE p.product_id = q.product_id AND p.user_id = q.actor_id)
  QUALIFY row_number() OVER (PARTITION BY product_id, actor_id ORDER BY seq) = 1)
SELECT * FROM product_reviews
UNION ALL
SELECT (SELECT COALESCE(MAX(review_id), -1) FROM product_reviews) + 1 + seq - (SELECT MIN(seq) FROM ok),
       product_id, actor_id, rating, comment, ts
FROM ok
"""

APPLY_PRODUCT_REVIEW_UPSERTS = f"""
WITH ok AS (
  {_REVIEW_OK} AND op = 'review_product'
  QUALIFY row_number() OVER (PARTITION BY product_id, actor_id ORDER BY seq DESC) = 1)
SELECT * FROM product_reviews p
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.product_id = p.product_id AND ok.actor_id = p.user_id)
UNION ALL
SELECT (SELECT COALESCE(MAX(review_id), -1) FROM product_reviews) + 1 + seq - (SELECT MIN(seq) FROM ok),
       product_id, actor_id, rating, comment, ts
FROM ok
"""

APPLY_BALANCE_CHANGES = f"""
WITH RECURSIVE v AS (
  SELECT row_number() OVER (PARTITION BY actor_id ORDER BY seq) AS rn, actor_id AS id, mode,
         {_money('amount')} AS amt
  FROM {_REQ}
  WHERE op = 'balance' AND actor_id IN (SELECT id FROM accounts) AND mode IN ('deposit', 'withdraw')
    AND TRY_CAST({_strip('amount')} AS DECIMAL(38,10)) > 0 AND {_money('amount')} IS NOT NULL
    AND regexp_full_match({_strip('amount')}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
fold(id, rn, bal, applied) AS (
  SELECT a.id, 0, COALESCE(a.balance, 0)::DECIMAL(38,2), false FROM accounts a WHERE a.id IN (SELECT id FROM v)
  UNION ALL
  SELECT f.id, v.rn,
         (CASE WHEN v.mode = 'withdraw' AND v.amt > f.bal THEN f.bal
               WHEN v.mode = 'withdraw' THEN f.bal - v.amt ELSE f.bal + v.amt END)::DECIMAL(38,2),
         f.applied OR NOT (v.mode = 'withdraw' AND v.amt > f.bal)
  FROM fold f JOIN v ON v.id = f.id AND v.rn = f.rn + 1),
last AS (SELECT id, arg_max(bal, rn) AS bal, arg_max(applied, rn) AS applied FROM fold GROUP BY id)
SELECT a.id, (CASE WHEN l.applied THEN l.bal ELSE a.balance END)::DECIMAL(12,2) AS balance
FROM accounts a LEFT JOIN last l ON l.id = a.id
"""

UNITS_SOLD_STREAM = """
SELECT product_id, SUM(quantity)::BIGINT AS total_sold FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id
"""

RATING_STATS_STREAM = """
SELECT product_id, AVG(rating)::DOUBLE AS avg_rating, COUNT(DISTINCT review_id)::BIGINT AS review_count
FROM (SELECT DISTINCT * FROM product_reviews) GROUP BY product_id
"""

SELLER_SALES_STREAM = """
SELECT l.seller_id, CAST(o.order_date AS DATE) AS date, COUNT(DISTINCT l.order_id)::BIGINT AS order_count,
       SUM(l.quantity)::BIGINT AS items_sold, SUM(l.quantity * l.price)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.id = l.order_id
GROUP BY 1, 2
"""
