"""Reference SQL (DuckDB dialect) for product and seller-review changes."""

from marketspark.operators.changes.changes_sql import _REQ, _money, _strip

_CATS = "(SELECT name, MIN(id) AS id FROM categories GROUP BY name)"


def _product_request(op: str) -> str:
    return f"""
  SELECT q.seq, q.actor_id, q.product_id, {_strip('q.name')} AS name,
         NULLIF({_strip('q.description')}, '') AS description, NULLIF({_strip('q.image_url')}, '') AS image_url,
         {_money('q.amount')} AS price, c.id AS category_id
  FROM {_REQ} q LEFT JOIN {_CATS} c ON c.name = NULLIF({_strip('q.category')}, '')
  WHERE q.op = '{op}'"""


APPLY_NEW_PRODUCTS = f"""
WITH ok AS (
  SELECT * FROM ({_product_request('product_create')})
  WHERE COALESCE(name, '') <> '' AND price >= 0 AND name NOT IN (SELECT name FROM products)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq) = 1)
SELECT * FROM products
UNION ALL
SELECT (SELECT COALESCE(MAX(id), -1) FROM products) + 1 + seq - (SELECT MIN(seq) FROM ok),
       name, description, image_url, price, true, category_id, actor_id
FROM ok
"""

APPLY_PRODUCT_EDITS = f"""
WITH valid AS (
  SELECT r.* FROM ({_product_request('product_edit')}) r JOIN products p ON p.id = r.product_id
  WHERE (p.creator_id IS NULL OR p.creator_id = r.actor_id) AND COALESCE(r.name, '') <> '' AND r.price >= 0
    AND NOT EXISTS (SELECT 1 FROM products o WHERE o.name = r.name AND o.id <> r.product_id)),
ok AS (SELECT v.* FROM valid v WHERE v.product_id = (SELECT arg_min(w.product_id, w.seq) FROM valid w
                                                     WHERE w.name = v.name)),
latest AS (
  SELECT product_id, arg_max({{'n': name, 'd': description, 'i': image_url, 'p': price, 'c': category_id}}, seq) AS s
  FROM ok GROUP BY product_id)
SELECT p.id,
       CASE WHEN l.product_id IS NULL THEN p.name ELSE l.s.n END AS name,
       CASE WHEN l.product_id IS NULL THEN p.description ELSE l.s.d END AS description,
       CASE WHEN l.product_id IS NULL THEN p.image_url ELSE l.s.i END AS image_url,
       CASE WHEN l.product_id IS NULL THEN p.price ELSE l.s.p END AS price,
       p.available,
       CASE WHEN l.product_id IS NULL THEN p.category_id ELSE l.s.c END AS category_id,
       p.creator_id
FROM products p LEFT JOIN latest l ON l.product_id = p.id
"""

APPLY_SELLER_REVIEWS = f"""
WITH elig AS (
  SELECT DISTINCT o.user_id, l.seller_id FROM order_lines l JOIN order_headers o ON o.id = l.order_id
  WHERE o.user_id <> l.seller_id),
existing AS (
  SELECT seller_id, user_id, MIN(id) AS rid FROM seller_reviews
  WHERE seller_id IS NOT NULL AND user_id IS NOT NULL GROUP BY seller_id, user_id),
r AS (
  SELECT q.seq, q.ts, q.mode, q.rating, NULLIF({_strip('q.comment')}, '') AS comment, q.seller_id,
         q.actor_id AS user_id, e.rid, el.user_id IS NOT NULL AS eligible
  FROM {_REQ} q
  LEFT JOIN elig el ON el.user_id = q.actor_id AND el.seller_id = q.seller_id
  LEFT JOIN existing e ON e.seller_id = q.seller_id AND e.user_id = q.actor_id
  WHERE q.op = 'review_seller'),
valid AS (
  SELECT * FROM r WHERE rating BETWEEN 1 AND 5 AND mode IN ('upsert', 'insert', 'update')
    AND (mode = 'update' OR eligible)),
created AS (
  SELECT seller_id, user_id, MIN(seq) AS first_seq FROM valid WHERE mode IN ('upsert', 'insert') AND rid IS NULL
  GROUP BY seller_id, user_id),
judged AS (
  SELECT v.*, c.first_seq, (v.rid IS NOT NULL OR (c.first_seq IS NOT NULL AND v.seq > c.first_seq)) AS had
  FROM valid v LEFT JOIN created c ON c.seller_id = v.seller_id AND c.user_id = v.user_id),
acc AS (SELECT * FROM judged WHERE NOT (mode = 'insert' AND had) AND NOT (mode = 'update' AND NOT had)),
latest AS (
  SELECT seller_id, user_id, arg_max({{'r': rating, 'c': comment, 't': ts}}, seq) AS w, MIN(rid) AS rid,
         MIN(first_seq) AS first_seq
  FROM acc GROUP BY seller_id, user_id)
SELECT s.id, s.seller_id, s.user_id,
       CASE WHEN l.rid IS NULL THEN s.rating ELSE l.w.r END AS rating,
       CASE WHEN l.rid IS NULL THEN s.comment ELSE l.w.c END AS comment,
       CASE WHEN l.rid IS NULL THEN s.date_reviewed ELSE l.w.t END AS date_reviewed
FROM seller_reviews s LEFT JOIN latest l ON l.rid = s.id
UNION ALL
SELECT (SELECT COALESCE(MAX(id), -1) FROM seller_reviews) + 1 + first_seq
         - (SELECT MIN(first_seq) FROM latest WHERE rid IS NULL),
       seller_id, user_id, w.r, w.c, w.t
FROM latest WHERE rid IS NULL
"""

_STATE = ["categories", "accounts", "products", "inventory", "wishes", "cart_items", "order_headers",
          "order_lines", "product_reviews", "seller_reviews"]

# An exact round trip: every row written comes back, none rejected or changed.
CSV_ROUND_TRIP = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_written, COUNT(*)::BIGINT AS rows_loaded, "
    f"0::BIGINT AS rows_rejected, 0::BIGINT AS rows_differing FROM {t}"
    for t in _STATE
)
