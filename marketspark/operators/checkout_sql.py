"""Reference SQL (DuckDB dialect) for stock allocation and order pricing.

Each request walks its cart lines of one product in line-id order, carrying
the product's offers (seller, remaining stock, price) sorted by seller id.
"""

ALLOCATE_STOCK = """
WITH RECURSIVE lines AS (
  SELECT r.seq, c.id AS line_id, c.pid, c.seller_id AS own, c.quantity AS q, p.price AS list_price,
         row_number() OVER (PARTITION BY r.seq, c.pid ORDER BY c.id) AS rn
  FROM checkout_requests r JOIN cart_items c ON c.uid = r.uid JOIN products p ON p.id = c.pid),
offers AS (
  SELECT product_id, list({'s': seller_id, 'q': quantity, 'p': seller_price} ORDER BY seller_id) AS o
  FROM inventory GROUP BY product_id),
walk(seq, pid, rn, stock, line_id, chosen) AS (
  SELECT DISTINCT l.seq, l.pid, 0, o.o, NULL::BIGINT, NULL::BIGINT
  FROM lines l LEFT JOIN offers o ON o.product_id = l.pid
  UNION ALL
  SELECT w.seq, w.pid, l.rn,
         CASE WHEN pick.s IS NULL THEN w.stock
              ELSE list_transform(w.stock, lambda x: CASE WHEN x.s = pick.s THEN {'s': x.s, 'q': x.q - l.q, 'p': x.p}
                                                   ELSE x END) END,
         l.line_id, pick.s
  FROM walk w
  JOIN lines l ON l.seq = w.seq AND l.pid = w.pid AND l.rn = w.rn + 1,
  LATERAL (SELECT CASE WHEN len(list_filter(COALESCE(w.stock, []), lambda x: x.s = l.own AND x.q >= l.q)) > 0
                       THEN l.own
                       ELSE list_filter(COALESCE(w.stock, []), lambda x: x.q >= l.q)[1].s END AS s) pick),
picked AS (
  SELECT w.seq, w.line_id, w.chosen,
         (SELECT x.p FROM (SELECT unnest(o.o) AS x) WHERE x.s = w.chosen) AS offer_price
  FROM walk w LEFT JOIN offers o ON o.product_id = w.pid
  WHERE w.rn > 0),
flagged AS (
  SELECT l.seq, l.line_id, l.pid, l.q, l.list_price, p.chosen, p.offer_price,
         bool_or(p.chosen IS NULL) OVER (PARTITION BY l.seq) AS failed
  FROM lines l JOIN picked p ON p.seq = l.seq AND p.line_id = l.line_id)
SELECT seq, line_id, pid AS product_id, CASE WHEN NOT failed THEN chosen END AS seller_id, q AS quantity,
       (CASE WHEN NOT failed THEN COALESCE(offer_price, list_price) END)::DECIMAL(12,2) AS price,
       CASE WHEN failed THEN 'insufficient_stock' END AS reason
FROM flagged
"""

PRICE_ORDERS = f"""
WITH a AS ({ALLOCATE_STOCK}),
s AS (
  SELECT a.seq, SUM(a.price * a.quantity)::DECIMAL(38,2) AS subtotal FROM a
  WHERE a.reason IS NULL GROUP BY a.seq),
t AS (
  SELECT s.seq, s.subtotal,
         (CASE WHEN upper(trim(r.coupon)) = 'SAVE10' THEN round(s.subtotal * 0.10, 2) ELSE 0 END)::DECIMAL(38,2)
           AS discount,
         COALESCE((SELECT x.balance FROM accounts x WHERE x.id = r.uid), 0) AS balance
  FROM s JOIN checkout_requests r ON r.seq = s.seq)
SELECT seq, subtotal, discount, GREATEST(0, subtotal - discount)::DECIMAL(38,2) AS total,
       (balance - GREATEST(0, subtotal - discount))::DECIMAL(38,2) AS new_balance,
       CASE WHEN balance < GREATEST(0, subtotal - discount) THEN 'insufficient_balance_after_select' END AS reason
FROM t
"""
