"""Reference SQL (DuckDB dialect) for the buyer analytics."""

_LINES = "(SELECT DISTINCT * FROM order_lines)"

PURCHASE_HISTORY = f"""
SELECT o.user_id, l.order_id, l.id AS line_id, o.order_date AS time_purchased, l.product_id,
       p.name AS product_name, l.price AS product_price,
       (CASE WHEN l.quantity = 0 THEN 1 ELSE l.quantity END)::INTEGER AS num_items,
       CASE WHEN l.fulfillment_status IS NULL OR l.fulfillment_status = '' THEN 'pending'
            ELSE l.fulfillment_status END AS status,
       (CASE WHEN o.total_amount = 0 THEN l.price * l.quantity ELSE o.total_amount END)::DECIMAL(38,2)
         AS order_total,
       (l.price * l.quantity)::DECIMAL(38,2) AS item_total,
       l.seller_id,
       CASE WHEN a.firstname <> '' AND a.lastname <> '' THEN a.firstname || ' ' || a.lastname
            ELSE 'Unknown Seller' END AS seller_name,
       l.fulfilled_date AS fulfillment_date,
       (row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_date DESC, l.id))::INTEGER AS position
FROM {_LINES} l
JOIN order_headers o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
LEFT JOIN accounts a ON a.id = l.seller_id
"""

RECENT_PURCHASES = f"""
SELECT user_id, position::INTEGER AS position, line_id, order_id, product_name, price, order_date FROM (
  SELECT o.user_id, l.id AS line_id, l.order_id, p.name AS product_name, l.price, o.order_date,
         row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_date DESC, l.id) AS position
  FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id JOIN products p ON p.id = l.product_id)
WHERE position <= 10
"""

PURCHASE_SUMMARY = f"""
WITH x AS (
  SELECT o.user_id, o.id AS order_id, o.total_amount, l.fulfillment_status
  FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id)
SELECT a.id AS user_id,
       COUNT(DISTINCT x.order_id)::BIGINT AS total_orders,
       COUNT(x.order_id)::BIGINT AS total_items,
       COALESCE(SUM(x.total_amount), 0)::DECIMAL(38,2) AS total_spent,
       COALESCE((SELECT SUM(o2.total_amount) FROM order_headers o2
                 WHERE o2.user_id = a.id AND EXISTS (SELECT 1 FROM order_lines l2 WHERE l2.order_id = o2.id)),
                0)::DECIMAL(38,2) AS total_spent_dedup,
       COUNT(*) FILTER (WHERE x.fulfillment_status = 'fulfilled')::BIGINT AS fulfilled_orders,
       COUNT(*) FILTER (WHERE x.fulfillment_status = 'pending')::BIGINT AS pending_orders,
       (CASE WHEN COUNT(DISTINCT x.order_id) = 0 THEN 0
             ELSE FLOOR(100 * COUNT(*) FILTER (WHERE x.fulfillment_status = 'fulfilled')
                        // COUNT(DISTINCT x.order_id)) END)::BIGINT AS fulfilled_pct
FROM accounts a LEFT JOIN x ON x.user_id = a.id
GROUP BY a.id
"""

SPENDING_BY_CATEGORY = f"""
SELECT user_id, category, total_spent, num_orders,
       (row_number() OVER (PARTITION BY user_id ORDER BY total_spent DESC, category))::INTEGER AS position
FROM (
  SELECT o.user_id, COALESCE(c.name, 'Uncategorized') AS category,
         SUM(l.price * l.quantity)::DECIMAL(38,2) AS total_spent,
         COUNT(DISTINCT l.order_id)::BIGINT AS num_orders
  FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
  LEFT JOIN categories c ON c.id = p.category_id
  GROUP BY 1, 2)
"""

SPENDING_TIMELINE = f"""
SELECT user_id, day, total_spent,
       (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS position
FROM (
  SELECT user_id, day, total_spent,
         row_number() OVER (PARTITION BY user_id ORDER BY day DESC) AS recent
  FROM (SELECT o.user_id, CAST(o.order_date AS DATE) AS day,
               SUM(l.price * l.quantity)::DECIMAL(38,2) AS total_spent
        FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id GROUP BY 1, 2))
WHERE recent <= 10
"""

ORDER_DETAILS = f"""
WITH items AS (
  SELECT l.order_id, l.id AS line_id, l.product_id, p.name AS product_name, p.image_url, l.price,
         (CASE WHEN l.quantity = 0 THEN 1 ELSE l.quantity END)::INTEGER AS quantity,
         l.seller_id,
         CASE WHEN l.fulfillment_status IS NULL OR l.fulfillment_status = '' THEN 'pending'
              ELSE l.fulfillment_status END AS status,
         l.fulfilled_date
  FROM {_LINES} l JOIN products p ON p.id = l.product_id)
SELECT o.id AS order_id, o.user_id, o.order_date,
       (CASE WHEN o.total_amount = 0 THEN SUM(i.price * i.quantity) ELSE o.total_amount END)::DECIMAL(38,2)
         AS total_amount,
       arg_min({{'s': i.status, 'd': i.fulfilled_date}}, i.line_id).s AS status,
       arg_min({{'s': i.status, 'd': i.fulfilled_date}}, i.line_id).d AS fulfillment_date,
       list({{'line_id': i.line_id, 'product_id': i.product_id, 'product_name': i.product_name,
              'image_url': i.image_url, 'price': i.price, 'quantity': i.quantity,
              'item_total': (i.price * i.quantity)::DECIMAL(38,2), 'seller_id': i.seller_id}}
            ORDER BY i.line_id) AS items
FROM items i JOIN order_headers o ON o.id = i.order_id
GROUP BY o.id, o.user_id, o.order_date, o.total_amount
"""

ORDER_STATUS_COUNTS = """
SELECT user_id, status, COUNT(*)::BIGINT AS count FROM order_headers GROUP BY user_id, status
"""

BUYER_SELLERS = """
SELECT user_id, seller_id, firstname || ' ' || lastname AS name,
       (row_number() OVER (PARTITION BY user_id ORDER BY firstname, lastname, seller_id))::INTEGER AS position
FROM (SELECT DISTINCT o.user_id, l.seller_id, a.firstname, a.lastname
      FROM order_lines l JOIN order_headers o ON o.id = l.order_id JOIN accounts a ON a.id = l.seller_id)
"""

_SORTS = {
    "date": "o.order_date",
    "amount": "o.total_amount",
    "name": "p.name",
    "status": "l.fulfillment_status",
    "quantity": "l.quantity",
    "seller": "a.firstname",
}

PURCHASE_HISTORY_SORTS = f"""
SELECT o.user_id, l.id AS line_id,
       {", ".join(
           f"(row_number() OVER (PARTITION BY o.user_id ORDER BY {column} {order}, l.id))::INTEGER AS {name}_{way}"
           for name, column in _SORTS.items()
           for way, order in (("asc", "ASC NULLS LAST"), ("desc", "DESC NULLS FIRST"))
       )}
FROM {_LINES} l
JOIN order_headers o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
LEFT JOIN accounts a ON a.id = l.seller_id
"""

BUYER_RETENTION = """
WITH firsts AS (SELECT user_id, date_trunc('month', MIN(order_date))::DATE AS cohort FROM order_headers GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*)::BIGINT AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort, date_trunc('month', o.order_date)::DATE AS month,
       date_diff('month', f.cohort, date_trunc('month', o.order_date)::DATE)::INTEGER AS months_since,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(DISTINCT o.user_id)::BIGINT AS active_buyers,
       COUNT(DISTINCT o.user_id) / ANY_VALUE(s.cohort_size) AS retention, SUM(o.total_amount)::DECIMAL(38,2) AS spent
FROM order_headers o JOIN firsts f USING (user_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2, 3
"""
