"""Reference SQL (DuckDB dialect) for the seller analytics."""

_LINES = "(SELECT DISTINCT * FROM order_lines)"

SELLER_INVENTORY = """
SELECT i.seller_id, i.product_id, p.name, p.price AS base_price, i.seller_price,
       COALESCE(i.seller_price, p.price)::DECIMAL(12,2) AS display_price, i.quantity,
       COALESCE(p.available, false) AS available,
       (row_number() OVER (PARTITION BY i.seller_id ORDER BY i.product_id))::INTEGER AS position
FROM inventory i JOIN products p ON p.id = i.product_id
"""

SELLER_ORDER_QUEUE = f"""
SELECT seller_id, order_id, order_date, total_amount, buyer_name, buyer_email, buyer_address, item_count, status,
       (row_number() OVER (PARTITION BY seller_id ORDER BY order_date DESC, order_id))::INTEGER AS position
FROM (
  SELECT l.seller_id, o.id AS order_id, o.order_date, o.total_amount,
         a.firstname || ' ' || a.lastname AS buyer_name, a.email AS buyer_email,
         COALESCE(a.address, 'No address provided') AS buyer_address,
         COUNT(*)::BIGINT AS item_count,
         CASE WHEN bool_and(l.fulfillment_status IS NOT DISTINCT FROM 'fulfilled') THEN 'fulfilled'
              WHEN NOT bool_or(l.fulfillment_status IS NOT DISTINCT FROM 'fulfilled') THEN 'pending'
              ELSE 'partial' END AS status
  FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id JOIN accounts a ON a.id = o.user_id
  WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
  GROUP BY l.seller_id, o.id, o.order_date, o.total_amount, a.firstname, a.lastname, a.email, a.address)
"""

SELLER_ORDER_LINES = f"""
SELECT l.seller_id, l.order_id, l.id, l.product_id, p.name, l.quantity, l.price,
       (l.price * l.quantity)::DECIMAL(38,2) AS line_total, l.fulfillment_status, l.fulfilled_date,
       (row_number() OVER (PARTITION BY l.seller_id, l.order_id ORDER BY l.id))::INTEGER AS position
FROM {_LINES} l JOIN products p ON p.id = l.product_id
"""

SELLER_TOP_PRODUCTS = f"""
SELECT seller_id, rank::INTEGER AS rank, product_id, name, total_sold, order_count, revenue FROM (
  SELECT l.seller_id, l.product_id, p.name, SUM(l.quantity)::BIGINT AS total_sold,
         COUNT(DISTINCT l.order_id)::BIGINT AS order_count,
         SUM(l.quantity * l.price)::DECIMAL(38,2) AS revenue,
         row_number() OVER (PARTITION BY l.seller_id ORDER BY SUM(l.quantity) DESC, l.product_id) AS rank
  FROM {_LINES} l JOIN products p ON p.id = l.product_id
  GROUP BY l.seller_id, l.product_id, p.name)
WHERE rank <= 10
"""

SELLER_SALES_TIMELINE = f"""
SELECT l.seller_id, CAST(o.order_date AS DATE) AS date, COUNT(DISTINCT o.id)::BIGINT AS order_count,
       SUM(l.quantity)::BIGINT AS items_sold, SUM(l.quantity * l.price)::DECIMAL(38,2) AS revenue
FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id
WHERE o.order_date >= TIMESTAMP '2025-12-02 00:00:00'
GROUP BY 1, 2
"""

SELLER_FULFILLMENT_BREAKDOWN = f"""
SELECT seller_id, fulfillment_status AS status, COUNT(*)::BIGINT AS count,
       SUM(quantity * price)::DECIMAL(38,2) AS value
FROM {_LINES} GROUP BY 1, 2
"""

SELLER_INVENTORY_STATS = """
SELECT a.id AS seller_id, COUNT(i.seller_id)::BIGINT AS total_products,
       COALESCE(SUM(i.quantity), 0)::BIGINT AS total_inventory,
       COALESCE(AVG(i.quantity), 0)::DOUBLE AS avg_quantity,
       COUNT(*) FILTER (WHERE i.quantity = 0)::BIGINT AS out_of_stock
FROM accounts a LEFT JOIN inventory i ON i.seller_id = a.id GROUP BY a.id
"""

CREATOR_STATS = f"""
SELECT a.id AS user_id,
  (SELECT COUNT(*) FROM products p WHERE p.creator_id = a.id)::BIGINT AS product_count,
  (SELECT COUNT(DISTINCT o.id) FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id
     JOIN products p ON p.id = l.product_id
   WHERE p.creator_id = a.id AND l.fulfillment_status = 'fulfilled')::BIGINT AS order_count,
  COALESCE((SELECT SUM(l.quantity) FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id
     JOIN products p ON p.id = l.product_id
   WHERE p.creator_id = a.id AND l.fulfillment_status = 'fulfilled'), 0)::BIGINT AS items_sold,
  COALESCE((SELECT SUM(l.price * l.quantity) FROM {_LINES} l JOIN order_headers o ON o.id = l.order_id
     JOIN products p ON p.id = l.product_id
   WHERE p.creator_id = a.id AND l.fulfillment_status = 'fulfilled'), 0)::DECIMAL(38,2) AS total_revenue,
  COALESCE((SELECT AVG(r.rating) FROM product_reviews r JOIN products p ON p.id = r.product_id
   WHERE p.creator_id = a.id), 0.0)::DOUBLE AS avg_rating,
  (SELECT COUNT(*) FROM product_reviews r JOIN products p ON p.id = r.product_id
   WHERE p.creator_id = a.id)::BIGINT AS review_count,
  (SELECT CASE WHEN COUNT(*) = 0 THEN 0.0
               ELSE COUNT(*) FILTER (WHERE l.fulfillment_status = 'fulfilled') / COUNT(*) * 100 END
   FROM {_LINES} l JOIN products p ON p.id = l.product_id WHERE p.creator_id = a.id)::DOUBLE
    AS fulfillment_rate
FROM accounts a
"""
