"""Reference SQL (DuckDB dialect) for the snapshot rebuild's per-table counts."""

# Per table: rows passing the column rules, then the lowest key per primary
# and unique key, then references to surviving parents (parents first).
REBUILD_SNAPSHOT = """
WITH
cat AS (
  SELECT * FROM (SELECT DISTINCT * FROM categories)
  WHERE id IS NOT NULL AND name IS NOT NULL AND length(name) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name) = 1
      AND row_number() OVER (PARTITION BY name ORDER BY id) = 1),
acc0 AS (
  SELECT * FROM (SELECT DISTINCT * FROM accounts)
  WHERE id IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL AND firstname IS NOT NULL
    AND lastname IS NOT NULL AND length(email) <= 255 AND length(password) <= 255
    AND length(firstname) <= 255 AND length(lastname) <= 255 AND COALESCE(length(address), 0) <= 255
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY email, password, firstname, lastname, address, balance) = 1),
acc AS (SELECT * FROM acc0 QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1),
prod0 AS (
  SELECT * FROM (SELECT DISTINCT * FROM products)
  WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND length(name) <= 255
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, description, image_url, price) = 1),
prod1 AS (SELECT * FROM prod0 QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1),
prod AS (
  SELECT * FROM prod1
  WHERE (category_id IS NULL OR category_id IN (SELECT id FROM cat))
    AND (creator_id IS NULL OR creator_id IN (SELECT id FROM acc))),
inv AS (
  SELECT * FROM (SELECT DISTINCT * FROM inventory)
  WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND seller_id IN (SELECT id FROM acc) AND product_id IN (SELECT id FROM prod)
  QUALIFY row_number() OVER (PARTITION BY seller_id, product_id ORDER BY quantity, seller_price) = 1),
wish0 AS (
  SELECT * FROM (SELECT DISTINCT * FROM wishes)
  WHERE id IS NOT NULL AND uid IS NOT NULL AND pid IS NOT NULL AND time_added IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY uid, pid, time_added) = 1),
wish AS (
  SELECT * FROM wish0 WHERE uid IN (SELECT id FROM acc) AND pid IN (SELECT id FROM prod)
    AND id IN (SELECT id FROM wish0 QUALIFY row_number() OVER (PARTITION BY uid, pid ORDER BY id) = 1)),
cart0 AS (
  SELECT * FROM (SELECT DISTINCT * FROM cart_items)
  WHERE id IS NOT NULL AND uid IS NOT NULL AND pid IS NOT NULL AND seller_id IS NOT NULL
    AND quantity IS NOT NULL AND saved IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY uid, pid, seller_id, quantity, saved, time_added) = 1),
cart AS (
  SELECT * FROM cart0
  WHERE id IN (SELECT id FROM cart0 QUALIFY row_number() OVER (PARTITION BY uid, pid, seller_id ORDER BY id) = 1)
    AND uid IN (SELECT id FROM acc) AND pid IN (SELECT id FROM prod) AND seller_id IN (SELECT id FROM acc)),
ord AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_headers)
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
    AND COALESCE(length(status), 0) <= 50 AND user_id IN (SELECT id FROM acc)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY user_id, order_date, status, total_amount) = 1),
line AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_lines)
  WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    AND quantity IS NOT NULL AND price IS NOT NULL AND COALESCE(length(fulfillment_status), 0) <= 50
    AND order_id IN (SELECT id FROM ord) AND product_id IN (SELECT id FROM prod)
    AND seller_id IN (SELECT id FROM acc)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY order_id, product_id, seller_id, quantity, price) = 1),
rev0 AS (
  SELECT * FROM (SELECT DISTINCT * FROM product_reviews)
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
    AND comment IS NOT NULL AND date_reviewed IS NOT NULL AND length(comment) <= 255
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY product_id, user_id, rating, comment) = 1),
rev AS (
  SELECT * FROM rev0
  WHERE review_id IN (SELECT review_id FROM rev0
                      QUALIFY row_number() OVER (PARTITION BY product_id, user_id ORDER BY review_id) = 1)
    AND product_id IN (SELECT id FROM prod) AND user_id IN (SELECT id FROM acc)),
srev AS (
  SELECT * FROM (SELECT DISTINCT * FROM seller_reviews)
  WHERE id IS NOT NULL AND (rating IS NULL OR rating BETWEEN 1 AND 5)
    AND (seller_id IS NULL OR seller_id IN (SELECT id FROM acc))
    AND (user_id IS NULL OR user_id IN (SELECT id FROM acc))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seller_id, user_id, rating, comment) = 1),
counts AS (
  SELECT 'categories' AS t, (SELECT COUNT(*) FROM categories) AS n_in,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS n_distinct, (SELECT COUNT(*) FROM cat) AS n_out
  UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM accounts),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)), (SELECT COUNT(*) FROM acc)
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)), (SELECT COUNT(*) FROM prod)
  UNION ALL SELECT 'inventory', (SELECT COUNT(*) FROM inventory),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory)), (SELECT COUNT(*) FROM inv)
  UNION ALL SELECT 'wishes', (SELECT COUNT(*) FROM wishes),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wishes)), (SELECT COUNT(*) FROM wish)
  UNION ALL SELECT 'cart_items', (SELECT COUNT(*) FROM cart_items),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cart_items)), (SELECT COUNT(*) FROM cart)
  UNION ALL SELECT 'order_headers', (SELECT COUNT(*) FROM order_headers),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)), (SELECT COUNT(*) FROM ord)
  UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)), (SELECT COUNT(*) FROM line)
  UNION ALL SELECT 'product_reviews', (SELECT COUNT(*) FROM product_reviews),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_reviews)), (SELECT COUNT(*) FROM rev)
  UNION ALL SELECT 'seller_reviews', (SELECT COUNT(*) FROM seller_reviews),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM seller_reviews)), (SELECT COUNT(*) FROM srev))
SELECT t AS table_name, n_in::BIGINT AS rows_in, n_out::BIGINT AS rows_written,
       (n_distinct - n_out)::BIGINT AS rows_rejected
FROM counts
"""
