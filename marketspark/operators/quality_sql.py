"""Reference SQL (DuckDB dialect) for the data-quality operators."""

ROW_RULE_VIOLATIONS = """
SELECT DISTINCT * FROM (
  SELECT 'categories' AS table_name, id::VARCHAR AS row_key, 'id' AS column_name, 'not_null' AS rule
    FROM categories WHERE id IS NULL
  UNION ALL SELECT 'categories', id::VARCHAR, 'name', 'not_null' FROM categories WHERE name IS NULL
  UNION ALL SELECT 'categories', id::VARCHAR, 'name', 'too_long' FROM categories WHERE length(name) > 100
  UNION ALL SELECT 'accounts', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'email', 'password', 'firstname', 'lastname']) AS c,
           unnest([id IS NULL, email IS NULL, password IS NULL, firstname IS NULL, lastname IS NULL]) AS bad
    FROM accounts) WHERE bad
  UNION ALL SELECT 'accounts', id::VARCHAR, c, 'too_long' FROM (
    SELECT id, unnest(['email', 'password', 'firstname', 'lastname', 'address']) AS c,
           unnest([length(email), length(password), length(firstname), length(lastname), length(address)]) AS n
    FROM accounts) WHERE n > 255
  UNION ALL SELECT 'products', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'name', 'price']) AS c, unnest([id IS NULL, name IS NULL, price IS NULL]) AS bad
    FROM products) WHERE bad
  UNION ALL SELECT 'products', id::VARCHAR, 'name', 'too_long' FROM products WHERE length(name) > 255
  UNION ALL SELECT 'inventory', concat_ws(',', COALESCE(seller_id::VARCHAR, ''), COALESCE(product_id::VARCHAR, '')),
    c, 'not_null' FROM (
    SELECT seller_id, product_id, unnest(['seller_id', 'product_id', 'quantity']) AS c,
           unnest([seller_id IS NULL, product_id IS NULL, quantity IS NULL]) AS bad FROM inventory) WHERE bad
  UNION ALL SELECT 'wishes', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'uid', 'pid', 'time_added']) AS c,
           unnest([id IS NULL, uid IS NULL, pid IS NULL, time_added IS NULL]) AS bad FROM wishes) WHERE bad
  UNION ALL SELECT 'cart_items', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'uid', 'pid', 'seller_id', 'quantity', 'saved']) AS c,
           unnest([id IS NULL, uid IS NULL, pid IS NULL, seller_id IS NULL, quantity IS NULL, saved IS NULL]) AS bad
    FROM cart_items) WHERE bad
  UNION ALL SELECT 'order_headers', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'user_id', 'order_date', 'total_amount']) AS c,
           unnest([id IS NULL, user_id IS NULL, order_date IS NULL, total_amount IS NULL]) AS bad
    FROM order_headers) WHERE bad
  UNION ALL SELECT 'order_headers', id::VARCHAR, 'status', 'too_long' FROM order_headers WHERE length(status) > 50
  UNION ALL SELECT 'order_lines', id::VARCHAR, c, 'not_null' FROM (
    SELECT id, unnest(['id', 'order_id', 'product_id', 'seller_id', 'quantity', 'price']) AS c,
           unnest([id IS NULL, order_id IS NULL, product_id IS NULL, seller_id IS NULL, quantity IS NULL,
                   price IS NULL]) AS bad FROM order_lines) WHERE bad
  UNION ALL SELECT 'order_lines', id::VARCHAR, 'fulfillment_status', 'too_long' FROM order_lines
    WHERE length(fulfillment_status) > 50
  UNION ALL SELECT 'product_reviews', review_id::VARCHAR, c, 'not_null' FROM (
    SELECT review_id, unnest(['review_id', 'product_id', 'user_id', 'rating', 'comment', 'date_reviewed']) AS c,
           unnest([review_id IS NULL, product_id IS NULL, user_id IS NULL, rating IS NULL, comment IS NULL,
                   date_reviewed IS NULL]) AS bad FROM product_reviews) WHERE bad
  UNION ALL SELECT 'product_reviews', review_id::VARCHAR, 'comment', 'too_long' FROM product_reviews
    WHERE length(comment) > 255
  UNION ALL SELECT 'seller_reviews', id::VARCHAR, 'id', 'not_null' FROM seller_reviews WHERE id IS NULL
  UNION ALL SELECT 'seller_reviews', id::VARCHAR, 'rating', 'out_of_range' FROM seller_reviews
    WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5))
"""

KEY_VIOLATIONS = """
SELECT 'categories.id' AS constraint_name, id::VARCHAR AS key_value, COUNT(*)::BIGINT AS n
  FROM categories WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'categories.name', name, COUNT(*) FROM categories WHERE name IS NOT NULL GROUP BY name
  HAVING COUNT(*) > 1
UNION ALL SELECT 'accounts.id', id::VARCHAR, COUNT(*) FROM accounts WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'accounts.email', email, COUNT(*) FROM accounts WHERE email IS NOT NULL GROUP BY email
  HAVING COUNT(*) > 1
UNION ALL SELECT 'products.id', id::VARCHAR, COUNT(*) FROM products WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'products.name', name, COUNT(*) FROM products WHERE name IS NOT NULL GROUP BY name
  HAVING COUNT(*) > 1
UNION ALL SELECT 'inventory.seller_id,product_id', seller_id::VARCHAR || ',' || product_id::VARCHAR, COUNT(*)
  FROM inventory WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY seller_id, product_id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'wishes.id', id::VARCHAR, COUNT(*) FROM wishes WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'wishes.uid,pid', uid::VARCHAR || ',' || pid::VARCHAR, COUNT(*) FROM wishes
  WHERE uid IS NOT NULL AND pid IS NOT NULL GROUP BY uid, pid HAVING COUNT(*) > 1
UNION ALL SELECT 'cart_items.id', id::VARCHAR, COUNT(*) FROM cart_items WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'cart_items.uid,pid,seller_id', uid::VARCHAR || ',' || pid::VARCHAR || ',' || seller_id::VARCHAR,
  COUNT(*) FROM cart_items WHERE uid IS NOT NULL AND pid IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY uid, pid, seller_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_headers.id', id::VARCHAR, COUNT(*) FROM order_headers WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'order_lines.id', id::VARCHAR, COUNT(*) FROM order_lines WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'product_reviews.review_id', review_id::VARCHAR, COUNT(*) FROM product_reviews
  WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
UNION ALL SELECT 'product_reviews.product_id,user_id', product_id::VARCHAR || ',' || user_id::VARCHAR, COUNT(*)
  FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY product_id, user_id
  HAVING COUNT(*) > 1
UNION ALL SELECT 'seller_reviews.id', id::VARCHAR, COUNT(*) FROM seller_reviews WHERE id IS NOT NULL GROUP BY id
  HAVING COUNT(*) > 1
"""

_REFS = [
    ("products", "category_id", "categories"),
    ("products", "creator_id", "accounts"),
    ("inventory", "seller_id", "accounts"),
    ("inventory", "product_id", "products"),
    ("wishes", "uid", "accounts"),
    ("wishes", "pid", "products"),
    ("cart_items", "uid", "accounts"),
    ("cart_items", "pid", "products"),
    ("cart_items", "seller_id", "accounts"),
    ("order_headers", "user_id", "accounts"),
    ("order_lines", "order_id", "order_headers"),
    ("order_lines", "product_id", "products"),
    ("order_lines", "seller_id", "accounts"),
    ("product_reviews", "product_id", "products"),
    ("product_reviews", "user_id", "accounts"),
    ("seller_reviews", "seller_id", "accounts"),
    ("seller_reviews", "user_id", "accounts"),
]

DANGLING_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, {col} AS missing_id, COUNT(*)::BIGINT AS n "
    f"FROM (SELECT DISTINCT * FROM {child}) c WHERE {col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col}) GROUP BY {col}"
    for child, col, parent in _REFS
)
