"""Reference SQL (DuckDB dialect) for the user directory."""

from marketspark.operators.sellers_sql import CREATOR_STATS

USER_LISTING_COUNTS = """
SELECT a.id, a.email, a.firstname, a.lastname,
       (SELECT COUNT(*) FROM inventory i WHERE i.seller_id = a.id)::BIGINT AS item_count,
       (row_number() OVER (ORDER BY a.id))::BIGINT AS position
FROM accounts a
"""

SELLER_DIRECTORY = """
WITH sellers AS (
  SELECT a.id, a.firstname, a.lastname, a.email,
         (SELECT COUNT(DISTINCT i.product_id) FROM inventory i WHERE i.seller_id = a.id)::BIGINT AS items_listed
  FROM accounts a WHERE EXISTS (SELECT 1 FROM inventory i WHERE i.seller_id = a.id))
SELECT id, firstname || ' ' || lastname AS name, email, items_listed,
       (SELECT COUNT(*) FROM sellers)::BIGINT AS total_sellers,
       (row_number() OVER (ORDER BY id))::BIGINT AS position
FROM sellers
WHERE firstname ILIKE '%mar%' OR lastname ILIKE '%mar%' OR email ILIKE '%mar%'
"""

SELLER_FLAGS = """
SELECT a.id AS user_id,
       (EXISTS (SELECT 1 FROM products p WHERE p.creator_id = a.id)
        OR EXISTS (SELECT 1 FROM inventory i WHERE i.seller_id = a.id)) AS is_seller
FROM accounts a
"""

SEARCH_USERS = """
SELECT id, firstname || ' ' || lastname AS name, email, (row_number() OVER (ORDER BY id))::INTEGER AS position
FROM accounts
WHERE firstname ILIKE '%ros%' OR lastname ILIKE '%ros%' OR email ILIKE '%ros%'
ORDER BY id LIMIT 20
"""

LOOKUP_USERS = """
WITH req AS (
  SELECT DISTINCT seq, op, actor_id, email FROM change_requests
  WHERE op IN ('register', 'profile_update') AND email IS NOT NULL)
SELECT r.seq, r.email AS key, a.id IS NOT NULL AS found, a.id, a.email, a.firstname, a.lastname, a.address,
       CASE WHEN a.id IS NULL THEN NULL ELSE COALESCE(a.balance, 0) END::DECIMAL(12,2) AS balance
FROM req r LEFT JOIN accounts a
  ON a.email = r.email AND (r.op <> 'profile_update' OR a.id IS DISTINCT FROM r.actor_id)
"""

SELLER_PROFILES = f"""
SELECT c.*,
       (SELECT AVG(s.rating) FROM seller_reviews s WHERE s.seller_id = c.user_id
          AND s.user_id IN (SELECT id FROM accounts))::DOUBLE AS seller_avg_rating,
       (SELECT COUNT(*) FROM seller_reviews s WHERE s.seller_id = c.user_id
          AND s.user_id IN (SELECT id FROM accounts))::BIGINT AS seller_review_count
FROM ({CREATOR_STATS}) c
"""
