"""Reference SQL (DuckDB dialect) for the review operators."""

PRODUCT_REVIEWS_FEED = """
SELECT r.product_id, r.review_id, r.user_id, r.rating, r.comment, r.date_reviewed, a.firstname, a.lastname,
       (row_number() OVER (PARTITION BY r.product_id ORDER BY r.date_reviewed DESC, r.review_id))::INTEGER
         AS position
FROM product_reviews r LEFT JOIN accounts a ON a.id = r.user_id
"""

RECENT_REVIEWS = """
SELECT user_id, position::INTEGER AS position, review_id, product_id, rating, comment, date_reviewed FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date_reviewed DESC, review_id) AS position
  FROM product_reviews)
WHERE position <= 5
"""

AUTHORED_REVIEWS = """
WITH feed AS (
  SELECT r.user_id, 'product' AS kind, r.review_id, r.rating, r.comment, r.date_reviewed,
         r.product_id, p.name AS product_name, NULL::BIGINT AS seller_id, NULL::VARCHAR AS seller_name
  FROM product_reviews r JOIN products p ON p.id = r.product_id
  UNION ALL
  SELECT s.user_id, 'seller', s.id, s.rating, s.comment, s.date_reviewed, NULL, NULL,
         s.seller_id, a.firstname || ' ' || a.lastname
  FROM seller_reviews s JOIN accounts a ON a.id = s.seller_id
  WHERE s.user_id IS NOT NULL)
SELECT *, (row_number() OVER (PARTITION BY user_id
                              ORDER BY date_reviewed DESC NULLS FIRST, kind, review_id))::INTEGER AS position
FROM feed
"""

PRODUCT_REVIEW_SUMMARY = """
SELECT product_id, product_name, avg_rating, num_reviews, last_reviewed,
       (row_number() OVER (ORDER BY avg_rating DESC, num_reviews DESC, product_id))::INTEGER AS position
FROM (SELECT r.product_id, p.name AS product_name, AVG(r.rating)::DOUBLE AS avg_rating,
             COUNT(*)::BIGINT AS num_reviews, MAX(r.date_reviewed) AS last_reviewed
      FROM product_reviews r JOIN products p ON p.id = r.product_id GROUP BY 1, 2)
"""

SELLER_REVIEW_SUMMARY = """
SELECT seller_id, seller_name, avg_rating, num_reviews, last_reviewed,
       (row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, num_reviews DESC, seller_id))::INTEGER
         AS position
FROM (SELECT s.seller_id, a.firstname || ' ' || a.lastname AS seller_name, AVG(s.rating)::DOUBLE AS avg_rating,
             COUNT(*)::BIGINT AS num_reviews, MAX(s.date_reviewed) AS last_reviewed
      FROM seller_reviews s JOIN accounts a ON a.id = s.seller_id GROUP BY 1, 2)
"""

SELLER_REVIEW_FEED = """
SELECT s.seller_id, s.id, s.rating, s.comment, s.date_reviewed, s.user_id AS reviewer_id,
       CASE WHEN a.lastname = '' THEN a.firstname
            ELSE a.firstname || ' ' || left(a.lastname, 1) || '.' END AS reviewer_name,
       (row_number() OVER (PARTITION BY s.seller_id ORDER BY s.date_reviewed DESC NULLS FIRST, s.id))::INTEGER
         AS position
FROM seller_reviews s JOIN accounts a ON a.id = s.user_id
WHERE s.seller_id IS NOT NULL
"""

REVIEW_ELIGIBILITY = """
SELECT DISTINCT o.user_id, l.seller_id, true AS has_purchased, true AS can_review
FROM order_lines l JOIN order_headers o ON o.id = l.order_id
WHERE o.user_id <> l.seller_id
"""

EXISTING_REVIEWS = """
WITH sub AS (
  SELECT DISTINCT seq, actor_id AS user_id,
         CASE WHEN op = 'review_seller' THEN seller_id ELSE product_id END AS target_id,
         CASE WHEN op = 'review_seller' THEN 'seller' ELSE 'product' END AS kind
  FROM change_requests
  WHERE op IN ('review_product', 'review_product_new', 'review_seller')),
found AS (
  SELECT s.seq,
         CASE WHEN s.kind = 'product'
              THEN (SELECT MIN(r.review_id) FROM product_reviews r
                    WHERE r.product_id = s.target_id AND r.user_id = s.user_id)
              ELSE (SELECT MIN(v.id) FROM seller_reviews v
                    WHERE v.seller_id = s.target_id AND v.user_id = s.user_id) END AS review_id
  FROM sub s WHERE s.user_id IS NOT NULL AND s.target_id IS NOT NULL)
SELECT s.seq, s.user_id, s.target_id, s.kind, f.review_id IS NOT NULL AS has_review, f.review_id,
       COALESCE(r.rating, v.rating) AS rating, COALESCE(r.comment, v.comment) AS comment
FROM sub s JOIN found f ON f.seq = s.seq
LEFT JOIN product_reviews r ON s.kind = 'product' AND r.review_id = f.review_id
LEFT JOIN seller_reviews v ON s.kind = 'seller' AND v.id = f.review_id
"""
