"""Reference SQL (DuckDB dialect) for the catalog operators, over views named
after the tables.  Tests run it next to the Spark plans and compare rows."""

UNITS_SOLD = """
SELECT p.id AS product_id,
       COALESCE((SELECT SUM(l.quantity) FROM (SELECT DISTINCT * FROM order_lines) l
                 WHERE l.product_id = p.id), 0)::BIGINT AS total_sold
FROM products p
"""

PRODUCT_RATING_STATS = """
SELECT p.id AS product_id,
       (SELECT AVG(r.rating) FROM product_reviews r WHERE r.product_id = p.id)::DOUBLE AS avg_rating,
       (SELECT COUNT(*) FROM product_reviews r WHERE r.product_id = p.id)::BIGINT AS review_count
FROM products p
"""

CATEGORY_NAMES = """
SELECT name, (row_number() OVER (ORDER BY name, id))::INTEGER AS position
FROM categories WHERE name IS NOT NULL AND name <> ''
"""

PRODUCT_OFFERS = """
SELECT i.product_id, i.seller_id, i.quantity, i.seller_price,
       COALESCE(i.seller_price, p.price)::DECIMAL(12,2) AS display_price, a.firstname, a.lastname,
       (row_number() OVER (PARTITION BY i.product_id ORDER BY i.seller_id))::INTEGER AS position
FROM inventory i JOIN accounts a ON a.id = i.seller_id LEFT JOIN products p ON p.id = i.product_id
"""

DEFAULT_SELLER = """
SELECT product_id, MIN(seller_id) AS seller_id FROM inventory WHERE quantity > 0 GROUP BY product_id
"""
