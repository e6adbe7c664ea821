"""Reference SQL (DuckDB dialect) for the per-table integrity report."""

from marketspark.operators.quality_sql import _REFS, KEY_VIOLATIONS, ROW_RULE_VIOLATIONS

_TABLES = [
    "categories", "accounts", "products", "inventory", "wishes", "cart_items", "order_headers", "order_lines",
    "product_reviews", "seller_reviews",
]


def _dangling(table: str) -> str:
    tests = [f"({col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{col}))"
             for child, col, parent in _REFS if child == table]
    if not tests:
        return "0"
    return f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) t WHERE {' OR '.join(tests)})"


INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT COUNT(*) FROM {t})::BIGINT AS rows,
       ((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM ({ROW_RULE_VIOLATIONS}) v WHERE v.table_name = '{t}')::BIGINT AS rule_violations,
       COALESCE((SELECT SUM(n) FROM ({KEY_VIOLATIONS}) k
                 WHERE split_part(k.constraint_name, '.', 1) = '{t}'), 0)::BIGINT AS key_conflicts,
       {_dangling(t)}::BIGINT AS dangling_rows"""
    for t in _TABLES
)
