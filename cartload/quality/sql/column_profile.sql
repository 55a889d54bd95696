-- Nulls, distinct values and the commonest value's count for each stored column.
WITH cells AS (
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dwh_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dwh_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, n)) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY table_name, column_name
