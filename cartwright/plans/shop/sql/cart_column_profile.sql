WITH cell AS (
    SELECT 'carts' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cart_version)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cart_entries', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM entry_version)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
listed AS (
    SELECT 'carts' AS table_name, column_name FROM (DESCRIBE carts)
    UNION ALL
    SELECT 'cart_entries', column_name FROM (DESCRIBE cart_entries)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM listed
LEFT JOIN (SELECT *, count(*) AS n FROM cell GROUP BY ALL) USING (table_name, column_name)
GROUP BY 1, 2
