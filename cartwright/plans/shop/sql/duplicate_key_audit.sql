WITH variant AS (
    SELECT 'carts' AS table_name, pk, modifiedts, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM cart_version GROUP BY ALL)
    UNION ALL
    SELECT 'cart_entries', pk, modifiedts, copies
    FROM (SELECT * EXCLUDE (batch_no), count(*) AS copies FROM entry_version GROUP BY ALL)
    UNION ALL
    SELECT 'addresses', pk, modifiedts, copies
    FROM (SELECT *, count(*) AS copies FROM addresses GROUP BY ALL)
)
SELECT table_name, pk, sum(copies)::BIGINT AS row_count, sum(variants)::BIGINT AS distinct_rows,
    count(modifiedts) AS version_count,
    bool_or(modifiedts IS NOT NULL AND variants > 1) AS has_conflict
FROM (
    SELECT table_name, pk, modifiedts, sum(copies) AS copies, count(*) AS variants
    FROM variant WHERE pk IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2
HAVING row_count > 1
