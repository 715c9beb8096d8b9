WITH account AS (
    SELECT 'carts' AS table_name, pk, createdts IS NULL OR modifiedts IS NULL AS no_time FROM carts
    UNION ALL SELECT 'cart_entries', pk, createdts IS NULL OR modifiedts IS NULL FROM cart_entries
    UNION ALL SELECT 'addresses', pk, createdts IS NULL OR modifiedts IS NULL FROM addresses
    UNION ALL SELECT 'regions', pk, createdts IS NULL OR modifiedts IS NULL FROM regions
    UNION ALL SELECT 'payment_modes', pk, createdts IS NULL OR modifiedts IS NULL FROM payment_modes
    UNION ALL SELECT 'shop_users', pk, created_ts IS NULL OR modified_ts IS NULL FROM user_version
    UNION ALL SELECT 'payment_infos', pk, false FROM payment_infos
    UNION ALL SELECT 'sites', itempk, false FROM sites
)
SELECT table_name, count(no_time) AS rows_read,
    count(no_time) - count(pk) AS null_key_rows,
    count(pk) FILTER (no_time) AS null_time_rows,
    count(pk) FILTER (NOT no_time) - count(DISTINCT pk) FILTER (NOT no_time) AS repeat_rows,
    count(DISTINCT pk) FILTER (NOT no_time) AS rows_written
FROM unnest(['carts', 'cart_entries', 'addresses', 'regions', 'payment_modes', 'shop_users',
    'payment_infos', 'sites']) feed (table_name)
LEFT JOIN account USING (table_name)
GROUP BY table_name
