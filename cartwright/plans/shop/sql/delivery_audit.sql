WITH version AS (
    SELECT 'carts' AS table_name, cart_id AS pk, modified_ts, batch_no FROM valid_cart
    UNION ALL
    SELECT 'cart_entries', entry_id, modified_ts, batch_no FROM valid_entry
),
delivered AS (
    SELECT table_name, pk, batch_no, count(*) AS n, max(modified_ts) AS newest
    FROM version GROUP BY 1, 2, 3
)
SELECT table_name, batch_no, sum(n)::BIGINT AS valid_rows,
    count(*) FILTER (known IS NULL) AS new_keys, count(*) FILTER (newest > known) AS updated_keys,
    count(*) FILTER (newest = known) AS resent_keys, count(*) FILTER (newest < known) AS stale_keys
FROM (
    SELECT now.*, max(earlier.newest) AS known
    FROM delivered now
    LEFT JOIN delivered earlier ON earlier.table_name = now.table_name AND earlier.pk = now.pk
        AND earlier.batch_no < now.batch_no
    GROUP BY ALL)
GROUP BY 1, 2
