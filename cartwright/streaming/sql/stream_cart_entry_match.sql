SELECT DISTINCT cart_id, entry_id,
    c.created_ts AS cart_created_ts, e.created_ts AS entry_created_ts,
    (epoch_us(e.created_ts) - epoch_us(c.created_ts)) // 1000000 AS delay_seconds
FROM valid_cart c JOIN valid_entry e USING (cart_id)
WHERE e.created_ts BETWEEN c.created_ts AND c.created_ts + INTERVAL 1 HOUR
