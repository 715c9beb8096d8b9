SELECT window_start, product_id, count(DISTINCT entry_id) AS entry_count,
    max(modified_ts) AS last_seen
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, modified_ts) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM valid_entry WHERE price = 0 AND product_id IS NOT NULL)
GROUP BY 1, 2
