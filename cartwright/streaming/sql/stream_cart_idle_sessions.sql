WITH cart_action AS (
    SELECT *, lag(modified_ts) OVER (PARTITION BY cart_id ORDER BY modified_ts) AS previous,
        previous IS NULL OR modified_ts - previous > INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT cart_id, entry_id, modified_ts FROM valid_entry WHERE cart_id IS NOT NULL)
)
SELECT cart_id, min(modified_ts) AS started_at, max(modified_ts) AS last_action_at,
    count(*) AS action_count, count(DISTINCT entry_id) AS entry_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cart_id ORDER BY modified_ts) AS session_no
    FROM cart_action)
GROUP BY cart_id, session_no
