WITH monthly AS (
    SELECT product_id, date_trunc('month', created_ts) AS month, count(*) AS entries
    FROM cart_line WHERE product_id IS NOT NULL GROUP BY 1, 2
),
numbered AS (
    SELECT now.*, count(*) FILTER (earlier.month IS NULL)
        OVER (PARTITION BY now.product_id ORDER BY now.month) AS streak
    FROM monthly now
    LEFT JOIN monthly earlier ON earlier.product_id = now.product_id
        AND earlier.month = now.month - INTERVAL 1 MONTH AND earlier.entries < now.entries
)
SELECT product_id, strftime(min(month), '%Y-%m') AS start_month,
    strftime(max(month), '%Y-%m') AS end_month, count(*)::INTEGER AS month_count,
    arg_min(entries, month) AS start_count, arg_max(entries, month) AS end_count
FROM numbered
GROUP BY product_id, streak
HAVING count(*) >= 3
