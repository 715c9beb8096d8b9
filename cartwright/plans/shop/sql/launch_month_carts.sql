SELECT product_id, strftime(created_ts, '%Y-%m') AS first_month, count(*) AS entry_count,
    count(DISTINCT cart_id) AS cart_count
FROM entry
WHERE product_id IS NOT NULL
GROUP BY 1, 2
QUALIFY first_month = min(first_month) OVER (PARTITION BY product_id)
