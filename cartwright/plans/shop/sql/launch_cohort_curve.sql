WITH launch AS (
    SELECT product_id, date_trunc('month', min(created_ts)) AS launched,
        count(*) OVER (PARTITION BY launched) AS cohort_size
    FROM entry WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT strftime(launched, '%Y-%m') AS first_month,
    date_diff('month', launched, created_ts)::INTEGER AS months_since, cohort_size,
    count(DISTINCT product_id) AS active_products, count(*) AS entry_count,
    count(DISTINCT cart_id) AS cart_count
FROM entry JOIN launch USING (product_id)
GROUP BY 1, 2, 3
