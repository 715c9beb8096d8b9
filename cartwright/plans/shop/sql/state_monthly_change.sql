WITH monthly AS (
    SELECT state_code, date_trunc('month', created_ts) AS first_day, count(*) AS carts
    FROM located_cart WHERE state_code IS NOT NULL GROUP BY 1, 2
),
calendar AS (
    SELECT state_code,
        unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM monthly GROUP BY state_code
)
SELECT state_code, strftime(first_day, '%Y-%m') AS month, coalesce(carts, 0) AS cart_count,
    cart_count - lag(cart_count, 1) OVER in_order AS month_change,
    cart_count - lag(cart_count, 12) OVER in_order AS year_change
FROM calendar LEFT JOIN monthly USING (state_code, first_day)
WINDOW in_order AS (PARTITION BY state_code ORDER BY first_day)
