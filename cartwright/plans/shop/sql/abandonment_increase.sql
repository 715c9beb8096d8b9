SELECT product_id, strftime(created_ts, '%Y-%m') AS month_year,
    count(*) - lag(count(*), 1, 0) OVER (PARTITION BY product_id ORDER BY month_year) AS increase
FROM cart_line
GROUP BY 1, 2
QUALIFY increase > 0
