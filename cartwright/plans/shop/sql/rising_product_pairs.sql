WITH monthly AS (
    SELECT a.product_id AS product1, b.product_id AS product2,
        date_trunc('month', created_ts) AS first_day, count(*) AS carts
    FROM basket a JOIN basket b USING (cart_id) JOIN cart USING (cart_id)
    WHERE a.product_id < b.product_id
    GROUP BY 1, 2, 3
)
SELECT product1, product2, strftime(now.first_day, '%Y-%m') AS month, now.carts AS cart_count,
    earlier.carts AS previous_count
FROM monthly now JOIN monthly earlier USING (product1, product2)
WHERE earlier.first_day = now.first_day - INTERVAL 1 MONTH AND now.carts > earlier.carts
