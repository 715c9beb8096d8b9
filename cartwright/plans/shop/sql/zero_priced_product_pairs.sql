SELECT a.product_id AS product1, b.product_id AS product2, count(DISTINCT cart_id) AS cart_count
FROM entry a JOIN entry b USING (cart_id)
WHERE a.price = 0 AND b.price = 0 AND a.product_id < b.product_id
GROUP BY 1, 2
