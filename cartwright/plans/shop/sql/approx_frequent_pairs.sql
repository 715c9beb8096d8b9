SELECT product1, product2, cart_count AS cart_estimate
FROM product_pair
WHERE cart_count >= (SELECT greatest(5, count(DISTINCT cart_id) / 2000) FROM basket)
