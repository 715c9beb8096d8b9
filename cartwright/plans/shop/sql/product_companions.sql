SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY cart_count DESC, companion_id)::INTEGER
        AS position,
    companion_id, cart_count
FROM (
    SELECT product1 AS product_id, product2 AS companion_id, cart_count FROM product_pair
    UNION ALL
    SELECT product2, product1, cart_count FROM product_pair)
QUALIFY position <= 5
