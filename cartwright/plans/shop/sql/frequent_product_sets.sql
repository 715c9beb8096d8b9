WITH RECURSIVE occurrence AS (
    SELECT cart_id, [product_id] AS products, 0::BIGINT AS cart_count FROM basket
    UNION ALL
    SELECT cart_id, products || [product_id], count(*) OVER (PARTITION BY products, product_id) AS n
    FROM occurrence JOIN basket USING (cart_id)
    WHERE product_id > products[-1]
    QUALIFY n >= (SELECT greatest(5, ceil(count(DISTINCT cart_id) / 10000)) FROM basket)
)
SELECT DISTINCT array_to_string(products, ',') AS product_set, len(products)::INTEGER AS set_size,
    cart_count
FROM occurrence
WHERE len(products) > 1
