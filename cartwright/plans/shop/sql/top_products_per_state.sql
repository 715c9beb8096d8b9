SELECT state_code,
    row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, product_id)::INTEGER
        AS position,
    product_id, count(*) AS cart_count
FROM located_cart JOIN basket USING (cart_id)
WHERE state_code IS NOT NULL
GROUP BY state_code, product_id
QUALIFY position <= 10
