WITH RECURSIVE link AS (
    SELECT unnest([product1, product2]) AS product_id, unnest([product2, product1]) AS other
    FROM product_pair WHERE cart_count >= 3 AND 20 * cart_count >= carts1 + carts2 - cart_count
),
reach AS (
    SELECT product_id, product_id AS reached FROM link
    UNION
    SELECT reach.product_id, link.other FROM reach JOIN link ON link.product_id = reach.reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
