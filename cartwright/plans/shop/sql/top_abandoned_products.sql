SELECT product_id, sum(quantity)::BIGINT AS total_quantity
FROM entry WHERE price = 0 GROUP BY product_id
