WITH used AS (SELECT * FROM cart_line WHERE product_id IS NOT NULL)
SELECT product_id, count(DISTINCT cart_id) AS cart_count, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT cart_id) / (SELECT count(DISTINCT cart_id) FROM used) AS cart_share,
    rank() OVER (ORDER BY count(DISTINCT cart_id) DESC) AS cart_rank
FROM used
GROUP BY product_id
