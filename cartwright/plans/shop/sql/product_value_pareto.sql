WITH product AS (
    SELECT product_id, round(sum(entry_total), 2)::DECIMAL(18, 2) AS unbilled_value
    FROM cart_line WHERE product_id IS NOT NULL GROUP BY product_id HAVING unbilled_value > 0
),
ranked AS (
    SELECT *, row_number() OVER by_value AS position, sum(unbilled_value) OVER by_value AS so_far,
        sum(unbilled_value) OVER () AS total
    FROM product WINDOW by_value AS (ORDER BY unbilled_value DESC, product_id)
)
SELECT product_id, unbilled_value, position, so_far / total AS cumulative_share,
    CASE WHEN so_far - unbilled_value < 0.80 * total THEN 'A'
        WHEN so_far - unbilled_value < 0.95 * total THEN 'B' ELSE 'C' END AS value_class
FROM ranked
