SELECT month(created_ts)::INTEGER AS month, product_id, count(DISTINCT cart_id) AS abandoned_carts,
    sum(quantity)::BIGINT AS items_abandoned,
    round(sum(entry_total), 2)::DECIMAL(18, 2) AS unbilled_value,
    format('{:,.2f}', unbilled_value::DOUBLE) AS unbilled_text
FROM cart_line
WHERE product_id IS NOT NULL
GROUP BY 1, 2
HAVING count(quantity) > 0 AND count(entry_total) > 0
