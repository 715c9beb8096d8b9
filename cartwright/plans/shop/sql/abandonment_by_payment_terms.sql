SELECT payment_code, installments, count(*) AS cart_count, count(cart_total) AS priced_carts,
    round(sum(cart_total), 2)::DECIMAL(18, 2) AS total_value,
    round(max(cart_total), 2)::DECIMAL(18, 2) AS largest_value
FROM cart
LEFT JOIN payment_mode USING (payment_mode_id)
LEFT JOIN payment_info USING (payment_info_id)
GROUP BY 1, 2
