SELECT cart_id, created_ts, round(cart_total, 2)::DECIMAL(18, 2) AS cart_total, uid, payment_code,
    installments, site_name, postal_code, state_code
FROM located_cart
LEFT JOIN shopper USING (user_id)
LEFT JOIN payment_mode USING (payment_mode_id)
LEFT JOIN payment_info USING (payment_info_id)
LEFT JOIN site USING (site_id)
