SELECT row_number() OVER (ORDER BY entry.price DESC, cart_id, entry_id)::INTEGER AS position,
    cart_id, cart.created_ts, round(entry_total, 2)::DECIMAL(18, 2) AS entry_total, uid,
    payment_code, installments, site_name, postal_code, quantity
FROM cart
LEFT JOIN entry USING (cart_id)
LEFT JOIN shopper USING (user_id)
LEFT JOIN payment_mode USING (payment_mode_id)
LEFT JOIN payment_info USING (payment_info_id)
LEFT JOIN site USING (site_id)
LEFT JOIN address USING (address_id)
QUALIFY position <= 50
