SELECT cart_id, modified_ts, round(cart_total, 2)::DECIMAL(18, 2) AS cart_total, address_id,
    payment_mode_id, min(batch_no) OVER (PARTITION BY cart_id) AS first_batch,
    batch_no AS last_batch
FROM valid_cart
QUALIFY place = 1
