SELECT cart_id, (row_number() OVER in_order)::INTEGER AS version_no, modified_ts AS valid_from,
    lead(modified_ts) OVER in_order AS valid_to, round(cart_total, 2)::DECIMAL(18, 2) AS cart_total,
    address_id, payment_mode_id
FROM (SELECT * FROM valid_cart QUALIFY place = min(place) OVER (PARTITION BY cart_id, modified_ts))
WINDOW in_order AS (PARTITION BY cart_id ORDER BY modified_ts)
