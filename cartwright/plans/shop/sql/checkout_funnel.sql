SELECT site_id, strftime(created_ts, '%Y-%m') AS month, count(*) AS cart_count,
    count(filled) AS with_entries,
    count(filled) FILTER (address_id IS NOT NULL) AS with_address,
    count(filled) FILTER (address_id IS NOT NULL AND payment_mode_id IS NOT NULL)
        AS with_payment_mode,
    count(filled) FILTER (address_id IS NOT NULL AND payment_mode_id IS NOT NULL
        AND payment_info_id IS NOT NULL) AS with_payment_info
FROM cart LEFT JOIN (SELECT DISTINCT cart_id, true AS filled FROM entry) USING (cart_id)
GROUP BY 1, 2
