SELECT cart_id, created_ts, round(cart_total, 2)::DECIMAL(18, 2) AS cart_total, total_quantity,
    count_entries, entries
FROM cart LEFT JOIN (
    SELECT cart_id, sum(quantity)::BIGINT AS total_quantity, count(*) AS count_entries,
        list({'product_id': product_id, 'quantity': quantity,
            'entry_total': round(entry_total, 2)::DECIMAL(18, 2)} ORDER BY entry_id) AS entries
    FROM entry GROUP BY cart_id) USING (cart_id)
