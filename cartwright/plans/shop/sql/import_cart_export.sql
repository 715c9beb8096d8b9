SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY entry_id)::INTEGER AS line_no,
    date_trunc('second', created_ts) AS created_ts, product_id, quantity,
    round(entry_total, 2)::DECIMAL(18, 2) AS entry_total
FROM cart_line
