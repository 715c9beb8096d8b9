SELECT cart_id, row_number() OVER (ORDER BY price DESC, cart_id)::INTEGER AS position,
    array_to_string([coalesce(field, '') FOR field IN fields], '|') AS header,
    coalesce(details, '') AS details
FROM cart_fields LEFT JOIN (
    SELECT cart_id, string_agg(array_to_string([coalesce(field, '') FOR field IN fields], '|'),
        chr(10) ORDER BY entry_id) AS details
    FROM entry_fields GROUP BY cart_id) USING (cart_id)
QUALIFY position <= 50
