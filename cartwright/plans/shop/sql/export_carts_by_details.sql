SELECT cart_id, row_number() OVER (ORDER BY coalesce(lines, '') DESC, cart_id)::INTEGER AS position,
    array_to_string(fields, '|') AS header, coalesce(lines, '') AS details
FROM cart_fields LEFT JOIN (
    SELECT cart_id,
        string_agg(coalesce(array_to_string(fields, '|'), ''), chr(10) ORDER BY entry_id) AS lines
    FROM entry_fields GROUP BY cart_id) USING (cart_id)
QUALIFY position <= 50
