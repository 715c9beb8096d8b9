SELECT cart_id, line_no::INTEGER AS line_no,
    array_to_string(
        [regexp_replace(coalesce(field, ''), '[|\r\n]', ' ', 'g') FOR field IN fields], '|') AS line
FROM (
    SELECT cart_id, 0 AS line_no, fields FROM cart_fields
    UNION ALL
    SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY entry_id), fields
    FROM entry_fields)
