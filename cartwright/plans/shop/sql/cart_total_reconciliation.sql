WITH totals AS (
    SELECT cart_id, round(cart_total, 2)::DECIMAL(18, 2) AS cart_total,
        round(sum(entry_total), 2)::DECIMAL(18, 2) AS entries_total, count(entry_id) AS entries
    FROM cart LEFT JOIN entry USING (cart_id) GROUP BY 1, 2
)
SELECT cart_id, cart_total, entries_total,
    (cart_total - entries_total)::DECIMAL(18, 2) AS difference,
    CASE WHEN entries = 0 THEN 'no_entries' WHEN difference IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'below' ELSE 'above' END AS status
FROM totals
