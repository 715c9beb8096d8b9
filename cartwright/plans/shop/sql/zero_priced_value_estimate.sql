WITH quote AS (
    SELECT product_id, created_ts, entry_id, price / quantity AS unit_price
    FROM entry WHERE price > 0 AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, created_ts ORDER BY entry_id DESC) = 1
)
SELECT entry.entry_id, entry.product_id, quote.entry_id AS price_entry_id, unit_price,
    unit_price * quantity AS estimated_value
FROM entry
ASOF LEFT JOIN quote ON entry.product_id = quote.product_id AND entry.created_ts >= quote.created_ts
WHERE price = 0 AND entry.product_id IS NOT NULL
