SELECT pk AS entry_id, p_order AS cart_id, modifiedts AS modified_ts, batch_no,
    CASE WHEN pk IS NULL THEN 'null_key' ELSE 'null_time' END AS reason
FROM cart_entries
WHERE pk IS NULL OR createdts IS NULL OR modifiedts IS NULL
UNION ALL
SELECT entry_id, cart_id, modified_ts, batch_no,
    CASE WHEN place > 1 THEN 'repeat' ELSE 'no_cart' END
FROM valid_entry
WHERE place > 1 OR NOT EXISTS (SELECT 1 FROM cart WHERE cart.cart_id = valid_entry.cart_id)
