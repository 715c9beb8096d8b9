SELECT entry_id, cart_id, product_id, quantity, entry_total, created_ts, modified_ts FROM entry
