WITH filled AS (
    SELECT user_id, cart_id, created_ts, sum(entry_total) AS value,
        list_sort(list_distinct(list(product_id))) AS product_ids
    FROM cart_line GROUP BY 1, 2, 3
)
SELECT user_id, uid, count(*) OVER own AS cart_count,
    round(coalesce(sum(value) OVER own, 0), 2)::DECIMAL(18, 2) AS unbilled_value,
    cart_id AS last_cart_id, created_ts AS last_cart_ts, product_ids
FROM filled JOIN shopper USING (user_id)
WHERE uid <> 'anonymous'
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_ts DESC, cart_id DESC) = 1
