WITH held AS (
    SELECT user_id, product_id, created_ts - INTERVAL 720 HOURS <= lag(created_ts)
        OVER (PARTITION BY user_id, product_id ORDER BY created_ts, cart_id) AS is_repeat
    FROM member_cart JOIN basket USING (cart_id)
)
SELECT product_id, count(*) AS cart_count, count(*) FILTER (is_repeat) AS repeat_carts,
    count(DISTINCT user_id) FILTER (is_repeat) AS repeat_users
FROM held
GROUP BY product_id
