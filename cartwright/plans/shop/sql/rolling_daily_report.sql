WITH filled AS (
    SELECT cart_id, created_ts::DATE AS day, user_id, sum(entry_total) AS value
    FROM cart_line GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM filled
)
SELECT date, count(*) FILTER (day = date) AS abandoned_carts,
    count(*) FILTER (day > date - 7) AS carts_7d,
    round(coalesce(sum(value) FILTER (day > date - 7), 0), 2)::DECIMAL(18, 2) AS value_7d,
    count(DISTINCT user_id) AS users_28d
FROM calendar LEFT JOIN filled ON day BETWEEN date - 27 AND date
GROUP BY date
