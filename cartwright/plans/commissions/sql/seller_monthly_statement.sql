SELECT seller, strftime(paid_on, '%Y-%m') AS month, count(*) AS payment_count,
    count(DISTINCT buyer) AS buyer_count, sum(greatest(amount, 0))::DECIMAL(18, 2) AS received,
    sum(greatest(-amount, 0))::DECIMAL(18, 2) AS refunded,
    coalesce(sum(sum(amount)) OVER (PARTITION BY seller ORDER BY month NULLS FIRST), 0)
        ::DECIMAL(18, 2) AS balance
FROM payment
GROUP BY 1, 2
