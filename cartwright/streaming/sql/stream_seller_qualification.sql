SELECT payment.seller, count(*) AS payment_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount, best_three, transfers
FROM payment JOIN best_payments ON payment.seller IS NOT DISTINCT FROM best_payments.seller
GROUP BY payment.seller, best_three, transfers
