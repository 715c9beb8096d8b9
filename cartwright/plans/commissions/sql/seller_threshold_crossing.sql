SELECT seller, payment_id, paid_on AS crossed_on, payment_no AS payments_needed, running_total,
    min(running_total) OVER (PARTITION BY seller ORDER BY payment_no DESC) < 1024 AS fell_back
FROM ledger
QUALIFY payment_no = min(payment_no) FILTER (running_total >= 1024) OVER (PARTITION BY seller)
