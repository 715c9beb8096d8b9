SELECT ledger.seller, count(*) AS payment_count,
    count(*) FILTER (running_total >= 1024) AS rows_at_threshold, best_three,
    CASE WHEN rows_at_threshold BETWEEN 1 AND 3 AND best_three >= 1024 THEN 'both'
        WHEN rows_at_threshold BETWEEN 1 AND 3 THEN 'running_only'
        WHEN best_three >= 1024 THEN 'largest_only' ELSE 'neither' END AS verdict
FROM ledger JOIN best_payments ON ledger.seller IS NOT DISTINCT FROM best_payments.seller
GROUP BY ledger.seller, best_three
