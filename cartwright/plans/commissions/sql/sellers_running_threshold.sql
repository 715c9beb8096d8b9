SELECT seller FROM ledger GROUP BY seller
HAVING count(*) FILTER (running_total >= 1024) BETWEEN 1 AND 3
