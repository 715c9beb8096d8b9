SELECT payment_id, seller, paid_on, amount, payment_no, running_total FROM ledger
