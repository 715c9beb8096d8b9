SELECT seller, transfers FROM best_payments WHERE transfers IS NOT NULL
