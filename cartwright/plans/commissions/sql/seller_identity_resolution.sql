WITH named AS (
    SELECT seller, nfc_normalize(lower(trim(seller, ' '))) AS person, greatest(amount, 0) AS amount
    FROM payment WHERE seller IS NOT NULL
), spelling AS (
    SELECT seller, person, count(*) AS payment_count, list_sum(max(amount, 3)) >= 1024 AS alone
    FROM named GROUP BY ALL
), pooled AS (
    SELECT person, list_sum(max(amount, 3)) >= 1024 AS together FROM named GROUP BY ALL
)
SELECT seller, payment_count,
    first(seller) OVER (PARTITION BY person ORDER BY payment_count DESC, seller) AS main_spelling,
    count(*) OVER own AS spelling_count,
    CASE WHEN NOT together THEN 'none' WHEN count(*) FILTER (alone) OVER own = 0 THEN 'missed'
        WHEN count(*) FILTER (alone) OVER own = 1 THEN 'once' ELSE 'repeated' END AS commission
FROM spelling JOIN pooled USING (person)
WINDOW own AS (PARTITION BY person)
