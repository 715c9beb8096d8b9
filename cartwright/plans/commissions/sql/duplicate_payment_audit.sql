WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY buyer, seller, paid_on, amount) > 1 AS is_duplicate
    FROM payment
),
ranked AS (
    SELECT *, row_number() OVER booked AS place, sum(amount) OVER booked AS total,
        row_number() OVER alike AS own_place, sum(amount) OVER alike AS own_total
    FROM marked
    WINDOW booked AS (PARTITION BY seller ORDER BY amount DESC, payment_id),
        alike AS (PARTITION BY seller, is_duplicate ORDER BY amount DESC, payment_id)
)
SELECT seller, count(*) FILTER (is_duplicate) AS duplicate_count,
    coalesce(sum(amount) FILTER (is_duplicate), 0)::DECIMAL(18, 2) AS duplicate_amount,
    (min(place) FILTER (place <= 3 AND total >= 1024))::INTEGER AS transfers,
    (min(own_place) FILTER (NOT is_duplicate AND own_place <= 3 AND own_total >= 1024))::INTEGER
        AS transfers_deduplicated
FROM ranked
GROUP BY seller
HAVING duplicate_count > 0
