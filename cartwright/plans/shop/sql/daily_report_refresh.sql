WITH delivery AS (
    SELECT batch_no AS upto, row_number() OVER (ORDER BY batch_no) AS step
    FROM (SELECT batch_no FROM carts UNION SELECT batch_no FROM cart_entries)
),
cart_then AS (
    SELECT * FROM valid_cart JOIN delivery ON batch_no <= upto
    QUALIFY place = min(place) OVER (PARTITION BY step, cart_id)
),
entry_then AS (
    SELECT * FROM valid_entry JOIN delivery ON batch_no <= upto
    QUALIFY place = min(place) OVER (PARTITION BY step, entry_id)
),
report AS (
    SELECT step, upto, cart_then.created_ts::DATE AS date, {
        'abandoned_carts': count(DISTINCT cart_id), 'items_abandoned': sum(quantity)::BIGINT,
        'unbilled_value': round(sum(entry_total), 2)::DECIMAL(18, 2)} AS figures
    FROM cart_then JOIN entry_then USING (step, upto, cart_id)
    GROUP BY 1, 2, 3
)
SELECT now.date, unnest(now.figures),
    max(now.upto) FILTER (now.figures IS DISTINCT FROM earlier.figures) OVER (PARTITION BY now.date)
        AS last_batch
FROM report now LEFT JOIN report earlier ON earlier.date = now.date AND earlier.step = now.step - 1
QUALIFY now.step = (SELECT max(step) FROM delivery)
