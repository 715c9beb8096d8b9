SELECT created_ts::DATE AS date, count(DISTINCT cart_id) AS abandoned_carts,
    sum(quantity)::BIGINT AS items_abandoned,
    round(sum(entry_total), 2)::DECIMAL(18, 2) AS unbilled_value,
    format('{:,.2f}', unbilled_value::DOUBLE) AS unbilled_text
FROM cart_line
GROUP BY 1
