SELECT state_code, count(*) AS cart_count
FROM cart JOIN address USING (address_id) JOIN state USING (region_id)
GROUP BY state_code
