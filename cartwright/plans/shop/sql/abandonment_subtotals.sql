SELECT grouping(state_code, site_id, year)::INTEGER AS totalled_over, state_code, site_id, year,
    count(*) AS cart_count, count(DISTINCT user_id) AS user_count,
    round(sum(cart_total), 2)::DECIMAL(18, 2) AS total_value
FROM (SELECT *, year(created_ts)::INTEGER AS year FROM located_cart)
GROUP BY CUBE (state_code, site_id, year)
HAVING count(*) > 0
