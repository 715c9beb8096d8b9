SELECT 'top_abandoned_products' AS output_name, count(*) AS row_count
FROM (SELECT DISTINCT product_id FROM entry WHERE price = 0)
UNION ALL
SELECT 'abandoned_product_pairs', count(*) FROM product_pair
UNION ALL
SELECT 'abandonment_increase', count(*) FROM (
    SELECT product_id, strftime(created_ts, '%Y-%m') AS month FROM cart_line GROUP BY 1, 2
    QUALIFY count(*) > lag(count(*), 1, 0) OVER (PARTITION BY product_id ORDER BY month))
UNION ALL
SELECT 'launch_month_carts', count(DISTINCT product_id) FROM entry
UNION ALL
SELECT 'abandonment_by_state', count(*) FROM (
    SELECT DISTINCT state_code
    FROM cart JOIN address USING (address_id) JOIN state USING (region_id))
UNION ALL
SELECT 'monthly_product_report', count(*) FROM (
    SELECT month(created_ts), product_id FROM cart_line WHERE product_id IS NOT NULL
    GROUP BY 1, 2 HAVING count(quantity) > 0 AND count(entry_total) > 0)
UNION ALL
SELECT 'daily_report', count(DISTINCT created_ts::DATE) FROM cart_line
UNION ALL
SELECT 'top_cart_lines', least(count(*), 50) FROM cart LEFT JOIN entry USING (cart_id)
UNION ALL
SELECT 'export_top_carts', least(count(*), 50) FROM cart
