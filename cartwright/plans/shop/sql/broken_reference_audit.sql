WITH child AS (
    SELECT 'cart_entries.p_order' AS link, cart_id AS key,
        cart_id IN (SELECT cart_id FROM cart) AS found FROM entry
    UNION ALL SELECT 'carts.p_user', user_id, user_id IN (SELECT user_id FROM shopper) FROM cart
    UNION ALL SELECT 'carts.p_site', site_id, site_id IN (SELECT site_id FROM site) FROM cart
    UNION ALL SELECT 'carts.p_deliveryaddress', address_id,
        address_id IN (SELECT address_id FROM address) FROM cart
    UNION ALL SELECT 'carts.p_paymentmode', payment_mode_id,
        payment_mode_id IN (SELECT payment_mode_id FROM payment_mode) FROM cart
    UNION ALL SELECT 'carts.p_paymentinfo', payment_info_id,
        payment_info_id IN (SELECT payment_info_id FROM payment_info) FROM cart
    UNION ALL SELECT 'addresses.p_region', region_id,
        region_id IN (SELECT region_id FROM state) FROM address
)
SELECT listed.link, count(child.link) AS child_rows, count(child.link) - count(key) AS null_rows,
    count(key) FILTER (NOT found) AS dangling_rows,
    count(DISTINCT key) FILTER (NOT found) AS dangling_keys
FROM unnest(['cart_entries.p_order', 'carts.p_user', 'carts.p_site', 'carts.p_deliveryaddress',
    'carts.p_paymentmode', 'carts.p_paymentinfo', 'addresses.p_region']) listed (link)
LEFT JOIN child ON child.link = listed.link
GROUP BY listed.link
