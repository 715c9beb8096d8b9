SELECT product1, product2, cart_count, cart_count / carts1 AS confidence_1_to_2,
    cart_count / carts2 AS confidence_2_to_1,
    cart_count * (SELECT count(DISTINCT cart_id) FROM basket) / (carts1 * carts2) AS lift
FROM product_pair
WHERE cart_count >= 3
