SELECT product1, product2, cart_count FROM product_pair
