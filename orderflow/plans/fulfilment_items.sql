-- Order lines without paid price.
SELECT DISTINCT order_id, product_id, quantity FROM order_items
