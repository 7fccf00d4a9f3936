-- The catalog without cost.
SELECT product_id, name, quantity, description, sales_price, discount FROM products
