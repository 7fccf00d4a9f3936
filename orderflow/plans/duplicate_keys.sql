-- Keys held by two or more distinct rows.
SELECT 'customers' AS table_name, 'duplicate_key' AS rule, user_id AS row_key
FROM (SELECT DISTINCT rtrim(user_id) AS user_id, email, password, first_name, last_name, address, phone FROM customers)
GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'cards', 'duplicate_key', card_id
FROM (SELECT DISTINCT rtrim(card_id) AS card_id, card_number, holder_name, expire_date, cvc_code, billing_address, owner_id FROM cards)
GROUP BY card_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'duplicate_key', product_id
FROM (SELECT DISTINCT rtrim(product_id) AS product_id, name, quantity, description, cost_price, sales_price, discount FROM products)
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'duplicate_key', order_id
FROM (SELECT DISTINCT rtrim(order_id) AS order_id, user_id, order_date, total_amount, card_id, shipping_address, status FROM shop_orders)
GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', 'duplicate_key', order_id || '|' || product_id
FROM (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity FROM order_items)
GROUP BY order_id, product_id HAVING count(*) > 1
