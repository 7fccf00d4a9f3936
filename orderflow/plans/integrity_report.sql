-- Every integrity violation over the five shop tables.
SELECT DISTINCT * FROM (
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
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:user_id' AS rule, rtrim(user_id) AS row_key FROM customers WHERE user_id IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:password' AS rule, rtrim(user_id) AS row_key FROM customers WHERE password IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:first_name' AS rule, rtrim(user_id) AS row_key FROM customers WHERE first_name IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:last_name' AS rule, rtrim(user_id) AS row_key FROM customers WHERE last_name IS NULL
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'not_null:card_id' AS rule, rtrim(card_id) AS row_key FROM cards WHERE card_id IS NULL
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'not_null:card_number' AS rule, rtrim(card_id) AS row_key FROM cards WHERE card_number IS NULL
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'not_null:holder_name' AS rule, rtrim(card_id) AS row_key FROM cards WHERE holder_name IS NULL
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'not_null:owner_id' AS rule, rtrim(card_id) AS row_key FROM cards WHERE owner_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:product_id' AS rule, rtrim(product_id) AS row_key FROM products WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:quantity' AS rule, rtrim(product_id) AS row_key FROM products WHERE quantity IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:order_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:user_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE user_id IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:card_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE card_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:order_id' AS rule, rtrim(order_id) || '|' || rtrim(product_id) AS row_key FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:product_id' AS rule, rtrim(order_id) || '|' || rtrim(product_id) AS row_key FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'fk:owner_id' AS rule, rtrim(card_id) AS row_key FROM cards
WHERE owner_id IS NOT NULL AND rtrim(owner_id) NOT IN (SELECT rtrim(user_id) FROM customers WHERE user_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items', 'fk:order_id', rtrim(order_id) || '|' || rtrim(product_id) FROM order_items
WHERE order_id IS NOT NULL AND rtrim(order_id) NOT IN (SELECT rtrim(order_id) FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items', 'fk:product_id', rtrim(order_id) || '|' || rtrim(product_id) FROM order_items
WHERE product_id IS NOT NULL AND rtrim(product_id) NOT IN (SELECT rtrim(product_id) FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'card_owner' AS rule, rtrim(o.order_id) AS row_key
FROM shop_orders o
WHERE o.card_id IS NOT NULL AND o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE rtrim(c.card_id) = rtrim(o.card_id)
                                          AND rtrim(c.owner_id) = rtrim(o.user_id))
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'discount_range' AS rule, rtrim(product_id) AS row_key
FROM products WHERE discount IS NOT NULL AND (discount <= 0 OR discount >= 1)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'status_domain' AS rule, rtrim(order_id) AS row_key
FROM shop_orders
WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('placed', 'in preparation', 'ready to ship', 'shipped')
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:user_id' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(user_id) > 50
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:email' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(email) > 50
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:first_name' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(first_name) > 50
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:last_name' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:address' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(address) > 50
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'too_long:phone' AS rule, rtrim(user_id) AS row_key FROM customers WHERE length(phone) > 50
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'too_long:card_id' AS rule, rtrim(card_id) AS row_key FROM cards WHERE length(card_id) > 50
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'too_long:holder_name' AS rule, rtrim(card_id) AS row_key FROM cards WHERE length(holder_name) > 50
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'too_long:billing_address' AS rule, rtrim(card_id) AS row_key FROM cards WHERE length(billing_address) > 50
UNION ALL
SELECT DISTINCT 'cards' AS table_name, 'too_long:owner_id' AS rule, rtrim(card_id) AS row_key FROM cards WHERE length(owner_id) > 50
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'too_long:product_id' AS rule, rtrim(product_id) AS row_key FROM products WHERE length(product_id) > 50
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'too_long:name' AS rule, rtrim(product_id) AS row_key FROM products WHERE length(name) > 50
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'too_long:description' AS rule, rtrim(product_id) AS row_key FROM products WHERE length(description) > 50
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'too_long:order_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'too_long:user_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE length(user_id) > 50
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'too_long:card_id' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE length(card_id) > 50
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'too_long:shipping_address' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE length(shipping_address) > 50
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'too_long:status' AS rule, rtrim(order_id) AS row_key FROM shop_orders WHERE length(status) > 50
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'too_long:order_id' AS rule, rtrim(order_id) || '|' || rtrim(product_id) AS row_key FROM order_items WHERE length(order_id) > 50
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'too_long:product_id' AS rule, rtrim(order_id) || '|' || rtrim(product_id) AS row_key FROM order_items WHERE length(product_id) > 50
)
