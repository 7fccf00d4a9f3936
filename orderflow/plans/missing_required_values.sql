-- Rows missing a required value.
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
