-- Text values longer than fifty characters.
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
