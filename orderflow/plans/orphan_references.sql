-- Rows pointing at a parent that does not exist.
SELECT DISTINCT 'cards' AS table_name, 'fk:owner_id' AS rule, rtrim(card_id) AS row_key FROM cards
WHERE owner_id IS NOT NULL AND rtrim(owner_id) NOT IN (SELECT rtrim(user_id) FROM customers WHERE user_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items', 'fk:order_id', rtrim(order_id) || '|' || rtrim(product_id) FROM order_items
WHERE order_id IS NOT NULL AND rtrim(order_id) NOT IN (SELECT rtrim(order_id) FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items', 'fk:product_id', rtrim(order_id) || '|' || rtrim(product_id) FROM order_items
WHERE product_id IS NOT NULL AND rtrim(product_id) NOT IN (SELECT rtrim(product_id) FROM products WHERE product_id IS NOT NULL)
