-- Orders that no line names.
SELECT DISTINCT rtrim(order_id) AS order_id, user_id, status FROM shop_orders
WHERE rtrim(order_id) NOT IN (SELECT rtrim(order_id) FROM order_items)
