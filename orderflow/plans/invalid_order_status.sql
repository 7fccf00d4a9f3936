-- Statuses outside the four allowed values (trailing spaces and case ignored).
SELECT DISTINCT 'shop_orders' AS table_name, 'status_domain' AS rule, rtrim(order_id) AS row_key
FROM shop_orders
WHERE status IS NOT NULL AND lower(rtrim(status)) NOT IN ('placed', 'in preparation', 'ready to ship', 'shipped')
