-- Rows read, collapsed, quarantined and written per shop table.
SELECT 'customers' AS table_name,
       (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM customers) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE user_id IS NULL OR password IS NULL OR first_name IS NULL OR last_name IS NULL OR key_rows > 1) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (user_id IS NULL OR password IS NULL OR first_name IS NULL OR last_name IS NULL OR key_rows > 1)) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS key_rows
      FROM (SELECT DISTINCT rtrim(user_id) AS user_id, email, password, first_name, last_name, address, phone FROM customers))
UNION ALL
SELECT 'cards' AS table_name,
       (SELECT count(*) FROM cards) AS rows_read,
       (SELECT count(*) FROM cards) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE card_id IS NULL OR card_number IS NULL OR holder_name IS NULL OR owner_id IS NULL OR key_rows > 1) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (card_id IS NULL OR card_number IS NULL OR holder_name IS NULL OR owner_id IS NULL OR key_rows > 1)) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY card_id) AS key_rows
      FROM (SELECT DISTINCT rtrim(card_id) AS card_id, card_number, holder_name, CASE WHEN regexp_full_match(expire_date, '[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(expire_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(expire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}') THEN CAST(try_strptime(expire_date, '%m/%d/%Y') AS DATE) END AS expire_date, cvc_code, billing_address, rtrim(owner_id) AS owner_id FROM cards))
UNION ALL
SELECT 'products' AS table_name,
       (SELECT count(*) FROM products) AS rows_read,
       (SELECT count(*) FROM products) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE product_id IS NULL OR quantity IS NULL OR key_rows > 1) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (product_id IS NULL OR quantity IS NULL OR key_rows > 1)) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS key_rows
      FROM (SELECT DISTINCT rtrim(product_id) AS product_id, name, quantity, description, cost_price, sales_price, discount FROM products))
UNION ALL
SELECT 'shop_orders' AS table_name,
       (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM shop_orders) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL OR card_id IS NULL OR key_rows > 1) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (order_id IS NULL OR user_id IS NULL OR card_id IS NULL OR key_rows > 1)) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS key_rows
      FROM (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(user_id) AS user_id, CASE WHEN regexp_full_match(order_date, '[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date, total_amount, rtrim(card_id) AS card_id, shipping_address, lower(trim(status)) AS status FROM shop_orders))
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT count(*) FROM order_items) AS rows_read,
       (SELECT count(*) FROM order_items) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR key_rows > 1) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (order_id IS NULL OR product_id IS NULL OR key_rows > 1)) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS key_rows
      FROM (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity FROM order_items))
