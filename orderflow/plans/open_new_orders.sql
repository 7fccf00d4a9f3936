WITH batch AS (
  SELECT DISTINCT rtrim(order_id, ' ') AS order_id, rtrim(user_id, ' ') AS user_id, order_date, total_amount,
         rtrim(card_id, ' ') AS card_id, shipping_address, status
  FROM new_orders
), judged AS (
  SELECT order_id, CASE
    WHEN count(*) > 1 OR order_id IN (SELECT rtrim(order_id, ' ') FROM shop_orders) THEN 'duplicate_key'
    WHEN NOT bool_or((card_id, user_id) IN (SELECT (rtrim(card_id, ' '), rtrim(owner_id, ' ')) FROM cards)) THEN 'foreign_card'
    WHEN bool_or(lower(trim(status, ' ')) NOT IN ('placed', 'in preparation', 'ready to ship', 'shipped')) THEN 'invalid_status'
    WHEN bool_or(greatest(length(order_id), length(user_id), length(card_id), length(shipping_address)) > 50) THEN 'too_long'
    END AS reason
  FROM batch GROUP BY order_id
), new_lines AS (
  SELECT DISTINCT rtrim(order_id, ' ') AS order_id, rtrim(product_id, ' ') AS product_id, paid_price, quantity FROM new_order_items
), lines AS (
  SELECT l.order_id, l.quantity, (round((1 - p.discount) * p.sales_price, 2))::decimal(10, 2) AS price,
         p.product_id IS NOT NULL AND j.reason IS NULL
         AND count(*) OVER (PARTITION BY l.order_id, l.product_id) = 1
         AND (l.order_id, l.product_id) NOT IN (SELECT (rtrim(order_id, ' '), rtrim(product_id, ' ')) FROM order_items) AS added
  FROM new_lines l JOIN judged j USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT order_id, reason IS NULL AS accepted, reason, count(added) FILTER (added) AS lines_added, count(added) FILTER (NOT added) AS lines_refused,
       (sum(price * quantity) FILTER (added))::decimal(10, 2) AS total_amount
FROM judged LEFT JOIN lines USING (order_id)
GROUP BY order_id, reason
