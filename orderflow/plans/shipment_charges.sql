-- One charge per status request that moves its order to shipped from another status.
WITH t AS (
  SELECT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity
  FROM order_items GROUP BY ALL
), lines AS (
  SELECT order_id, product_id, quantity FROM t
  QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
), st AS (
  SELECT rtrim(order_id) AS order_id, min(lower(trim(status))) AS cur_status
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
),
card AS (SELECT rtrim(order_id) AS order_id, min(rtrim(card_id)) AS card_id FROM shop_orders GROUP BY 1),
c4 AS (SELECT card_id, CASE WHEN count(*) = 1 THEN right(replace(min(card_number), ' ', ''), 4) END AS card_last4
       FROM (SELECT DISTINCT rtrim(card_id) AS card_id, card_number, holder_name, expire_date, cvc_code,
                             billing_address, owner_id FROM cards) GROUP BY 1),
newlines AS (SELECT * FROM lines),
tot AS (
  SELECT n.order_id,
         TRY_CAST(sum(TRY_CAST((1 - p.discount) * p.sales_price AS DECIMAL(10,2)) * n.quantity) AS DECIMAL(10,2))
           AS order_total
  FROM newlines n LEFT JOIN products p ON p.product_id = n.product_id GROUP BY 1),
r AS (
  SELECT DISTINCT request_id, rtrim(order_id) AS order_id, lower(trim(status)) AS new_status
  FROM order_requests WHERE action = 'set_status'),
v AS (
  SELECT r.*, st.cur_status,
         lag(r.new_status) OVER (PARTITION BY r.order_id ORDER BY r.request_id) AS prev_status
  FROM r JOIN st ON st.order_id = r.order_id
  WHERE r.new_status IN ('placed', 'in preparation', 'ready to ship', 'shipped'))
SELECT v.request_id, v.order_id, c4.card_last4, tot.order_total AS amount,
       'Credit Card ending with ' || c4.card_last4 || ' is charged $' || CAST(tot.order_total AS VARCHAR)
         || ' for the order with order id ' || v.order_id || '.' AS message
FROM v LEFT JOIN card ON card.order_id = v.order_id LEFT JOIN c4 ON c4.card_id = card.card_id
LEFT JOIN tot ON tot.order_id = v.order_id
WHERE v.new_status = 'shipped' AND coalesce(coalesce(v.prev_status, v.cur_status) <> 'shipped', true)
