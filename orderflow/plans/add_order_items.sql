-- Requested lines added to orders in preparation, with the new line price and order total.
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
r AS (SELECT DISTINCT request_id, rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, quantity
      FROM order_requests WHERE action = 'add_item'),
c AS (
  SELECT r.*, p.sales_price, p.discount,
         CASE WHEN st.order_id IS NULL OR p.product_id IS NULL THEN 'not_found'
              WHEN coalesce(st.cur_status <> 'in preparation', true) THEN 'wrong_status'
              WHEN EXISTS (SELECT 1 FROM lines l WHERE l.order_id = r.order_id AND l.product_id = r.product_id)
                THEN 'duplicate_line' END AS reason0
  FROM r LEFT JOIN st ON st.order_id = r.order_id LEFT JOIN products p ON p.product_id = r.product_id),
w AS (SELECT order_id, product_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY ALL),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.order_id = c.order_id AND w.product_id = c.product_id),
newlines AS (
  SELECT order_id, product_id, quantity FROM lines
  UNION ALL SELECT order_id, product_id, quantity FROM d WHERE reason IS NULL),
tot AS (
  SELECT n.order_id,
         TRY_CAST(sum(TRY_CAST((1 - p.discount) * p.sales_price AS DECIMAL(10,2)) * n.quantity) AS DECIMAL(10,2))
           AS order_total
  FROM newlines n LEFT JOIN products p ON p.product_id = n.product_id GROUP BY 1)
SELECT d.request_id, d.reason IS NULL AS applied, d.reason,
       CASE WHEN d.reason IS NULL THEN TRY_CAST((1 - d.discount) * d.sales_price AS DECIMAL(10,2)) END AS paid_price,
       CASE WHEN d.reason IS NULL THEN tot.order_total END AS order_total
FROM d LEFT JOIN tot ON tot.order_id = d.order_id
