-- Order totals recomputed from repriced lines (one row per known order).
WITH t AS (
  SELECT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity
  FROM order_items GROUP BY ALL
), lines AS (
  SELECT order_id, product_id, quantity FROM t
  QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
), priced AS (
  SELECT l.order_id, l.quantity,
         TRY_CAST((1 - p.discount) * p.sales_price AS DECIMAL(10,2)) AS paid_price
  FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
), o AS (SELECT DISTINCT rtrim(order_id) AS order_id FROM shop_orders)
SELECT o.order_id, count(priced.order_id) AS line_count,
       TRY_CAST(sum(priced.paid_price * priced.quantity) AS DECIMAL(10,2)) AS total_amount
FROM o LEFT JOIN priced ON priced.order_id = o.order_id
GROUP BY o.order_id
