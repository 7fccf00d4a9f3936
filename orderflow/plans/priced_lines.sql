-- Trusted order lines with their paid unit price from the catalog.
WITH t AS (
  SELECT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity
  FROM order_items GROUP BY ALL
), lines AS (
  SELECT order_id, product_id, quantity FROM t
  QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
)
SELECT l.order_id, l.product_id, l.quantity,
       TRY_CAST((1 - p.discount) * p.sales_price AS DECIMAL(10,2)) AS paid_price
FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
