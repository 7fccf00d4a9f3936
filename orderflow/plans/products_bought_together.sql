WITH lines AS (
  SELECT rtrim(order_id, ' ') AS order_id, rtrim(product_id, ' ') AS product_id
  FROM (SELECT DISTINCT rtrim(order_id, ' ') AS order_id, rtrim(product_id, ' ') AS product_id, paid_price, quantity FROM order_items)
  GROUP BY 1, 2 HAVING count(*) = 1
), held AS (
  SELECT * FROM lines
  WHERE order_id IN (SELECT rtrim(order_id, ' ') FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
), counts AS (
  SELECT product_id, count(*) AS n FROM held GROUP BY 1
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::double * (SELECT count(DISTINCT order_id) FROM held) / (a.n::double * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
