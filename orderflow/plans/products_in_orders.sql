-- Catalog products on any line of the orders named by the order requests.
SELECT * FROM products
WHERE product_id IN (
  SELECT rtrim(product_id) FROM order_items
  WHERE rtrim(order_id) IN (SELECT rtrim(order_id) FROM order_requests))
