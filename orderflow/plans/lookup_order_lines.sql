-- Distinct stored lines named by item requests, ids trimmed after de-duplication.
SELECT rtrim(i.order_id) AS order_id, rtrim(i.product_id) AS product_id, i.paid_price, i.quantity
FROM (SELECT DISTINCT * FROM order_items) i
WHERE EXISTS (SELECT 1 FROM order_requests r
              WHERE r.product_id IS NOT NULL AND rtrim(r.order_id) = rtrim(i.order_id)
                AND rtrim(r.product_id) = rtrim(i.product_id))
