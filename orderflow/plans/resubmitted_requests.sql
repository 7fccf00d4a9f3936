-- Order requests repeating an earlier request's content under a new id.
WITH r AS (SELECT DISTINCT request_id, principal, action, order_id, product_id, quantity, status FROM order_requests),
g AS (
  SELECT request_id,
         min(request_id) OVER (PARTITION BY principal, action, order_id, product_id, quantity, status) AS first_request_id,
         count(*) OVER (PARTITION BY principal, action, order_id, product_id, quantity, status) AS copies
  FROM r)
SELECT request_id, first_request_id, copies FROM g WHERE request_id <> first_request_id
