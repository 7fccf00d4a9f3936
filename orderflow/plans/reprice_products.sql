-- Assigned sales price and discount set on many products; margin checked with the new values.
WITH r AS (
  SELECT DISTINCT request_id, rtrim(product_id) AS product_id, trim(cost_price) AS cost_t,
         trim(sales_price) AS sales_t, trim(discount) AS disc_t, assigned
  FROM product_requests WHERE action = 'reprice'),
v AS (
  SELECT r.*, p.product_id AS cur_id,
         CASE WHEN list_contains(assigned, 'sales_price')
              THEN CASE WHEN regexp_full_match(sales_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sales_t AS DECIMAL(10,2)) END
              ELSE p.sales_price END AS new_sales,
         CASE WHEN list_contains(assigned, 'discount')
              THEN CASE WHEN regexp_full_match(disc_t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(disc_t AS DECIMAL(4,2)) END
              ELSE p.discount END AS new_disc,
         CASE WHEN list_contains(assigned, 'cost_price') THEN cost_t ELSE p.cost_price END AS new_cost_t,
         (list_contains(assigned, 'sales_price') AND sales_t IS NOT NULL
            AND NOT coalesce(regexp_full_match(sales_t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(sales_t AS DECIMAL(10,2)) IS NOT NULL, false))
         OR (list_contains(assigned, 'discount') AND disc_t IS NOT NULL
            AND NOT coalesce(regexp_full_match(disc_t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(disc_t AS DECIMAL(4,2)) IS NOT NULL, false))
         OR (list_contains(assigned, 'cost_price') AND cost_t IS NOT NULL
            AND NOT coalesce(regexp_full_match(cost_t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cost_t AS DECIMAL(10,2)) IS NOT NULL, false))
           AS bad
  FROM r LEFT JOIN products p ON p.product_id = r.product_id),
x AS (
  SELECT *, CASE WHEN regexp_full_match(trim(new_cost_t), '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(trim(new_cost_t) AS DECIMAL(38,10)) END AS new_cost
  FROM v),
c AS (
  SELECT *,
         CASE WHEN cur_id IS NULL THEN 'not_found'
              WHEN bad THEN 'bad_value'
              WHEN new_disc IS NOT NULL AND (new_disc <= 0 OR new_disc >= 1) THEN 'bad_discount'
              WHEN (new_cost_t IS NOT NULL AND new_cost IS NULL)
                OR coalesce(new_cost > (1 - new_disc) * new_sales, false) THEN 'margin' END AS reason0
  FROM x),
w AS (SELECT product_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY 1),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.product_id = c.product_id)
SELECT request_id, reason IS NULL AS applied, reason,
       CASE WHEN reason IS NULL THEN new_sales END AS sales_price, CASE WHEN reason IS NULL THEN new_disc END AS discount
FROM d
