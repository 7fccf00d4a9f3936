-- Products whose cost is unreadable or above the unrounded net price.
SELECT product_id, reason FROM (
  SELECT product_id,
         CASE WHEN cost_price IS NOT NULL AND NOT regexp_full_match(trim(cost_price), '-?[0-9]+(\.[0-9]+)?')
                THEN 'unreadable_cost'
              WHEN TRY_CAST(trim(cost_price) AS DECIMAL(38,10)) > (1 - discount) * sales_price
                THEN 'cost_above_net' END AS reason
  FROM products)
WHERE reason IS NOT NULL
