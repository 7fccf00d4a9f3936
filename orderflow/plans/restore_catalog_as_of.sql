WITH changes AS (
  SELECT DISTINCT * FROM product_audit
), past AS (
  SELECT * FROM changes WHERE event_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, audit_id DESC) = 1
), later AS (
  SELECT * FROM changes WHERE event_time > TIMESTAMPTZ '2026-01-01 00:00:00+00' AND product_id NOT IN (SELECT product_id FROM past)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time, audit_id) = 1
)
SELECT product_id, new_name AS name, new_quantity AS quantity, new_description AS description, new_sales_price AS sales_price, new_discount AS discount
FROM past WHERE instruction_type <> 'DELETE'
UNION ALL
SELECT product_id, old_name, old_quantity, old_description, old_sales_price, old_discount
FROM later WHERE instruction_type <> 'INSERT'
UNION ALL
SELECT product_id, name, quantity, description, sales_price, discount
FROM products WHERE product_id NOT IN (SELECT product_id FROM product_audit)
