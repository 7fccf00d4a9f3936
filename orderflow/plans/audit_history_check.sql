-- Changes that do not start where the one before ended, and products that are not as their last change left them.
WITH h AS (
  SELECT DISTINCT ON (audit_id) audit_id, event_time, product_id, instruction_type AS kind,
         row(old_name, old_quantity, old_description, old_sales_price, old_discount)::text AS old,
         row(new_name, new_quantity, new_description, new_sales_price, new_discount)::text AS new
  FROM product_audit
), p AS (
  SELECT *, lag(kind) OVER w AS before, lag(new) OVER w AS left_by, row_number() OVER w AS n, count(*) OVER (PARTITION BY product_id) AS changes
  FROM h WINDOW w AS (PARTITION BY product_id ORDER BY event_time, audit_id)
), b AS (
  SELECT *, before IS NOT NULL AND NOT CASE WHEN kind = 'INSERT' THEN before = 'DELETE' ELSE before <> 'DELETE' AND left_by = old END AS broken FROM p
), k AS (
  SELECT product_id, count(*) AS changes, count(*) FILTER (broken) AS breaks, arg_min(audit_id, n) FILTER (broken) AS first_break,
         arg_max(kind, n) AS kind, arg_max(new, n) AS new
  FROM b GROUP BY product_id
), c AS (
  SELECT DISTINCT product_id, row(name, quantity, description, sales_price, discount)::text AS stored FROM products
)
SELECT product_id, coalesce(max(changes), 0) AS changes, coalesce(max(breaks), 0) AS breaks, max(first_break) AS first_break,
       bool_or(CASE WHEN kind IS NULL THEN true WHEN kind = 'DELETE' THEN stored IS NULL ELSE stored IS NOT DISTINCT FROM new END) AS matches_catalog
FROM k FULL JOIN c USING (product_id) GROUP BY product_id
