-- Every change request marked allowed or refused by its caller's rights.
WITH m AS (SELECT DISTINCT rtrim(principal) AS principal, lower(rtrim(role)) AS role FROM role_members),
r AS (SELECT DISTINCT lower(rtrim(role)) AS role, object_name, upper(trim(action)) AS action,
                      upper(trim(effect)) AS effect FROM access_rules),
eff AS (SELECT principal, object_name, action, bool_or(effect = 'GRANT') AND NOT bool_or(effect = 'DENY') AS allowed
        FROM m JOIN r USING (role) GROUP BY ALL),
req AS (
  SELECT DISTINCT 'order_requests' AS source_table, request_id, rtrim(principal) AS principal,
         action AS object_name, 'EXECUTE' AS need
  FROM order_requests WHERE action IN ('add_item', 'set_quantity', 'remove_item', 'set_status')
  UNION ALL
  SELECT DISTINCT 'product_requests', request_id, rtrim(principal),
         CASE action WHEN 'insert' THEN 'products' WHEN 'reprice' THEN 'products' WHEN 'set_cost' THEN 'products'
                     WHEN 'update_details' THEN 'update_product' WHEN 'delete' THEN 'delete_product' END,
         CASE action WHEN 'insert' THEN 'INSERT' WHEN 'reprice' THEN 'UPDATE' WHEN 'set_cost' THEN 'UPDATE'
                     WHEN 'update_details' THEN 'EXECUTE' WHEN 'delete' THEN 'EXECUTE' END
  FROM product_requests
  UNION ALL
  SELECT DISTINCT 'account_requests', request_id, rtrim(principal),
         CASE action WHEN 'update_profile' THEN 'own_customer' ELSE 'own_cards' END,
         CASE action WHEN 'update_profile' THEN 'UPDATE' WHEN 'add_card' THEN 'INSERT'
                     WHEN 'update_card' THEN 'UPDATE' WHEN 'delete_card' THEN 'DELETE' END
  FROM account_requests)
SELECT req.source_table, req.request_id, req.principal, req.object_name, req.need AS action,
       coalesce(eff.allowed, false) OR req.principal = 'dbo' AS allowed
FROM req LEFT JOIN eff ON eff.principal = req.principal AND eff.object_name = req.object_name
                      AND eff.action = req.need
