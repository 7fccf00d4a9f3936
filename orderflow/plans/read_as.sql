-- For every principal and readable object: may it read it, and how many rows.
WITH m AS (SELECT DISTINCT rtrim(principal) AS principal, lower(rtrim(role)) AS role FROM role_members),
r AS (SELECT DISTINCT lower(rtrim(role)) AS role, object_name, upper(trim(action)) AS action,
                      upper(trim(effect)) AS effect FROM access_rules),
eff AS (SELECT principal, object_name, action, bool_or(effect = 'GRANT') AND NOT bool_or(effect = 'DENY') AS allowed
        FROM m JOIN r USING (role) GROUP BY ALL),
objs AS (SELECT unnest(['customers', 'cards', 'products', 'shop_orders', 'order_items',
                        'own_customer', 'own_cards', 'catalog', 'fulfil_orders', 'fulfil_items']) AS object_name),
shared AS (
  SELECT 'customers' AS object_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n
  UNION ALL SELECT 'cards', (SELECT count(*) FROM (SELECT DISTINCT * FROM cards))
  UNION ALL SELECT 'products', (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'catalog', (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'fulfil_orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
  UNION ALL SELECT 'fulfil_items', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))),
own AS (
  SELECT rtrim(user_id) AS principal, 'own_customer' AS object_name, count(*) AS n
  FROM (SELECT DISTINCT * FROM customers) GROUP BY 1
  UNION ALL
  SELECT rtrim(owner_id), 'own_cards', count(*) FROM (SELECT DISTINCT * FROM cards) GROUP BY 1),
pairs AS (SELECT p.principal, objs.object_name FROM (SELECT DISTINCT rtrim(principal) AS principal FROM role_members) p, objs),
j AS (
  SELECT pairs.principal, pairs.object_name,
         coalesce(eff.allowed, false) OR pairs.principal = 'dbo' AS readable,
         CAST(coalesce(shared.n, own.n, 0) AS BIGINT) AS rows_seen
  FROM pairs
  LEFT JOIN shared ON shared.object_name = pairs.object_name
  LEFT JOIN own ON own.principal = pairs.principal AND own.object_name = pairs.object_name
  LEFT JOIN eff ON eff.principal = pairs.principal AND eff.object_name = pairs.object_name AND eff.action = 'SELECT')
SELECT principal, object_name, readable, CASE WHEN readable THEN rows_seen END AS visible_rows FROM j
