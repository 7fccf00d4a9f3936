-- The caller's cards deleted unless an order was paid with them.
WITH r AS (
  SELECT DISTINCT request_id, rtrim(principal) AS principal, rtrim(card_id) AS card_id
  FROM account_requests WHERE action = 'delete_card'),
c AS (
  SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM cards k WHERE rtrim(k.card_id) = r.card_id) THEN 'not_found'
              WHEN NOT EXISTS (SELECT 1 FROM cards k WHERE rtrim(k.card_id) = r.card_id
                                                      AND rtrim(k.owner_id) = r.principal) THEN 'not_own'
              WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE rtrim(o.card_id) = r.card_id) THEN 'referenced' END
           AS reason0
  FROM r),
w AS (SELECT card_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY 1),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.card_id = c.card_id)
SELECT request_id, card_id, reason IS NULL AS applied, reason FROM d
