-- Cards added by customers, always owned by the caller.
WITH r AS (
  SELECT DISTINCT request_id, rtrim(principal) AS principal, rtrim(card_id) AS card_id, card_number, holder_name
  FROM account_requests WHERE action = 'add_card'),
c AS (
  SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM customers u WHERE rtrim(u.user_id) = r.principal) THEN 'not_found'
              WHEN EXISTS (SELECT 1 FROM cards k WHERE rtrim(k.card_id) = r.card_id) THEN 'duplicate_key'
              WHEN r.card_number IS NULL OR r.holder_name IS NULL THEN 'missing_value' END AS reason0
  FROM r),
w AS (SELECT card_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY 1),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.card_id = c.card_id)
SELECT request_id, card_id, reason IS NULL AS applied, reason, CASE WHEN reason IS NULL THEN principal END AS owner_id
FROM d
