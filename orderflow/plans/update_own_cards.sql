-- Holder name and billing address changed on the caller's own cards; other fields ignored.
WITH r AS (
  SELECT DISTINCT request_id, rtrim(principal) AS principal, rtrim(card_id) AS card_id, holder_name, billing_address,
         assigned
  FROM account_requests WHERE action = 'update_card'),
k AS (
  SELECT rtrim(card_id) AS card_id, rtrim(owner_id) AS owner_id, min(holder_name) AS h, min(billing_address) AS b
  FROM cards GROUP BY 1, 2),
c AS (
  SELECT r.*, k.h, k.b,
         CASE WHEN NOT EXISTS (SELECT 1 FROM k x WHERE x.card_id = r.card_id) THEN 'not_found'
              WHEN k.card_id IS NULL THEN 'not_own'
              WHEN list_contains(r.assigned, 'holder_name') AND r.holder_name IS NULL THEN 'missing_value' END AS reason0
  FROM r LEFT JOIN k ON k.card_id = r.card_id AND k.owner_id = r.principal),
w AS (SELECT card_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY 1),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.card_id = c.card_id)
SELECT request_id, reason IS NULL AS applied, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'holder_name') THEN holder_name ELSE h END END
         AS holder_name,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'billing_address') THEN billing_address ELSE b END
         END AS billing_address
FROM d
