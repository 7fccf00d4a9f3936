-- Customers' edits of their own profile; values after the batch for applied requests.
WITH r AS (
  SELECT DISTINCT request_id, rtrim(principal) AS principal, rtrim(user_id) AS user_id, email, password, first_name,
         last_name, address, phone, assigned
  FROM account_requests WHERE action = 'update_profile'),
cur AS (
  SELECT rtrim(user_id) AS user_id, email, first_name, last_name, address, phone FROM customers
  QUALIFY row_number() OVER (PARTITION BY rtrim(user_id) ORDER BY email NULLS FIRST, password NULLS FIRST,
          first_name NULLS FIRST, last_name NULLS FIRST, address NULLS FIRST, phone NULLS FIRST) = 1),
c AS (
  SELECT r.*, cur.user_id AS cur_id, cur.email AS c_email, cur.first_name AS c_first, cur.last_name AS c_last,
         cur.address AS c_address, cur.phone AS c_phone,
         CASE WHEN list_contains(r.assigned, 'user_id') THEN 'key_change'
              WHEN coalesce(r.user_id <> r.principal, true) THEN 'not_own'
              WHEN cur.user_id IS NULL THEN 'not_found'
              WHEN (list_contains(r.assigned, 'password') AND r.password IS NULL)
                OR (list_contains(r.assigned, 'first_name') AND r.first_name IS NULL)
                OR (list_contains(r.assigned, 'last_name') AND r.last_name IS NULL) THEN 'missing_value' END AS reason0
  FROM r LEFT JOIN cur ON cur.user_id = r.user_id),
w AS (SELECT user_id, min(request_id) AS winner FROM c WHERE reason0 IS NULL GROUP BY 1),
d AS (
  SELECT c.*, CASE WHEN c.reason0 IS NULL AND c.request_id <> w.winner THEN 'conflict' ELSE c.reason0 END AS reason
  FROM c LEFT JOIN w ON w.user_id = c.user_id)
SELECT request_id, reason IS NULL AS applied, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'email') THEN email ELSE c_email END END AS email,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'first_name') THEN first_name ELSE c_first END END
         AS first_name,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'last_name') THEN last_name ELSE c_last END END
         AS last_name,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'address') THEN address ELSE c_address END END
         AS address,
       CASE WHEN reason IS NULL THEN CASE WHEN list_contains(assigned, 'phone') THEN phone ELSE c_phone END END AS phone
FROM d
