WITH requests AS (
  SELECT DISTINCT 'order_requests' AS source_table, request_id, rtrim(principal, ' ') AS principal, requested_at FROM order_requests
  UNION ALL
  SELECT DISTINCT 'product_requests', request_id, rtrim(principal, ' '), requested_at FROM product_requests
  UNION ALL
  SELECT DISTINCT 'account_requests', request_id, rtrim(principal, ' '), requested_at FROM account_requests
), log AS (
  SELECT DISTINCT event_id, event_time, action_id, server_principal_name, client_ip FROM audit_events WHERE action_id IN ('LGIS', 'LGO')
), latest AS (
  SELECT r.*, l.event_id, l.event_time, l.client_ip, coalesce(l.action_id = 'LGIS', false) AS in_session
  FROM requests r LEFT JOIN log l ON l.server_principal_name = r.principal AND l.event_time <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY source_table, request_id ORDER BY l.event_time DESC NULLS LAST, l.event_id DESC) = 1
)
SELECT source_table, request_id, principal, requested_at, in_session,
       CASE WHEN in_session THEN event_id END AS login_event_id,
       CASE WHEN in_session THEN event_time END AS login_time,
       CASE WHEN in_session THEN client_ip END AS client_ip
FROM latest
