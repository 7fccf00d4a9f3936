-- Successful logins after three or more failed ones, with what was done until the next login or logout.
WITH e AS (
  SELECT DISTINCT ON (event_id) server_principal_name AS login, event_id, event_time, action_id, client_ip FROM audit_events
), n AS (
  SELECT *, count(*) FILTER (action_id = 'LGIS') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         count(*) FILTER (action_id IN ('LGIS', 'LGO')) OVER (w ROWS UNBOUNDED PRECEDING) AS part
  FROM e WINDOW w AS (PARTITION BY login ORDER BY event_time, event_id)
), failed AS (
  SELECT login, earlier, count(*) AS failures, min(event_time) AS first_failure FROM n WHERE action_id = 'LGIF' GROUP BY ALL
), done AS (
  SELECT login, part, count(*) AS actions, count(*) FILTER (action_id IN ('G', 'R', 'D')) AS permission_changes
  FROM n WHERE action_id NOT IN ('LGIS', 'LGO', 'LGIF') GROUP BY ALL
)
SELECT l.login, l.event_id AS login_event_id, l.event_time AS login_time, l.client_ip, f.failures, f.first_failure,
       l.client_ip IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM e p WHERE p.login = l.login AND p.action_id = 'LGIS' AND p.client_ip = l.client_ip
                             AND (p.event_time, p.event_id) < (l.event_time, l.event_id)) AS new_address,
       coalesce(d.actions, 0) AS actions, coalesce(d.permission_changes, 0) AS permission_changes
FROM n l JOIN failed f ON f.login = l.login AND f.earlier = coalesce(l.earlier, 0)
LEFT JOIN done d ON d.login = l.login AND d.part = l.part
WHERE l.action_id = 'LGIS' AND f.failures >= 3
