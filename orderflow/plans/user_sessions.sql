-- Each login paired with the login's next record when that is a logout.
WITH e AS (
  SELECT DISTINCT server_principal_name AS login, event_id, event_time, action_id
  FROM audit_events WHERE action_id IN ('LGIS', 'LGO')
), n AS (
  SELECT *, lead(action_id) OVER w AS na, lead(event_id) OVER w AS ni, lead(event_time) OVER w AS nt
  FROM e WINDOW w AS (PARTITION BY login ORDER BY event_time, event_id)
)
SELECT login, event_id AS start_event_id, event_time AS session_start,
       CASE WHEN na = 'LGO' THEN ni END AS end_event_id, CASE WHEN na = 'LGO' THEN nt END AS session_end
FROM n WHERE action_id = 'LGIS'
