-- Grants, revokes, denies, failures and targets per actor and day.
WITH e AS (
  SELECT DISTINCT event_id, event_time, action_id, succeeded, server_principal_name, target_database_principal_name
  FROM audit_events WHERE action_id IN ('G', 'R', 'D'))
SELECT CAST(event_time AS DATE) AS event_date, server_principal_name AS actor,
       count(*) FILTER (WHERE action_id = 'G') AS grants, count(*) FILTER (WHERE action_id = 'R') AS revokes,
       count(*) FILTER (WHERE action_id = 'D') AS denies, count(*) FILTER (WHERE NOT succeeded) AS failed,
       count(DISTINCT CASE WHEN target_database_principal_name <> '' THEN target_database_principal_name END)
         AS targets
FROM e GROUP BY ALL
