-- Records, failures and distinct logins per UTC hour and action.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM audit_events)
SELECT date_trunc('hour', event_time) AS window_start, action_id, count(*) AS records,
       count(*) FILTER (WHERE NOT succeeded) AS failed, count(DISTINCT server_principal_name) AS logins
FROM e GROUP BY ALL
