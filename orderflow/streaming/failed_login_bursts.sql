-- Logins with at least five failed logins in a ten-minute window.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM audit_events WHERE action_id = 'LGIF')
SELECT server_principal_name AS login, time_bucket(INTERVAL '10 minutes', event_time) AS window_start,
       time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '10 minutes' AS window_end, count(*) AS failures
FROM e GROUP BY ALL HAVING count(*) >= 5
