-- Logins writing more than one percent of all records.
WITH e AS (SELECT DISTINCT event_id, server_principal_name FROM audit_events),
c AS (SELECT server_principal_name AS login, count(*) AS records FROM e GROUP BY 1),
n AS (SELECT sum(records) AS total FROM c)
SELECT login, CAST(records AS DOUBLE) AS records, records / total AS share
FROM c, n WHERE records > total * 0.01
