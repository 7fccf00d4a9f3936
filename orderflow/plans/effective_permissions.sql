-- Each principal's effective right per object and action; any deny wins.
WITH m AS (SELECT DISTINCT rtrim(principal) AS principal, lower(rtrim(role)) AS role FROM role_members),
r AS (SELECT DISTINCT lower(rtrim(role)) AS role, object_name, upper(trim(action)) AS action,
                      upper(trim(effect)) AS effect FROM access_rules)
SELECT principal, object_name, action, bool_or(effect = 'GRANT') AND NOT bool_or(effect = 'DENY') AS allowed
FROM m JOIN r USING (role) GROUP BY ALL
