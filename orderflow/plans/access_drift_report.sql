WITH logged AS (
  SELECT DISTINCT lower(rtrim(target_database_principal_name)) AS target, lower(rtrim(object_name)) AS object_name,
         upper(regexp_extract(statement, '^ *[^ ]+ +([^ ]+)', 1)) AS permission,
         action_id, event_time, event_id, server_principal_name AS actor
  FROM audit_events
  WHERE action_id IN ('G', 'R', 'D') AND succeeded AND target_database_principal_name <> '' AND object_name <> '' AND statement <> ''
), newest AS (
  SELECT * FROM logged WHERE permission <> ''
  QUALIFY row_number() OVER (PARTITION BY target, object_name, permission ORDER BY event_time DESC, event_id DESC) = 1
), compared AS (
  SELECT target, object_name, permission,
         CASE action_id WHEN 'G' THEN 'GRANT' WHEN 'D' THEN 'DENY' ELSE 'NONE' END AS logged,
         coalesce((SELECT CASE WHEN count(*) FILTER (upper(trim(effect)) = 'DENY') > 0 THEN 'DENY'
                               WHEN count(*) FILTER (upper(trim(effect)) = 'GRANT') > 0 THEN 'GRANT' ELSE 'NONE' END
                   FROM access_rules r
                   WHERE lower(rtrim(r.role)) = n.target AND lower(rtrim(r.object_name)) = n.object_name
                     AND upper(rtrim(r.action)) = n.permission), 'NONE') AS in_force,
         event_id, actor
  FROM newest n
)
SELECT * FROM compared WHERE logged <> in_force
