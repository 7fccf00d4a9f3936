-- Grants, revokes and denies, newest first.
WITH first AS (SELECT * FROM audit_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY audit_file, audit_file_offset) = 1)
SELECT event_id, event_time, timezone('America/New_York', event_time) AS actual_time, action_id, succeeded,
       server_principal_name, database_principal_name, target_database_principal_name, object_name, statement,
       transaction_id, audit_file_offset, audit_file
FROM first WHERE action_id IN ('G', 'R', 'D')
ORDER BY event_time DESC, event_id DESC
