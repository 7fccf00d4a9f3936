-- Failed logins of the login 'sa', newest first.
WITH first AS (SELECT * FROM audit_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY audit_file, audit_file_offset) = 1)
SELECT event_id, event_time, client_ip, audit_file, audit_file_offset
FROM first WHERE action_id = 'LGIF' AND server_principal_name = 'sa'
ORDER BY event_time DESC, event_id DESC
