-- Login, logout and permission records, once per event_id, with their UTC date.
SELECT DISTINCT ON (event_id) event_id, event_time, CAST(event_time AS DATE) AS event_date, action_id, succeeded,
       server_principal_name, database_principal_name, target_database_principal_name, object_name, statement,
       audit_file, audit_file_offset
FROM audit_events WHERE action_id IN ('LGIS', 'LGO', 'LGIF', 'G', 'R', 'D')
