-- One row per record, keeping the first written copy's position.
WITH first AS (SELECT * FROM audit_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY audit_file, audit_file_offset) = 1)
SELECT * FROM first
