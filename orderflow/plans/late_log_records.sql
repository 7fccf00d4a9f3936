-- Records written more than an hour after records with later event times.
WITH first AS (SELECT * FROM audit_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY audit_file, audit_file_offset) = 1),
m AS (
  SELECT event_id, event_time, audit_file,
         max(epoch_us(event_time)) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_us
  FROM first)
SELECT event_id, event_time, audit_file, CAST((lead_us - epoch_us(event_time)) // 1000000 AS BIGINT) AS lag_seconds
FROM m WHERE lead_us - epoch_us(event_time) > 3600000000
