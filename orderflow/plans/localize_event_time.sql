-- Each record's wall-clock time in New York.
SELECT DISTINCT event_id, event_time, timezone('America/New_York', event_time) AS actual_time FROM audit_events
