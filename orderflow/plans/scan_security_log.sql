-- Records from log files named secaudit_*_2026*.log.
SELECT * FROM audit_events WHERE regexp_full_match(audit_file, 'secaudit_.*_2026.*\.log')
